"""Removal of passages that other documents hold already, by suffix sorting.

Every run of `LENGTH` bytes that also starts in a document with a smaller id is
removed.  Sorting all suffixes of a corpus would move many times its size, so
only some are sorted: each run is represented by the suffix that starts at its
anchor, the place inside the run whose next bytes have the smallest hash.  Equal
runs have equal anchors, wherever they stand.

1. Anchors are range-partitioned by their leading bytes, with splitters taken
   from a sample of suffixes, and those that only one document holds are dropped.
2. What surrounds the others goes to the same ranges, where all suffixes that
   begin a run are sorted by multikey quicksort and compared with their
   neighbours.  Equal runs share an anchor, so none is parted by a splitter.
3. The verdicts go back to the documents, which are cut.

Documents are handled in chunks of a few megabytes.  A chunk sends each passage
once, whatever the number of its copies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LENGTH = 50
SEED_BYTES = 16              # bytes that are hashed to choose an anchor
LEAD_BYTES = 7               # leading bytes that decide an anchor's range
CHUNK_BYTES = 4 << 20
HOT_DOCUMENTS = 10_000       # anchors in more documents are spread run by run
BLOCK = 1 << 20
KEY_BITS = 40
NO_ID = np.iinfo(np.int64).max

ONE, SHARED, HOT = range(3)
ODD = np.uint64(0x9E3779B97F4A7C15)


def seed_hashes(data: np.ndarray, size: int = SEED_BYTES) -> np.ndarray:
    """Hash of the `size` bytes from every position on, by repeated doubling."""
    hashes, width = (data.astype(np.uint64) + np.uint64(1)) * ODD, 1
    while width < size:
        step = min(width, size - width)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(31))) * ODD + hashes[step:]
        width += step
    hashes ^= hashes >> np.uint64(29)
    hashes *= ODD
    return hashes ^ (hashes >> np.uint64(32))


def window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


class Anchors(NamedTuple):
    """Groups of neighbouring runs that have the same anchor."""
    first: np.ndarray        # where the group's first and last run start
    last: np.ndarray
    key: np.ndarray          # hash of the anchor's bytes
    lead: np.ndarray         # its leading bytes as a number


def find_anchors(data: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> Anchors:
    """Anchors of all runs in texts that lie end to end in `data`."""
    starts = np.r_[0, ends[:-1]]
    # The last bytes of a text start no run.
    edge = np.zeros(len(data) + 1, np.int32)
    np.add.at(edge, np.maximum(starts, ends - length + 1), 1)
    np.add.at(edge, ends, -1)
    valid = np.cumsum(edge[:-1]) == 0
    low = np.uint64(BLOCK * 2 - 1)
    found = []
    for begin in range(0, len(data) - length + 1, BLOCK):
        part = data[begin:begin + BLOCK + length - 1]
        hashes = seed_hashes(part)
        # The position breaks ties, so the first of equal seeds is the anchor.
        places = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        chosen = window_minimum(places, length - SEED_BYTES + 1)
        runs = np.flatnonzero(valid[begin:begin + len(chosen)])
        if not len(runs):
            continue
        anchor = (chosen[runs] & low).astype(np.int64)
        fresh = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1])
                                     | (runs[1:] != runs[:-1] + 1)])
        at = anchor[fresh]
        lead = np.zeros(len(at), np.int64)
        for i in range(LEAD_BYTES):
            lead = lead << 8 | part[at + i]
        found.append((runs[fresh] + begin, runs[np.r_[fresh[1:], len(runs)] - 1] + begin,
                      (hashes[at] >> np.uint64(64 - KEY_BITS)).astype(np.int64), lead))
    if not found:
        return Anchors(*[np.zeros(0, np.int64)] * 4)
    return Anchors(*(np.concatenate(x) for x in zip(*found)))


def sort_runs(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the runs by multikey quicksort, and a group number per sorted run.

    Runs are sorted by eight bytes at a time, and only those that are still
    equal go on to the next eight.
    """
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    open_rows = order.copy()
    for depth in range(0, length, 8):
        rows = order[open_rows]
        word = np.zeros(len(rows), np.uint64)
        for i in range(depth, min(depth + 8, length)):
            word = word << np.uint64(8) | data[starts[rows] + i]
        held = group[open_rows]
        by = np.lexsort((word, held)) if depth else np.argsort(word, kind="stable")
        order[open_rows], word, held = rows[by], word[by], held[by]
        fresh = np.r_[True, (word[1:] != word[:-1]) | (held[1:] != held[:-1])]
        # A group's number is the place of its first run.
        group[open_rows] = open_rows[np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))]
        single = fresh & np.r_[fresh[1:], True]
        open_rows = open_rows[~single]
        if not len(open_rows):
            break
    return order, group


def earliest_owner(passages: list[bytes], owners: np.ndarray,
                   length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every run of every passage the smallest owner of an equal run, and how
    many runs each passage has."""
    data = np.frombuffer(b"".join(passages), np.uint8)
    sizes = np.fromiter(map(len, passages), np.int64, len(passages))
    counts = sizes - length + 1
    before = np.cumsum(counts) - counts
    starts = np.repeat(np.cumsum(sizes) - sizes - before, counts) + np.arange(counts.sum())
    order, group = sort_runs(data, starts, length)
    fresh = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    least = np.minimum.reduceat(np.repeat(owners, counts)[order], fresh)
    result = np.empty(len(order), np.int64)
    result[order] = np.repeat(least, np.diff(np.r_[fresh, len(order)]))
    return result, counts


class Chunk:
    """Documents of one chunk in the order of their ids, with their anchors."""

    def __init__(self, table: pa.Table, splitters: np.ndarray, length: int):
        texts = [t or b"" for t in table.column("text").to_pylist()]
        ids = [NO_ID if i is None else i for i in table.column("id").to_pylist()]
        self.order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        self.texts = [texts[i] for i in self.order]
        self.ids = np.array([ids[i] for i in self.order], np.int64)
        self.ends = np.cumsum(np.fromiter(map(len, self.texts), np.int64, len(texts)))
        self.bytes = b"".join(self.texts)
        self.data = np.frombuffer(self.bytes, np.uint8)
        self.length, self.ranges = length, len(splitters) + 1
        self.anchors = find_anchors(self.data, self.ends, length)
        self.range = np.searchsorted(splitters, self.anchors.lead, side="right")
        self.owner = self.ids[np.searchsorted(self.ends, self.anchors.first, side="right")]
        # Distinct anchors, by range and then by key.
        self.distinct, self.which = np.unique(
            self.range << KEY_BITS | self.anchors.key, return_inverse=True)

    def documents_by_anchor(self) -> np.ndarray:
        pairs = np.unique(np.stack([self.which, self.owner]), axis=1)[0]
        return np.minimum(np.bincount(pairs, minlength=len(self.distinct)), 255).astype(np.uint8)

    def passages(self, states: np.ndarray) -> tuple[dict[bytes, list], np.ndarray, np.ndarray]:
        """Distinct passages around shared anchors, each with its range, smallest
        owner and number, and the groups of runs and passage numbers they cover.

        An anchor in very many documents has one passage per run, and each goes
        to the range that its own bytes choose.
        """
        found: dict[bytes, list] = {}
        at, numbers = [], []
        state = states[self.which]
        shared = np.flatnonzero(state != ONE)
        for first, last, owner, target, hot in zip(
                self.anchors.first[shared].tolist(), self.anchors.last[shared].tolist(),
                self.owner[shared].tolist(), self.range[shared].tolist(),
                (state[shared] == HOT).tolist()):
            for start, stop in [(i, i) for i in range(first, last + 1)] if hot else [(first, last)]:
                passage = self.bytes[start:stop + self.length]
                entry = found.get(passage)
                if entry is None:
                    place = zlib.crc32(passage) % self.ranges if hot else target
                    entry = found[passage] = [place, owner, len(found)]
                at.append((start, owner))
                numbers.append(entry[2])
        return found, np.array(at, np.int64).reshape(-1, 2), np.array(numbers, np.int64)


def _by_range(found: dict[bytes, list]) -> list[tuple[int, list[tuple[bytes, int, int]]]]:
    """Passages per range, in a fixed order: (passage, owner, number)."""
    ranges: dict[int, list] = {}
    for passage, (place, owner, number) in found.items():
        ranges.setdefault(place, []).append((passage, owner, number))
    return [(place, sorted(ranges[place])) for place in sorted(ranges)]


def _table(columns: dict[str, list], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pydict(columns, schema=schema)


SENT = pa.schema([("range", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary()),
                  ("owners", pa.binary()), ("text", pa.binary())])
BACK = pa.schema([("chunk", pa.int64()), ("range", pa.int64()), ("step", pa.int32()),
                  ("states", pa.binary())])
SENT_DDL = "range long, chunk long, keys binary, owners binary, text binary"
BACK_DDL = "chunk long, range long, step int, states binary"


def _send_anchors(chunk: Chunk, number: int) -> pa.Table:
    """Keys of a range are sent as the bytes of their differences, which are
    small and so compress well."""
    counts = chunk.documents_by_anchor()
    places = chunk.distinct >> KEY_BITS
    cuts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]]) if len(places) else []
    rows: dict[str, list] = {n: [] for n in SENT.names}
    for start, stop in zip(cuts, [*cuts[1:], len(places)]):
        keys = np.diff(chunk.distinct[start:stop] & ((1 << KEY_BITS) - 1), prepend=0)
        planes = keys.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :KEY_BITS // 8]
        for name, value in zip(SENT.names, (int(places[start]), number, planes.T.tobytes(),
                                            counts[start:stop].tobytes(), None)):
            rows[name].append(value)
    return _table(rows, SENT)


def _count_anchors(table: pa.Table, hot_documents: int) -> pa.Table:
    """Tell each chunk which of its anchors others hold too."""
    keys = []
    for raw in table.column("keys").to_pylist():
        planes = np.frombuffer(raw, np.uint8).reshape(KEY_BITS // 8, -1)
        wide = np.zeros((planes.shape[1], 8), np.uint8)
        wide[:, :KEY_BITS // 8] = planes.T
        keys.append(np.cumsum(wide.view("<i8").ravel()))
    counts = np.frombuffer(b"".join(table.column("owners").to_pylist()), np.uint8)
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(which, weights=counts)[which]
    states = np.where(total > hot_documents, HOT, np.where(total > 1, SHARED, ONE)).astype(np.uint8)
    parts = np.split(states, np.cumsum([len(k) for k in keys])[:-1])
    return _table({"chunk": table.column("chunk").to_pylist(),
                   "range": table.column("range").to_pylist(), "step": [1] * len(keys),
                   "states": [p.tobytes() for p in parts]}, BACK)


def _joined(back: pa.Table, step: int) -> np.ndarray:
    """States of one step in the order of their ranges."""
    rows = sorted(zip(back.column("step").to_pylist(), back.column("range").to_pylist(),
                      back.column("states").to_pylist()))
    return np.frombuffer(b"".join(s for at, _, s in rows if at == step), np.uint8)


def _send_passages(chunk: Chunk, number: int, back: pa.Table) -> pa.Table:
    rows: dict[str, list] = {n: [] for n in SENT.names}
    for place, passages in _by_range(chunk.passages(_joined(back, 1))[0]):
        sizes = np.array([len(p) for p, _, _ in passages], "<u4")
        owners = np.array([o for _, o, _ in passages], "<i8")
        for name, value in zip(SENT.names, (place, number, sizes.tobytes(), owners.tobytes(),
                                            b"".join(p for p, _, _ in passages))):
            rows[name].append(value)
    return _table(rows, SENT)


def _compare_passages(table: pa.Table, length: int) -> pa.Table:
    """Tell each chunk which runs of its passages a smaller id holds."""
    distinct: dict[bytes, int] = {}
    least: list[int] = []
    sent = []
    for sizes, owners, text in zip(*(table.column(n).to_pylist() for n in ("keys", "owners", "text"))):
        ends = np.cumsum(np.frombuffer(sizes, "<u4"), dtype=np.int64).tolist()
        owners = np.frombuffer(owners, "<i8")
        numbers = []
        for start, end, owner in zip([0, *ends], ends, owners.tolist()):
            at = distinct.setdefault(text[start:end], len(least))
            if at == len(least):
                least.append(owner)
            elif owner < least[at]:
                least[at] = owner
            numbers.append(at)
        sent.append((np.array(numbers), owners))
    earliest, counts = earliest_owner(list(distinct), np.array(least, np.int64), length)
    before = np.cumsum(counts) - counts
    states = []
    for numbers, owners in sent:
        n = counts[numbers]
        runs = np.repeat(before[numbers] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        states.append(np.packbits(earliest[runs] < np.repeat(owners, n)).tobytes())
    return _table({"chunk": table.column("chunk").to_pylist(),
                   "range": table.column("range").to_pylist(), "step": [2] * len(sent),
                   "states": states}, BACK)


def _removed_bytes(chunk: Chunk, back: pa.Table) -> np.ndarray:
    """Which bytes of the chunk's texts are covered by a run to remove."""
    found, at, numbers = chunk.passages(_joined(back, 1))
    removed = np.zeros(len(chunk.data) + 1, np.int32)
    if not found:
        return removed[:-1].astype(bool)
    verdicts = {place: states for step, place, states in zip(
        *(back.column(n).to_pylist() for n in ("step", "range", "states"))) if step == 2}
    owners, counts = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
    offsets, flags, total = np.zeros(len(found), np.int64), [], 0
    for place, passages in _by_range(found):
        n = np.array([len(p) - chunk.length + 1 for p, _, _ in passages])
        which = np.array([number for _, _, number in passages])
        owners[which], counts[which] = [o for _, o, _ in passages], n
        offsets[which] = total + np.cumsum(n) - n
        total += n.sum()
        flags.append(np.unpackbits(np.frombuffer(verdicts[place], np.uint8), count=n.sum()))
    n = counts[numbers]
    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    # What the chunk's first owner may keep, its later ones may not.
    drop = (np.concatenate(flags)[np.repeat(offsets[numbers], n) + step].astype(bool)
            | np.repeat(at[:, 1] > owners[numbers], n))
    starts = (np.repeat(at[:, 0], n) + step)[drop]
    np.add.at(removed, starts, 1)
    np.add.at(removed, starts + chunk.length, -1)
    return np.cumsum(removed[:-1]) > 0


def _cut(chunk: Chunk, table: pa.Table, back: pa.Table, schema: pa.Schema) -> pa.Table:
    removed = _removed_bytes(chunk, back)
    rows: dict[str, list] = {n: [] for n in schema.names if n != "row"}
    start = 0
    for text, end in zip(chunk.texts, chunk.ends.tolist()):
        gone = removed[start:end]
        n_removed = int(gone.sum())
        kept, spans = text, 0
        if n_removed:
            kept = chunk.data[start:end][~gone].tobytes()
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        values = {"n_bytes": len(text), "n_removed": n_removed, "n_spans": spans,
                  "kept_sha256": sha256(kept).hexdigest(), "kept": kept.decode("utf-8", "ignore")}
        for name in rows:
            rows[name].append(values[name])
        start = end
    columns = [table.column("row").take(pa.array(chunk.order)) if n == "row" else
               pa.array(rows[n], schema.field(n).type) for n in schema.names]
    return pa.Table.from_arrays(columns, names=schema.names)


def _suffix_sample(text: Column) -> Column:
    """Leading bytes of one suffix of a text, at a place chosen by its hash."""
    place = F.pmod(F.xxhash64(text), F.greatest(F.octet_length(text) - LEAD_BYTES, F.lit(1))) + 1
    return F.conv(F.hex(F.substring(text, place.cast("int"), F.lit(LEAD_BYTES))), 16, 10).cast("long")


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                             text_col: str = "text", with_text: bool = False,
                             chunk_bytes: int = CHUNK_BYTES,
                             hot_documents: int = HOT_DOCUMENTS) -> DataFrame:
    """Cut out every byte covered by `length` bytes that also start in a document
    with a smaller id, judged on the input.

    Returns the columns of `docs` but the text in `row`, with `n_bytes`,
    `n_removed`, `n_spans` (removed stretches) and `kept_sha256`, and with
    `with_text` what is left as `kept`, where a character that a cut went through
    is gone as a whole.  Ids are whole numbers; rows without one count as later
    than all others.  A null text is empty.  Repeated rows have the same id and so
    leave each other alone.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"),
                       F.struct(*others).alias("row"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_chunks = max(1, -(-total // chunk_bytes))
    shares = [i / n_chunks for i in range(1, n_chunks)]
    cuts = rows.where(F.octet_length("text") >= length).agg(F.percentile_approx(
        _suffix_sample(F.col("text")), shares, 20 * n_chunks)).first()[0] if shares else []
    splitters = np.unique(np.array(cuts or [], np.int64))

    chunked = rows.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(n_chunks))) \
        .repartition(n_chunks, "chunk")
    by_chunk = chunked.groupBy("chunk")

    def number(table: pa.Table) -> int:
        return table.column("chunk")[0].as_py()

    def send_anchors(table: pa.Table) -> pa.Table:
        return _send_anchors(Chunk(table, splitters, length), number(table))

    def send_passages(table: pa.Table, back: pa.Table) -> pa.Table:
        return _send_passages(Chunk(table, splitters, length), number(table), back)

    layout = T.StructType([chunked.schema["row"], *(
        T.StructField(n, kind) for n, kind in (
            ("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType()),
            ("kept_sha256", T.StringType()), ("kept", T.StringType()))
        if with_text or n != "kept")])
    arrow = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
             "kept_sha256": pa.string(), "kept": pa.string()}

    def cut(table: pa.Table, back: pa.Table) -> pa.Table:
        schema = pa.schema([table.schema.field("row"),
                            *((n, kind) for n, kind in arrow.items() if with_text or n != "kept")])
        return _cut(Chunk(table, splitters, length), table, back, schema)

    shared = by_chunk.applyInArrow(send_anchors, SENT_DDL).groupBy("range").applyInArrow(
        lambda t: _count_anchors(t, hot_documents), BACK_DDL)
    judged = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(
        send_passages, SENT_DDL).groupBy("range").applyInArrow(
        lambda t: _compare_passages(t, length), BACK_DDL)
    return by_chunk.cogroup(shared.unionByName(judged).groupBy("chunk")).applyInArrow(cut, layout)


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """The documents with repeated passages cut out of their text.  All rows and
    columns stay, even where nothing is left of a text."""
    cut = remove_repeated_passages(docs, length, id_col, text_col, with_text=True)
    return cut.select(*[(F.col("kept") if c == text_col else F.col("row")[c]).alias(c)
                        for c in docs.columns])
