"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A fingerprint sums up the hashes of all word shingles of a text in 64 bits.
Two fingerprints that differ in at most three of them agree in at least two of
five bit segments, so fingerprints are grouped by each pair of segments.  In a
group they are sorted by Gray rank, which puts similar ones side by side, and
indexed by a tree whose nodes hold the bits that all members share.  The tree is
joined with itself from the top: two nodes whose shared bits already differ too
much are dropped with all that lies below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxbars.llm.connected import component_roots
from wxbars.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
LEAF = 16                  # fingerprints below one leaf of the tree
FANOUT = 8
GROUP_ROWS = 200_000       # larger groups are searched in pairs of parts
FRONTIER = 1 << 18         # node pairs that are compared at once
HASHES_AT_ONCE = 1 << 16

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of every bit over the XXH64 hashes of all word shingles.

    A text with fewer words than a shingle is one shingle; without words the
    fingerprint is 0.
    """
    words = text.translate(LOWER).split()
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    count = len(words) - shingle_words + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, HASHES_AT_ONCE):
        part = hashes[start:start + HASHES_AT_ONCE]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the reflected Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class Links:
    """Union-find over row numbers; a root is the smallest row of its set."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        found = self.parent[rows]
        while (above := self.parent[found]).tobytes() != found.tobytes():
            found = above
        self.parent[rows] = found
        return found

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def _fold(values: np.ndarray, same: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes over `size` neighbours each: shared bits and where they are shared."""
    starts = np.arange(0, len(values), size)
    ones = np.bitwise_and.reduceat(values & same, starts)
    zeros = np.bitwise_and.reduceat(~values & same, starts)
    return ones, ones | zeros


def join_tree(prints: np.ndarray, first: int, links: Links, max_distance: int) -> None:
    """Link all pairs of `prints` (in Gray order) within `max_distance` bits.

    `first` is the row number of the first print.  Node pairs are opened from
    the top, and pairs of leaves that are linked already are skipped.
    """
    levels = [_fold(prints, np.full(len(prints), ~np.uint64(0)), LEAF)]
    while len(levels[-1][0]) > FANOUT:
        levels.append(_fold(*levels[-1], FANOUT))
    top = len(levels) - 1
    a, b = np.triu_indices(len(levels[top][0]))
    stack = [(top, a, b)]
    offsets = np.arange(LEAF)
    while stack:
        level, a, b = stack.pop()
        if len(a) > FRONTIER:
            stack.append((level, a[FRONTIER:], b[FRONTIER:]))
            a, b = a[:FRONTIER], b[:FRONTIER]
        values, same = levels[level]
        near = np.bitwise_count((values[a] ^ values[b]) & same[a] & same[b]) <= max_distance
        a, b = a[near], b[near]
        if level:
            width = len(levels[level - 1][0])
            children = np.arange(FANOUT)
            a = np.repeat(a[:, None] * FANOUT + children, FANOUT, axis=1).ravel()
            b = np.tile(b[:, None] * FANOUT + children, (1, FANOUT)).ravel()
            wanted = (a <= b) & (b < width)
            if wanted.any():
                stack.append((level - 1, a[wanted], b[wanted]))
            continue
        for start in range(0, len(a), FRONTIER // LEAF ** 2):
            part = slice(start, start + FRONTIER // LEAF ** 2)
            rows_a = np.minimum(a[part, None] * LEAF + offsets, len(prints) - 1)
            rows_b = np.minimum(b[part, None] * LEAF + offsets, len(prints) - 1)
            roots_a = links.roots((rows_a + first).ravel()).reshape(rows_a.shape)
            roots_b = links.roots((rows_b + first).ravel()).reshape(rows_b.shape)
            open_pairs = ((roots_a != roots_a[:, :1]) | (roots_b != roots_a[:, :1])).any(axis=1)
            rows_a, rows_b = rows_a[open_pairs], rows_b[open_pairs]
            differ = np.bitwise_count(prints[rows_a][:, :, None] ^ prints[rows_b][:, None, :])
            pair, i, j = np.nonzero(differ <= max_distance)
            links.add(rows_a[pair, i] + first, rows_b[pair, j] + first)


def link_groups(groups: np.ndarray, prints: np.ndarray,
                max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges (print, print) that connect what is linked within each group."""
    order = np.lexsort((gray_rank(prints), groups))
    groups, prints = groups[order], prints[order]
    links = Links(len(prints))
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(groups)])
    # Groups that fit in a leaf are compared all at once, neighbour by neighbour.
    small = np.repeat(sizes <= LEAF, sizes)
    for step in range(1, min(LEAF, int(sizes.max(initial=1)))):
        a = np.flatnonzero(small[:-step] & (groups[step:] == groups[:-step]))
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_distance]
        links.add(a, a + step)
    for start, size in zip(starts[sizes > LEAF], sizes[sizes > LEAF]):
        join_tree(prints[start:start + size], start, links, max_distance)
    roots = links.roots(np.arange(len(prints)))
    linked = np.flatnonzero(roots != np.arange(len(prints)))
    return prints[linked], prints[roots[linked]]


def segment_masks(max_distance: int) -> list[int]:
    """Bit masks such that prints within the distance agree under one of them."""
    count = max_distance + 2
    edges = [64 * i // count for i in range(count + 1)]
    segments = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(segments, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_prints(prints: DataFrame, max_distance: int = MAX_DISTANCE,
                group_rows: int = GROUP_ROWS) -> DataFrame:
    """Edges (a, b) that connect all distinct prints within `max_distance` bits.

    `prints` has one long column `print`.  A group of more than `group_rows` is
    cut into parts, and every pair of parts is searched by itself.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in segment_masks(max_distance)])
    keyed = prints.select("print", F.posexplode(masks).alias("mask", "bits")).select(
        "print", F.xxhash64("mask", F.col("print").bitwiseAND(F.col("bits"))).alias("segments"))
    parts = F.ceil(F.count("*") / group_rows).cast("int")
    large = keyed.groupBy("segments").agg(parts.alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    split = (keyed.join(large, "segments", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("own", own).withColumn("other", other)
             .select("print", F.xxhash64("segments", F.least("own", "other"),
                                         F.greatest("own", "other")).alias("cell")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def edges(last: bool) -> Iterator[pa.RecordBatch]:
            cells, found = (np.concatenate(x) for x in zip(*held))
            cut = len(cells) if last else int(np.searchsorted(cells, cells[-1]))
            held[:] = [(cells[cut:], found[cut:])]
            if cut:
                a, b = link_groups(cells[:cut], found[:cut].view(np.uint64), max_distance)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            held.append((batch.column("cell").to_numpy(), batch.column("print").to_numpy()))
            if sum(len(cells) for cells, _ in held) > 4 * group_rows:
                yield from edges(last=False)
        if held:
            yield from edges(last=True)

    return (split.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(search, "a long, b long").distinct())


def document_prints(docs: DataFrame, id_col: str, text_col: str,
                    shingle_words: int) -> DataFrame:
    """(id, print) of every row; a null text has no words."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                names=["id", "print"])

    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id), one row per input row.

    `component_id` is the smallest id that can be reached over links between
    fingerprints that differ in at most `max_distance` bits.  Texts without
    words share the fingerprint 0 and are linked like any other.  Rows without
    an id take part; if a whole component has none, its `component_id` is null.
    """
    found = materialize(document_prints(docs, id_col, text_col, shingle_words))
    prints = found.groupBy("print").agg(F.min("id").alias("first"))
    roots = component_roots(near_prints(prints.select("print"), max_distance))
    rooted = (prints.join(roots, F.col("print") == F.col("node"), "left")
              .withColumn("root", F.coalesce("root", "print")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.select("print", "root").join(smallest, "root").select("print", "component_id")
    return found.join(members, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The document with the smallest id of every component, all columns kept.

    Ids are taken as unique: of rows that share one, a single row stays.  Rows
    without an id can't be told apart and stay as they are.
    """
    groups = near_duplicates(docs, shingle_words, max_distance, id_col, text_col)
    first = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    return (docs.join(first, id_col, "left_semi").dropDuplicates([id_col]).select(*docs.columns)
            .unionByName(docs.where(F.col(id_col).isNull())))
