"""Packing of tokenised documents into training sequences.

Each partition keeps a fixed number of open windows.  What is left of a
document after its full windows goes to the open window that it fits best; if it
fits none, the fullest is topped up, closed and emptied.  What is open at the end
of a partition is merged with the leftovers of others.  Documents may be cut
anywhere, so every closed window is full.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wxbars.llm.token_cache import WordCache
from wxbars.session import materialize

WINDOW = 4096
OPEN_WINDOWS = 16
MERGED_PARTITIONS = 64     # partitions whose leftovers are merged together
END_OF_TEXT = 2
ROWS_AT_ONCE = 1024
MARKS = ".,;:!?%#"
MARK_AFTER_LETTER = rf"([A-Za-zÀ-ÖØ-öø-ÿ])([{MARKS}])"


class WordTokens(WordCache):
    """A tokenizer whose ids never depend on more than a white-space separated word."""

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.cuts_at_marks = all(self._pieces(f"a{m}") == self._pieces(f"a {m}") for m in MARKS)

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer cuts a text into before it looks for tokens."""
        cut = self.tokenizer.pre_tokenizer
        return [piece for piece, _ in cut.pre_tokenize_str(text)] if cut else [text]

    def encode_texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text in turn."""
        if self.cuts_at_marks:
            # A word with a mark behind it is no new word then, so fewer need encoding.
            texts = pc.replace_substring_regex(texts, MARK_AFTER_LETTER, r"\1 \2")
        words = pc.ascii_split_whitespace(texts)
        ids, counts = self.encode_flat(words.flatten())
        ends = np.r_[0, np.cumsum(counts)][np.r_[0, np.cumsum(words.value_lengths())]].tolist()
        for start, end in zip(ends, ends[1:]):
            yield ids[start:end]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # One string with spaces is much faster than a call for each word.
        texts = [w.decode("utf-8", "replace") for w in words]
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        begins = np.fromiter((begin for begin, _ in found.offsets), np.int64, len(found.ids))
        word = np.searchsorted(np.cumsum(sizes), begins, side="right")
        return np.array(found.ids, np.uint32), np.bincount(word, minlength=len(words))


_TOKENS: dict[str, WordTokens] = {}


def word_tokens(path: str) -> WordTokens:
    """One table of words per file and worker process, kept between tasks."""
    if path not in _TOKENS:
        _TOKENS[path] = WordTokens(path)
    return _TOKENS[path]


class Packer:
    """Open windows of one partition.  A piece is (document, start, ids, tokens)."""

    def __init__(self, window: int, open_windows: int):
        self.window = window
        self.open: list[list[tuple]] = [[] for _ in range(open_windows)]
        self.free = [window] * open_windows

    def add(self, doc, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Place a document; yields the windows that it fills."""
        total, start = len(ids), 0
        while total - start >= self.window:
            yield [(doc, start, ids[start:start + self.window], total)]
            start += self.window
        while start < total:
            rest = total - start
            fits = [(free, i) for i, free in enumerate(self.free) if free >= rest]
            # Best fit, or else the fullest window, which takes what it can.
            at = min(fits)[1] if fits else self.free.index(min(self.free))
            size = min(rest, self.free[at])
            self.open[at].append((doc, start, ids[start:start + size], total))
            self.free[at] -= size
            start += size
            if not self.free[at]:
                yield self.open[at]
                self.open[at], self.free[at] = [], self.window


def sequences_of_rest(pieces: list[tuple], window: int) -> Iterator[list[tuple]]:
    """Cut leftovers into full windows, then into powers of two, which need no
    padding either."""
    left = sum(len(p[2]) for p in pieces)
    current, room = [], 0
    for doc, start, ids, total in pieces:
        while len(ids):
            if not room:
                room = window if left >= window else 1 << (left.bit_length() - 1)
            part, ids = ids[:room], ids[room:]
            current.append((doc, start, part, total))
            start += len(part)
            room -= len(part)
            left -= len(part)
            if not room:
                yield current
                current = []


def _rows(sequences: list[tuple[int | None, list[tuple]]], id_type: pa.DataType,
          keep_ids: bool) -> pa.RecordBatch:
    """One row per piece; with `keep_ids` the ids come along."""
    columns: list[list] = [[] for _ in range(8)]
    for sequence, pieces in sequences:
        offset = 0
        for doc, start, ids, total in pieces:
            raw = ids.astype("<u4").tobytes()
            row = (doc, start, len(ids), zlib.crc32(raw), total, sequence, offset,
                   raw if keep_ids else None)
            for column, value in zip(columns, row):
                column.append(value)
            offset += len(ids)
    types = [id_type, *[pa.int64()] * 6, pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)],
        names=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW,
                   open_windows: int = OPEN_WINDOWS, end_id: int = END_OF_TEXT,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: (id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset), where each id of a document lies in exactly one piece.

    A null text counts as empty and packs its end token only.  Repeated rows are
    packed each by itself; other columns are ignored.  `window` is a power of
    two.  `tokenizer_path` must be readable on every executor.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    layout = (f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long, ids binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = word_tokens(tokenizer_path), Packer(window, open_windows)
        partition, count, id_type = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                closed, part = [], batch.slice(first, ROWS_AT_ONCE)
                ids = tokens.encode_texts(part.column("text").fill_null(""))
                for doc, found in zip(part.column("id").to_pylist(), ids):
                    for pieces in packer.add(doc, np.append(found, np.uint32(end_id))):
                        closed.append((partition << 32 | count, pieces))
                        count += 1
                yield _rows(closed, id_type, keep_ids=False)
        if id_type is not None:
            # Leftovers carry their partition until they get a sequence.
            yield _rows([(partition, pieces) for pieces in packer.open], id_type, keep_ids=True)

    def merge(table: pa.Table) -> pa.Table:
        ids = [np.frombuffer(raw, "<u4") for raw in table.column("ids").to_pylist()]
        order = np.lexsort([table.column(c).to_numpy() for c in ("start", "offset", "sequence_id")])
        docs_, starts, totals = (table.column(c).to_pylist()
                                 for c in ("id", "start", "doc_tokens"))
        pieces = [(docs_[i], starts[i], ids[i], totals[i]) for i in order]
        # Ids of merged sequences are negative, those of full windows are not.
        group = int(table.column("sequence_id").to_numpy().min()) // MERGED_PARTITIONS
        merged = [(-1 - (group << 32 | i), s)
                  for i, s in enumerate(sequences_of_rest(pieces, window))]
        return pa.Table.from_batches([_rows(merged, table.schema.field("id").type, keep_ids=False)])

    packed = materialize(rows.mapInArrow(pack, layout))
    rest = (packed.where("ids is not null")
            .groupBy(F.floor(F.col("sequence_id") / MERGED_PARTITIONS)).applyInArrow(merge, layout))
    return (packed.where("ids is null").unionByName(rest).drop("ids")
            .withColumnRenamed("id", id_col))
