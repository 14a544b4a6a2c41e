"""Byte-level BPE encoding and decoding by recursive queries.

Spark splits the texts into words.  Each task numbers its distinct words and lays
their bytes down as rows of (word, position, token).  A recursive query joins
neighbouring tokens with the table of merges and contracts the leftmost pair of
least rank in every word, until no word has one.  Decoding joins the tokens with
their bytes and strings those together in order.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxbars.llm.token_cache import WordCache

# Words of the public byte-level tokenizers.  Java's \\s knows ASCII only.
SPACES = r"\t-\r \x85\p{Z}"
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         rf"| ?[^{SPACES}\p{{L}}\p{{N}}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
LONG = 400                      # bytes; every merge reads its whole word once
BYTES_AT_ONCE = 4 << 20

# `pair` holds a token's merge with the next one: rank, then position, then length,
# so that the least one of a word is the leftmost of least rank.
CONTRACT = """
WITH RECURSIVE tokens AS (
    SELECT b.*, (m.id::BIGINT << 40) + (position << 8) + length AS pair, true AS going
    FROM first_tokens b LEFT JOIN merges m ON m.first = b.id AND m.second = b.next
  UNION ALL
    SELECT t.word, t.position, t.id, t.next, t.length,
        (m.id::BIGINT << 40) + (t.position << 8) + t.length, joined
    FROM (
        SELECT t.word, t.position,
            CASE WHEN t.position = place + size THEN merged ELSE t.id END AS id,
            CASE WHEN t.position + t.length = place THEN merged ELSE t.next END AS next,
            CASE WHEN t.position + t.length = place THEN t.length + size
                 ELSE t.length END AS length,
            place IS NOT NULL AS joined
        FROM tokens t LEFT JOIN (
            SELECT word, min(pair) AS best, best >> 40 AS merged,
                (best >> 8) & 4294967295 AS place, best & 255 AS size
            FROM tokens WHERE going GROUP BY word) USING (word)
        WHERE t.going AND place IS DISTINCT FROM t.position) t
    LEFT JOIN merges m ON m.first = t.id AND m.second = t.next
)
SELECT word, id FROM tokens WHERE NOT going ORDER BY word, position
"""
DECODE = "SELECT string_agg(bytes, '' ORDER BY position) FROM coded JOIN vocabulary USING (id)"


class BytePairs(WordCache):
    """A byte-level tokenizer from its file of ranks."""

    words_at_once = 50_000

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank)
                          for token, rank in map(bytes.split, filter(bytes.strip, file))}
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.written = {rank: token for token, rank in self.ranks.items()}
        self.sizes = np.zeros(max(self.written) + 1, np.int64)
        self.sizes[list(self.written)] = [len(t) for t in self.written.values()]
        merges = [(self.ranks[t[:i]], self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self.tables = duckdb.connect(config={"threads": 1})
        # Each byte stands as one character, since texts may be cut within one.
        self._store("vocabulary", id=list(self.written),
                    bytes=[t.decode("latin-1") for t in self.written.values()])
        self._store("merges", **dict(zip(("first", "second", "id"),
                                         np.array(merges or np.zeros((0, 3)), np.int32).T)))

    def _store(self, name: str, **columns) -> None:
        self.tables.register("given", pa.table(columns))
        self.tables.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.tables.unregister("given")

    def _query(self, query: str, name: str, **columns) -> pa.Table:
        self.tables.register(name, pa.table(columns))
        found = self.tables.sql(query).to_arrow_table()
        self.tables.unregister(name)
        return found

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """A word that is a token stays whole; all others are merged from bytes."""
        done = {i: [self.ranks[w]] if w in self.ranks else self._merge_long(w)
                for i, w in enumerate(words) if w in self.ranks or len(w) > LONG}
        rest = [i for i in range(len(words)) if i not in done]
        found = [(np.fromiter(done, np.int64, len(done)).repeat([len(x) for x in done.values()]),
                  np.array([t for x in done.values() for t in x], np.int64))]
        if rest:
            lengths = np.array([len(words[i]) for i in rest])
            ends = np.cumsum(lengths)
            ids = self.of_byte[np.frombuffer(b"".join(words[i] for i in rest), np.uint8)]
            following = np.r_[ids[1:], -1].astype(np.int32)
            following[ends[lengths > 0] - 1] = -1
            merged = self._query(
                CONTRACT, "first_tokens", word=np.repeat(np.array(rest), lengths),
                position=np.arange(len(ids)) - np.repeat(ends - lengths, lengths),
                id=ids, next=following, length=np.ones(len(ids), np.int64))
            found.append((merged["word"].to_numpy(), merged["id"].to_numpy()))
        word, ids = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(word, kind="stable")
        return ids[order].astype(np.uint32), np.bincount(word, minlength=len(words))

    def _merge_long(self, word: bytes) -> list[int]:
        """The same merges with the pairs kept in a heap, in time n log n."""
        ids = self.of_byte[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(ids):
                pair = ids[at], ids[after[at]]
                rank = self.ranks.get(self.written[pair[0]] + self.written[pair[1]])
                if rank is not None:
                    heapq.heappush(heap, (rank, at, *pair))
        for at in range(len(ids)):
            offer(at)
        while heap:
            rank, at, first, second = heapq.heappop(heap)
            gone = after[at]
            if ids[at] != first or gone >= len(ids) or ids[gone] != second:
                continue                 # one of the two has been merged since
            ids[at], ids[gone], after[at] = rank, -1, after[gone]
            if after[at] < len(ids):
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [i for i in ids if i >= 0]

    def decode_all(self, texts: list[np.ndarray]) -> list[bytes]:
        """The bytes that the ids of each text stand for."""
        ids = np.concatenate([np.zeros(0, np.uint32), *texts])
        if not len(ids):
            return [b""] * len(texts)
        whole = self._query(DECODE, "coded", id=ids.astype(np.int32),
                            position=np.arange(len(ids)))[0][0].as_py().encode("latin-1")
        ends = np.r_[0, np.cumsum(self.sizes[ids])][np.cumsum([0, *map(len, texts)])].tolist()
        return [whole[a:b] for a, b in zip(ends, ends[1:])]


_CODERS: dict[str, BytePairs] = {}


def byte_pairs(path: str) -> BytePairs:
    """One coder per file and worker process, kept between tasks."""
    if path not in _CODERS:
        _CODERS[path] = BytePairs(path)
    return _CODERS[path]


def _parts(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The batch in parts of some bytes, one row at least."""
    part = np.cumsum(sizes) // BYTES_AT_ONCE
    starts = np.flatnonzero(np.r_[True, np.diff(part) > 0]) if len(part) else []
    for start, end in zip(starts, [*starts[1:], len(part)]):
        yield batch.slice(start, end - start)


def encode_bytes(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 decoded_col: str | None = None) -> DataFrame:
    """(id, tokens): the token ids of every text, one row per input row.

    `tokens` holds the ids as little-endian unsigned 32-bit numbers, as files of
    training tokens do.  Null and empty texts have no tokens; the marks of special
    tokens count as text; other columns are ignored.  `decoded_col` adds the bytes
    that the ids stand for.  Letters that Java doesn't know yet split as symbols.
    """
    words = F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(WORDS), F.lit(0))
    rows = docs.select(F.col(id_col).alias("id"), words.alias("words"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks_path)
        for batch in batches:
            for part in _parts(batch, batch.column("words").value_lengths().to_numpy() * 6):
                lists = part.column("words")
                ids, counts = coder.encode_flat(lists.flatten())
                ends = np.r_[0, np.cumsum(counts)][np.r_[0, np.cumsum(lists.value_lengths())]]
                texts = [ids[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([t.astype("<u4").tobytes() for t in texts]),
                     pa.array(coder.decode_all(texts) if decoded_col else [None] * len(texts),
                              pa.binary())], names=["id", "tokens", "decoded"])

    kind = rows.schema["id"].dataType.simpleString()
    coded = rows.mapInArrow(run, f"id {kind}, tokens binary, decoded binary")
    return coded.select(F.col("id").alias(id_col), "tokens",
                        *([F.col("decoded").alias(decoded_col)] if decoded_col else []))


def decode_bytes(encoded: DataFrame, ranks_path: str, tokens_col: str = "tokens",
                 decoded_col: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; null tokens have none."""
    @F.pandas_udf("binary")
    def decode(column):
        found = byte_pairs(ranks_path).decode_all([np.frombuffer(t or b"", "<u4") for t in column])
        return pd.Series([None if t is None else text for t, text in zip(column, found)])
    return encoded.withColumn(decoded_col, decode(tokens_col))
