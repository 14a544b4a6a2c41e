"""Exact top-k inner-product search with a bit-sliced index.

Vectors are quantised to integers.  A block of vectors is stored as bitmaps:
one per dimension and binary digit, with one bit per vector.  A query's scores
for the whole block are then sums of those bitmaps, done with bitwise adders on
64 vectors per machine word.  The result is again a set of slices, from which
the best rows are picked by walking from the most significant slice downward.
Only rows around the boundary are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
BLOCK_ROWS = 16_384      # vectors of one index block
QUERY_ROWS = 4_096       # queries that one task runs on a block


def signed_digits(value: int) -> list[tuple[int, int]]:
    """(position, +1 or -1) of the non-adjacent form, which has few digits."""
    digits, position = [], 0
    while value:
        if value & 1:
            digit = 2 - (value & 3)
            digits.append((position, digit))
            value -= digit
        value >>= 1
        position += 1
    return digits


class BitSlicedIndex:
    """Bitmaps of a block of integer vectors, one per dimension and digit."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.int64)
        self.rows = len(vectors)
        low = self.vectors.min(axis=0)
        lifted = self.vectors - low
        self.words = -(-self.rows // 64)
        self.slices = []
        for values in lifted.T:
            bits = [self._pack((values >> b) & 1) for b in range(int(values.max()).bit_length())]
            self.slices.append(bits)

    def _pack(self, bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits.astype(np.uint8), bitorder="little")
        return np.pad(packed, (0, self.words * 8 - len(packed))).view(np.uint64)

    def score_slices(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of all scores, least significant first, less a constant.

        A digit -1 adds the complement of a bitmap, which differs from a
        subtraction by a constant only, so the order of the rows is right.
        """
        columns: dict[int, list[np.ndarray]] = {}
        for weight, bits in zip(query.tolist(), self.slices):
            for shift, digit in signed_digits(weight):
                for b, bitmap in enumerate(bits):
                    columns.setdefault(b + shift, []).append(bitmap if digit > 0 else ~bitmap)
        total, position = [], 0
        while columns:
            column = columns.pop(position, [])
            carries = columns.setdefault(position + 1, []) if len(column) > 1 else []
            while len(column) > 2:
                a, b, c = column.pop(), column.pop(), column.pop()
                half = a ^ b
                column.append(half ^ c)
                carries.append((a & b) | (half & c))
            if len(column) == 2:
                a, b = column
                carries.append(a & b)
                column = [a ^ b]
            total.append(column[0] if column else np.zeros(self.words, np.uint64))
            position += 1
        return total

    def top_rows(self, query: np.ndarray, k: int, allowed: np.ndarray) -> np.ndarray:
        """Row numbers that hold the k best scores and every tie at the edge."""
        sure, open_rows = np.zeros(self.words, np.uint64), allowed
        for bitmap in reversed(self.score_slices(query)):
            above = open_rows & bitmap
            count = int(np.bitwise_count(sure | above).sum())
            if count >= k:
                open_rows = above
                if count == k:
                    break
            else:
                sure, open_rows = sure | above, open_rows & ~bitmap
        chosen = np.unpackbits((sure | open_rows).view(np.uint8), bitorder="little")
        return np.flatnonzero(chosen[:self.rows])


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                 queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of each query's k best rows in a block."""
    index = BitSlicedIndex(vectors)
    everyone = index._pack(np.ones(index.rows, np.uint8))
    found = []
    for query_id, query in zip(query_ids, queries.astype(np.int64)):
        own = ids == query_id
        allowed = everyone & ~index._pack(own) if own.any() else everyone
        rows = index.top_rows(query, k, allowed)
        scores = index.vectors[rows] @ query
        best = np.lexsort((ids[rows], -scores))[:k]
        found.append((np.full(len(best), query_id), ids[rows][best], scores[best]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _blocks(rows: DataFrame, keys: list[str], schema: str) -> DataFrame:
    """One row per key with all ids and vectors as little-endian binaries."""

    def pack(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        values = table.column("v").combine_chunks()
        width = len(values[0])
        vectors = values.flatten().to_numpy().reshape(-1, width)[order]
        head = [pa.array([table.column(c)[0].as_py()], table.schema.field(c).type) for c in keys]
        return pa.Table.from_arrays(
            [*head, pa.array([width], pa.int32()), pa.array([ids[order].tobytes()], pa.binary()),
             pa.array([vectors.tobytes()], pa.binary())],
            names=[*keys, "width", "ids", "vectors"])

    return rows.groupBy(*keys).applyInArrow(pack, schema)


def top_k_search(table: DataFrame, k: int = 10, query_step: int = 100, id_col: str = "vec_id",
                 vector_col: str = "embedding", scale: int = SCALE,
                 block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The k best inner products of every query with all other rows:
    (query_id, rank, vec_id, score), ties to the smaller id.

    Queries are the rows whose id is divisible by `query_step`.  Components are
    quantised to floor(scale * x).  Rows without an id, without a vector, with
    a null or non-finite component take no part; vectors are compared with
    those of the same length.  An id that occurs again is searched again: its
    copies are other rows only if their id differs, so give ids that are
    unique.  An empty table gives no rows.
    """
    x = F.col(vector_col)
    usable = (F.col(id_col).isNotNull() & x.isNotNull() & (F.size(x) > 0)
              & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v)
                         & (F.abs(v) < F.lit(float("inf")))))
    rows = table.where(usable).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("v"))
    is_query = F.col("id") % query_step == 0
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries")).first()
    n_blocks = -(-max(sizes["rows"], 1) // block_rows)
    n_parts = -(-max(sizes["queries"], 1) // query_rows)
    queries = rows.where(is_query)
    spread = F.xxhash64("id")
    width = F.size("v").alias("size")
    index = _blocks(rows.select("id", "v", width, F.pmod(spread, F.lit(n_blocks)).alias("block")),
                    ["block", "size"],
                    "block long, size int, width int, ids binary, vectors binary")
    asked = _blocks(queries.select("id", "v", width, F.pmod(spread, F.lit(n_parts)).alias("part")),
                    ["part", "size"], "part long, size int, width int, ids binary, vectors binary")
    asked = (asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
             .select(F.col("block").cast("long").alias("block"), "part", "size",
                     F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                shape = (-1, row["width"])
                out = search_block(
                    np.frombuffer(row["ids"], np.int64),
                    np.frombuffer(row["vectors"], np.int64).reshape(shape),
                    np.frombuffer(row["query_ids"], np.int64),
                    np.frombuffer(row["queries"], np.int64).reshape(shape), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in out], names=["query_id", "vec_id", "score"])

    best = (index.join(asked, ["block", "size"])
            .repartition(n_blocks * n_parts, "block", "part")
            .mapInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
