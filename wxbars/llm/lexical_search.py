"""Ranked search by shared terms, exact over all documents.

A document's value for an item is the sum, over the item's terms, of the term's
weight times its saturated frequency in the document.  Each part of the documents
has a list of documents per term.  Documents of a list that resemble each other form
a block, and each block is summed up by its greatest frequency of every term.  What
an item could reach at most in a block follows from that summary, so a block is
skipped only when no document in it can enter the item's best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wxbars.session import materialize

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
LOWERED = bytes(ord(chr(b).lower()) if chr(b).isalnum() and b < 128 else b if b > 127 else 32
                for b in range(256))
ITEMS_AT_ONCE, TERMS_AT_ONCE = 5_000, 200_000      # of one pass over the documents
ENTRIES_AT_ONCE = 1_000_000                        # (document, term) pairs of one part


def terms_of(text: str | bytes | None) -> list[bytes]:
    """All terms of a text in turn, repeats included."""
    text = text.encode("utf-8", "replace") if isinstance(text, str) else text or b""
    return text.translate(LOWERED).split()


@dataclass
class Items:
    """Items asked at once: their ids, and the numbers of their terms."""

    ids: list = field(default_factory=list)
    terms: list[np.ndarray] = field(default_factory=list)
    numbers: dict[bytes, int] = field(default_factory=dict)

    def add(self, item_id, text: str | None) -> None:
        known = [self.numbers.setdefault(t, len(self.numbers)) for t in sorted(set(terms_of(text)))]
        self.ids.append(item_id)
        self.terms.append(np.array(known, np.int64))

    def full(self) -> bool:
        return len(self.ids) >= ITEMS_AT_ONCE or len(self.numbers) >= TERMS_AT_ONCE


def _in_blocks(items: DataFrame) -> Iterator[Items]:
    """The items in blocks that fit into memory, whatever their number."""
    block = Items()
    for item_id, text in items.distinct().toLocalIterator():
        block.add(item_id, text)
        if block.full():
            yield block
            block = Items()
    if block.ids:
        yield block


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, counts): all terms of a document, and how often it holds the
    numbered ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, sizes, terms, counts = [], [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                known = [k for k in map(numbers.get, words) if k is not None]
                which, often = np.unique(np.array(known, np.int32), return_counts=True)
                n.append(len(words))
                sizes.append(len(which))
                terms.append(which)
                counts.append(often)
            ends = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()),
                 *[pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x).astype(np.int32)))
                   for x in (terms, counts)]], names=["id", "n", "terms", "counts"])
    return docs.mapInArrow(run, "id long, n long, terms array<int>, counts array<int>")


class Blocks:
    """Lists of one part of the documents, cut into blocks of similar documents."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray,
                 weights: np.ndarray, n_blocks: int, short: int):
        self.ids, self.sizes, self.terms, self.values = ids, sizes, terms, values
        self.starts = np.cumsum(sizes) - sizes
        self.short, self.n_blocks = short, n_blocks
        doc = np.repeat(np.arange(len(ids)), sizes)
        by_term = np.argsort(terms, kind="stable")
        self.listed = doc[by_term]
        self.list_ends = np.searchsorted(terms[by_term], np.arange(len(weights) + 1))
        self.greatest = np.zeros(len(weights), np.int64)
        np.maximum.at(self.greatest, terms, values)
        self.block = self._alike(weights)

    def _alike(self, weights: np.ndarray) -> np.ndarray:
        """Which of some documents spread over the part each one is most like."""
        best, block = np.full(len(self.ids), -1.0), np.zeros(len(self.ids), np.int64)
        scaled = self.values * weights[self.terms].astype(float)
        norm = np.sqrt(np.add.reduceat(scaled ** 2, self.starts))
        for b, doc in enumerate(np.linspace(0, len(self.ids) - 1, self.n_blocks).astype(int)):
            own = slice(self.starts[doc], self.starts[doc] + self.sizes[doc])
            centre = np.zeros(len(weights))
            centre[self.terms[own]] = scaled[own] / max(norm[doc], 1.0)
            likeness = np.add.reduceat(scaled * centre[self.terms], self.starts)
            closer = likeness > best
            best[closer], block[closer] = likeness[closer], b
        return block

    def list_of(self, term: int) -> np.ndarray:
        return self.listed[self.list_ends[term]:self.list_ends[term + 1]]

    def _entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all entries of `docs`, and where each one's begin among them."""
        sizes = self.sizes[docs]
        begin = np.cumsum(sizes) - sizes
        return np.repeat(self.starts[docs] - begin, sizes) + np.arange(sizes.sum()), begin

    def summary(self, term: int) -> np.ndarray:
        """The greatest value of every term in each block of a term's list."""
        docs = self.list_of(term)
        at, _ = self._entries(docs)
        out = np.zeros((self.n_blocks, len(self.greatest)), np.int64)
        np.maximum.at(out, (np.repeat(self.block[docs], self.sizes[docs]), self.terms[at]),
                      self.values[at])
        return out

    def bounds(self, items: list[np.ndarray], weights: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """What an item can reach at most in each block of a long list it asks."""
        asked: dict[int, list[int]] = {}
        for i, terms in enumerate(items):
            for t in terms.tolist():
                if self.list_ends[t + 1] - self.list_ends[t] > self.short:
                    asked.setdefault(t, []).append(i)
        found = {}
        for t, who in asked.items():
            summary = self.summary(t)
            for i in who:
                found[i, t] = summary[:, items[i]] @ weights[items[i]]
        return found

    def scores(self, docs: np.ndarray, weight: np.ndarray) -> np.ndarray:
        at, begin = self._entries(docs)
        return np.add.reduceat(weight[self.terms[at]] * self.values[at], begin)


class Best:
    """The best `k` documents of an item so far."""

    def __init__(self, k: int):
        self.k = k
        self.scores = self.ids = np.zeros(0, np.int64)

    @property
    def needed(self) -> int:
        """The least score that can still enter."""
        return max(int(self.scores[-1]), 1) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enter = scores >= self.needed
        scores, ids = np.r_[self.scores, scores[enter]], np.r_[self.ids, ids[enter]]
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def search_part(part: Blocks, items: list[np.ndarray], weights: np.ndarray,
                best: list[Best]) -> None:
    """Bring every item's best documents up to date with those of one part."""
    bounds = part.bounds(items, weights)
    weight = np.zeros_like(weights)
    for i, terms in enumerate(items):
        reach = weights[terms] * part.greatest[terms]
        order = np.argsort(-reach)
        # What documents without the terms before can reach.
        left = np.cumsum(reach[order][::-1])[::-1]
        weight[terms] = weights[terms]
        seen = np.zeros(len(part.ids), bool)
        for t, most in zip(terms[order].tolist(), left.tolist()):
            if most < best[i].needed:
                break
            docs = part.list_of(t)
            if (i, t) in bounds:
                docs = docs[(bounds[i, t] >= best[i].needed)[part.block[docs]]]
            docs = docs[~seen[docs]]
            if len(docs):
                seen[docs] = True
                best[i].add(part.scores(docs, weight), part.ids[docs])
        weight[terms] = 0


def term_weights(n_docs: int, holding: np.ndarray) -> np.ndarray:
    """Weight of terms that `holding` of the documents hold."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                     for df in holding.tolist()], np.int64)


def saturated(counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """Values of terms found `counts` times in documents of `lengths` terms."""
    known, where = np.unique(lengths, return_inverse=True)
    # Python's numbers, since the product may exceed 64 bits.
    scale = np.array([50 + 50 * n * n_docs // n_terms for n in known.tolist()], np.int64)[where]
    return 1_000_000_000 * counts // (1000 * counts + 20 * scale)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                   n_blocks: int = 32, short: int = 128) -> DataFrame:
    """(item id, rank, document id, score): the `k` best documents of every item.

    Only scores above 0 count; equal scores go by document id.  Items are asked in
    blocks of bounded size, each of which reads the documents once.  Lists of up to
    `short` documents of a part have no summaries.  Null and empty texts have no
    terms.  Repeated documents are ranked each; repeated items are asked once, and
    items that share an id but not a text are ranked each.  Documents without an id
    take no part.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("binary").alias("text")).where("id is not null")
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    kind = asked.schema["item"].dataType
    results = [_rank(texts, block, k, kind, n_blocks, short) for block in _in_blocks(asked)]
    if not results:
        results = [docs.sparkSession.createDataFrame(
            [], f"item {kind.simpleString()}, rank int, id long, score long")]
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _rank(texts: DataFrame, asked: Items, k: int, kind, n_blocks: int, short: int) -> DataFrame:
    counted = materialize(_count_terms(texts, asked.numbers))
    n_docs, n_terms = counted.where("n > 0").agg(F.count("n"), F.sum("n")).first()
    holding = np.zeros(len(asked.numbers), np.int64)
    for term, count in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        holding[term] = count
    weights, item_terms, item_ids = term_weights(n_docs, holding), asked.terms, asked.ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in item_ids]
        for batch in batches:
            sizes = batch.column("terms").value_lengths().to_numpy()
            part_of = np.cumsum(sizes) // ENTRIES_AT_ONCE
            for start, end in zip(*(np.searchsorted(part_of, np.unique(part_of), side)
                                    for side in ("left", "right"))):
                rows = batch.slice(start, end - start)
                ids, n = (rows.column(c).to_numpy() for c in ("id", "n"))
                terms, counts = (rows.column(c).flatten().to_numpy().astype(np.int64)
                                 for c in ("terms", "counts"))
                own = sizes[start:end].astype(np.int64)
                values = saturated(counts, np.repeat(n, own), n_docs, n_terms)
                search_part(Blocks(ids, own, terms, values, weights, n_blocks, short),
                            item_terms, weights, best)
        which = [i for i, b in enumerate(best) for _ in range(len(b.ids))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(which, pa.int32()),
             pa.array([item_ids[i] for i in which], to_arrow_type(kind)),
             *[pa.array(np.concatenate([np.zeros(0, np.int64), *(getattr(b, c) for b in best)]))
               for c in ("ids", "scores")]], names=["asked", "item", "id", "score"])

    found = counted.where(F.size("terms") > 0).mapInArrow(
        run, f"asked int, item {kind.simpleString()}, id long, score long")
    by_score = Window.partitionBy("asked").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("item", "rank", "id", "score"))
