"""Text quality scores from random-indexing word vectors and a small network.

Every word has a sparse random vector, which follows from its hash.  A word's context
vector is the sum of those of its neighbours in all documents, so words that are used
alike get similar vectors.  The sums are kept in a table of fixed size, whose rows are
chosen by hash: every word has one, and two words seldom share theirs.  So the table
fits every executor, however many words a corpus has.

A document is the mean of its words' context vectors and of the random vectors of
their shapes.  A two-layer network turns that into a probability, whose temperature is
set on labelled texts that it was not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

FIT_ROWS = 4_000           # labelled texts that the network is fitted on, at most
ROW_BITS = 17              # the table of context vectors has 2 ** ROW_BITS rows
DIMENSION_BITS = 6
DIMENSIONS = 2 ** DIMENSION_BITS
SPIKES = 4                 # entries of a random vector that are not zero
NEIGHBOURS = 2             # words on either side that count as context
HIDDEN = 32
STEPS, RATE, DECAY = 400, 0.01, 1e-3
THRESHOLD = 0.7
CACHED_WORDS = 200_000
TEXTS_AT_ONCE = 256
FOLDS, HELD_OUT_FOLD = 4, 2


@lru_cache(CACHED_WORDS)
def shape(word: str) -> str:
    """How a word is written: its case, its first and last character's kind."""
    def kind(c: str) -> str:
        return ("a" if c.isalpha() else "0" if c.isdigit() else "." if c in ".,;:)\"'" else
                "!" if c in "!?" else "#")
    case = "A" if len(word) > 2 and word.isupper() else "T" if word[0].isupper() else "l"
    return f"{case}{kind(word[0])}{kind(word[-1])}{min(len(word), 12) // 4}"


def hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def table_rows(hashed: np.ndarray) -> np.ndarray:
    """The row of the context table that each word has."""
    return (hashed & np.uint64(2 ** ROW_BITS - 1)).astype(np.int64)


def spikes(hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs (+1, -1) of the entries of each word's random vector."""
    width = DIMENSION_BITS + 1
    parts = np.stack([hashed >> np.uint64(ROW_BITS + width * k) for k in range(SPIKES)], axis=1)
    places = (parts & np.uint64(DIMENSIONS - 1)).astype(np.int64)
    signs = (parts >> np.uint64(DIMENSION_BITS) & np.uint64(1)).astype(np.int32) * 2 - 1
    return places, signs


def random_vectors(names: list[str]) -> np.ndarray:
    """The whole random vector of each name."""
    vectors = np.zeros((len(names), DIMENSIONS), np.float32)
    places, signs = spikes(hashes(names))
    np.add.at(vectors, (np.arange(len(names))[:, None], places), signs)
    return vectors


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of some texts, parted by ASCII white space, the number of each
    word in turn, and how many words each text has.  Arrow numbers them, so only distinct words become Python objects."""
    trimmed = pc.ascii_trim_whitespace(texts)
    split = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    numbered = split.flatten().dictionary_encode()
    lengths = pc.fill_null(pc.list_value_length(split), 0)
    return (numbered.dictionary.to_pylist(), numbered.indices.to_numpy().astype(np.int64),
            lengths.to_numpy(zero_copy_only=False))


def context_sums(parts: Iterator[pa.Array]) -> np.ndarray:
    """The context table of some texts: sums of whole numbers, whatever their order."""
    total = np.zeros((2 ** ROW_BITS, DIMENSIONS), np.int32)
    for texts in parts:
        words, codes, lengths = split_words(texts)
        if not words:
            continue
        # Places without a word part the texts, so that no window spans two of them.
        spread = np.full(len(codes) + NEIGHBOURS * len(lengths), len(words))
        spread[np.arange(len(codes)) + NEIGHBOURS * np.repeat(np.arange(len(lengths)), lengths)] = codes
        hashed = hashes(words)
        places, signs = (np.pad(x, ((0, 1), (0, 0))) for x in spikes(hashed))
        rows, row = np.unique(table_rows(hashed), return_inverse=True)
        own = np.append(row, len(rows))[spread] * DIMENSIONS
        size = (len(rows) + 1) * DIMENSIONS
        sums = np.zeros(size)
        for at, sign in zip(places.T, signs.T.astype(float)):
            at, sign = at[spread], sign[spread]
            for step in range(1, NEIGHBOURS + 1):
                sums += np.bincount(own[:-step] + at[step:], sign[step:], size)
                sums += np.bincount(own[step:] + at[:-step], sign[:-step], size)
        total[rows] += sums.reshape(-1, DIMENSIONS)[:-1].astype(np.int32)
    return total


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.column("text").slice(start, TEXTS_AT_ONCE)


def learn_vectors(docs: DataFrame, text_col: str = "text") -> WordVectors:
    """Context vectors from every text of `docs`.

    Each task adds up a table of its own, and Spark adds the tables row by row.
    """
    names = [f"c{i}" for i in range(DIMENSIONS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = context_sums(_texts(batches))
        used = np.flatnonzero(table.any(axis=1))
        for start in range(0, len(used), 8192):
            rows = used[start:start + 8192]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), *map(pa.array, np.ascontiguousarray(table[rows].T))],
                names=["row", *names])

    sums = (docs.select(F.col(text_col).alias("text"))
            .mapInArrow(run, "row long, " + ", ".join(f"{n} int" for n in names))
            .groupBy("row").agg(*[F.sum(n).alias(n) for n in names])).toArrow()
    table = np.zeros((2 ** ROW_BITS, DIMENSIONS), np.float32)
    if sums.num_rows:
        rows = sums.column("row").to_numpy()
        for i, name in enumerate(names):
            table[rows, i] = sums.column(name).to_numpy()
    return WordVectors(table)


class WordVectors:
    """Vectors of documents, from a table of context sums.  Words that no learned text
    holds count by their shape alone."""

    def __init__(self, sums: np.ndarray):
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        self.context = sums / np.maximum(lengths, 1e-9)
        self.again = random_vectors(["<again>"])[0]

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """One row per text: mean context vector, and mean random vector of the
        shapes and of words that repeat the one before; zeros without words."""
        out = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
        words, codes, lengths = split_words(texts)
        context = self.context[table_rows(hashes(words))]
        shapes = [shape(w) for w in words]
        forms = {form: i for i, form in enumerate(dict.fromkeys(shapes))}
        form = np.fromiter(map(forms.__getitem__, shapes), np.int64, len(words))
        form_vectors = random_vectors(list(forms))
        for row, own in zip(out, np.split(codes, np.cumsum(lengths)[:-1])):
            if len(own):
                again = (own[1:] == own[:-1]).sum() / len(own)
                distinct, count = np.unique(own, return_counts=True)
                share = (count / len(own)).astype(np.float32)
                row[:DIMENSIONS] = share @ context[distinct]
                row[DIMENSIONS:] = (np.bincount(form[distinct], share, len(forms)) @ form_vectors
                                    + 2 * again * self.again)
        return out


class QualityModel:
    """Two-layer network on pooled vectors, one row of `x` per label.  Without both
    labels every score is the share of the label 1, or a half without any."""

    def __init__(self, vectors: WordVectors, x: np.ndarray, labels: list[int]):
        self.vectors = vectors
        y = np.array(labels, np.float64)
        self.constant = None if 0 < y.sum() < len(y) else float(y.mean()) if len(y) else 0.5
        if self.constant is not None:
            return
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = (x - self.mean) / self.scale
        check = np.arange(len(y)) % 5 == 4
        self._train(x[~check], y[~check])
        self.temperature = 1.0
        if check.any():
            logits, truth = self._logits(x[check]), 2 * y[check] - 1
            # The temperature that makes the labels likeliest.
            choices = np.geomspace(0.25, 8, 41)
            losses = [np.logaddexp(0, -truth * logits / t).mean() for t in choices]
            self.temperature = float(choices[int(np.argmin(losses))])

    def _train(self, x: np.ndarray, y: np.ndarray) -> None:
        rng = np.random.default_rng(7)
        self.layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                       rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        # Both labels weigh the same.
        weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
        first, second = ([np.zeros_like(p) for p in self.layers] for _ in range(2))
        for step in range(1, STEPS + 1):
            hidden = np.tanh(x @ self.layers[0] + self.layers[1])
            error = weight * (1 / (1 + np.exp(-(hidden @ self.layers[2] + self.layers[3]))) - y)
            back = np.outer(error, self.layers[2]) * (1 - hidden ** 2)
            slopes = [x.T @ back + DECAY * self.layers[0], back.sum(axis=0),
                      hidden.T @ error + DECAY * self.layers[2], error.sum(keepdims=True)]
            for p, slope, m, v in zip(self.layers, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                p -= RATE * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def _logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh(x @ w1 + b1) @ w2 + b2[0]

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(texts), self.constant)
        x = (self.vectors.pooled(texts) - self.mean) / self.scale
        return 1 / (1 + np.exp(-self._logits(x) / self.temperature))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept for testing; not without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD,
                      F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Learn word vectors from all of `docs`, and the network from at most `fit_rows`
    labelled ones outside the held-out fold.

    The sample is the same in every run, and only its vectors leave the executors.
    Conflicting labels of a document count as 0, and labels other than 0 and 1 are left
    out.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
                          & ~is_held_out(F.col("doc_id")))
    chosen = (usable.groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    vectors = learn_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.concatenate([shared.value.pooled(texts) for texts in _texts([batch])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("place"), batch.column("quality"),
                     pa.array(list(x), pa.list_(pa.float32()))], names=["place", "quality", "x"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.xxhash64("doc_id").alias("place"), "quality", "text")
            .mapInArrow(run, "place long, quality int, x array<float>").collect())
    rows = sorted(rows, key=lambda r: (r["place"], r["x"]))[:fit_rows]
    x = np.array([r["x"] for r in rows], np.float64).reshape(-1, 2 * DIMENSIONS)
    return QualityModel(vectors, x, [r["quality"] for r in rows])


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, score, predicted), one row per input row.

    Null texts are scored as empty ones.  Repeated rows get the same score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = np.concatenate([shared.value.scores(texts) for texts in _texts([batch])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(scores, pa.float64())], names=["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").select(
        F.col("id").alias(id_col), is_held_out(F.col("id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
