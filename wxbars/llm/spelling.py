"""Groups words of a corpus with their spelling variants.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  One error leaves a half of the word untouched, so near words share
their first or their last half, and only words that share one meet in a task.
There an index of the delimited words answers the search: the half is matched
exactly, which narrows a range of suffix ranks, and the range is then extended
across the other half with one error allowed.  The same index over the reversed
words searches from the last half.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxbars.session import materialize

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORDS_AT_ONCE = 20_000          # words of one index


def word_runs(docs: DataFrame, min_length: int = 7, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """(id, word) for every run of at least `min_length` Latin letters in a text.

    Only A-Z are lower-cased.  Null and empty texts have no runs, repeated rows
    count again, and other columns are ignored.
    """
    runs = docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(
        F.col(text_col), F.lit(rf"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.when(
        F.col("word").rlike("[A-Z]"),
        F.translate("word", CAPITALS, CAPITALS.lower())).otherwise(F.col("word")))


class WordIndex:
    """Suffix ranks of words, searched from their first letter on.

    The words are laid down backwards with a mark after each, so that a step to a
    smaller position in the text is a step to the next letter of a word.  Marks
    differ in rank, in the order of the words.
    """

    def __init__(self, words: list[np.ndarray], symbols: int):
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(lengths)
        text = np.zeros(int(ends[-1]), np.int64)
        text[np.delete(np.arange(len(text)), ends - 1)] = np.concatenate([w[::-1] for w in words])
        rank = text + len(words)
        rank[ends - 1] = np.arange(len(words))
        covered = 1
        while covered < lengths.max():
            after = np.r_[rank[covered:], np.zeros(min(covered, len(rank)), np.int64)][:len(rank)]
            rank = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)[1]
            covered *= 2
        suffixes = np.argsort(rank)
        before = text[suffixes - 1]
        self.words = len(words)
        # How often each symbol stands before the suffixes of a lower rank.
        self.seen = np.zeros((len(text) + 1, symbols), np.int32)
        self.seen[np.arange(1, len(text) + 1), before] = 1
        np.cumsum(self.seen, axis=0, out=self.seen)
        self.first = np.r_[0, np.cumsum(self.seen[-1])[:-1]].astype(np.int64)
        # The word that ends before each suffix that a mark precedes.
        self.ended = np.searchsorted(ends, suffixes[before == 0], side="right")

    def step(self, low, high, symbol):
        """The ranges after one more letter of each search."""
        start = self.first[symbol]
        return start + self.seen[low, symbol], start + self.seen[high, symbol]

    def within_one(self, queries: list[np.ndarray], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) where the word is the query with one letter replaced
        or inserted behind its first `exact` letters."""
        letters = np.concatenate([np.r_[q, 0] for q in queries])
        lengths = np.fromiter(map(len, queries), np.int64, len(queries))
        starts = np.cumsum(lengths + 1) - lengths - 1
        query = np.arange(len(queries))
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), self.words)
        # Searches that have spent their error: query, next letter, range.
        spent = [np.zeros(0, np.int64)] * 4
        found: list[tuple[np.ndarray, np.ndarray]] = []
        at = 0
        while len(query) or len(spent[0]):
            letter = letters[starts[query] + at]
            open_ = np.flatnonzero(at >= exact[query])
            after = self.seen[high[open_]] > self.seen[low[open_]]
            after[:, 0] = False
            after[np.arange(len(open_)), letter[open_]] = False
            row, symbol = np.nonzero(after)
            row = open_[row]
            new_low, new_high = self.step(low[row], high[row], symbol)
            replaced = at < lengths[query[row]]
            who = query[row]
            fresh = [np.r_[who[replaced], who],
                     np.r_[np.full(replaced.sum(), at + 1), np.full(len(who), at)],
                     np.r_[new_low[replaced], new_low], np.r_[new_high[replaced], new_high]]
            spent = [np.r_[a, b] for a, b in zip(spent, fresh)]
            # Whole words are found where a mark comes next.
            over = spent[1] == lengths[spent[0]]
            who, low_mark, high_mark = (spent[0][over], self.seen[spent[2][over], 0].astype(np.int64),
                                        self.seen[spent[3][over], 0])
            count = high_mark - low_mark
            place = np.repeat(low_mark - (np.cumsum(count) - count), count) + np.arange(count.sum())
            found.append((np.repeat(who, count), self.ended[place]))
            spent = [x[~over] for x in spent]
            next_low, next_high = self.step(spent[2], spent[3], letters[starts[spent[0]] + spent[1]])
            alive = next_low < next_high
            spent = [spent[0][alive], spent[1][alive] + 1, next_low[alive], next_high[alive]]
            low, high = self.step(low, high, letter)
            going = (low < high) & (at < lengths[query])
            query, low, high = query[going], low[going], high[going]
            at += 1
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (query, query)


def _near_in_group(table: pa.Table) -> pa.Table:
    """How many near words each word has here, and the commonest of them.

    Rows: word, n, exact (letters of the shared half), backwards (whether that is
    the last half), meets (number of the group), asks, held (in the index).
    """
    words = table["word"].to_pylist()
    n, meets, exact = (table[c].to_numpy().astype(np.int64) for c in ("n", "meets", "exact"))
    asks, held = (np.array(table[c].to_pylist()) for c in ("asks", "held"))
    backwards = np.array(table["backwards"].to_pylist())
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    known, flat = np.unique(flat, return_inverse=True)
    coded = np.split(flat + 1, np.cumsum(lengths)[:-1])
    pairs = []
    for side in (False, True):
        query, index = np.flatnonzero(asks & (backwards == side)), np.flatnonzero(held & (backwards == side))
        if len(query) and len(index):
            turn = -1 if side else 1
            a, b = WordIndex([coded[i][::turn] for i in index], len(known) + 1).within_one(
                [coded[i][::turn] for i in query], exact[query])
            a, b = query[a], index[b]
            same = meets[a] == meets[b]
            a, b = a[same], b[same]
            if side:                     # pairs that share the first half too are found there
                first = (lengths - exact)[a]
                new = np.fromiter((words[i][:k] != words[j][:k] for i, j, k in
                                   zip(a.tolist(), b.tolist(), first.tolist())), bool, len(a))
                a, b = a[new], b[new]
            # A search finds words as long or longer; equal lengths ask each other.
            longer = lengths[b] > lengths[a]
            pairs += [(a, b), (b[longer], a[longer])]
    a, b = (np.concatenate(x) for x in zip(*pairs)) if pairs else [np.zeros(0, np.int64)] * 2
    order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])), np.int64)
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, a, place[b])
    count = np.bincount(a, minlength=len(words))
    has = np.flatnonzero(count)
    near = order[best[has]]
    return pa.table({"word": table["word"].take(pa.array(has)), "n_near": count[has],
                     "near": table["word"].take(pa.array(near)), "near_n": n[near]})


def near_words(words: DataFrame, group_words: int = WORDS_AT_ONCE) -> DataFrame:
    """(word, n_near, near, near_n) for every word that has near ones.

    `words` holds distinct words of two letters at least and how often each occurs
    (`n`); `near` is the commonest near word, the first in code-point order of
    equals.  Words that share a half of more than `group_words` words are searched
    in parts, each against all of them.
    """
    size = F.char_length("word")
    # A pair meets by the length of its shorter word, so a word also waits for
    # those one letter shorter.
    placed = words.select("word", "n", F.explode(F.array(
        *[F.struct((size - less).alias("shorter"), F.lit(side).alias("backwards"))
          for less in (0, 1) for side in (False, True)])).alias("at")).select("word", "n", "at.*")
    half = F.floor(F.col("shorter") / 2).cast("int")
    placed = placed.where("shorter > 1").select(
        "*", (size == F.col("shorter")).alias("asks"),
        F.when(F.col("backwards"), F.col("shorter") - half).otherwise(half).alias("exact"))
    placed = placed.withColumn("meets", F.xxhash64(
        "shorter", "backwards", F.when(F.col("backwards"), F.right("word", F.col("exact")))
        .otherwise(F.left("word", F.col("exact")))))
    crowded = (placed.groupBy("meets").count().where(F.col("count") > group_words)
               .select("meets", F.ceil(F.col("count") / group_words).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    spread = (placed.join(crowded, "meets", "left").fillna(1, ["parts"])
              .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
              .withColumn("held", F.col("part") == own).where("held or asks"))
    tasks = max(1, math.ceil(4 * words.count() / group_words))
    bucket = F.pmod(F.xxhash64("meets", "part"), F.lit(tasks))
    found = (spread.select("word", "n", "exact", "backwards", "meets", "asks", "held",
                           bucket.alias("bucket"))
             .groupBy("bucket").applyInArrow(_near_in_group,
                                             "word string, n_near long, near string, near_n long"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n")))


def spelling_variants(runs: DataFrame, min_length: int = 7, min_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n): the likely right spelling of each word.

    `runs` has a `word` column with one row per occurrence.  Words of at least
    `min_length` letters that occur `min_count` times are compared.  A word's form
    is its commonest near word if that is `ratio` times as common, and its root is
    where the forms lead.  Null words are left out; a word without a form is its own
    root; no words give no rows.
    """
    words = materialize(runs.where(F.char_length("word") >= min_length).groupBy("word")
                        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
    near = near_words(words)
    has_form = F.col("near_n") >= ratio * F.col("n")
    judged = materialize(words.join(near, "word", "left").select(
        "word", F.when(has_form, F.col("near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("near_n")).alias("form_n")))
    # Each form is `ratio` times as common, so few steps lead to any root, and
    # every round doubles the steps taken.
    leads = judged.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(math.log(most, ratio) + 1))):
        ahead = leads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        leads = materialize(leads.join(ahead, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root")))
    return judged.join(leads, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
