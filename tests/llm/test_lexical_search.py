"""Ranked term search against a plain score of every document."""

import math
import random
import re
from collections import Counter

import pytest

from wxbars.llm.lexical_search import rank_documents, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def ranked(docs, items, k):
    """The best `k` documents of each item from scores of all."""
    held = [(i, Counter(plain_terms(t))) for i, t in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in held:
            m = 100 - 50 + 50 * n * n_docs // n_terms
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(plain_terms(text)) if t in c), i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(out)


def test_terms_of_odd_texts():
    for text in [None, "", "A-b_C9 ÉÀ x\x00y\x7fz {q}", "日本語。テスト z", "a" * 100_000]:
        assert [t.decode() for t in terms_of(text)] == plain_terms(text)


@pytest.mark.parametrize("n_blocks, short", [(32, 128), (5, 2), (1, 0)])
def test_ranks_equal_plain_scores(spark, n_blocks, short):
    rng = random.Random(5)
    # Made-up words, some much commoner than others, in two vocabularies.
    words = [[f"{v}{i}" for i in range(60) for _ in range(60 // (i + 1))] for v in "xy"]
    docs = [(i, " ".join(rng.choices(words[i % 2], k=rng.randint(1, 80)))) for i in range(600)]
    docs += [(600 + i, docs[7][1]) for i in range(30)] + [(700, None), (701, ""), (702, "... !")]
    docs += [(703, "X1 " * 5_000)]
    items = [(i, " ".join(rng.choices(words[i % 2], k=12))) for i in range(20)]
    items += [(20, docs[7][1]), (21, None), (22, "unheard of"), (23, "x1")]
    found = rank_documents(
        spark.createDataFrame(docs, "doc_id int, text string")
        .selectExpr("*", "'a' as id", "1 as terms").repartition(3),
        spark.createDataFrame(items + items[:2], "item_id int, text string"),
        k=10, n_blocks=n_blocks, short=short)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 10)


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a")], "item_id string, text string")
    assert rank_documents(docs, items.limit(0)).collect() == []
    assert rank_documents(docs.limit(0), items).collect() == []
    assert [(r.item_id, r.doc_id) for r in rank_documents(docs, items).collect()] == [(None, 1)]
