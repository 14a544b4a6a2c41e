"""Spelling variants against a comparison of all pairs of small vocabularies."""

import random

import pytest

from wxbars.llm.spelling import near_words, spelling_variants, word_runs


def one_apart(a: str, b: str) -> bool:
    """One inserted, deleted or replaced character turns `a` into `b`."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def expected_forms(counts: dict[str, int], ratio: int = 10) -> list[tuple]:
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w)))
                  for w, n in counts.items())


def invented_words(count: int, letters: str, longest: int, seed: int) -> list[str]:
    """Made-up words, many of which differ in one letter."""
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randint(7, longest))) for _ in range(count)}
    for w in sorted(words)[: count // 2]:
        i = rng.randrange(len(w))
        words |= {w[:i] + w[i + 1:], w[:i] + rng.choice(letters) + w[i:],
                  w[:i] + rng.choice(letters) + w[i + 1:]}
    return sorted(w for w in words if len(w) >= 7)


@pytest.mark.parametrize("letters, longest, group_words", [
    ("ab", 9, 20_000), ("ab", 9, 40), ("abcdeéÿ", 12, 20_000), ("a", 40, 20_000)])
def test_near_words_equal_all_pairs(spark, letters, longest, group_words):
    words = invented_words(150, letters, longest, seed=len(letters) + group_words)
    counts = {w: 1 + (i * 7919) % 50 for i, w in enumerate(words)}
    found = near_words(spark.createDataFrame(list(counts.items()), "word string, n long"),
                       group_words).collect()
    expected = {}
    for w in counts:
        near = [v for v in counts if one_apart(w, v)]
        if near:
            best = min(near, key=lambda v: (-counts[v], v))
            expected[w] = (len(near), best, counts[best])
    assert {r.word: (r.n_near, r.near, r.near_n) for r in found} == expected
    assert len(found) == len(expected)


def test_forms_and_roots(spark):
    counts = {"misspelling": 4000, "mispelling": 300, "mispeling": 20, "mispelin": 2,
              "separate": 50, "seperate": 5, "seperaty": 5, "lonesome": 2, "short": 900,
              "oncehere": 1}
    rows = [(w, "other") for w, n in counts.items() for _ in range(n)] + [(None, "x")]
    found = spelling_variants(spark.createDataFrame(rows, "word string, source string"))
    used = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    key = [tuple(r[c] for c in ("word", "form", "root", "n", "n_near", "form_n"))
           for r in found.collect()]
    assert sorted(key) == expected_forms(used)
    assert ("mispelin", "mispeling", "misspelling", 2, 1, 20) in key


def test_runs_of_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, "Straßenbahn, ÉCOLES2Writing\nshort x" + "y" * 50_000, "a"), (2, None, "b"), (3, "", "c"),
         (1, "Writing", "d")], "doc_id long, text string, word string")
    found = sorted((r.id, r.word) for r in word_runs(docs, 6).collect())
    assert found == [(1, "straßenbahn"), (1, "writing"), (1, "writing"),
                     (1, "x" + "y" * 50_000), (1, "Écoles")]


def test_long_words_and_no_words(spark):
    long = "ab" * 3_000
    rows = [(w,) for w in (long, long + "c", long[1:]) for _ in range(2)]
    found = spelling_variants(spark.createDataFrame(rows, "word string"))
    assert {r.word: r.n_near for r in found.collect()} == {long: 2, long + "c": 1, long[1:]: 1}
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
