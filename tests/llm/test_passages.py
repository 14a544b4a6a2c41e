"""Passage removal and near duplicates against brute force on small texts."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from wxbars.llm.simhash_dedup import (
    drop_near_duplicates, fingerprint, link_groups, near_duplicates, near_prints)
from wxbars.llm.suffix_dedup import drop_repeated_passages, remove_repeated_passages

DOCS = "doc_id long, text string, row string, chunk int"


def cut_by_hand(docs, length):
    """Every run looked up in a table of all runs."""
    owner = {}
    for doc, text in docs:
        for i in range(len(text) - length + 1):
            if doc is not None:
                run = text[i:i + length]
                owner[run] = min(doc, owner.get(run, doc))
    out = []
    for doc, text in docs:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            first = owner.get(text[i:i + length])
            if first is not None and (doc is None or first < doc):
                gone[i:i + length] = b"\1" * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(c for c, g in zip(text, gone) if not g)
        out.append((-1 if doc is None else doc, len(text), sum(gone), spans,
                    hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def passages_and_noise(seed):
    rng = random.Random(seed)
    shared = ["".join(rng.choice("ab cdé") for _ in range(n)) for n in (49, 50, 51, 80, 300)]
    docs = []
    for i in range(120):
        parts = [rng.choice([rng.choice(shared), rng.choice(shared)[rng.randint(0, 30):],
                             "".join(rng.choice("abcdefgh ") for _ in range(rng.randint(0, 60)))])
                 for _ in range(rng.randint(0, 5))]
        docs.append((i or None, "".join(parts) if i % 37 else None))
    return docs + docs[5:8] + [(400, "a" * 500), (401, "a" * 60), (402, "a" * 49), (403, "")]


@pytest.mark.parametrize("chunk_bytes, hot_documents", [(1 << 23, 10_000), (3_000, 10_000), (3_000, 4)])
def test_repeated_passages_equal_brute_force(spark, chunk_bytes, hot_documents):
    docs = passages_and_noise(4)
    frame = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], DOCS)
    found = remove_repeated_passages(frame, chunk_bytes=chunk_bytes, hot_documents=hot_documents)
    rows = found.selectExpr("coalesce(row.doc_id, -1)", "n_bytes", "n_removed", "n_spans",
                            "kept_sha256").collect()
    assert sorted(map(tuple, rows)) == cut_by_hand([(d, (t or "").encode()) for d, t in docs], 50)


def test_cut_text_keeps_rows_and_columns(spark):
    passage = "é" * 40
    frame = spark.createDataFrame([(1, passage, "a", 1), (2, "new " + passage + " end", "b", 2)], DOCS)
    rows = drop_repeated_passages(frame).orderBy("doc_id").collect()
    assert frame.columns == list(rows[0].asDict())
    assert [r.text for r in rows] == [passage, "new  end"]
    assert drop_repeated_passages(frame.where("false")).count() == 0


def print_by_hand(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "a b c", "a b c a b c a b c d",
                                  "The quick brown fox\tjumps over\n the lazy dog"])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) == print_by_hand(text)


def components(prints, distance):
    label = np.arange(len(prints))
    for i in range(len(prints)):
        near = np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= distance)
        for old in np.unique(label[near]):
            label[label == old] = label[near].min()
    return label


def test_index_links_what_all_pairs_link():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2 ** 63, 20, dtype=np.uint64)
    flips = [np.uint64(1) << rng.integers(0, 64, 900, dtype=np.uint64) for _ in range(2)]
    prints = np.unique(np.r_[centres, centres[rng.integers(0, 20, 900)] ^ flips[0] ^ flips[1]])
    a, b = link_groups(np.zeros(len(prints), np.int64), prints, 3)
    label = np.arange(len(prints))
    for x, y in zip(np.searchsorted(prints, a), np.searchsorted(prints, b)):
        label[label == max(label[x], label[y])] = min(label[x], label[y])
    assert (label == components(prints, 3)).all()


def test_large_groups_are_searched_in_parts(spark):
    prints = [(1 << i) | (1 << j) for i in range(12) for j in range(i)]
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    edges = near_prints(frame, 3, group_rows=5).collect()
    assert {x for e in edges for x in e} == set(prints)


def test_near_duplicate_groups(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, "", 0), (3, text + " more", "", 0), (9, None, "", 0), (8, "", "", 0),
            (7, "something else entirely here", "", 0), (7, "something else entirely here", "", 0),
            (None, text, "", 0)]
    frame = spark.createDataFrame(rows, DOCS)
    found = {(r.doc_id, r.component_id) for r in near_duplicates(frame).collect()}
    assert found == {(5, 3), (3, 3), (None, 3), (9, 8), (8, 8), (7, 7)}
    kept = drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 7, 8]
    assert near_duplicates(frame.where("false")).count() == 0
