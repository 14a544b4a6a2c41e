"""Byte-level coding against the library that the rank files are made for."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from wxbars.llm.byte_pairs import byte_pairs, decode_bytes, encode_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made up for the test: contractions, odd spaces, several scripts, runs and noise.
TEXTS = [None, "", " ", "don't we'll  stop\n\n now \t", "Straße ÉCOLE él niño 12.5% <|endoftext|>",
         "a b　c  d\x85e\x0b\x0cf \x1c g", "日本語のテキスト、中文 한국어 🎉👩‍👩‍👧",
         "-" * 500 + "=" * 70 + " " * 900 + "x", "abcdefgh" * 700, "\x00\x7f￾", "word " * 3_000,
         "".join(random.Random(3).choices("abcdeilnorst", k=60_000)), "a" * 100_001]


def reference(path):
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_tokens_equal_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = list(enumerate(TEXTS)) + [(3, TEXTS[3])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id int, text string, words int")
    found = decode_bytes(encode_bytes(docs.repartition(2), path, decoded_col="back"), path).collect()
    coder = reference(path)
    assert sorted(r.doc_id for r in found) == sorted(i for i, _ in rows)
    for r in found:
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.tokens, "<u4").tolist() == coder.encode_ordinary(text), r.doc_id
        assert r.back == r.decoded == text.encode()


def test_both_ways_of_merging_agree():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coder, rng = byte_pairs(path), random.Random(9)
    words = [bytes(rng.choices(b"abeinrst \xc3\xa9\xb1", k=rng.randint(1, 60))) for _ in range(3_000)]
    words = [w for w in set(words) if w not in coder.ranks]
    ids, counts = coder.encode_words(words)
    ends = np.cumsum(counts)
    for w, a, b in zip(words, ends - counts, ends):
        assert ids[a:b].tolist() == coder._merge_long(w)


def test_empty_table_and_null_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    assert encode_bytes(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
    nothing = spark.createDataFrame([(1, None)], "doc_id long, tokens binary")
    assert decode_bytes(nothing, path).first().decoded is None
