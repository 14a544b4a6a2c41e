"""Packing, piece coding, vector search and quality scores."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer, models, pre_tokenizers

from wxbars.llm.packing import WordTokens, pack_documents
from wxbars.llm.piece_coding import PieceModel, decode_pieces, encode_pieces
from wxbars.llm.quality_model import (
    DIMENSIONS, ROW_BITS, QualityModel, WordVectors, fit_quality, hashes, learn_vectors,
    random_vectors, score_quality, split_words, table_rows)
from wxbars.llm.topk_search import search_block, top_k_search

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "Hello  world", "don't <|endoftext|> stop", "日本語 テスト 🎉\n\tend", "́a ÀÉ",
         "x" * 300, "a 　 b ", "word " * 700, "-" * 40 + " " * 30 + "=" * 9, "<s> <0x41> \x00"]


def documents(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)],
                                 "doc_id int, text string, ids int").repartition(2)


def test_packed_pieces_hold_every_token_once(spark):
    tokenizer = Tokenizer.from_file(WORDS)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(documents(spark), WORDS, window=64, open_windows=2).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64 and at & (at - 1) == 0
    assert pack_documents(documents(spark).where("false"), WORDS).count() == 0


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    encoded = encode_pieces(documents(spark), PIECES, decoded_col="at_once")
    for r in decode_pieces(encoded, PIECES).collect():
        text = TEXTS[r.doc_id]
        assert r.decoded == r.at_once == text
        assert r.pieces == (None if text is None else library.encode(text))


def test_only_pieces_whose_first_letters_occur_are_searched(monkeypatch):
    searched, edge = [], PieceModel._edge

    def counted(self, padded, suffixes, rows, *args):
        searched.append(len(rows))
        return edge(self, padded, suffixes, rows, *args)

    monkeypatch.setattr(PieceModel, "_edge", counted)
    model = PieceModel(PIECES)
    ids, _ = model.encode_texts([b"data processing"])
    assert ids.tolist() == sentencepiece.SentencePieceProcessor(model_file=PIECES).encode("data processing")
    assert max(searched) < len(model.sizes) / 20


def test_search_equals_sorting_all_scores():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-40, 40, (500, 7))
    vectors[100:140] = vectors[0]
    ids = np.arange(500)
    found = search_block(ids, vectors, ids[:30], vectors[:30], 6)
    expected = []
    for q in range(30):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:6]
        expected += [(q, i, scores[i]) for i in best]
    assert list(zip(*(x.tolist() for x in found))) == expected


def test_search_leaves_out_broken_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, 0.25]), (1, [0.5, 0.0]), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, None),
            (5, [None, 1.0]), (6, []), (7, [0.5, 0.0]), (8, [1.0, 1.0, 1.0]), (100, [-1.0, -1.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows],
                                  "vec_id long, embedding array<float>, score int")
    found = sorted(map(tuple, top_k_search(frame, k=2).collect()))
    assert found == [(0, 1, 1, 262144), (0, 2, 7, 262144), (100, 1, 1, -524288),
                     (100, 2, 7, -524288)]
    assert top_k_search(frame, k=9, block_rows=2, query_rows=1).count() == 6
    assert top_k_search(frame.where("false")).count() == 0


def test_quality_scores_part_prose_from_shouting(spark):
    rng = np.random.default_rng(5)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows = []
    for i in range(240):
        text = " ".join(rng.choice(words, 60))
        rows.append((i, text if i % 2 else text.upper().replace(" ", "!! "), i % 2))
    frame = spark.createDataFrame(rows + [(900, None, None), (901, "", None)],
                                  "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, quality int")
    scored = score_quality(frame, fit_quality(frame, labels)).collect()
    truth = {i: y for i, _, y in rows}
    held_out = [r for r in scored if r.held_out and r.doc_id in truth]
    assert len(held_out) > 30 and len(scored) == 242
    assert np.mean([r.predicted == truth[r.doc_id] for r in held_out]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored)


@pytest.mark.parametrize("labels, score", [([], 0.5), ([1, 1], 1.0)])
def test_quality_without_both_labels_is_their_share(labels, score):
    vectors = WordVectors(np.zeros((2 ** ROW_BITS, DIMENSIONS)))
    model = QualityModel(vectors, vectors.pooled(pa.array(["a b"] * len(labels), pa.string())), labels)
    assert model.scores(pa.array(["x", ""])).tolist() == [score] * 2


def test_word_vectors_count_the_neighbours_in_all_texts(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(["ox", "hen", "Sow", "kid", "ram!"], n)) for n in (0, 1, 2, 40, 90)]
    expected = np.zeros((2 ** ROW_BITS, DIMENSIONS))
    for words in map(str.split, texts):
        for i, word in enumerate(words):
            near = words[max(i - 2, 0):i] + words[i + 1:i + 3]
            expected[table_rows(hashes([word]))] += random_vectors(near).sum(axis=0)
    frame = spark.createDataFrame([(t,) for t in [None, *texts]], "text string").repartition(3)
    assert np.allclose(learn_vectors(frame).context, WordVectors(expected).context)
    assert not learn_vectors(frame.where("false")).context.any()


def test_texts_split_at_white_space():
    texts = ["", None, " \t\n", " b\u00a0a \x0b\x0cb\r\n", "\n a\x0b"]
    words, codes, lengths = split_words(pa.array(texts))
    assert [words[c] for c in codes] == ["b\u00a0a", "b", "a"]
    assert lengths.tolist() == [0, 0, 0, 2, 1]


def test_quality_handles_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (3, None), (None, "c")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (3, None), (None, 1)], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels)).collect()
    assert [r.score for r in scored] == [0.0] * 4
    none = fit_quality(docs.where("false"), labels.where("false"))
    assert score_quality(docs.where("false"), none).count() == 0
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}


def test_packing_encodes_a_word_once_whatever_mark_follows():
    tokens = WordTokens(WORDS)
    # Made up: marks in places where a text could be cut wrongly.
    texts = ["Sea. Sea, Sea! sea.it's sea.'s ß.é,\u0301 x;\u0338 50%.", "a<|endoftext|>b.", "", "..."]
    found = [ids.tolist() for ids in tokens.encode_texts(pa.array(texts))]
    assert found == [tokens.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert b"Sea" in tokens.codes and b"Sea." not in tokens.codes


def test_packing_leaves_words_whole_where_the_tokenizer_does(tmp_path):
    model = models.WordLevel({"?": 0, "sea.": 1, "sea": 2, ".": 3}, unk_token="?")
    plain = Tokenizer(model)
    plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    plain.save(str(tmp_path / "plain.json"))
    tokens = WordTokens(str(tmp_path / "plain.json"))
    assert [i.tolist() for i in tokens.encode_texts(pa.array(["sea. sea"]))] == [[1, 2]]
