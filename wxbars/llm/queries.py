"""The text operators applied to a folder of tables, with production settings."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxbars.llm.byte_pairs import encode_bytes
from wxbars.llm.lexical_search import rank_documents
from wxbars.llm.main_text import extract_main_text
from wxbars.llm.packing import pack_documents
from wxbars.llm.piece_coding import encode_pieces
from wxbars.llm.pseudonyms import pseudonymise
from wxbars.llm.quality_model import fit_quality, score_quality
from wxbars.llm.quality_rules import judge_quality
from wxbars.llm.simhash_dedup import near_duplicates
from wxbars.llm.suffix_dedup import remove_repeated_passages
from wxbars.llm.topk_search import top_k_search
from wxbars.llm.url_filter import filter_urls

# The key of the pseudonyms; set it to a secret, and keep it to undo them.  A session
# without one gets a random key, which stays in its settings.
KEY_SETTING = "spark.wxbars.pseudonym.key"


def pseudonym_key(spark: SparkSession) -> bytes:
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(16))
    return spark.conf.get(KEY_SETTING).encode()


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and the verdict for every document."""
    return judge_quality(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best inner products for every hundredth vector."""
    return top_k_search(read(spark, folder, "embeddings"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page."""
    return filter_urls(read(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_distance=3)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and packed into windows of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read(spark, folder, "documents"), tokenizer)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when repeated passages of 50 bytes go."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, length=50).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read(spark, folder, "pages"))


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return pseudonymise(docs, pseudonym_key(spark), count_col="n_replaced")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read(spark, folder, "documents"), model, decoded_col="decoded")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model fitted on labelled ones."""
    docs = read(spark, folder, "documents")
    return score_quality(docs, fit_quality(docs, read(spark, folder, "labels")))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=50)


def byte_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's byte-level tokens and of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = encode_bytes(read(spark, folder, "documents"), ranks, decoded_col="decoded")
    return coded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                        F.sha2("tokens", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
