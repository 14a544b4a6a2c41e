"""Turns raw documents into packed training sequences.

Each stage takes what the one before it has kept, written as Parquet and read
again, so a lost executor or a rerun costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxbars.llm.packing import pack_documents
from wxbars.llm.pseudonyms import pseudonymise
from wxbars.llm.quality_rules import keep_quality
from wxbars.llm.queries import pseudonym_key, read
from wxbars.llm.simhash_dedup import drop_near_duplicates
from wxbars.llm.suffix_dedup import drop_repeated_passages
from wxbars.session import work_path


def _recounted(docs: DataFrame) -> DataFrame:
    """Bring `n_chars` in line with a text that has changed."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the rules, and failed lines from the others."""
    return _recounted(keep_quality(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 bytes and more that an earlier document holds."""
    return _recounted(drop_repeated_passages(docs, length=50))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return _recounted(pseudonymise(docs, pseudonym_key(spark)))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into windows of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; returns the last one's rows."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
