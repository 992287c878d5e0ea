"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a table that is
written before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm import bpe, decontamination, exact_dedup, language, near_dedup
from netsift.llm.frames import read_table
from netsift.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the corpus names."""
    return language.drop_unidentified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, at least 80 % alike."""
    return near_dedup.drop_near_copies(docs, similarity=80)


def remove_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return decontamination.remove_benchmark(docs, read_table(spark, base_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """doc_id, lang, source, n_tokens and token ids (little-endian, 32 bits each) of every document."""
    return bpe.encode_texts(docs, bpe.default_ranks()).select(
        "record.doc_id", "record.lang", "record.source", F.expr("length(ids) div 4").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark", remove_benchmark),
    ("tokens", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``; each result is stored as Parquet."""
    docs = read_table(spark, base_dir, "documents")
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
