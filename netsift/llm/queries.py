"""Corpus operators applied to whole tables: (spark, folder of tables) -> DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from netsift.llm import bpe, decontamination, exact_dedup, language, near_dedup, pii, quality, simhash, warc
from netsift.llm.frames import read_table
from netsift.session import scratch_path


def exact_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    return exact_dedup.exact_groups(read_table(spark, base_dir, "documents"))


def near_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_dedup.near_groups(read_table(spark, base_dir, "documents"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the benchmark passages that it contains."""
    return decontamination.contamination(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text they decode to."""
    return bpe.round_trip(read_table(spark, base_dir, "documents"), bpe.default_ranks())


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to WARC archives in the shared scratch folder and read back."""
    folder = scratch_path(spark, f"archives-{uuid.uuid4().hex}")
    return warc.archive_round_trip(read_table(spark, base_dir, "pages"), folder)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language.document_languages(read_table(spark, base_dir, "documents"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.find_personal_data(read_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document."""
    return quality.score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def fingerprint_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of close ones."""
    return simhash.fingerprint_groups(read_table(spark, base_dir, "documents"))
