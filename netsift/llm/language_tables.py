"""Language models that are too large to send to tasks: tables in Spark, joined to the grams of texts.

They give the same probabilities as the arrays of ``language.py``, whatever their size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.frames import map_batches, stored


@dataclass
class StoredModels:
    """Probabilities by language and gram, for grams of ``len(levels)`` symbols down to one."""

    languages: list[str]
    n_symbols: int
    levels: list[tuple[DataFrame, DataFrame]]  # (lang, key, seen) and (lang, context, weight), longest first
    bits: int

    def surprise(self, grams: DataFrame) -> DataFrame:
        """(lang, gram, surprise) for every language and row of ``grams`` (gram, distinct)."""
        rows = grams.select("gram", F.explode(F.array(*map(F.lit, self.languages))).alias("lang"),
                            F.lit(1 / self.n_symbols).alias("p"))
        for order, (seen, weights) in enumerate(reversed(self.levels), 1):
            key = F.col("gram").bitwiseAND((1 << self.bits * order) - 1) if order < len(self.levels) else F.col("gram")
            rows = rows.select("*", key.alias("key"), F.shiftrightunsigned(key, self.bits).alias("context"))
            rows = rows.join(seen, ["lang", "key"], "left").join(weights, ["lang", "context"], "left").select(
                "lang", "gram", (F.coalesce("seen", F.lit(0.0)) + F.coalesce("weight", F.lit(1.0)) * F.col("p")).alias("p"))
        return rows.select("lang", "gram", (-F.log("p")).alias("surprise"))

    def mean_surprise(self, texts: DataFrame, grams_of: Callable[[bytes], np.ndarray]) -> DataFrame:
        """(digest, means): cross-entropies per symbol, in the order of the languages, of each text in ``texts``."""
        def count(batch: pa.RecordBatch) -> dict:
            found = [np.unique(grams_of(text), return_counts=True) for text in batch["text"].to_pylist()]
            sizes = [len(keys) for keys, _ in found]
            return {"digest": batch["digest"].take(pa.array(np.repeat(np.arange(len(found)), sizes))),
                    "gram": np.concatenate([keys for keys, _ in found]).view(np.int64),
                    "n": np.concatenate([n for _, n in found])}

        once = texts.select(F.sha2("text", 256).alias("digest"), "text").groupBy("digest").agg(F.first("text").alias("text"))
        counted = stored(map_batches(once, count, "digest string, gram bigint, n bigint"), "text-grams")
        surprise = self.surprise(counted.select("gram").distinct())
        means = counted.join(surprise, "gram").groupBy("digest", "lang").agg(
            (F.sum(F.col("n") * F.col("surprise")) / F.sum("n")).alias("mean"))
        return means.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("lang", "mean")))["mean"].alias("means"))


def kneser_ney(counted: DataFrame, languages: list[str], n_symbols: int, order: int, bits: int,
               discount: float) -> StoredModels:
    """Interpolated Kneser-Ney models from ``counted`` (lang, gram, n)."""
    levels, rows = [], counted.select("lang", F.col("gram").alias("key"), F.col("n").cast("double").alias("n"))
    for size in range(order, 0, -1):
        context = F.shiftrightunsigned("key", bits).alias("context")
        totals = rows.groupBy("lang", context).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
        seen = rows.select("*", context).join(totals, ["lang", "context"]).select(
            "lang", "key", (F.greatest(F.col("n") - discount, F.lit(0.0)) / F.col("total")).alias("seen"))
        levels.append((stored(seen, "seen-grams"), stored(totals.select(
            "lang", "context", (discount * F.col("kinds") / F.col("total")).alias("weight")), "contexts")))
        # A shorter gram counts once for each symbol that stands before it.
        rows = rows.groupBy("lang", F.col("key").bitwiseAND((1 << bits * (size - 1)) - 1).alias("key")).agg(
            F.count("*").cast("double").alias("n"))
    return StoredModels(languages, n_symbols, levels, bits)
