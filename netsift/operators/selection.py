"""One row per key: greatest payload, latest version, top rows per group.

All of these aggregate with ``max(struct(...))`` or a limited ``row_number``
window, so Spark combines map-side before the shuffle and a hot key sends at
most one partial row (or ``k`` rows) per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greatest_per_key(df: DataFrame, keys: Sequence[str], payload: Sequence[str],
                     extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per key holding the greatest payload tuple, nulls lowest.

    The tuple is compared field by field as plain values, which is how Spark
    orders structs. ``extra_aggs`` are computed over the same groups.
    """
    best = F.max(F.struct(*[F.col(c) for c in payload])).alias("_best")
    out = df.groupBy(*keys).agg(best, *extra_aggs)
    extra = [c for c in out.columns if c not in keys and c != "_best"]
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload], *extra)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   keep: Sequence[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, then ``keep``."""
    return greatest_per_key(df, keys, list(order) + [c for c in keep if c not in order], extra_aggs)


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
               name: str = "n") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    The ``row_number() <= k`` filter is planned as a partial limit before the
    shuffle and a final one after it, so only ``k`` rows per key and task move.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def distinct_dealt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct rows, dealt to tasks by ``keys`` and sorted there by ``keys``, then the other columns.

    A plain distinct shuffles by all columns and builds a hash table. Here a join or
    window over ``keys`` can go on from the same shuffle and sort order.
    """
    columns = [*keys, *[c for c in df.columns if c not in keys]]
    copies = Window.partitionBy(*columns).orderBy(*columns[:1])
    return df.repartition(*keys).withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")
