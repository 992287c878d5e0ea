"""Lookups of a fact table against a one-row-per-key dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows and at most
# this many bytes of values; larger ones are joined by shuffle, where adaptive
# execution splits any skewed key.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 * 1024 * 1024


def _value_bytes(df: DataFrame) -> Column:
    """Bytes of a row's values: string and binary lengths, 8 per other value."""
    sizes = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        kind = field.dataType.typeName()
        if kind in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif kind in ("array", "map", "struct"):
            sizes.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    total = F.lit(0).cast("long")
    for size in sizes:
        total = total + size
    return total


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
             max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows holding at most
    ``max_bytes`` of values, reading no more than ``max_rows + 1`` rows."""
    rows, size = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)), F.coalesce(F.sum(_value_bytes(df)), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after proving its size is bounded."""
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def lookup(fact: DataFrame, dim: DataFrame, fact_keys: Sequence[Column | str],
           dim_keys: Sequence[str], columns: Sequence[str], miss: str | None = None,
           max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left lookup of ``columns`` from a dimension with one row per key.

    The fact row count never changes. On a miss every looked-up column reads
    ``miss``; on a match the dimension's value is copied, nulls included.
    A dimension of bounded size is broadcast, so a hot fact key costs nothing
    extra; a larger one falls back to a shuffle join.
    """
    tagged = dim.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(dim_keys)],
                        *[F.col(c).alias(f"_d_{c}") for c in columns],
                        F.lit(True).alias("_hit"))
    tagged = checked_broadcast(tagged, max_rows)
    cond = None
    for i, k in enumerate(fact_keys):
        fk = F.col(k) if isinstance(k, str) else k
        c = fk == F.col(f"_k{i}")
        cond = c if cond is None else cond & c
    joined = fact.join(tagged, cond, "left")
    hit = F.col("_hit").isNotNull()
    out = joined
    for c in columns:
        value = F.col(f"_d_{c}")
        if miss is not None:
            value = F.when(hit, value).otherwise(F.lit(miss))
        out = out.withColumn(c, value)
    return out.drop("_hit", *[f"_k{i}" for i in range(len(dim_keys))],
                    *[f"_d_{c}" for c in columns])
