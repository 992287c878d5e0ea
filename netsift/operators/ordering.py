"""Positions and running totals in a sort order, computed without one big task.

A plain ``row_number()`` over a whole table (or over one huge key) sorts
everything in a single task. Here the order is cut into buckets by a column
that never decreases along the order (for example the timestamp truncated to a
minute). Each bucket is numbered by its own window task; a small table of
per-bucket totals, one row per (key, bucket), carries the running offset into
every bucket. Work per task is bounded by the bucket size, not the key size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: Column | str, seconds: int = 60) -> Column:
    """Bucket number of a timestamp: whole ``seconds`` since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000))


# Ways to combine a running value: (within-bucket aggregate, combine with prefix)
_KINDS = {
    "sum": (F.sum, lambda prior, cur: F.coalesce(prior, F.lit(0)) + F.coalesce(cur, F.lit(0))),
    "count": (F.count, lambda prior, cur: F.coalesce(prior, F.lit(0)) + F.coalesce(cur, F.lit(0))),
    "min": (F.min, lambda prior, cur: F.least(prior, cur)),
    "max": (F.max, lambda prior, cur: F.greatest(prior, cur)),
}
_PRIOR = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[Column], bucket: Column,
                   totals: dict[str, tuple[str, Column]], bucket_desc: bool = False,
                   position: str | None = None, having: Column | None = None) -> DataFrame:
    """Add running aggregates over rows 1..current of each ``by`` group.

    ``order`` is the full row order; ``bucket`` must not decrease along it
    (or not increase, with ``bucket_desc``). ``totals`` maps an output name to
    a kind ('sum', 'count', 'min' or 'max') and a column. ``position`` adds
    the 1-based row number in the order.

    ``having`` is a condition on the ``totals`` over all rows of a group, and leaves
    out the groups that don't meet it. Rows with a null in ``by`` or ``bucket``
    stay, since they take nothing over from other buckets.
    """
    specs = dict(totals)
    if position:
        specs[position] = ("count", F.lit(1))
    b = df.withColumn("_bucket", bucket)
    for name, (_, c) in specs.items():
        b = b.withColumn(f"_v_{name}", c)

    # Per-bucket totals: a small table, one row per (group, bucket).
    per_bucket = b.groupBy(*by, "_bucket").agg(
        *[_KINDS[kind][0](f"_v_{name}").alias(f"_b_{name}") for name, (kind, _) in specs.items()])
    border = F.col("_bucket").desc() if bucket_desc else F.col("_bucket").asc()
    before = Window.partitionBy(*by).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(
        *by, "_bucket",
        *[_PRIOR[kind](f"_b_{name}").over(before).alias(f"_p_{name}")
          for name, (kind, _) in specs.items()],
        *([] if having is None else [_PRIOR[kind](f"_b_{name}").over(Window.partitionBy(*by)).alias(name)
                                     for name, (kind, _) in specs.items()]))
    if having is not None:
        prior = prior.where(having).drop(*specs).withColumn("_kept", F.lit(True))

    within = Window.partitionBy(*by, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # The window comes first, so that the join below can use its sort order.
    current = b.select("*", *[_KINDS[kind][0](f"_v_{name}").over(within).alias(f"_c_{name}")
                              for name, (kind, _) in specs.items()])
    # Every bucket has a totals row, so a left join keeps all rows; unlike an
    # inner join it adds no null filter below the shared input, which lets
    # Spark reuse one shuffle of that input for both branches.
    out = current.join(prior, [*by, "_bucket"], "left")
    if having is not None:
        keyless = [F.col(c).isNull() for c in (*by, "_bucket")]
        out = out.where(reduce(or_, keyless, F.col("_kept"))).drop("_kept")
    for name, (kind, _) in specs.items():
        out = out.withColumn(name, _KINDS[kind][1](F.col(f"_p_{name}"), F.col(f"_c_{name}")))
    return out.drop("_bucket", *[f"_{x}_{name}" for name in specs for x in "vcp"])


def ordered_positions(df: DataFrame, by: Sequence[str], order: Sequence[Column], bucket: Column,
                      name: str = "pos", bucket_desc: bool = False) -> DataFrame:
    """Add the 1-based position of each row in ``order`` within its ``by`` group."""
    return running_totals(df, by, order, bucket, {}, bucket_desc=bucket_desc, position=name)


def previous_values(df: DataFrame, by: Sequence[str], order: Sequence[str], bucket: Column,
                    columns: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add each row's previous row's ``columns`` in its ``by`` group, as
    ``prefix + column`` (null on a group's first row).

    ``order`` names ascending columns giving a total order within a group;
    ``bucket`` must not decrease along it. Inside a bucket the previous row
    comes from a window over that bucket only; the first row of a bucket
    takes the last row of the group's nearest earlier bucket from a small
    table with one row per (group, bucket).
    """
    b = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*by, "_bucket").orderBy(*order)
    # One window pass gives the in-bucket previous values, the first row of
    # each bucket, and its last row (the only one with no next row).
    staged = b.select("*", F.row_number().over(within).alias("_rn"),
                      F.lead(F.lit(1)).over(within).isNull().alias("_tail"),
                      *[F.lag(c).over(within).alias(f"_w_{c}") for c in columns])
    last = staged.where("_tail").select(*by, "_bucket", F.struct(*columns).alias("_last"))
    buckets = Window.partitionBy(*by).orderBy("_bucket")
    carry = last.select(*by, "_bucket", F.lag("_last").over(buckets).alias("_carry"))
    joined = staged.join(carry, [*by, "_bucket"], "left")
    out = joined
    for c in columns:
        out = out.withColumn(f"{prefix}{c}", F.when(F.col("_rn") == 1, F.col(f"_carry.{c}"))
                             .otherwise(F.col(f"_w_{c}")))
    return out.drop("_bucket", "_rn", "_tail", "_carry", *[f"_w_{c}" for c in columns])
