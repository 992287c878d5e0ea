"""Cooldown firing: an event fires when it comes at least a cooldown after
the last event that fired for its key.

Each decision depends on the one before, so no window function gives it. But an
event at least a cooldown after its predecessor always fires, whatever fired
before. Each key's history is cut at such quiet times into pieces that don't
depend on each other, and a task reads the sorted events of a piece in Arrow
batches, jumping from one firing to the next by binary search.

A piece that lasts for many hours, such as an unbroken outage, is read by many
tasks, one for each hour. For every hour, a short table says when the key may fire
again after the hour, depending on when it may on entry. Following these
tables from hour to hour gives each hour's entry time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Quiet times are looked for between the events of neighbouring buckets this wide.
BUCKET_US = 3600 * 1_000_000
# Pieces with more buckets than this are read bucket by bucket.
LONG_PIECE = 6
# A due time before all events: the first one fires.
AT_ONCE = -(1 << 62)


def _scan(cooldown_us: int):
    def fire(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, due = None, 0  # the piece being read, and when it may fire next
        for pdf in batches:
            pieces, times, entries = (pdf[c].to_numpy() for c in ("_piece", "_t", "_entry"))
            keep = np.zeros(len(pdf), dtype=bool)
            cuts = (np.flatnonzero(pieces[1:] != pieces[:-1]) + 1).tolist()
            for at, end in zip([0, *cuts], [*cuts, len(pdf)]):
                if at == end:
                    continue
                if pieces[at] != current:
                    current, due = pieces[at], entries[at]
                while (at := at + int(np.searchsorted(times[at:end], due))) < end:
                    keep[at] = True
                    due = times[at] + cooldown_us
            yield pdf[keep]
    return fire


def due_after(times: np.ndarray, start: int, cooldown_us: int) -> tuple[np.ndarray, np.ndarray]:
    """(entry, exit): when a key may fire after the sorted ``times`` of a bucket that begins at ``start``.

    A key that may fire from d on before the bucket may do so after it from the
    exit time of the first entry time that is at least d, or still from d on if there is none.
    """
    following = np.searchsorted(times, times + cooldown_us)
    last = np.where(following < len(times), following, np.arange(len(times)))
    while (last[last] != last).any():
        last = last[last]
    # The last firing was before the bucket, so a key waits for less than a cooldown of it.
    reached = slice(int(np.searchsorted(times, start + cooldown_us)) + 1)
    entry, leave = times[reached], times[last[reached]] + cooldown_us
    differs = np.append(leave[1:] != leave[:-1], True)
    return entry[differs], leave[differs]


def _bucket_entries(long: DataFrame, cooldown_us: int) -> DataFrame:
    """(_whole, _bucket, _entry): when each bucket's key may fire, for ``long`` pieces' events."""
    def table(pdf: pd.DataFrame) -> pd.DataFrame:
        bucket = int(pdf["_bucket"].iloc[0])
        entry, leave = due_after(np.sort(pdf["_t"].to_numpy()), bucket * BUCKET_US, cooldown_us)
        return pd.DataFrame({"_whole": pdf["_whole"].iloc[:1], "_bucket": bucket, "entry": [entry], "leave": [leave]})

    def follow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, due, entries = pdf.sort_values("_bucket"), AT_ONCE, []
        for entry, leave in zip(pdf["entry"], pdf["leave"]):
            entries.append(due)
            at = int(np.searchsorted(entry, due))
            due = int(leave[at]) if at < len(entry) else due
        return pd.DataFrame({"_whole": pdf["_whole"], "_bucket": pdf["_bucket"], "_entry": entries})

    tables = long.select("_whole", "_bucket", "_t").groupBy("_whole", "_bucket").applyInPandas(
        table, "_whole string, _bucket long, entry array<long>, leave array<long>")
    return tables.groupBy("_whole").applyInPandas(follow, "_whole string, _bucket long, _entry long")


def cooldown_fire(events: DataFrame, keys: Sequence[str], ts: str, tiebreak: str,
                  cooldown_s: float) -> DataFrame:
    """Rows of ``events`` that fire under a per-key cooldown.

    Events of a key are visited by (``ts``, ``tiebreak``); the first fires and
    a later one fires when its time is at least ``cooldown_s`` after the last
    one that fired. Events without a time never fire.
    """
    cooldown_us = int(round(cooldown_s * 1_000_000))
    if cooldown_us <= 0:
        return events
    timed = events.where(F.col(ts).isNotNull()).withColumn("_t", F.unix_micros(F.col(ts))).withColumn(
        "_bucket", F.floor(F.col("_t") / F.lit(BUCKET_US)))
    # One row per key and bucket: the first bucket after a quiet time opens a piece.
    order = Window.partitionBy(*keys).orderBy("_bucket")
    buckets = timed.groupBy(*keys, "_bucket").agg(F.min("_t").alias("_low"), F.max("_t").alias("_high"))
    quiet = F.col("_low") - F.lag("_high").over(order) >= cooldown_us
    opened = buckets.withColumn("_opens", F.when(quiet, F.col("_bucket"))).select(
        *keys, "_bucket", F.max("_opens").over(order).alias("_since"))
    pieces = opened.select(*keys, "_bucket", F.to_json(F.struct(*keys, "_since")).alias("_whole"),
                           (F.count("*").over(Window.partitionBy(*keys, "_since")) > LONG_PIECE).alias("_long"))
    entries = _bucket_entries(timed.join(pieces.where("_long"), [*keys, "_bucket"]), cooldown_us)
    pieces = pieces.join(entries, ["_whole", "_bucket"], "left")
    # Keys with a null part find no bucket; each stays in one piece.
    piece = F.to_json(F.struct(*keys, "_whole", F.when(F.col("_long"), F.col("_bucket")).alias("_part")))
    cut = timed.join(pieces, [*keys, "_bucket"], "left").select(
        *events.columns, "_t", F.coalesce("_entry", F.lit(AT_ONCE)).alias("_entry"), piece.alias("_piece"))
    ordered = cut.repartition("_piece").sortWithinPartitions("_piece", "_t", tiebreak)
    return ordered.mapInPandas(_scan(cooldown_us), cut.schema).drop("_t", "_entry", "_piece")
