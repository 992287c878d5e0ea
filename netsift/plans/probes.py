"""Reachability: classify saved ping results, summarize loss and latency,
raise alerts and decide when a diagnosis is due.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.operators.cooldown import cooldown_fire
from netsift.operators.ordering import ordered_positions, running_totals, time_bucket
from netsift.operators.selection import first_rows

DNS_ERROR_TEXT = "Ping request could not find host"
FAILED = "ICMP FAILED"
HIGH = "HIGH LATENCY"
KEY = ["run_id", "target"]


def classify_probes(raw: DataFrame) -> DataFrame:
    """One row per probe: status, ok flag and latency in milliseconds.

    'dns_error' when the output says the host is unknown, else 'unreachable'
    on a non-zero exit code, else 'reachable'. Latency is the number right
    after the first 'time=', null when absent (such as 'time<1ms') or not ok.
    Repeated deliveries are dropped after the output text is reduced to these.
    """
    out = F.col("stdout")
    status = (F.when(out.contains(DNS_ERROR_TEXT), F.lit("dns_error"))
              .when(F.col("return_code") != 0, F.lit("unreachable"))
              .otherwise(F.lit("reachable")))
    number = F.regexp_extract(out, r"(?s)^.*?time=([0-9]*\.?[0-9]*)", 1)
    latency = F.nullif(number, F.lit("")).try_cast("double")
    ok = F.col("status") == "reachable"
    return raw.select("probe_id", "run_id", "target", "ts", status.alias("status"),
                         latency.alias("_lat")).select(
        "probe_id", "run_id", "target", "ts", "status", ok.alias("ok"),
        F.when(ok, F.col("_lat")).alias("latency_ms")).distinct()


def _high(threshold_ms: float) -> Column:
    return F.col("latency_ms") > F.lit(threshold_ms)


def _totals(threshold_ms: float) -> dict[str, tuple[str, Column]]:
    """What a summary is made of: totals that can be merged, by name."""
    lat = F.col("latency_ms")
    high = F.when(_high(threshold_ms), lat)
    return {
        "sent": ("count", F.lit(1)), "ok_count": ("sum", F.col("ok").cast("long")),
        "lat_sum": ("sum", lat), "lat_count": ("count", lat), "lat_min": ("min", lat), "lat_max": ("max", lat),
        "high_count": ("count", high), "high_sum": ("sum", high), "high_max": ("max", high),
    }


def probe_totals(probes: DataFrame, by: list[str], threshold_ms: float = 100.0) -> DataFrame:
    """Mergeable loss and latency totals per ``by`` group."""
    return probes.groupBy(*by).agg(
        *[getattr(F, kind)(c).alias(name) for name, (kind, c) in _totals(threshold_ms).items()])


def merge_totals(totals: DataFrame, by: Sequence[str] = KEY) -> DataFrame:
    """One row of totals per ``by`` group, a run and target by default, from several."""
    return totals.groupBy(*by).agg(
        *[getattr(F, "sum" if kind == "count" else kind)(name).alias(name)
          for name, (kind, _) in _totals(0.0).items()])


def probe_summary(probes: DataFrame, threshold_ms: float = 100.0) -> DataFrame:
    """Loss and latency statistics per run and target."""
    return summary_of_totals(probe_totals(probes, KEY, threshold_ms))


def summary_of_totals(totals: DataFrame, lead: str = "sent") -> DataFrame:
    """Final statistic columns from totals.

    ``lead`` is the count column reported first ('sent', or 'n' for
    running summaries, where n is the number of probes so far).
    """
    sent, ok, high = F.col("sent"), F.col("ok_count"), F.col("high_count")

    def or_zero(value: Column, name: str) -> Column:
        return F.coalesce(value, F.lit(0.0)).alias(name)

    return totals.select(
        *KEY, sent.alias(lead), ok, (sent - ok).alias("failed"), ((sent - ok) / sent * 100.0).alias("loss_pct"),
        or_zero(F.try_divide("lat_sum", "lat_count"), "avg_ms"), or_zero(F.col("lat_min"), "min_ms"),
        or_zero(F.col("lat_max"), "max_ms"), high,
        or_zero(F.try_divide("high_sum", "high_count"), "high_avg_ms"), or_zero(F.col("high_max"), "high_max_ms"))


def running_probe_summary(probes: DataFrame, every: int = 100, threshold_ms: float = 100.0,
                          bucket_seconds: int = 60, before: DataFrame | None = None) -> DataFrame:
    """Cumulative statistics at every ``every``-th probe of each run and target.

    Running totals are computed per time bucket and carried across buckets,
    so a long-running target is numbered by many tasks, not one. ``before``
    holds the totals per run and target of probes older than all of ``probes``.
    """
    totals = _totals(threshold_ms)
    order = [F.col("ts").asc(), F.col("probe_id").asc()]
    run = running_totals(probes, KEY, order, time_bucket("ts", bucket_seconds), totals)
    if before is not None:
        run = run.join(before.select(*KEY, F.struct(*totals).alias("_before")), KEY, "left")
        zero = {"sum": F.lit(0), "count": F.lit(0)}
        merge = {"min": F.least, "max": F.greatest}
        run = run.select(*KEY, *[
            merge[kind](F.col(name), F.col(f"_before.{name}")).alias(name) if kind in merge
            else (F.coalesce(name, zero[kind]) + F.coalesce(f"_before.{name}", zero[kind])).alias(name)
            for name, (kind, _) in totals.items()])
    return summary_of_totals(run.where(F.col("sent") % every == 0), "n")


def probe_alerts(probes: DataFrame, threshold_ms: float = 100.0) -> DataFrame:
    """Alert events: failed probes and latencies above the threshold, with a log line."""
    event = F.when(~F.col("ok"), F.lit(FAILED)).when(_high(threshold_ms), F.lit(HIGH))
    alerts = probes.select("probe_id", "run_id", "target", "ts", event.alias("event")).where(
        F.col("event").isNotNull())
    line = F.concat_ws(" - ", F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.col("target"),
                       F.col("event"))
    return alerts.withColumn("line", line)


def diagnostic_triggers(alerts: DataFrame, cooldown_s: float = 10.0, high_latency: bool = True,
                        failures: bool = True) -> DataFrame:
    """Alerts that make a diagnosis due: per run and target, at least the
    cooldown after the last alert that fired. Both reasons share one clock."""
    reasons = ([HIGH] if high_latency else []) + ([FAILED] if failures else [])
    chosen = alerts.where(F.col("event").isin(reasons)).select(
        "probe_id", "run_id", "target", "ts", F.col("event").alias("reason"))
    return cooldown_fire(chosen, KEY, "ts", "probe_id", cooldown_s)


def retry_history(probes: DataFrame, retries: int = 3) -> DataFrame:
    """Attempts per run and target up to the first success, at most retries + 1.

    Only the first ``retries + 1`` probes of a target are needed; the limited
    window is cut map-side, so a target with millions of probes moves four rows.
    """
    order = [F.col("ts").asc(), F.col("probe_id").asc()]
    first = first_rows(probes, KEY, order, retries + 1, name="attempt")
    before = Window.partitionBy(*KEY).orderBy("attempt").rowsBetween(Window.unboundedPreceding, -1)
    prior_ok = F.coalesce(F.max(F.col("ok").cast("int")).over(before), F.lit(0))
    staged = first.withColumn("_prior_ok", prior_ok).where(F.col("_prior_ok") == 0)
    return staged.select(*KEY, F.col("attempt").cast("int"), "probe_id", "status",
                         F.col("ok").alias("succeeded"))


def probe_outages(probes: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Outages: maximal runs of consecutive failed probes of a run and target.

    Probes are ordered by (ts, probe_id). The running count of ok probes is
    the same for every failed probe between two ok ones, so it names the
    outage; the ok probe that ends it is the one whose running count is one
    more. Running counts come per time bucket (see running_totals), so a
    target that fails for days is counted by many tasks. recovered_at is
    null while the target is still down at the end of the data.
    """
    order = [F.col("ts").asc(), F.col("probe_id").asc()]
    counted = running_totals(probes, KEY, order, time_bucket("ts", bucket_seconds),
                             {"_oks": ("sum", F.col("ok").cast("long"))})
    failed = counted.where(~F.col("ok")).groupBy(*KEY, "_oks").agg(
        F.min(F.struct("ts", "probe_id")).alias("_first"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("failed"),
        F.count_if(F.col("status") == "dns_error").alias("dns_errors"))
    recovered = counted.where(F.col("ok")).select(
        *KEY, (F.col("_oks") - 1).alias("_oks"), F.col("ts").alias("recovered_at"))
    out = failed.join(recovered, [*KEY, "_oks"], "left")
    down = (F.unix_micros("recovered_at") - F.unix_micros("_first.ts")) / F.lit(1_000_000.0)
    return out.select(*KEY, F.col("_first.probe_id").alias("first_probe_id"),
                      F.col("_first.ts").alias("start_ts"), "end_ts",
                      F.col("failed").cast("long"), F.col("dns_errors").cast("long"),
                      "recovered_at", down.alias("down_s"))


def probe_latency_daily(probes: DataFrame) -> DataFrame:
    """Per run, target and UTC day: probes sent, loss, and the median, 95th
    and 99th percentile and maximum latency of the ok probes.

    Percentiles are exact and interpolate between neighbouring latencies. Spark counts each
    distinct latency map-side; one target has few in a day, as they are read in
    milliseconds.
    Latency columns are null on a day without a timed ok probe.
    """
    lat = F.col("latency_ms")
    day = probes.withColumn("day", F.to_date("ts"))
    agg = day.groupBy(*KEY, "day").agg(
        F.count(F.lit(1)).alias("sent"), F.count_if(F.col("ok")).alias("ok_count"),
        F.percentile(lat, F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99))).alias("_q"),
        F.max(lat).alias("max_ms"))
    return agg.select(*KEY, "day", F.col("sent").cast("long"), F.col("ok_count").cast("long"),
                      ((F.col("sent") - F.col("ok_count")) / F.col("sent") * 100.0).alias("loss_pct"),
                      F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                      F.col("_q")[2].alias("p99_ms"), "max_ms")


def alert_log_by_day(alerts: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """The alert log split by UTC day, each day's lines numbered in time order.

    Rows carry the alert event and its full log line; the text output per day
    holds the log lines in ``pos`` order.
    """
    dated = alerts.withColumn("day", F.to_date("ts"))
    order = [F.col("ts").asc(), F.col("probe_id").asc()]
    ranked = ordered_positions(dated, ["day"], order, time_bucket("ts", bucket_seconds), name="pos")
    return ranked.select("day", F.col("pos").cast("long"), "probe_id", "event", "line")


def down_times(probes: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """(run_id, target, start, end) of each time a target was down: from a failed probe to the next
    ok one, or to the target's last probe. DNS errors say nothing about the path and are ignored."""
    path = probes.where(F.col("status") != "dns_error").withColumn("_b", time_bucket("ts", bucket_seconds))
    order, oks = [F.col("ts").asc(), F.col("probe_id").asc()], F.col("ok").cast("long")
    within = Window.partitionBy(*KEY, "_b").orderBy(*order)
    # Running totals need a run and a target to go on from bucket to bucket. With the probes
    # that lack one set apart, both sides of the totals' join read one shuffle.
    named = F.col("run_id").isNotNull() & F.col("target").isNotNull()
    again = F.col("ok") & F.lag("ok", 1, False).over(within)
    counted = running_totals(path.where(named).withColumn("_again", again), KEY, order, F.col("_b"),
                             {"_oks": ("sum", oks)})
    unnamed = path.where(~named).withColumn("_again", F.lit(False)).withColumn(
        "_oks", F.sum(oks).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # An ok probe ends the failures that follow the ok one before it; right after an ok one it ends none.
    runs = counted.unionByName(unnamed).where("NOT _again").groupBy(
        *KEY, (F.col("_oks") - oks).alias("_run")).agg(
        F.min(F.when(~F.col("ok"), F.col("ts"))).alias("start"), F.max("ts").alias("end"))
    return runs.where("start < end").select(*KEY, "start", "end")


def shared_outages(probes: DataFrame, min_targets: int = 2, bucket_seconds: int = 3600) -> DataFrame:
    """Periods in which at least ``min_targets`` targets of a run were down at every instant, to
    tell a failed uplink or site from single failed devices."""
    down = down_times(probes)
    turns = down.select("run_id", F.inline(F.array(
        F.struct(F.col("start").alias("ts"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("ts"), F.lit(-1).alias("change")))))
    bucket, order = time_bucket("ts", bucket_seconds), [F.col("ts").asc()]
    levels = running_totals(turns.groupBy("run_id", "ts").agg(F.sum("change").alias("change")), ["run_id"], order, bucket,
                            {"level": ("sum", F.col("change"))})
    shared = F.col("level") >= min_targets
    opens = shared & (F.col("level") - F.col("change") < min_targets)
    numbered = running_totals(levels, ["run_id"], order, bucket, {"_period": ("sum", opens.cast("long"))})
    periods = numbered.where("_period > 0").groupBy("run_id", "_period").agg(
        F.min(F.when(shared, F.col("ts"))).alias("started_at"), F.min(F.when(~shared, F.col("ts"))).alias("ended_at"),
        F.max("level").cast("long").alias("peak"))

    def hours(start: str, end: str) -> Column:
        return F.explode(F.sequence(time_bucket(start, bucket_seconds), time_bucket(end, bucket_seconds))).alias("_hour")

    met = periods.select("*", hours("started_at", "ended_at")).join(
        down.select("run_id", "target", "start", "end", hours("start", "end")), ["run_id", "_hour"]).where(
        "start < ended_at AND end > started_at")
    return met.groupBy("run_id", "started_at", "ended_at", "peak").agg(
        F.sort_array(F.collect_set("target")).alias("targets"))
