"""Access audit: who authenticated where, and are the endpoints known assets.

Reads the authentication log and the two asset sources (the MAC records and
the configuration items). The asset dimension has one row per MAC, so looking
events up against it never multiplies events.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.functions.macs import is_canonical_mac, normalize_mac
from netsift.operators.joins import lookup
from netsift.operators.ordering import ordered_positions, previous_values, running_totals, time_bucket
from netsift.operators.selection import distinct_dealt, greatest_per_key

NOT_FOUND = "Not Found"
PLACEHOLDER_USERS = ["DUMMY", "ISEDUMMY"]
WIRELESS_SERVICE = "Wireless 802.1x"
ASSET_COLUMNS = ["cmdb_asset", "cmdb_status", "cmdb_class", "cmdb_location", "cmdb_url"]
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
AUDIT_EVENT_COLUMNS = ["event_id", "timestamp", "calling_station_id", "device_name", "nas_port_id",
                       "ise_node", "policy_set_name", "access_service", "authentication_method",
                       "authorization_rule", "authorization_profiles", "endpoint_profile"]
RECENT_COLUMNS = ["event_id", "timestamp", "calling_station_id", "username", "device_name",
                  "nas_port_id", "ise_node", "policy_set_name", "access_service",
                  "authentication_method", "authentication_protocol", "authorization_rule",
                  "authorization_profiles", "response_time"]


def utc_timestamp(text: str) -> Column:
    """A timestamp literal for a UTC wall-clock time 'YYYY-MM-DD HH:MM:SS'."""
    moment = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(moment.timestamp() * 1_000_000)))


def window_start(as_of: str, days: int) -> Column:
    """The exclusive lower bound of a look-back window of ``days`` before ``as_of``."""
    moment = datetime.strptime(as_of, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    micros = int(moment.timestamp() * 1_000_000) - days * 86_400 * 1_000_000
    return F.timestamp_micros(F.lit(micros))


def distinct_events(auth: DataFrame, dealt_by: Sequence[str] | None = None) -> DataFrame:
    """One row per event_id.

    Repeated deliveries of an event are identical rows, so a whole-row
    distinct over the projected columns removes them with a hash aggregate
    (combined map-side) instead of a sort-based first-value aggregate. With
    ``dealt_by``, a later join or window over these columns uses the same shuffle.
    """
    return auth.distinct() if dealt_by is None else distinct_dealt(auth, dealt_by)


def newest_first(df: DataFrame, name: str = "rank", bucket_seconds: int = 60) -> DataFrame:
    """Add a 1-based rank by timestamp descending, then event_id ascending."""
    order = [F.col("timestamp").desc(), F.col("event_id").asc()]
    return ordered_positions(df, [], order, time_bucket("timestamp", bucket_seconds),
                             name=name, bucket_desc=True)


def active_assets(assets: DataFrame, cmdb_ci: DataFrame) -> DataFrame:
    """Asset dimension: one active asset per upper-cased MAC with its location.

    Asset records join configuration items on the lower-cased name. Pairs need
    a MAC, a URL and a status that does not contain 'retired' in any case.
    Among several pairs of one MAC the greatest tuple wins, nulls lowest.
    """
    a = assets.where(F.col("mac").isNotNull() & F.col("cmdb_url").isNotNull()
                     & F.col("cmdb_status").isNotNull()
                     & ~F.lower("cmdb_status").contains("retired"))
    a = a.select(F.upper("mac").alias("mac"), F.col("asset_name").alias("cmdb_asset"),
                 "cmdb_status", "cmdb_class", "cmdb_url",
                 F.lower("asset_name").alias("_name_key"))
    ci = cmdb_ci.select(F.lower("name").alias("_name_key"),
                        F.col("location_dv").alias("cmdb_location"))
    pairs = a.join(ci, "_name_key", "inner")
    return greatest_per_key(pairs, ["mac"], ASSET_COLUMNS)


def wired_events(auth: DataFrame, as_of: str, days: int, prefix: str | None,
                 columns: Sequence[str] = AUDIT_EVENT_COLUMNS) -> DataFrame:
    """Wired, non-placeholder authentications of the look-back window.

    Keeps events strictly after ``as_of - days`` with a user other than the
    placeholders, a MAC, and a service other than wireless; with ``prefix``,
    only switches whose name starts with it. Comparisons are case-sensitive.
    Returns the distinct rows of ``columns``: one per event if event_id is among them.
    """
    cond = ((F.col("timestamp") > window_start(as_of, days))
            & F.col("username").isNotNull() & ~F.col("username").isin(PLACEHOLDER_USERS)
            & F.col("calling_station_id").isNotNull()
            & F.col("access_service").isNotNull()
            & (F.col("access_service") != WIRELESS_SERVICE))
    if prefix is not None:
        cond = cond & F.col("device_name").startswith(prefix)
    # Project before deduplicating: a distinct depends on every column it
    # sees, so only the report's columns may reach it for the scan to prune.
    return distinct_events(auth.where(cond).select(*columns))


def unknown_wired_events(auth: DataFrame, known_macs: DataFrame) -> DataFrame:
    """Wired, non-placeholder authentications whose valid MAC ``known_macs`` (mac, canonical) lacks.

    One row per event: event_id, mac (canonical), timestamp, switch and port.
    """
    mac = normalize_mac("calling_station_id")
    wired = auth.where(
        F.col("username").isNotNull() & ~F.col("username").isin(PLACEHOLDER_USERS)
        & (F.col("access_service") != WIRELESS_SERVICE) & is_canonical_mac(mac))
    events = distinct_events(wired.select("event_id", mac.alias("mac"), "timestamp",
                                          F.col("device_name").alias("switch"), F.col("nas_port_id").alias("port")))
    return events.join(known_macs, "mac", "left_anti")


def enrich(events: DataFrame, dimension: DataFrame, mac_col: str = "calling_station_id") -> DataFrame:
    """Add the five asset columns by exact MAC; a miss reads 'Not Found'."""
    return lookup(events, dimension, [mac_col], ["mac"], ASSET_COLUMNS, miss=NOT_FOUND)


def access_audit(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """The audit report: each kept event with its asset record, newest first."""
    enriched = enrich(events, dimension)
    ranked = newest_first(enriched)
    return ranked.select(
        "event_id", F.col("rank").cast("int").alias("rank"),
        F.date_format("timestamp", TIME_FORMAT).alias("timestamp"),
        "calling_station_id", F.col("device_name").alias("sw_name"),
        F.col("nas_port_id").alias("sw_port"), "ise_node", "policy_set_name", "access_service",
        F.col("authentication_method").alias("auth_method"),
        F.col("authorization_rule").alias("authz_rule"),
        F.col("authorization_profiles").alias("authz_profiles"),
        "endpoint_profile", *ASSET_COLUMNS)


def endpoint_audit(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row per distinct non-empty endpoint MAC of the events, with asset details."""
    macs = (events.where(F.col("calling_station_id").isNotNull()
                         & (F.col("calling_station_id") != ""))
            .select(F.col("calling_station_id").alias("mac")).distinct())
    return enrich(macs, dimension, "mac").select("mac", *ASSET_COLUMNS)


def recent_auth_report(auth: DataFrame, as_of: str, days: int = 10) -> DataFrame:
    """All non-'DUMMY' authentications of the window, every switch and service."""
    kept = auth.where((F.col("timestamp") > window_start(as_of, days))
                      & F.col("username").isNotNull() & (F.col("username") != "DUMMY"))
    ranked = newest_first(distinct_events(kept.select(*RECENT_COLUMNS)))
    return ranked.select(
        "event_id", F.col("rank").cast("int").alias("rank"),
        F.date_format("timestamp", TIME_FORMAT).alias("timestamp"),
        "calling_station_id", "username", "device_name", "nas_port_id", "ise_node",
        "policy_set_name", "access_service",
        F.col("authentication_method").alias("auth_method"),
        F.col("authentication_protocol").alias("auth_protocol"),
        F.col("authorization_rule").alias("authz_rule"),
        F.col("authorization_profiles").alias("authz_profiles"),
        "response_time")


def auth_mac_enrichment(auth: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every distinct event with its asset columns; the event count is unchanged."""
    events = distinct_events(auth.select("event_id", "calling_station_id"))
    return enrich(events, dimension).select("event_id", "calling_station_id", *ASSET_COLUMNS)


def auth_newest_first(auth: DataFrame) -> DataFrame:
    """Distinct events with their rank by time, newest first, ties by event_id."""
    events = distinct_events(auth.select("event_id", "timestamp"))
    return newest_first(events).select("event_id", "timestamp", F.col("rank").cast("long"))


def auth_endpoint_macs(auth: DataFrame) -> DataFrame:
    """Distinct non-empty endpoint MACs, each with its number of distinct events."""
    macs = auth.where(F.col("calling_station_id").isNotNull()
                      & (F.col("calling_station_id") != ""))
    return macs.groupBy(F.col("calling_station_id").alias("mac")).agg(
        F.countDistinct("event_id").alias("events"))


def normalized_auth_macs(auth: DataFrame) -> DataFrame:
    """Each distinct raw MAC with its canonical colon form and a validity flag."""
    raw = auth.where(F.col("calling_station_id").isNotNull()).select(
        F.col("calling_station_id").alias("raw")).distinct()
    mac = normalize_mac("raw")
    return raw.select("raw", mac.alias("mac"), is_canonical_mac(mac).alias("valid"))


def unknown_endpoints_by_switch(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per switch, distinct endpoints of the window and how many lack an asset."""
    pairs = events.select("device_name", "calling_station_id").distinct()
    known = dimension.select(F.col("mac").alias("calling_station_id")).distinct()
    flagged = lookup(pairs, known.withColumn("_known", F.lit(True)),
                     ["calling_station_id"], ["calling_station_id"], ["_known"])
    out = flagged.groupBy("device_name").agg(
        F.count(F.lit(1)).alias("endpoints"),
        F.count_if(F.col("_known").isNull()).alias("unknown"))
    return out.select("device_name", "endpoints", "unknown",
                      (F.lit(100.0) * F.col("unknown") / F.col("endpoints")).alias("unknown_pct"))


def ingest_flags(auth: DataFrame) -> DataFrame:
    """One row per event_id with its number of copies and quarantine reason.

    An event is quarantined without a MAC (null or empty; checked first) or
    without a user.
    """
    per_event = auth.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("calling_station_id").alias("calling_station_id"),
        F.first("username").alias("username"))
    no_mac = F.col("calling_station_id").isNull() | (F.col("calling_station_id") == "")
    no_user = F.col("username").isNull()
    reason = F.when(no_mac, F.lit("no_mac")).when(no_user, F.lit("no_user"))
    return per_event.select("event_id", "copies", reason.isNotNull().alias("quarantined"),
                            reason.alias("reason"))


def auth_port_profiles(auth: DataFrame) -> DataFrame:
    """Per switch port (device_name, nas_port_id): distinct events and
    endpoints, how many authorization profiles it was given, the most given
    one (ties to the smaller text) and when it was first and last seen.
    A port given more than one profile is flagged as flapping.

    Copies of an event count once. Every figure is a grouped aggregate that
    combines map-side, so a port with a third of all events is spread over
    all tasks before its one output row is formed.
    """
    events = distinct_events(auth.where(F.col("device_name").isNotNull()
                                        & F.col("nas_port_id").isNotNull()).select(
        "event_id", "timestamp", "calling_station_id", "device_name", "nas_port_id",
        "authorization_profiles"))
    port = ["device_name", "nas_port_id"]
    # Per (port, profile) first, then per port: plain aggregates that combine
    # map-side, with no row expansion for the distinct counts.
    per_profile = events.groupBy(*port, F.col("authorization_profiles").alias("p")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"))
    totals = per_profile.groupBy(*port).agg(
        F.sum("_n").alias("events"), F.count("p").alias("profiles"),
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"),
        F.min(F.when(F.col("p").isNotNull(), F.struct((-F.col("_n")).alias("neg"), "p"))).alias("_t"))
    mac = F.col("calling_station_id")
    endpoints = events.where(mac != "").select(*port, mac).distinct().groupBy(*port).agg(
        F.count(F.lit(1)).alias("endpoints"))
    totals = totals.join(endpoints, port, "left").withColumn(
        "endpoints", F.coalesce("endpoints", F.lit(0)))
    return totals.select(*port, F.col("events").cast("long"), F.col("endpoints").cast("long"),
                         F.col("profiles").cast("long"), F.col("_t.p").alias("top_profile"),
                         (-F.col("_t.neg")).cast("long").alias("top_profile_events"),
                         "first_seen", "last_seen", (F.col("profiles") > 1).alias("flapping"))


def endpoint_port_moves(auth: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Authentications of an endpoint MAC on another switch port than its
    previous authentication: moved, re-patched or cloned devices.

    Distinct events with a non-empty MAC, a switch and a port, per exact MAC
    in (timestamp, event_id) order. The previous event comes from time
    buckets (see previous_values), so a MAC that authenticates all day is
    handled by many tasks.
    """
    kept = auth.where(
        F.col("calling_station_id").isNotNull() & (F.col("calling_station_id") != "")
        & F.col("device_name").isNotNull() & F.col("nas_port_id").isNotNull()).select(
        "event_id", "timestamp", "calling_station_id", "device_name", "nas_port_id")
    # Copies of an event share its MAC and time, so one shuffle by (MAC,
    # bucket) serves both the de-duplication and the ordered window.
    bucket = time_bucket("timestamp", bucket_seconds)
    events = kept.withColumn("_b", bucket).repartition("calling_station_id", "_b").distinct()
    paired = previous_values(events, ["calling_station_id"], ["timestamp", "event_id"],
                             F.col("_b"), ["device_name", "nas_port_id"]).drop("_b")
    moved = paired.where(F.col("prev_device_name").isNotNull() & (
        (F.col("device_name") != F.col("prev_device_name"))
        | (F.col("nas_port_id") != F.col("prev_nas_port_id"))))
    return moved.select(F.col("calling_station_id").alias("mac"), "event_id",
                        F.col("timestamp").alias("moved_at"),
                        F.col("prev_device_name").alias("old_switch"),
                        F.col("prev_nas_port_id").alias("old_port"),
                        F.col("device_name").alias("new_switch"),
                        F.col("nas_port_id").alias("new_port"))


def auth_failure_streaks(auth: DataFrame, results: DataFrame, min_failures: int = 2) -> DataFrame:
    """Runs of failed wired authentications of an endpoint on one switch port,
    uninterrupted by a success, to find misconfigured supplicants.

    Events without a result are ignored. A run and the success that ends it
    share the number of successes before them, which running totals count over time
    buckets, so a port that authenticates all day is handled by many tasks. Ports with
    fewer than ``min_failures`` failures in all have no run and are left out early.
    """
    named = [F.col(c) != "" for c in ("calling_station_id", "device_name", "nas_port_id")]
    wired = auth.where(~F.col("username").isin(PLACEHOLDER_USERS) & (F.col("access_service") != WIRELESS_SERVICE)
                       & named[0] & named[1] & named[2])
    port = ["mac", "switch", "port"]
    # The totals' join needs these columns filled. Saying so here lets both of its sides read one shuffle.
    events = wired.select(
        "event_id", "timestamp", normalize_mac("calling_station_id").alias("mac"),
        F.lower("device_name").alias("switch"), F.col("nas_port_id").alias("port")).where(
        "mac IS NOT NULL AND switch IS NOT NULL AND port IS NOT NULL")
    outcomes = distinct_dealt(results.select("event_id", "passed", "failure_reason"), ["event_id"])
    # Copies of an event share its port and day, so one shuffle by both serves the de-duplication
    # and the running totals. With the columns in this order, so does one sort.
    tried = distinct_events(events.join(outcomes, "event_id").select(
        *port, time_bucket("timestamp", 86_400).alias("_day"), "timestamp", "event_id", "passed", "failure_reason"),
        [*port, "_day"])
    failed = F.when(~F.col("passed"), F.struct("timestamp", "event_id", "failure_reason"))
    enough = F.col("_failures") >= min_failures
    counted = running_totals(tried, port, [F.col("timestamp").asc(), F.col("event_id").asc()], F.col("_day"),
                             {"_passes": ("sum", F.col("passed").cast("int")),
                              "_failures": ("count", F.when(~F.col("passed"), 1))}, having=enough)
    # A success that fewer failures precede ends no run.
    runs = counted.where(~F.col("passed") | enough).groupBy(
        *port, (F.col("_passes") - F.col("passed").cast("int")).alias("_run")).agg(
        F.min(failed).alias("_first"), F.max(failed).alias("_last"), F.count(failed).alias("failures"),
        F.max(F.when(F.col("passed"), F.col("timestamp"))).alias("recovered_at"))
    return runs.where(F.col("failures") >= min_failures).select(
        *port, F.col("_first.event_id").alias("first_event_id"), F.col("_first.timestamp").alias("started_at"),
        F.col("_last.timestamp").alias("ended_at"), "failures",
        F.col("_last.failure_reason").alias("last_reason"), "recovered_at")


def auth_service_health(auth: DataFrame, results: DataFrame) -> DataFrame:
    """Load, failure rate and response times of each authentication server per UTC hour,
    to find overloaded or failing servers.

    Percentiles are times that occur: the least that so many of them don't exceed.
    """
    events = distinct_events(auth.select("event_id", "ise_node", "timestamp", "response_time"), ["event_id"])
    outcomes = distinct_dealt(results.select("event_id", "passed"), ["event_id"])
    tried = events.join(outcomes, "event_id", "left")
    known = F.count("passed")
    timed = "FILTER (WHERE NOT isnan(response_time))"
    return tried.groupBy("ise_node", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count("*").alias("events"), F.count_if(~F.col("passed")).alias("failed"),
        F.try_divide(100.0 * F.count_if(~F.col("passed")), known).alias("failed_pct"),
        *[F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY response_time) {timed}").alias(name)
          for share, name in ((0.5, "median_response"), (0.95, "p95_response"))])
