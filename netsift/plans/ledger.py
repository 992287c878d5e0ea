"""MAC ledger: which MACs each switch has seen, since when, and where.

A poll is one (device, captured_at) with a saved MAC table; the tracking
capture of the same poll gives each MAC's IP. The ledger starts from each
switch's earliest poll and grows by MACs first seen in later polls; a MAC is
never forgotten, and one seen on another port or VLAN is not new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsift.functions.macs import normalize_mac
from netsift.operators.joins import checked_broadcast, lookup
from netsift.operators.selection import greatest_per_key
from netsift.plans.cli import MAC_TABLE, TRACKING, TRACKING_LINE, mac_table_rows, tracked_ips
from netsift.sources.captures import capture_lines, latest_ok, unique_captures

NO_IP = "Not_Found"
LEDGER_COLUMNS = ["device", "vlan", "mac", "type", "port", "ip", "first_seen", "is_new"]


def polls(captures: DataFrame) -> DataFrame:
    """Every (device, captured_at) that has a saved MAC table."""
    return unique_captures(captures, MAC_TABLE).select("device", "captured_at")


def poll_rows(captures: DataFrame) -> DataFrame:
    """Distinct MAC-table entries of every poll."""
    return mac_table_rows(captures).select("device", "captured_at", "vlan", "mac", "type",
                                           "port").distinct()


def with_ip(rows: DataFrame, captures: DataFrame) -> DataFrame:
    """Add the IP tracked for the MAC in the same poll, else 'Not_Found'."""
    ips = tracked_ips(captures).withColumnRenamed("ip", "_ip")
    out = rows.join(ips, ["device", "captured_at", "mac"], "left")
    return out.withColumn("ip", F.coalesce("_ip", F.lit(NO_IP))).drop("_ip")


def _ledger_rows(rows: DataFrame, is_new: bool) -> DataFrame:
    return rows.select("device", "vlan", "mac", "type", "port", "ip",
                       F.col("captured_at").alias("first_seen"), F.lit(is_new).alias("is_new"))


def first_listings(captures: DataFrame) -> DataFrame:
    """Rows of the first poll listing each (device, mac), flagged when that
    poll is not the device's earliest."""
    rows = poll_rows(captures)
    first = F.min("captured_at").over(Window.partitionBy("device", "mac"))
    firsts = rows.withColumn("_first", first).where(F.col("captured_at") == F.col("_first"))
    earliest = polls(captures).groupBy("device").agg(F.min("captured_at").alias("_base"))
    flagged = firsts.join(checked_broadcast(earliest), "device", "inner")
    return flagged.withColumn("_new", F.col("captured_at") != F.col("_base")).drop("_first", "_base")


def mac_baseline(captures: DataFrame) -> DataFrame:
    """Each switch's ledger seed: the entries of its earliest poll.

    Only the captures of that poll are parsed.
    """
    earliest = captures.where(F.col("command") == MAC_TABLE).groupBy("device").agg(
        F.min("captured_at").alias("captured_at"))
    first_poll = captures.where(F.col("command").isin(MAC_TABLE, TRACKING)).join(
        checked_broadcast(earliest), ["device", "captured_at"], "left_semi")
    return _ledger_rows(with_ip(poll_rows(first_poll), first_poll), False)


def new_macs(captures: DataFrame) -> DataFrame:
    """Entries of MACs first listed on a switch after its earliest poll."""
    fresh = first_listings(captures).where(F.col("_new"))
    return _ledger_rows(with_ip(fresh, captures), True)


def full_ledger(captures: DataFrame) -> DataFrame:
    """The whole ledger: seed plus every later first sighting."""
    both = first_listings(captures)
    rows = with_ip(both, captures)
    return rows.select("device", "vlan", "mac", "type", "port", "ip",
                       F.col("captured_at").alias("first_seen"), F.col("_new").alias("is_new"))


def mac_port_moves(captures: DataFrame) -> DataFrame:
    """MACs whose (vlan, port) changed between consecutive polls listing them once."""
    rows = poll_rows(captures)
    listing = rows.groupBy("device", "mac", "captured_at").agg(
        F.count(F.lit(1)).alias("_n"), F.first("vlan").alias("vlan"), F.first("port").alias("port"))
    w = Window.partitionBy("device", "mac").orderBy("captured_at")
    paired = listing.select(
        "device", "mac", "captured_at", "_n", "vlan", "port",
        F.lag("_n").over(w).alias("_pn"), F.lag("vlan").over(w).alias("old_vlan"),
        F.lag("port").over(w).alias("old_port"))
    moved = paired.where((F.col("_n") == 1) & (F.col("_pn") == 1)
                         & (~F.col("vlan").eqNullSafe(F.col("old_vlan"))
                            | ~F.col("port").eqNullSafe(F.col("old_port"))))
    return moved.select("device", "mac", F.col("captured_at").alias("moved_at"), "old_vlan",
                        "old_port", F.col("vlan").alias("new_vlan"), F.col("port").alias("new_port"))


def endpoint_locator(captures: DataFrame, ptr: DataFrame, assets: DataFrame) -> DataFrame:
    """Where each endpoint MAC was last seen, with its IP, DNS name and asset.

    MACs are compared in canonical colon form. The latest sighting per MAC is
    a max-of-struct aggregate, so a MAC seen everywhere costs one partial row
    per task before the shuffle.
    """
    rows = mac_table_rows(captures).where(F.col("vlan") != "All")
    rows = rows.withColumn("canon", normalize_mac("mac"))
    last = greatest_per_key(rows, ["canon"], ["captured_at", "device", "port", "vlan", "type"])
    ips = tracked_ips(captures).withColumn("canon", normalize_mac("mac"))
    ips = ips.groupBy("device", "captured_at", "canon").agg(F.max("ip").alias("ip"))
    located = last.join(ips, ["device", "captured_at", "canon"], "left")
    named = lookup(located, ptr, ["ip"], ["ip"], ["dns"])
    dim = assets.select(normalize_mac("mac").alias("canon"), "cmdb_asset").groupBy("canon").agg(
        F.max("cmdb_asset").alias("cmdb_asset"))
    out = lookup(named, dim, ["canon"], ["canon"], ["cmdb_asset"])
    return out.select(F.col("canon").alias("mac"), "device", "vlan", "port",
                      F.col("captured_at").alias("last_seen"), "ip", "dns", "cmdb_asset")


def swap_pairs(files: DataFrame) -> DataFrame:
    """Distinct (from_device, to_device) pairs of saved swap lists."""
    from netsift.sources.input_files import csv_rows
    rows = csv_rows(files, "swaps", ["from_device", "to_device"])
    return rows.select("from_device", "to_device").distinct()


def migrate_ledger(ledger: DataFrame, pairs: DataFrame) -> DataFrame:
    """Give each replacement switch its predecessor's ledger rows."""
    src = ledger.withColumnRenamed("device", "from_device")
    out = src.join(checked_broadcast(pairs), "from_device", "inner")
    return out.select("from_device", F.col("to_device").alias("device"), "vlan", "mac", "type",
                      "port", "ip", "first_seen", "is_new")


def mac_vlan_summary(captures: DataFrame) -> DataFrame:
    """Per switch, VLAN and UTC day: distinct MACs seen (canonical form), the
    most seen in one poll, and the switch's polls that day, to spot VLAN
    sprawl. VLAN 'All' (switch-internal entries) is left out.

    Every count is a grouped aggregate (distinct counts de-duplicate by key
    first), so a switch polled all day is counted by many tasks.
    """
    rows = mac_table_rows(captures).where(F.col("vlan") != "All").select(
        "device", "vlan", F.to_date("captured_at").alias("day"), "captured_at",
        normalize_mac("mac").alias("canon")).distinct()
    per_poll = rows.groupBy("device", "vlan", "day", "captured_at").agg(F.count(F.lit(1)).alias("_n"))
    peak = per_poll.groupBy("device", "vlan", "day").agg(F.max("_n").alias("peak"))
    seen = rows.groupBy("device", "vlan", "day").agg(F.count_distinct("canon").alias("macs"))
    day_polls = rows.groupBy("device", "day").agg(F.count_distinct("captured_at").alias("polls"))
    out = seen.join(peak, ["device", "vlan", "day"]).join(day_polls, ["device", "day"])
    return out.select("device", "vlan", "day", F.col("macs").cast("long"),
                      F.col("peak").cast("long"), F.col("polls").cast("long"))


def ip_conflicts(captures: DataFrame) -> DataFrame:
    """IP addresses that the switches' latest tracking tables give to several MACs."""
    lines = capture_lines(latest_ok(captures, TRACKING)).where(F.col("line").rlike(TRACKING_LINE))
    tracked = lines.select("device", F.regexp_extract("line", TRACKING_LINE, 2).alias("ip"),
                           normalize_mac(F.regexp_extract("line", TRACKING_LINE, 3)).alias("mac"))
    per_ip = tracked.groupBy("ip").agg(F.sort_array(F.collect_set("mac")).alias("macs"),
                                       F.sort_array(F.collect_set("device")).alias("switches"))
    return per_ip.where(F.size("macs") > 1)


def asset_last_seen(assets: DataFrame, auth: DataFrame, captures: DataFrame) -> DataFrame:
    """When and where each active asset last authenticated or stood in a MAC
    table, to find assets that are recorded but never connect.

    Both logs shrink to one row per MAC before they meet the assets.
    """
    logins = auth.where(F.col("calling_station_id").isNotNull()).groupBy(
        normalize_mac("calling_station_id").alias("_mac")).agg(F.max("timestamp").alias("last_auth"))
    listed = greatest_per_key(mac_table_rows(captures).withColumn("_mac", normalize_mac("mac")), ["_mac"],
                              ["captured_at", "device", "port"])
    seen = assets.withColumn("_mac", normalize_mac("mac")).join(logins, "_mac", "left").join(listed, "_mac", "left")
    return seen.select("mac", "cmdb_asset", "cmdb_location", "last_auth", F.col("captured_at").alias("last_listed"),
                       F.col("device").alias("switch"), "port",
                       F.greatest("last_auth", "captured_at").alias("last_seen"))
