"""Scheduled runs: compute reports and write their outputs.

Each job reads the input tables under ``base_dir`` with their declared
schemas and writes under ``out_dir``. Report logic lives in
:mod:`netsift.plans`; these functions only decide what is written where.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from netsift import queries
from netsift.plans import access, changes, ledger, probes, topology
from netsift.sources.input_files import csv_line
from netsift.sources.sinks import append_csv, json_cells, write_csv, write_named_tables, write_text_by
from netsift.sources.tables import read_table


def access_reports(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the access audit and the endpoint audit side by side.

    Both come from the same filtered events, which are computed once and
    kept for the two writes.
    """
    auth = read_table(spark, base_dir, "auth_log")
    events = access.wired_events(auth, queries.AUDIT_AS_OF, queries.AUDIT_DAYS,
                                 queries.AUDIT_PREFIX).persist()
    dim = queries.active_assets(spark, base_dir)
    try:
        return write_named_tables({
            "access_audit": access.access_audit(events, dim),
            "endpoint_audit": access.endpoint_audit(events, dim),
        }, out_dir)
    finally:
        events.unpersist()


def recent_auth(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the ten-day authentication report as a named table."""
    return write_named_tables({"recent_auth_report": queries.recent_auth_report(spark, base_dir)},
                              out_dir)


def ingest_auth_log(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Load the authentication log: clean events by day, quarantined rows apart.

    Repeated deliveries are dropped first. Clean events are written
    partitioned by UTC day so later audits prune to their window.
    """
    auth = read_table(spark, base_dir, "auth_log")
    events = access.distinct_events(auth)
    no_mac = F.col("calling_station_id").isNull() | (F.col("calling_station_id") == "")
    no_user = F.col("username").isNull()
    reason = F.when(no_mac, F.lit("no_mac")).when(no_user, F.lit("no_user"))
    flagged = events.withColumn("reason", reason)
    clean = flagged.where(F.col("reason").isNull()).drop("reason").withColumn(
        "day", F.to_date("timestamp"))
    held = flagged.where(F.col("reason").isNotNull())
    return write_named_tables({"auth_events": clean, "auth_quarantine": held}, out_dir,
                              partition_by={"auth_events": ["day"]})


def capture_lines(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write numbered capture lines partitioned by command."""
    path = os.path.join(out_dir, "capture_lines")
    queries.capture_lines(spark, base_dir).write.mode("overwrite").partitionBy("command").parquet(path)
    return path


def config_archive(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write each device's latest usable running config as ordered text."""
    lines = queries.device_config_archive(spark, base_dir)
    return write_text_by(lines, os.path.join(out_dir, "configs"), "device", ["line_no"])


def relay_report(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the DHCP relay report as text, one folder per device."""
    rows = queries.dhcp_relay_report(spark, base_dir)
    text = rows.select("device", "interface", "line_no",
                       F.concat_ws(" ", "interface", "subnet", "line").alias("line"))
    return write_text_by(text, os.path.join(out_dir, "dhcp_relay_report"), "device",
                         ["interface", "line_no"])


def change_status_csv(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the per-device change status as CSV."""
    return write_csv(queries.change_status(spark, base_dir), os.path.join(out_dir, "change_status"))


def migrate_ledgers(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write one ledger per replacement device from the saved swap lists.

    Swap files lacking a required column are rejected whole and listed in
    ``rejected_swaps``.
    """
    from netsift.sources.input_files import rejected_files
    files = read_table(spark, base_dir, "input_files")
    rejected_files(files, "swaps", ["from_device", "to_device"]).write.mode("overwrite").parquet(
        os.path.join(out_dir, "rejected_swaps"))
    migrated = queries.ledger_migration(spark, base_dir)
    path = os.path.join(out_dir, "ledgers")
    migrated.write.mode("overwrite").partitionBy("device").parquet(path)
    return path


def node_inventory(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the console-server inventory as a named table."""
    return write_named_tables({"node_inventory": queries.node_inventory(spark, base_dir)}, out_dir)


def probe_summary_text(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the probe summary as text, one folder per run."""
    s = queries.probe_summary(spark, base_dir)
    line = F.format_string(
        "%s sent=%d ok=%d failed=%d loss=%.2f%% avg=%.2f min=%.2f max=%.2f high=%d high_avg=%.2f high_max=%.2f",
        "target", "sent", "ok_count", "failed", "loss_pct", "avg_ms", "min_ms", "max_ms",
        "high_count", "high_avg_ms", "high_max_ms")
    return write_text_by(s.select("run_id", "target", line.alias("line")),
                         os.path.join(out_dir, "probe_summary"), "run_id", ["target"])


def alert_log(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the alert log as ordered text, one folder per UTC day."""
    alerts = probes.probe_alerts(queries.probe_classification(spark, base_dir),
                                 queries.PROBE_THRESHOLD_MS)
    rows = probes.alert_log_by_day(alerts)
    return write_text_by(rows, os.path.join(out_dir, "alert_log"), "day", ["pos"])


def config_bundles(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write one bundle file per command plan list; folders have the percent-encoded list path."""
    rows = queries.render_config_bundle(spark, base_dir).withColumn("list", F.url_encode("list"))
    return write_text_by(rows, os.path.join(out_dir, "bundles"), "list", ["line_no"], one_file=True)


def session_catalog_csv(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the terminal-session catalog as one CSV file with a header.

    The catalog has one row per console server, so one file is bounded.
    """
    return write_csv(queries.session_catalog(spark, base_dir), os.path.join(out_dir, "session_catalog"),
                     single_file=True)


def vlan_endpoints(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the endpoint report with DNS names, one folder per VLAN."""
    path = os.path.join(out_dir, "vlan_endpoint_report")
    report = queries.vlan_endpoint_report(spark, base_dir)
    report.withColumn("vlan_dir", F.coalesce("vlan", F.lit(""))).write.mode("overwrite").partitionBy(
        "vlan_dir").parquet(path)
    return path


def ledger_tables(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the MAC ledger seed and the new sightings as named tables."""
    caps = read_table(spark, base_dir, "cli_captures")
    return write_named_tables({"mac_baseline": ledger.mac_baseline(caps),
                               "new_macs": ledger.new_macs(caps)}, out_dir)


def inventory_csv(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the inventory as CSV, with list cells as JSON text."""
    return write_csv(json_cells(queries.node_inventory(spark, base_dir)),
                     os.path.join(out_dir, "node_inventory_csv"))


def change_plans(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the command plan of every host list."""
    path = os.path.join(out_dir, "command_plan")
    changes.command_plan(read_table(spark, base_dir, "input_files")).write.mode("overwrite").parquet(path)
    return path


def network_health(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the fleet health reports side by side as named tables: helper
    drift, daily MACs per VLAN, port profiles and port moves, probe outages,
    daily latency percentiles (split by day) and config lines changed."""
    return write_named_tables({
        "relay_helper_drift": queries.relay_helper_drift(spark, base_dir),
        "mac_vlan_summary": queries.mac_vlan_summary(spark, base_dir),
        "auth_port_profiles": queries.auth_port_profiles(spark, base_dir),
        "endpoint_port_moves": queries.endpoint_port_moves(spark, base_dir),
        "probe_outages": queries.probe_outages(spark, base_dir),
        "probe_latency_daily": queries.probe_latency_daily(spark, base_dir),
        "config_changes": queries.config_changes(spark, base_dir),
    }, out_dir, partition_by={"probe_latency_daily": ["day"]})


def neighbor_report(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Append the links that the cumulative CSV report of neighbors doesn't hold yet."""
    links = topology.discovered_links(read_table(spark, base_dir, "cli_captures"))
    return append_csv(links, os.path.join(out_dir, "neighbors"), topology.LINK)


def merged_device_lists(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the distinct rows of all saved device lists as CSV without a header."""
    path = os.path.join(out_dir, "device_lists")
    queries.unique_csv_rows(spark, base_dir).select(csv_line("fields")).write.mode("overwrite").text(path)
    return path
