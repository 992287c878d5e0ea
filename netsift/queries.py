"""Named reports: one function per report, taking (spark, base_dir).

``base_dir`` is a folder holding the input tables (see
:mod:`netsift.sources.tables`). Each function reads what it needs and returns
the report as a DataFrame without running it; callers decide how to act.
Report parameters are the documented defaults of each report.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from netsift.plans import (
    access, cli, ledger, probes, traces,
)
from netsift.sources import captures, input_files
from netsift.session import scratch_path
from netsift.sources.sinks import append_csv, read_appended_csv
from netsift.sources.tables import read_table

# Audit window and site of the access reports.
AUDIT_AS_OF = "2026-12-01 00:00:00"
AUDIT_DAYS = 10
AUDIT_PREFIX = "kel"


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# --- access audit ---------------------------------------------------------

def active_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.active_assets(_t(spark, base_dir, "asset_macs"), _t(spark, base_dir, "cmdb_ci"))


def access_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    events = access.wired_events(_t(spark, base_dir, "auth_log"), AUDIT_AS_OF, AUDIT_DAYS,
                                 AUDIT_PREFIX)
    return access.access_audit(events, active_assets(spark, base_dir))


def endpoint_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    events = access.wired_events(_t(spark, base_dir, "auth_log"), AUDIT_AS_OF, AUDIT_DAYS,
                                 AUDIT_PREFIX, ["calling_station_id"])
    return access.endpoint_audit(events, active_assets(spark, base_dir))


def recent_auth_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.recent_auth_report(_t(spark, base_dir, "auth_log"), AUDIT_AS_OF, AUDIT_DAYS)


def auth_mac_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.auth_mac_enrichment(_t(spark, base_dir, "auth_log"), active_assets(spark, base_dir))


def auth_newest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.auth_newest_first(_t(spark, base_dir, "auth_log"))


def auth_endpoint_macs(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.auth_endpoint_macs(_t(spark, base_dir, "auth_log"))


def normalized_auth_macs(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.normalized_auth_macs(_t(spark, base_dir, "auth_log"))


def unknown_endpoints_by_switch(spark: SparkSession, base_dir: str) -> DataFrame:
    events = access.wired_events(_t(spark, base_dir, "auth_log"), AUDIT_AS_OF, AUDIT_DAYS, None,
                                 ["device_name", "calling_station_id"])
    return access.unknown_endpoints_by_switch(events, active_assets(spark, base_dir))


def auth_port_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.auth_port_profiles(_t(spark, base_dir, "auth_log"))


def endpoint_port_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.endpoint_port_moves(_t(spark, base_dir, "auth_log"))


def auth_failure_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.auth_failure_streaks(_t(spark, base_dir, "auth_log"), _t(spark, base_dir, "auth_results"))


def asset_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.asset_last_seen(active_assets(spark, base_dir), _t(spark, base_dir, "auth_log"),
                                  _t(spark, base_dir, "cli_captures"))


def auth_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.ingest_flags(_t(spark, base_dir, "auth_log"))


# --- saved command output -------------------------------------------------

def capture_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return captures.capture_lines(captures.unique_captures(_t(spark, base_dir, "cli_captures")))


def latest_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return captures.latest_captures(_t(spark, base_dir, "cli_captures"))


def screen_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return captures.screen_captures(_t(spark, base_dir, "cli_captures"))


def config_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return cli.config_blocks(_t(spark, base_dir, "cli_captures"))


def svi_helpers(spark: SparkSession, base_dir: str) -> DataFrame:
    return cli.svi_helpers(_t(spark, base_dir, "cli_captures"))


def connected_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return cli.connected_routes(_t(spark, base_dir, "cli_captures"))


def cdp_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    return cli.cdp_neighbors(_t(spark, base_dir, "cli_captures"))


def interface_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return cli.interface_status(_t(spark, base_dir, "cli_captures"))


def mac_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return cli.mac_table_rows(_t(spark, base_dir, "cli_captures"))


def sorted_mac_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return cli.sorted_mac_table(_t(spark, base_dir, "cli_captures"))


def vlan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return cli.vlan_table(_t(spark, base_dir, "cli_captures"))


def memory_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return cli.memory_usage(_t(spark, base_dir, "cli_captures"))


def tracked_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    return cli.tracked_ips(_t(spark, base_dir, "cli_captures"))


def ptr_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return cli.ptr_records(_t(spark, base_dir, "cli_captures"))


def device_serials(spark: SparkSession, base_dir: str) -> DataFrame:
    return cli.device_serials(_t(spark, base_dir, "cli_captures"))


def extract_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return cli.extract_records(_t(spark, base_dir, "cli_captures"), cli.BRIEF, cli.BRIEF_ROW,
                               cli.BRIEF_FIELDS)


def template_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return cli.template_inventory(_t(spark, base_dir, "cli_captures"))


def interface_netmasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return cli.interface_netmasks(_t(spark, base_dir, "cli_captures"))


def device_config_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    return cli.device_config_archive(_t(spark, base_dir, "cli_captures"))


# --- DHCP relays ----------------------------------------------------------


# --- MAC ledger -----------------------------------------------------------

def mac_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.mac_baseline(_t(spark, base_dir, "cli_captures"))


def new_macs(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.new_macs(_t(spark, base_dir, "cli_captures"))


def mac_vlan_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.mac_vlan_summary(_t(spark, base_dir, "cli_captures"))


def mac_port_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.mac_port_moves(_t(spark, base_dir, "cli_captures"))


def endpoint_locator(spark: SparkSession, base_dir: str) -> DataFrame:
    caps = _t(spark, base_dir, "cli_captures")
    return ledger.endpoint_locator(caps, cli.ptr_records(caps), active_assets(spark, base_dir))


def ip_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.ip_conflicts(_t(spark, base_dir, "cli_captures"))


def ledger_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    full = ledger.full_ledger(_t(spark, base_dir, "cli_captures"))
    return ledger.migrate_ledger(full, ledger.swap_pairs(_t(spark, base_dir, "input_files")))


# --- links between switches -----------------------------------------------


# --- console-server inventory and API responses ---------------------------

CATALOG_USERNAME = "netops"
CATALOG_ROOT = "Consoles"
FLATTEN_ENDPOINT = "ports"


# --- endpoint export ------------------------------------------------------


# --- configuration changes ------------------------------------------------


def unique_csv_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return input_files.unique_csv_rows(_t(spark, base_dir, "input_files"), "swaps")


# --- reachability ---------------------------------------------------------

PROBE_THRESHOLD_MS = 100.0
SUMMARY_EVERY = 100
COOLDOWN_S = 10.0
RETRIES = 3


def probe_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    return probes.classify_probes(_t(spark, base_dir, "ping_results"))


def probe_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return probes.probe_summary(probe_classification(spark, base_dir), PROBE_THRESHOLD_MS)


def running_probe_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return probes.running_probe_summary(probe_classification(spark, base_dir), SUMMARY_EVERY,
                                        PROBE_THRESHOLD_MS)


def probe_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    return probes.probe_outages(probe_classification(spark, base_dir))


def probe_latency_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return probes.probe_latency_daily(probe_classification(spark, base_dir))


def probe_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return probes.probe_alerts(probe_classification(spark, base_dir), PROBE_THRESHOLD_MS)


def diagnostic_triggers(spark: SparkSession, base_dir: str) -> DataFrame:
    return probes.diagnostic_triggers(probe_alerts(spark, base_dir), COOLDOWN_S)


def retry_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return probes.retry_history(probe_classification(spark, base_dir), RETRIES)


def trace_diagnoses(spark: SparkSession, base_dir: str) -> DataFrame:
    return traces.trace_diagnoses(_t(spark, base_dir, "trace_results"))


def alert_log_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return probes.alert_log_by_day(probe_alerts(spark, base_dir)).drop("line")


# --- fleet health and planning ---------------------------------------------

def auth_service_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.auth_service_health(_t(spark, base_dir, "auth_log"), _t(spark, base_dir, "auth_results"))


def shared_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    return probes.shared_outages(probe_classification(spark, base_dir))


# --- streaming forms ------------------------------------------------------
# Each runs its stream over everything available, into a fresh folder under
# the session's checkpoint folder, and returns what the sink then holds.

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    run = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    return os.path.join(run, "sink"), os.path.join(run, "checkpoint")
