"""Declared schemas of the input tables and a reader that enforces them.

Every job reads its inputs through :func:`read_table`, so a file whose columns
drift from the declared shape fails at the scan instead of deep in a plan, and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


AUTH_LOG = StructType(
    [StructField("event_id", LongType()), StructField("timestamp", TimestampType())]
    + _strings("calling_station_id", "username", "device_name", "nas_port_id", "ise_node",
               "policy_set_name", "access_service", "authentication_method",
               "authentication_protocol", "authorization_rule", "authorization_profiles",
               "endpoint_profile")
    + [StructField("response_time", DoubleType())]
)

ASSET_MACS = StructType(_strings("mac", "asset_name", "cmdb_status", "cmdb_url", "cmdb_class"))

CMDB_CI = StructType(_strings("name", "sys_class_name", "manufacturer_dv", "model_id_dv",
                              "install_status_dv", "location_dv", "location_region",
                              "u_secondary_support_group_dv"))

CONSOLE_NODES = StructType(
    _strings("id", "name", "mac_address", "firmware_version", "serial_number",
             "enrollment_bundle", "model")
    + [
        StructField("runtime_status", StructType([
            StructField("connection_status", StringType()),
            StructField("change_delta", LongType()),
        ])),
        StructField("cellhealth_runtime_status", StructType([StructField("status", StringType())])),
        StructField("interfaces", ArrayType(StructType(_strings("name", "ipv4_addr")))),
    ]
)

DHCP_NETWORKS = StructType(
    _strings("ref", "network", "network_view")
    + [
        StructField("options", ArrayType(StructType(_strings("name", "value")))),
        StructField("members", ArrayType(StructType(_strings("ipv4addr")))),
    ]
)

API_RESPONSES = StructType([
    StructField("response_id", LongType()),
    StructField("device", StringType()),
    StructField("endpoint", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("status_code", IntegerType()),
    StructField("body", StringType()),
])

CLI_CAPTURES = StructType([
    StructField("device", StringType()),
    StructField("command", StringType()),
    StructField("captured_at", TimestampType()),
    StructField("text", StringType()),
])

PING_RESULTS = StructType([
    StructField("run_id", StringType()),
    StructField("probe_id", LongType()),
    StructField("target", StringType()),
    StructField("ts", TimestampType()),
    StructField("return_code", IntegerType()),
    StructField("stdout", StringType()),
])

PUSH_TRANSCRIPTS = StructType([
    StructField("run_id", StringType()),
    StructField("device", StringType()),
    StructField("device_no", IntegerType()),
    StructField("seq", IntegerType()),
    StructField("command", StringType()),
    StructField("response", StringType()),
    StructField("error", StringType()),
])

SWITCH_ENDPOINTS = StructType(_strings("device", "interface", "vlan", "mac", "ip", "vendor",
                                       "description", "neighbour", "neighbour_model",
                                       "neighbour_capabilities"))

CONFIG_BUNDLES = StructType(_strings("bundle_id", "text"))

INPUT_FILES = StructType(_strings("path", "kind", "text"))

AUTH_RESULTS = StructType([
    StructField("event_id", LongType()),
    StructField("passed", BooleanType()),
    StructField("failure_reason", StringType()),
])

TRACE_RESULTS = StructType([
    StructField("trace_id", LongType()),
    StructField("run_id", StringType()),
    StructField("target", StringType()),
    StructField("ts", TimestampType()),
    StructField("reason", StringType()),
    StructField("output", StringType()),
])

SCHEMAS: dict[str, StructType] = {
    "auth_log": AUTH_LOG,
    "asset_macs": ASSET_MACS,
    "cmdb_ci": CMDB_CI,
    "console_nodes": CONSOLE_NODES,
    "dhcp_networks": DHCP_NETWORKS,
    "api_responses": API_RESPONSES,
    "cli_captures": CLI_CAPTURES,
    "ping_results": PING_RESULTS,
    "push_transcripts": PUSH_TRANSCRIPTS,
    "switch_endpoints": SWITCH_ENDPOINTS,
    "config_bundles": CONFIG_BUNDLES,
    "input_files": INPUT_FILES,
    "auth_results": AUTH_RESULTS,
    "trace_results": TRACE_RESULTS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a table under a data folder (a file or a folder of files)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
