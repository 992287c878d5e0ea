"""Sources read saved files back into the tables the jobs expect.

The files written here are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest

from netsift.plans import cli
from netsift.sources.api import read_api_responses
from netsift.sources.captures import read_capture_files
from netsift.sources.input_files import read_csv_table, read_list
from netsift.sources.tables import read_table
from tests.conftest import sf_dir


def test_read_capture_files(spark, tmp_path):
    folder = tmp_path / "caps" / "edge-1" / "show_ip_route_connected"
    folder.mkdir(parents=True)
    (folder / "20261101T000542.txt").write_bytes(
        b"C        192.0.2.0/24 is directly connected, Vlan10\r\n")
    caps = read_capture_files(spark, str(tmp_path / "caps"))
    row = caps.collect()[0]
    assert (row.device, row.command, row.captured_at) == (
        "edge-1", "show ip route connected", dt.datetime(2026, 11, 1, 0, 5, 42))
    routes = cli.connected_routes(caps).collect()
    assert [(r.interface, r.subnet) for r in routes] == [("Vlan10", "192.0.2.0/24")]


def test_read_api_responses(spark, tmp_path):
    path = tmp_path / "responses.jsonl"
    rows = [{"response_id": 1, "device": "cs-1", "endpoint": "ports", "fetched_at": "2026-11-01T00:00:00Z",
             "status_code": 200, "body": json.dumps({"ports": [{"id": "p1"}]})}]
    path.write_text("\n".join(json.dumps(r) for r in rows))
    df = read_api_responses(spark, str(path))
    assert df.collect()[0].body == '{"ports": [{"id": "p1"}]}'


def test_read_list_and_csv(spark, tmp_path):
    (tmp_path / "hosts.txt").write_text("edge-1\r\n\n  core-2 \n")
    items = read_list(spark, str(tmp_path / "hosts.txt"))
    assert [(r.pos, r.item) for r in items.orderBy("pos").collect()] == [(1, "edge-1"), (2, "core-2")]
    (tmp_path / "swaps.csv").write_text("from_device,to_device\na,b\n")
    assert read_csv_table(spark, str(tmp_path / "swaps.csv"), ["from_device"]).count() == 1
    with pytest.raises(ValueError):
        read_csv_table(spark, str(tmp_path / "swaps.csv"), ["serial"])


def test_declared_schema_is_enforced(spark):
    df = read_table(spark, sf_dir("sf0.001"), "auth_log")
    assert dict(df.dtypes)["timestamp"] == "timestamp"
    plan = df.where("username = 'x'").select("event_id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "ReadSchema: struct<event_id:bigint,username:string>" in plan


def test_read_nodes_from_saved_responses(spark):
    from pyspark.sql import Row

    from netsift.sources.api import read_nodes
    from netsift.sources.tables import API_RESPONSES
    body = json.dumps({"nodes": [
        {"id": "n1", "name": "CS-1", "model": "M", "runtime_status": {"connection_status": "connected",
                                                                      "change_delta": 61},
         "interfaces": [{"name": "net1", "ipv4_addr": "192.0.2.5"}]},
        {"id": "n2", "name": "cs-2", "interfaces": []}]})
    resp = spark.createDataFrame([Row(1, "lh", "nodes", dt.datetime(2026, 11, 1), 200, body)], API_RESPONSES)
    nodes = {r.id: r for r in read_nodes(resp).collect()}
    assert nodes["n1"].runtime_status.change_delta == 61
    assert nodes["n1"].interfaces[0].ipv4_addr == "192.0.2.5"
    assert nodes["n2"].interfaces == []
