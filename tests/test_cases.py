"""Hand-made cases for the parsing rules and edge cases.

All device names, addresses and outputs here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from netsift.functions.durations import render_seconds
from netsift.plans import cli, ledger, probes
from netsift.sources.captures import capture_lines, screen_captures
from netsift.sources.tables import CLI_CAPTURES, PING_RESULTS

T0 = dt.datetime(2026, 11, 1, 0, 0, 0)


def caps(spark, rows):
    return spark.createDataFrame([(d, c, T0 + dt.timedelta(seconds=s), t) for d, c, s, t in rows],
                                 CLI_CAPTURES)


RUNNING = "\r\n".join([
    "hostname edge-1", "!",
    "interface Vlan10", " ip address 192.0.2.1 255.255.255.0", " ip helper-address 198.51.100.5", "!",
    "interface Vlan20", " ip helper-address 198.51.100.6", "!",
    "interface Gi1/0/12", "!",
    "interface Gi1/0/13", " description old", "interface Gi1/0/13", " description new",
    "\tshutdown", " after tab",
])
ROUTES = "C        192.0.2.0/24 is directly connected, Vlan10\nL        192.0.2.1/32 is directly connected, Vlan10\n"


def test_config_blocks(spark):
    df = cli.config_blocks(caps(spark, [("edge-1", cli.RUNNING_CONFIG, 0, RUNNING)]))
    got = {r.key: r.lines for r in df.collect()}
    assert got["interface Vlan10"] == [" ip address 192.0.2.1 255.255.255.0", " ip helper-address 198.51.100.5"]
    assert got["interface Vlan20"] == [" ip helper-address 198.51.100.6"]
    assert got["interface Gi1/0/12"] == []
    # a repeated key keeps the later block, which a tab-indented line ends
    assert got["interface Gi1/0/13"] == [" description new"]


def test_svi_helpers_lists_helpers_without_address(spark):
    df = cli.svi_helpers(caps(spark, [("edge-1", cli.RUNNING_CONFIG, 0, RUNNING)]))
    got = {r.svi: r.entries for r in df.collect()}
    assert got == {
        "interface_Vlan10": ["ip address 192.0.2.1 255.255.255.0", "ip helper-address 198.51.100.5"],
        "interface_Vlan20": ["ip helper-address 198.51.100.6"],
    }


NEIGHBORS = "\n".join([
    "edge-1#show cdp neighbors detail", "-" * 25, "Device ID: core-1.example.com", "Entry address(es):",
    "  IP address: 192.0.2.2", "Platform: model X9,  Capabilities: Router Switch",
    "Management address(es):", "  IP address: 198.51.100.2", "-" * 25, "Device ID: phone-7",
])


def test_cdp_neighbors(spark):
    df = cli.cdp_neighbors(caps(spark, [("dev-a", cli.NEIGHBORS, 0, NEIGHBORS)]))
    got = sorted((r.local, r.neighbor, r.ip, r.platform, r.chunk_no) for r in df.collect())
    assert got == [("edge-1", "core-1.example.com", "198.51.100.2", "model X9", 1),
                   ("edge-1", "phone-7", "Not found", "Not found", 2)]


def test_single_lines(spark):
    c = caps(spark, [
        ("d", cli.BRIEF, 0, "Interface  IP-Address  OK? Method Status Protocol\n"
                            "Gi1/0/12  unassigned  YES unset  administratively down down\n"
                            "Vlan1  unassigned  YES unset  up  up"),
        ("d", cli.MAC_TABLE, 0, "Vlan Mac Address Type Ports\n All  0200.0000.00ff  STATIC  CPU\n"
                                "Total Mac Addresses for this criterion: 1"),
        ("d", cli.VLANS, 0, "VLAN Name Status Ports\n30   guest-wifi   active\n30   guest-two   active\n"
                            "                 Gi1/0/5"),
        ("d", cli.MEMORY, 0, "reserve P  00AA  400  100  300  300  300\nProcessor  X  0  5"),
        ("d", cli.TRACKING, 0, "Protocol IP Address MAC Address Interface\nARP 192.0.2.9  0200.0000.0009  Gi1/0/9"),
        ("d", cli.VERSION, 0, "Model : X\nSerial number                   : SN0042"),
        ("192.0.2.10", "nslookup 192.0.2.10", 0, "Name:  a.example.com\r\nAddress: 192.0.2.10"),
        ("192.0.2.11", "nslookup 192.0.2.11", 0, "Name:  a.example.net"),
    ])
    st = cli.interface_status(c).collect()
    assert [(r.interface, r.ip_address, r.status) for r in st] == [("Gi1/0/12", "unassigned", "administratively down")]
    mt = cli.mac_table_rows(c).collect()
    assert [(r.vlan, r.mac, r.type, r.port) for r in mt] == [("All", "0200.0000.00ff", "STATIC", "CPU")]
    assert cli.sorted_mac_table(c).count() == 0
    vt = cli.vlan_table(c).collect()
    assert [(r.vlan_id, r.vlan_name) for r in vt] == [(30, "guest-two")]
    mem = {r.pool: (r.total, r.used, r.used_pct) for r in cli.memory_usage(c).collect()}
    assert mem == {"reserve": (400, 100, 25.0), "Processor": (0, 5, None)}
    ti = cli.tracked_ips(c).collect()
    assert [(r.mac, r.ip) for r in ti] == [("0200.0000.0009", "192.0.2.9")]
    assert [r.serial for r in cli.device_serials(c).collect()] == ["SN0042"]
    ptr = {r.ip: r.dns for r in cli.ptr_records(c).collect()}
    assert ptr == {"192.0.2.10": "a.example.com", "192.0.2.11": "Not found"}


def test_capture_lines_and_screen(spark):
    c = caps(spark, [("d", "x", 0, "a\r\nb\n"), ("d", "y", 0, ""), ("d", "z", 0, "% Invalid input"),
                     ("d", "x", 0, "a\r\nb\n")])
    lines = sorted((r.command, r.line_no, r.line) for r in capture_lines(c.dropDuplicates()).collect())
    assert lines == [("x", 0, "a"), ("x", 1, "b"), ("x", 2, ""), ("y", 0, ""), ("z", 0, "% Invalid input")]
    status = {r.command: r.status for r in screen_captures(c).collect()}
    assert status == {"x": "ok", "y": "empty", "z": "invalid"}


def test_render_seconds(spark):
    df = spark.createDataFrame([(0,), (61,), (3600,), (86521,), (None,)], "s long")
    got = [r.t for r in df.select(render_seconds("s").alias("t")).collect()]
    assert got == ["0 seconds", "1 minute and 1 second", "1 hour, 0 minutes and 0 seconds",
                   "1 day, 0 hours, 2 minutes and 1 second", None]


def _pings(spark, rows):
    return spark.createDataFrame(
        [("r", i, "t", T0 + dt.timedelta(seconds=s), rc, out) for i, (s, rc, out) in enumerate(rows)],
        PING_RESULTS)


def test_probe_classification_and_summary(spark):
    raw = _pings(spark, [(0, 0, "Reply: time=50ms"), (1, 0, "Reply: time=100ms"), (2, 0, "Reply: time=150ms"),
                         (3, 0, "Reply: time<1ms"), (4, 1, "Request timed out."),
                         (5, 1, "Ping request could not find host t.")])
    cls = {r.probe_id: (r.status, r.ok, r.latency_ms) for r in probes.classify_probes(raw).collect()}
    assert cls[0] == ("reachable", True, 50.0) and cls[3] == ("reachable", True, None)
    assert cls[4] == ("unreachable", False, None) and cls[5] == ("dns_error", False, None)
    s = probes.probe_summary(probes.classify_probes(raw)).collect()[0]
    assert (s.sent, s.ok_count, s.failed, s.high_count) == (6, 4, 2, 1)
    assert s.avg_ms == 100.0 and s.high_avg_ms == 150.0


def test_cooldown_fires_at_0_10_20(spark):
    raw = _pings(spark, [(s, 1, "Request timed out.") for s in (0, 6, 10, 12, 19, 20)])
    alerts = probes.probe_alerts(probes.classify_probes(raw))
    fired = sorted(r.ts for r in probes.diagnostic_triggers(alerts, 10).collect())
    assert fired == [T0, T0 + dt.timedelta(seconds=10), T0 + dt.timedelta(seconds=20)]


def test_outages_are_runs_of_failed_probes(spark):
    raw = _pings(spark, [(0, 0, "time=5ms"), (1, 1, "Request timed out."),
                         (2, 1, "Ping request could not find host x."), (4, 0, "time=5ms"),
                         (5, 0, "time=6ms"), (9, 1, "Request timed out.")])
    got = sorted((r.first_probe_id, r.failed, r.dns_errors, r.down_s, r.recovered_at is None)
                 for r in probes.probe_outages(probes.classify_probes(raw)).collect())
    assert got == [(1, 2, 1, 3.0, False), (5, 1, 0, None, True)]


def test_endpoint_moves_follow_each_mac_across_hours(spark):
    from netsift.plans import access
    from netsift.sources.tables import AUTH_LOG
    base = {f.name: None for f in AUTH_LOG.fields}

    def event(i, hours, mac, switch, port):
        return {**base, "event_id": i, "timestamp": T0 + dt.timedelta(hours=hours),
                "calling_station_id": mac, "device_name": switch, "nas_port_id": port}
    rows = [event(1, 0, "M", "s1", "p1"), event(2, 5, "M", "s1", "p1"), event(2, 5, "M", "s1", "p1"),
            event(3, 30, "M", "s2", "p1"), event(4, 30.5, "N", "s1", "p1"), event(5, 31, "M", "s2", "p9"),
            event(6, 32, "", "s3", "p1"), event(7, 33, "N", None, "p1")]
    auth = spark.createDataFrame([tuple(r[f.name] for f in AUTH_LOG.fields) for r in rows], AUTH_LOG)
    got = sorted((r.mac, r.event_id, r.old_switch, r.old_port, r.new_switch, r.new_port)
                 for r in access.endpoint_port_moves(auth).collect())
    assert got == [("M", 3, "s1", "p1", "s2", "p1"), ("M", 5, "s2", "p1", "s2", "p9")]


def test_retry_history(spark):
    raw = _pings(spark, [(0, 1, "x"), (1, 1, "x"), (2, 0, "time=1ms"), (3, 0, "time=1ms")])
    p = probes.classify_probes(raw)
    assert probes.retry_history(p, 5).count() == 3
    assert probes.retry_history(p, 1).count() == 2


def test_running_summary_matches_prefix_summary(spark):
    raw = _pings(spark, [(s * 20, s % 3, f"time={s}ms") for s in range(40)])
    p = probes.classify_probes(raw)
    run = {r.n: r for r in probes.running_probe_summary(p, every=10, bucket_seconds=60).collect()}
    for n in (10, 20, 30, 40):
        want = probes.probe_summary(p.where(F.col("probe_id") < n)).collect()[0]
        got = run[n]
        assert (got.ok_count, got.failed, got.high_count) == (want.ok_count, want.failed, want.high_count)
        assert abs(got.avg_ms - want.avg_ms) < 1e-9 and got.max_ms == want.max_ms


def test_new_macs_ignores_moves_and_keeps_two_vlans(spark):
    c = caps(spark, [
        ("sw", cli.MAC_TABLE, 0, " 10  0200.0000.000a  DYNAMIC  Gi1/0/1"),
        ("sw", cli.MAC_TABLE, 300, " 10  0200.0000.000a  DYNAMIC  Gi1/0/2\n 10  0200.0000.000b  DYNAMIC  Gi1/0/3\n"
                                   " 20  0200.0000.000b  DYNAMIC  Gi1/0/3"),
    ])
    new = ledger.new_macs(c).collect()
    assert sorted((r.mac, r.vlan) for r in new) == [("0200.0000.000b", "10"), ("0200.0000.000b", "20")]
    assert all(r.is_new and r.ip == "Not_Found" for r in new)
    moves = ledger.mac_port_moves(c).collect()
    assert [(r.mac, r.old_port, r.new_port) for r in moves] == [("0200.0000.000a", "Gi1/0/1", "Gi1/0/2")]


def test_daily_latency_percentiles_are_within_rank_bounds(spark):
    import random
    rng = random.Random(3)
    rows = [(s * 30, 0 if rng.random() < 0.9 else 1, f"time={rng.randrange(1, 400)}ms") for s in range(2000)]
    rows += [(90_000, 0, "time<1ms")]  # a reply without a number: ok, no latency
    p = probes.classify_probes(_pings(spark, rows))
    got = {r.day: r for r in probes.probe_latency_daily(p).collect()}
    for d, r in got.items():
        lats = sorted(x.latency_ms for x in p.collect() if x.ts.date() == d and x.latency_ms is not None)
        n = len(lats)
        assert r.sent == sum(1 for x in p.collect() if x.ts.date() == d)
        if n == 0:
            assert r.p50_ms is None and r.max_ms is None
            continue
        assert r.max_ms == lats[-1]
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            lo = lats[max(0, int(q * n) - 2)]
            hi = lats[min(n - 1, int(q * n) + 1)]
            assert lo <= v <= hi, (d, q, v, lo, hi)
    assert len(got) == 2


def test_quoted_csv_fields(spark):
    from netsift.sources.input_files import csv_rows
    text = '"from_device","to_device"\n"sw1","a, ""b"""\nsw2, sw3\n'
    files = spark.createDataFrame([("p", "swaps", text)], "path string, kind string, text string")
    rows = csv_rows(files, "swaps", ["from_device", "to_device"]).orderBy("row_no").collect()
    assert [(r.from_device, r.to_device) for r in rows] == [("sw1", 'a, "b"'), ("sw2", "sw3")]
