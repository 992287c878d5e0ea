"""Reports over small hand-made tables with expected rows written by hand.

All names, addresses, messages and credentials here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from netsift.plans import access, cli, ledger, probes, traces
from netsift.sources import tables
from netsift.sources.input_files import csv_line, csv_records, read_csv_table, read_list, unique_csv_rows

T0 = dt.datetime(2026, 11, 25, 0, 0, 0)
FILES = "path string, kind string, text string"


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def table(spark, schema, *rows):
    """A table from dicts; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def caps(spark, *rows):
    return spark.createDataFrame([(d, c, at(s), t) for d, c, s, t in rows], tables.CLI_CAPTURES)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def auth(spark, *events):
    base = {"username": "u", "access_service": "Wired", "calling_station_id": "AA:00:00:00:00:01",
            "device_name": "kel-1", "nas_port_id": "Gi1/0/1"}
    return table(spark, tables.AUTH_LOG, *[base | e for e in events])


def assets(spark):
    macs = table(spark, tables.ASSET_MACS,
                 {"mac": "aa:00:00:00:00:01", "asset_name": "PC1", "cmdb_status": "In use", "cmdb_url": "u1"},
                 {"mac": "AA:00:00:00:00:01", "asset_name": "pc2", "cmdb_status": "In use", "cmdb_url": "u2"},
                 {"mac": "AA:00:00:00:00:02", "asset_name": "PC1", "cmdb_status": "RETIRED - sold", "cmdb_url": "u"},
                 {"mac": "AA:00:00:00:00:03", "asset_name": "PC1", "cmdb_status": "In use"},
                 {"mac": None, "asset_name": "PC1", "cmdb_status": "In use", "cmdb_url": "u"},
                 {"mac": "AA:00:00:00:00:04", "asset_name": "unknown", "cmdb_status": "In use", "cmdb_url": "u"})
    items = table(spark, tables.CMDB_CI, {"name": "pc1", "sys_class_name": "c", "location_dv": "Hall"},
                  {"name": "PC2", "sys_class_name": "c"}, {"name": "PC2", "sys_class_name": "c", "location_dv": "Attic"})
    return access.active_assets(macs, items)


def test_active_assets_keep_the_greatest_active_pair(spark):
    assert [(r.mac, r.cmdb_asset, r.cmdb_location, r.cmdb_url) for r in assets(spark).collect()] == [
        ("AA:00:00:00:00:01", "pc2", "Attic", "u2")]


def test_access_reports(spark):
    log = auth(spark, {"event_id": 1, "timestamp": at(10)}, {"event_id": 1, "timestamp": at(10)},
               {"event_id": 2, "timestamp": at(20), "calling_station_id": "AA:00:00:00:00:09"},
               {"event_id": 3, "timestamp": at(10)},
               {"event_id": 4, "timestamp": at(30), "username": "DUMMY"},
               {"event_id": 5, "timestamp": at(30), "access_service": "Wireless 802.1x"},
               {"event_id": 6, "timestamp": at(30), "username": None},
               {"event_id": 7, "timestamp": at(30), "device_name": "KEL-1"},
               {"event_id": 8, "timestamp": at(-86_400 * 4)},  # exactly ten days before: outside
               {"event_id": 9, "timestamp": at(30), "calling_station_id": None})
    as_of = "2026-12-01 00:00:00"
    events = access.wired_events(log, as_of, 10, "kel")
    audit = access.access_audit(events, assets(spark)).orderBy("rank").collect()
    assert [(r.event_id, r.rank, r.timestamp, r.cmdb_asset, r.cmdb_class) for r in audit] == [
        (2, 1, "2026-11-25 00:00:20", "Not Found", "Not Found"),
        (1, 2, "2026-11-25 00:00:10", "pc2", None), (3, 3, "2026-11-25 00:00:10", "pc2", None)]
    macs = access.wired_events(log, as_of, 10, "kel", ["calling_station_id"])
    assert [(r[0], r[1]) for r in rows(access.endpoint_audit(macs, assets(spark)))] == [
        ("AA:00:00:00:00:01", "pc2"), ("AA:00:00:00:00:09", "Not Found")]
    everywhere = access.wired_events(log, as_of, 10, None, ["device_name", "calling_station_id"])
    assert rows(access.unknown_endpoints_by_switch(everywhere, assets(spark))) == [
        ("KEL-1", 1, 0, 0.0), ("kel-1", 2, 1, 50.0)]
    recent = access.recent_auth_report(log, as_of).orderBy("rank")
    assert [r.event_id for r in recent.collect()] == [5, 7, 9, 2, 1, 3]


def test_failure_streaks_end_at_a_success(spark):
    steps = [(1, 0, False), (2, 5, False), (3, 9, True), (4, 12, False), (5, 15, True),
             (6, 100_000, False), (8, 200_000, False), (7, 200_000, False)]
    log = auth(spark, *[{"event_id": i, "timestamp": at(s)} for i, s, _ in steps], {"event_id": 1, "timestamp": at(0)},
               {"event_id": 20, "timestamp": at(1), "nas_port_id": ""}, {"event_id": 21, "timestamp": at(1)},
               {"event_id": 9, "timestamp": at(7), "calling_station_id": "aa-00-00-00-00-01", "device_name": "KEL-1"})
    outcome = spark.createDataFrame([(i, ok, f"why {i}" if i != 8 else None) for i, _, ok in steps]
                                    + [(1, False, "why 1"), (9, False, "why 9"), (20, False, None)], tables.AUTH_RESULTS)
    key = ("AA:00:00:00:00:01", "kel-1", "Gi1/0/1")
    assert rows(access.auth_failure_streaks(log, outcome)) == [
        (*key, 1, at(0), at(7), 3, "why 9", at(9)), (*key, 6, at(100_000), at(200_000), 3, None, None)]


def test_failure_streaks_of_odd_rows(spark):
    def events(port, *steps):
        return [({"event_id": i, "timestamp": None if s is None else at(s), "nas_port_id": port}, (i, ok, f"why {i}"))
                for i, s, ok in steps]
    found = [*events("once", (1, 0, False), (2, 5, True)),
             *events("apart", (10, 0, False), (11, 5, True), (12, 90_000, False), (13, 90_001, None)),
             *events("days", (20, 0, True), (21, 5, False), (22, 90_000, False), (23, 180_000, True), (24, 180_001, True)),
             *events("undated", (30, None, False), (31, None, False), (32, None, True)),
             *events("partly", (40, None, False), (41, 5, False), (42, 9, True))]
    log = auth(spark, *[e for e, _ in found] * 2)
    outcome = spark.createDataFrame([r for _, r in found] * 3, tables.AUTH_RESULTS)
    key = ("AA:00:00:00:00:01", "kel-1")
    assert rows(access.auth_failure_streaks(log, outcome)) == [
        (*key, "days", 21, at(5), at(90_000), 2, "why 22", at(180_000)),
        (*key, "partly", 40, None, at(5), 2, "why 41", at(9)), (*key, "undated", 30, None, None, 2, "why 31", None)]
    assert [r.port for r in access.auth_failure_streaks(log, outcome, 1).where("failures = 1").collect()].count("apart") == 2
    assert rows(access.auth_failure_streaks(log.limit(0), outcome)) == []


def test_service_health_of_odd_rows(spark):
    nan = float("nan")
    found = [(1, "a", 0, 5.0), (2, "a", 9, 1.0), (3, "a", 10, None), (4, "a", 3_599, nan), (5, "a", 3_600, nan),
             (6, None, 0, 2.0), (7, "b", 0, 1.0), (7, "b", 1, 1.0), (8, "b", 0, 4.0)]
    log = auth(spark, *[{"event_id": i, "ise_node": n, "timestamp": at(s), "response_time": t} for i, n, s, t in found * 3])
    outcome = spark.createDataFrame([(1, True, None), (2, False, "x"), (2, False, "y"), (3, None, None), (5, None, None),
                                     (6, False, None), (7, True, None), (99, False, None)] * 2, tables.AUTH_RESULTS)
    assert rows(access.auth_service_health(log, outcome)) == [
        ("a", at(0), 4, 1, 50.0, 1.0, 5.0), ("a", at(3_600), 1, 0, None, None, None),
        ("b", at(0), 3, 0, 0.0, 1.0, 4.0), (None, at(0), 1, 1, 100.0, 2.0, 2.0)]
    assert rows(access.auth_service_health(log.limit(0), outcome)) == []


def test_shared_outages_of_odd_rows(spark):
    def target(name, first_id, *steps, run="r"):
        return [{"run_id": run, "probe_id": first_id + i, "target": name, "ts": None if s is None else at(s),
                 "return_code": int(not ok), "stdout": ""} for i, (s, ok) in enumerate(steps)]
    found = [*target("a", 0, (0, True), (5, True), (10, False), (70, False), (130, True), (131, True), (140, False)),
             *target("b", 10, (20, False), (30, True), (31, True), (65, False), (66, True), (None, False), (None, True)),
             *target(None, 20, (1, True), (2, True), (25, False), (26, True), (90, False), (100, True), (200, True)),
             *target("a", 30, (0, False), (9, True), run=None), *target("b", 40, (0, False), (9, True), run=None)]
    found = table(spark, tables.PING_RESULTS, *found, *found)
    assert sorted(rows(probes.shared_outages(probes.classify_probes(found)))) == [
        ("r", at(20), at(30), 3, ["a", "b"]), ("r", at(65), at(66), 2, ["a", "b"]), ("r", at(90), at(130), 2, ["a"])]
    assert rows(probes.shared_outages(probes.classify_probes(found.limit(0)))) == []


TABLE_LINE = "  10  {}  DYNAMIC  {}"


def test_assets_last_seen(spark):
    log = auth(spark, {"event_id": 1, "timestamp": at(50), "calling_station_id": "aa00.0000.0001", "username": None})
    c = caps(spark, ("sw1", cli.MAC_TABLE, 90, TABLE_LINE.format("aa00.0000.0001", "Gi1/0/2")),
             ("sw2", cli.MAC_TABLE, 90, TABLE_LINE.format("aa00.0000.0001", "Gi1/0/1")))
    known = assets(spark).unionByName(assets(spark).withColumn("mac", F.lit("AA:00:00:00:00:08")))
    assert rows(ledger.asset_last_seen(known, log, c)) == [
        ("AA:00:00:00:00:01", "pc2", "Attic", at(50), at(90), "sw2", "Gi1/0/1", at(90)),
        ("AA:00:00:00:00:08", "pc2", "Attic", None, None, None, None, None)]


def test_ip_conflicts_count_macs_not_switches(spark):
    def line(ip, mac):
        return f"Gi1/0/1  {ip}  {mac}  ACTIVE"
    c = caps(spark, ("a", cli.TRACKING, 0, line("10.0.0.1", "0200.0000.0009").replace("Gi1/0/1", "x")),
             ("b", cli.TRACKING, 0, "10 10.0.0.1 0200.0000.0001 x\n10 10.0.0.2 0200.0000.0002 x"),
             ("c", cli.TRACKING, 0, "10 10.0.0.2 0200.0000.0002 x\r\n"), ("b", cli.TRACKING, 60, "% Invalid input"))
    assert rows(ledger.ip_conflicts(c)) == [
        ("10.0.0.1", ["02:00:00:00:00:01", "02:00:00:00:00:09"], ["a", "b"])]


def neighbor(name, ip="192.0.2.9", platform="X, 1"):
    return f"{'-' * 25}\nDevice ID: {name}\nEntry address(es):\n  IP address: {ip}\nPlatform: {platform},  Capabilities: Switch\n"


def test_csv_rows_without_header(spark, tmp_path):
    text = 'a,b\r\n"x, ""y""\nz",\n\na,b\n""\n A,b'
    files = spark.createDataFrame([("p", "swaps", text), ("q", "swaps", "a,b"), ("r", "hosts", "a,b")], FILES)
    found = unique_csv_rows(files, "swaps")
    want = [(["a", "b"], 3), (['x, "y"\nz', ""], 1), ([""], 1), ([" A", "b"], 1)]
    assert rows(found) == sorted(want, key=repr)
    again = found.select(F.explode(csv_records(csv_line("fields"))).alias("f"))
    assert sorted(r.f for r in again.collect()) == sorted(f for f, _ in want)
    (tmp_path / "x.csv").write_text("a,1\nb,2\n")
    assert rows(read_csv_table(spark, str(tmp_path / "x.csv"), header=False)) == [("a", "1"), ("b", "2")]
    (tmp_path / "hosts.txt").write_text("sw1 sw2\n\n\tsw3\n")
    assert [r.item for r in read_list(spark, str(tmp_path / "hosts.txt"), words=True).orderBy("pos").collect()] == [
        "sw1", "sw2", "sw3"]


def test_trace_diagnoses(spark):
    head = "traceroute to h (10.0.0.9), 30 hops max\n"
    out = [head + " 1  10.0.0.1  1.100 ms\n 2  *\n 3  10.0.0.5  4.300 ms !H\n 4  10.0.0.9  7.5 ms\n", head + " 1  *\n", "timed out"]
    t = spark.createDataFrame([(i, "r", "h", at(i), "PING FAIL", o) for i, o in enumerate(out)], tables.TRACE_RESULTS)
    assert [r[5:] for r in rows(traces.trace_diagnoses(t))] == [
        (4, 4, "10.0.0.9", True, 3, "10.0.0.5", 3.2), (1, None, None, False, None, None, None),
        (0, None, None, False, None, None, None)]


def test_ledger_moves_to_replacements(spark):
    c = caps(spark, ("old", cli.MAC_TABLE, 0, TABLE_LINE.format("aa00.0000.0001", "Gi1/0/2")),
             ("old", cli.TRACKING, 0, "10 10.0.0.2 aa00.0000.0001 x"), ("old", cli.MAC_TABLE, 9, TABLE_LINE.format("aa00.0000.0002", "Gi1/0/3")))
    files = spark.createDataFrame([("p", "swaps", "from_device,to_device\nold,new\nold,new\nnone,x\n"), ("q", "swaps", "a,b\nold,y")], FILES)
    assert rows(ledger.migrate_ledger(ledger.full_ledger(c), ledger.swap_pairs(files))) == [
        ("old", "new", "10", "aa00.0000.0001", "DYNAMIC", "Gi1/0/2", "10.0.0.2", at(0), False),
        ("old", "new", "10", "aa00.0000.0002", "DYNAMIC", "Gi1/0/3", "Not_Found", at(9), True)]
    assert [r[2] for r in rows(ledger.mac_baseline(c))] == ["aa00.0000.0001"]


BRIEF_HEAD = "Interface IP-Address OK? Method Status Protocol\n"
