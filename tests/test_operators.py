"""Reusable operators checked against plain-Python versions on small inputs."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from netsift.operators import cooldown
from netsift.operators.cooldown import cooldown_fire

T0 = dt.datetime(2026, 11, 1, 0, 0, 0)


def _fire_by_hand(rows, cooldown_s):
    """Visit each key's events by (ts, id); keep those at least the cooldown
    after the last kept one."""
    kept = set()
    by_key = {}
    for key, ts, pid in rows:
        by_key.setdefault(key, []).append((ts, pid))
    for events in by_key.values():
        last = None
        for ts, pid in sorted(events):
            if last is None or (ts - last).total_seconds() >= cooldown_s:
                kept.add(pid)
                last = ts
    return kept


def _events(spark, seed):
    rng = random.Random(seed)
    rows = []
    pid = 0
    # One dense key (ties, sub-cooldown gaps, exact-cooldown gaps), two sparse
    # ones and a key spanning several time buckets.
    for key, n, spread in (("hot", 400, 900), ("a", 7, 60), ("b", 1, 10), ("long", 60, 7200)):
        for _ in range(n):
            pid += 1
            secs = rng.choice([rng.randrange(spread), rng.randrange(spread // 10 + 1) * 10])
            rows.append((key, T0 + dt.timedelta(seconds=secs, milliseconds=rng.choice([0, 0, 500])), pid))
    df = spark.createDataFrame(rows, "target string, ts timestamp, probe_id long")
    return rows, df.withColumn("run_id", F.lit("r1"))


@pytest.mark.parametrize("bucket_s, long_piece", [(3600, 6), (7, 0), (60, 2)])
@pytest.mark.parametrize("cooldown_s", [0.5, 10.0, 4000.0])
@pytest.mark.parametrize("seed", [1, 2])
def test_cooldown_matches_by_hand(spark, monkeypatch, cooldown_s, seed, bucket_s, long_piece):
    monkeypatch.setattr(cooldown, "BUCKET_US", bucket_s * 1_000_000)
    monkeypatch.setattr(cooldown, "LONG_PIECE", long_piece)
    rows, df = _events(spark, seed)
    got = cooldown_fire(df, ["run_id", "target"], "ts", "probe_id", cooldown_s)
    assert sorted(r.probe_id for r in got.collect()) == sorted(_fire_by_hand(rows, cooldown_s))
    assert set(got.columns) == set(df.columns)


def test_cooldown_chain_on_the_documented_example(spark):
    rows = [("t", T0 + dt.timedelta(seconds=s), i) for i, s in enumerate((0, 6, 10, 12, 19, 20))]
    df = spark.createDataFrame(rows, "target string, ts timestamp, probe_id long")
    got = cooldown_fire(df, ["target"], "ts", "probe_id", 10.0)
    assert sorted(r.probe_id for r in got.collect()) == [0, 2, 5]


def test_cooldown_over_a_long_unbroken_outage(spark):
    # An alert every 3 seconds for two days: no quiet time, many Arrow batches.
    df = spark.range(57_600).selectExpr("'t' AS target", "timestamp_seconds(1793491200 + id * 3) AS ts", "id AS probe_id")
    got = cooldown_fire(df, ["target"], "ts", "probe_id", 10.0)
    assert sorted(r.probe_id for r in got.collect()) == list(range(0, 57_600, 4))


def test_long_outage_is_spread_over_tasks(spark):
    df = spark.range(57_600).selectExpr("'t' AS target", "timestamp_seconds(1793491200 + id * 3) AS ts", "id AS probe_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small partitions stay apart
    try:
        fired = cooldown_fire(df, ["target"], "ts", "probe_id", 10.0)
        assert fired.groupBy(F.spark_partition_id()).count().count() == 4
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_due_times_after_a_bucket_match_by_hand():
    rng = random.Random(4)
    for _ in range(500):
        times = sorted(rng.randrange(100, 200) for _ in range(rng.randint(1, 40)))
        wait = rng.randint(1, 60)
        entry, leave = cooldown.due_after(np.array(times), 100, wait)
        for due in range(60, 100 + wait):
            expected = due
            for t in times:
                if t >= expected:
                    expected = t + wait
            at = int(np.searchsorted(entry, due))
            assert (leave[at] if at < len(entry) else due) == expected


def test_cooldown_applies_to_a_null_key(spark):
    rows = [(None, T0 + dt.timedelta(seconds=s), i) for i, s in enumerate((0, 5, 11))]
    df = spark.createDataFrame(rows, "target string, ts timestamp, probe_id long")
    got = cooldown_fire(df, ["target"], "ts", "probe_id", 10.0)
    assert sorted(r.probe_id for r in got.collect()) == [0, 2]


def test_size_check_bounds_rows_and_bytes(spark):
    from netsift.operators.joins import is_small
    df = spark.createDataFrame([(i, "x" * 50, [1, 2]) for i in range(10)], "id long, s string, a array<int>")
    assert is_small(df, max_rows=10, max_bytes=10_000)
    assert not is_small(df, max_rows=9, max_bytes=10_000)
    # 10 rows of 8 + 50 + len('[1,2]') bytes
    assert is_small(df, max_rows=10, max_bytes=630) and not is_small(df, max_rows=10, max_bytes=629)
    assert is_small(df.where("id < 0"))


def test_previous_values_match_by_hand(spark):
    from netsift.operators.ordering import previous_values
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c"]), rng.randrange(500), i, rng.choice(["p1", "p2", None]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t long, id long, v string")
    got = {r.id: r.prev_v for r in previous_values(
        df, ["k"], ["t", "id"], F.floor(F.col("t") / 37), ["v"]).collect()}
    want = {}
    for key in "abc":
        ordered = sorted((t, i, v) for k, t, i, v in rows if k == key)
        for n, (_, i, _) in enumerate(ordered):
            want[i] = ordered[n - 1][2] if n else None
    assert got == want


def test_lookup_beyond_the_broadcast_bound_shuffles_with_the_same_rows(spark):
    from netsift.operators.joins import lookup
    # One hot key holds a third of the facts; one key is missing from the dimension.
    facts = spark.createDataFrame([(i, "hot" if i % 3 == 0 else f"k{i % 7}") for i in range(300)],
                                  "id long, k string")
    dim = spark.createDataFrame([("hot", "H"), *[(f"k{i}", None if i == 2 else f"v{i}") for i in range(6)]],
                                "key string, v string")
    small = lookup(facts, dim, ["k"], ["key"], ["v"], miss="Not Found")
    big = lookup(facts, dim, ["k"], ["key"], ["v"], miss="Not Found", max_rows=0)
    assert "broadcast" in small._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "broadcast" not in big._jdf.queryExecution().optimizedPlan().toString().lower()
    rows = sorted(tuple(r) for r in small.collect())
    assert rows == sorted(tuple(r) for r in big.collect())
    got = dict((i, v) for i, _, v in rows)
    assert got[0] == "H" and got[13] == "Not Found" and got[2] is None and len(rows) == 300
