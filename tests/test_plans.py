"""Plan checks: what Spark will run for the batch reports.

- No row-at-a-time Python anywhere, and Arrow-batched Python only in the
  cooldown scan.
- Nothing is gathered into one partition except small per-bucket totals.
- Filters and column pruning reach the Parquet scan.
"""

import inspect
import re

import pytest

from netsift import queries
from tests.conftest import sf_dir

BASE = sf_dir("sf0.001")
BATCH = sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
               if fn.__module__ == queries.__name__ and not name.startswith(("_", "stream_"))
               and list(inspect.signature(fn).parameters) == ["spark", "base_dir"])
PYTHON_ALLOWED = {"diagnostic_triggers"}


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_plan_stays_in_the_jvm_and_partitioned(spark, name):
    plan = executed_plan(getattr(queries, name)(spark, BASE))
    assert "BatchEvalPython" not in plan
    if name not in PYTHON_ALLOWED:
        assert "MapInPandas" not in plan and "ArrowEvalPython" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = " ".join(lines[i + 1:i + 4])
            assert "HashAggregate" in below and "_bucket" in below, (name, line)


def test_audit_scan_is_pruned_and_filtered(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = executed_plan(queries.access_audit(spark, BASE))
    scan = [ln for ln in plan.splitlines() if "auth_log" in ln and "FileScan" in ln]
    assert scan
    text = scan[0]
    assert "GreaterThan(timestamp" in text and "StringStartsWith(device_name,kel)" in text
    read = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "authentication_protocol" not in read and "response_time" not in read


def test_hot_key_lookups_are_broadcast(spark):
    plan = executed_plan(queries.auth_mac_enrichment(spark, BASE))
    assert "BroadcastHashJoin" in plan


@pytest.fixture
def large_joins(spark):
    """Joins as they are planned for tables that are too large for a broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def scans_and_shuffles(df) -> tuple[int, int]:
    """How many there are in the plan as it ran, where repeated parts read the first one's shuffle."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return plan.count("FileScan"), len(re.findall(r"(?<!, )\bExchange ", plan))


def test_failure_streaks_shuffle_each_table_once(spark, large_joins):
    # Both tables by event, events by port and day, the days' totals twice, and the runs.
    assert scans_and_shuffles(queries.auth_failure_streaks(spark, BASE)) == (2, 6)


def test_shared_outages_classify_probes_once(spark, large_joins):
    scans, _ = scans_and_shuffles(queries.shared_outages(spark, BASE))
    assert scans == 1


def test_service_health_shuffles_each_table_once(spark, large_joins):
    # Both tables by event, and the hours' totals.
    assert scans_and_shuffles(queries.auth_service_health(spark, BASE)) == (2, 3)
