"""Written outputs hold exactly what the reports return."""

import os

from pyspark.sql import functions as F

from netsift import jobs, queries
from tests.conftest import sf_dir
from tests.oracle import rows_of_spark

BASE = sf_dir("sf0.001")


def test_access_reports_round_trip(spark, tmp_path):
    paths = jobs.access_reports(spark, BASE, str(tmp_path))
    assert set(paths) == {"access_audit", "endpoint_audit"}
    back = spark.read.parquet(paths["access_audit"])
    assert rows_of_spark(back) == rows_of_spark(queries.access_audit(spark, BASE))
    back = spark.read.parquet(paths["endpoint_audit"])
    assert rows_of_spark(back) == rows_of_spark(queries.endpoint_audit(spark, BASE))


def test_ingest_splits_clean_and_quarantined(spark, tmp_path):
    paths = jobs.ingest_auth_log(spark, BASE, str(tmp_path))
    clean = spark.read.parquet(paths["auth_events"])
    held = spark.read.parquet(paths["auth_quarantine"])
    flags = queries.auth_log_ingest(spark, BASE)
    assert clean.count() == flags.where(~F.col("quarantined")).count()
    assert held.count() == flags.where(F.col("quarantined")).count()
    assert "day" in clean.columns
    assert clean.select("event_id").distinct().count() == clean.count()


def _text_by(spark, path, key):
    rows = spark.read.text(path).select(F.col(key).cast("string").alias("k"),
                                        F.input_file_name().alias("f"), "value").collect()
    out = {}
    for r in sorted(rows, key=lambda r: r.f):
        out.setdefault(r.k, []).append(r.value)
    return out


def test_config_archive_holds_lines_in_order(spark, tmp_path):
    path = jobs.config_archive(spark, BASE, str(tmp_path))
    written = _text_by(spark, path, "device")
    want = {}
    for r in queries.device_config_archive(spark, BASE).orderBy("device", "line_no").collect():
        want.setdefault(r.device, []).append(r.line)
    assert written == want


def test_alert_log_by_day_holds_lines_in_order(spark, tmp_path):
    path = jobs.alert_log(spark, BASE, str(tmp_path))
    written = _text_by(spark, path, "day")
    rows = queries.probe_alerts(spark, BASE).withColumn("day", F.to_date("ts"))
    want = {}
    for r in rows.orderBy("day", "ts", "probe_id").collect():
        want.setdefault(str(r.day), []).append(r.line)
    assert written == want


def test_ledgers_per_replacement_device(spark, tmp_path):
    path = jobs.migrate_ledgers(spark, BASE, str(tmp_path))
    back = spark.read.parquet(path)
    assert back.count() == queries.ledger_migration(spark, BASE).count()
    assert os.path.isdir(os.path.join(str(tmp_path), "rejected_swaps"))


def test_network_health_round_trip(spark, tmp_path):
    paths = jobs.network_health(spark, BASE, str(tmp_path))
    for name, path in paths.items():
        want = getattr(queries, name)(spark, BASE)
        back = spark.read.parquet(path).select(*want.columns)
        assert rows_of_spark(back) == rows_of_spark(want), name
