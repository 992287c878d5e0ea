"""Diagnoses: what the traceroutes triggered by the monitor found."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.functions.text import lines_of, strip_cr

# A hop number, then '*' or an address with its time.
HOP = r"^\s*([0-9]+)\s+(?:\*|([0-9]+(?:\.[0-9]+){3})\s+([0-9]+(?:\.[0-9]+)?)\s+ms\b)"
HEADER_ADDRESS = r"(?m)^traceroute to [^\n]*?\(([^()\n]*)\)"


def trace_diagnoses(traces: DataFrame) -> DataFrame:
    """Per traceroute: whether it reached its target, the last hop that answered
    and the hop where latency rose most (the earliest of equal rises).

    A hop's rise is its time less that of the answering hop before it. Output
    without any answering hop, such as an error text, leaves these columns null.
    """
    hops = F.transform(F.filter(lines_of("output"), lambda x: x.rlike(HOP)), lambda x: F.struct(
        F.regexp_extract(x, HOP, 1).cast("int").alias("hop"),
        F.nullif(F.regexp_extract(x, HOP, 2), F.lit("")).alias("address"),
        F.nullif(F.regexp_extract(x, HOP, 3), F.lit("")).cast("decimal(18,6)").alias("ms")))
    found = traces.withColumn("_hops", F.array_sort(hops)).withColumn(
        "_answers", F.filter("_hops", lambda h: h["address"].isNotNull()))
    rises = F.transform("_answers", lambda h, i: F.struct(
        (h["ms"] - F.coalesce(F.get("_answers", i - 1)["ms"], F.lit(0))).alias("ms"),
        (-h["hop"]).alias("nearest"), h["address"].alias("address")))
    found = found.withColumn("_last", F.try_element_at("_answers", F.lit(-1))).withColumn(
        "_jump", F.array_max(rises))
    target = F.regexp_extract(strip_cr("output"), HEADER_ADDRESS, 1)
    return found.select(
        "trace_id", "run_id", "target", "ts", "reason", F.size("_hops").alias("hops"),
        F.col("_last.hop").alias("last_hop"), F.col("_last.address").alias("last_address"),
        F.coalesce(F.col("_last.address") == target, F.lit(False)).alias("reached"),
        (-F.col("_jump.nearest")).alias("jump_hop"), F.col("_jump.address").alias("jump_address"),
        F.col("_jump.ms").cast("double").alias("jump_ms"))
