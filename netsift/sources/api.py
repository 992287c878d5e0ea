"""Saved management-API responses stored as JSON Lines envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql.types import ArrayType, StructField, StructType

from netsift.sources.tables import API_RESPONSES


def read_api_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read envelopes ``{response_id, device, endpoint, fetched_at, status_code,
    body}``, one per line, where ``body`` is the response text of any shape."""
    return spark.read.schema(API_RESPONSES).option("mode", "PERMISSIVE").json(path)


def read_nodes(responses: DataFrame, endpoint: str = "nodes") -> DataFrame:
    """Unnest saved node-list responses into one typed row per enrolled node.

    Each response body is ``{"nodes": [ ... ]}``; a node is shaped like a
    row of ``console_nodes``. The latest response of each device wins when a
    node id appears in several.
    """
    from pyspark.sql import functions as F

    from netsift.operators.selection import latest_per_key
    from netsift.sources.tables import CONSOLE_NODES

    body = F.from_json("body", StructType([StructField("nodes", ArrayType(CONSOLE_NODES))]))
    rows = (responses.where((F.col("endpoint") == endpoint) & (F.col("status_code") == 200))
            .select("fetched_at", "response_id", F.explode(body["nodes"]).alias("n")))
    nodes = rows.select("fetched_at", "response_id", "n.*").where(F.col("id").isNotNull())
    latest = latest_per_key(nodes, ["id"], ["fetched_at", "response_id"],
                            [c for c in CONSOLE_NODES.names if c != "id"])
    return latest.select(*CONSOLE_NODES.names)
