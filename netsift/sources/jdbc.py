"""Relational sources (the authentication log, the CMDB) read over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_sql_table(spark: SparkSession, url: str, table_or_query: str, *,
                   properties: dict | None = None, partition_column: str | None = None,
                   lower_bound=None, upper_bound=None, num_partitions: int | None = None,
                   fetch_size: int = 10_000) -> DataFrame:
    """Scan a table or a query in parallel chunks, with column names lower-cased.

    ``table_or_query`` is a table name or a parenthesized query; filters and
    joins written in the query run in the database. With a partition column
    and bounds, Spark issues ``num_partitions`` range queries in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    if table_or_query.lstrip().startswith("("):
        reader = reader.option("dbtable", f"{table_or_query} q")
    else:
        reader = reader.option("dbtable", table_or_query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    df = reader.load()
    return df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in df.columns])
