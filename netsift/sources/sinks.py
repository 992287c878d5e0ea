"""Writers for report outputs: named tables, per-key text files and CSV."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_named_tables(tables: dict[str, DataFrame], out_dir: str,
                       partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write several reports side by side, one Parquet folder per name."""
    paths = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        writer = df.write.mode("overwrite")
        keys = (partition_by or {}).get(name)
        if keys:
            writer = writer.partitionBy(*keys)
        writer.parquet(path)
        paths[name] = path
    return paths


def write_text_by(df: DataFrame, path: str, key: str, order: list[str],
                  line: str = "line", partitions: int | None = None, one_file: bool = False) -> str:
    """Write ordered text lines, one output folder per value of ``key``.

    Rows are range-partitioned on (key, order) and sorted within partitions,
    so a key's lines may span several part files (no key is forced into one
    task) and reading a key's part files in name order gives its lines in
    ``order``. With ``one_file`` each key's lines stand in a single file, written
    by one task; use it only for keys with few lines, such as one saved file.
    """
    cols = [key, *order]
    if one_file:
        ranged = df.repartition(key)
    else:
        ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    (ranged.sortWithinPartitions(*cols).select(key, line)
        .write.mode("overwrite").partitionBy(key).text(path))
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = False, header: bool = True) -> str:
    """Write a CSV report that keeps spaces and quotes exactly.

    ``single_file`` gathers the report into one part file; use it only for
    reports bounded by the number of devices, never for event-level tables.
    """
    out = df.repartition(1) if single_file else df
    (out.write.mode("overwrite")
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("emptyValue", "")
        .csv(path))
    return path


def append_csv(df: DataFrame, path: str, keys: list[str]) -> str:
    """Append to a CSV report the rows whose ``keys`` it doesn't hold yet.

    The header is written once, to ``<path>/header``; each call adds part files to
    ``<path>/rows`` and leaves earlier ones as they are, so appending the same rows again, or
    after a failed call, changes nothing. Values may not hold line breaks.
    """
    spark, rows = df.sparkSession, f"{path}/rows"
    try:
        held = read_appended_csv(spark, path, df.schema).select(*[F.col(k).alias(f"_{k}") for k in keys])
    except AnalysisException:  # nothing has been appended yet
        spark.createDataFrame([(",".join(df.columns),)], "line string").coalesce(1).write.mode(
            "overwrite").text(f"{path}/header")
    else:
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        df = df.join(held, same, "left_anti")
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    (text.write.mode("append").option("escape", '"').option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).csv(rows))
    return path


def read_appended_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a report that ``append_csv`` wrote."""
    text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = spark.read.schema(text).option("escape", '"').csv(f"{path}/rows")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def json_cells(df: DataFrame) -> DataFrame:
    """Render array and struct columns as JSON text so CSV can hold them."""
    cols = []
    for field in df.schema.fields:
        kind = field.dataType.typeName()
        if kind in ("array", "struct", "map"):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
