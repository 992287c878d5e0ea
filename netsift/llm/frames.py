"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netsift.session import scratch_path


# Bytes that Spark and a Python worker pass to each other at a time, but for a longer single row.
BATCH_BYTES = 1 << 21
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's limit of bytes in an Arrow batch to BATCH_BYTES.

    This bounds the memory that long texts take in the JVM and in Python. It stays
    lowered, as Spark reads it when a table is computed.
    """
    if not 0 < int(spark.conf.get(_BATCH_SETTING).rstrip("b")) <= BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def map_batches(frame: DataFrame, function, schema: str | StructType) -> DataFrame:
    """Apply ``function(RecordBatch) -> {column: values}`` to every Arrow batch.

    Values are Arrow arrays, numpy arrays or lists in the order of ``schema``.
    """
    limit_batches(frame.sparkSession)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                columns = function(batch)
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()],
                    names=list(columns))
        pa.default_memory_pool().release_unused()  # the worker lives on for other tasks
    return frame.mapInArrow(run, schema)


def quoted(name: str) -> str:
    """A column's name as Spark reads it, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def all_columns(frame: DataFrame, *left_out: str) -> list[Column]:
    """The columns of ``frame`` but those ``left_out``."""
    return [frame[quoted(name)] for name in frame.columns if name not in left_out]


def schema_of(rows: DataFrame, columns: list[str], added: str) -> StructType:
    """The schema of some ``columns`` of ``rows``, followed by those ``added`` as 'name type, ...'."""
    return StructType([*(rows.schema[c] for c in columns), *StructType.fromDDL(added)])


def utf8(column: str | Column) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to the cluster's shared scratch folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = scratch_path(frame.sparkSession, f"{name}-{uuid.uuid4().hex}")
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")
