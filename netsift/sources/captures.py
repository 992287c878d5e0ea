"""Saved command output: deduplicated captures, numbered lines, screening.

A capture is one saved output of one command on one device at one time. The
same capture may be stored twice; the greatest text is kept, so every job
sees the same single version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.functions.text import strip_cr
from netsift.operators.selection import latest_per_key

CAPTURE_KEY = ["device", "command", "captured_at"]


def unique_captures(captures: DataFrame, command: str | None = None,
                    command_prefix: str | None = None) -> DataFrame:
    """One row per (device, command, captured_at), the greatest text kept.

    Filtering on ``command`` happens before the shuffle and reaches the scan.
    """
    df = captures
    if command is not None:
        df = df.where(F.col("command") == command)
    if command_prefix is not None:
        df = df.where(F.col("command").startswith(command_prefix))
    return df.groupBy(*CAPTURE_KEY).agg(F.max("text").alias("text"))


def capture_lines(captures: DataFrame) -> DataFrame:
    """Numbered lines of each capture, line endings normalized.

    CR characters are deleted and the text split on LF; every piece is a row,
    empty ones included, numbered from 0. An empty text gives one empty line.
    """
    return captures.select(
        *[c for c in captures.columns if c != "text"],
        F.posexplode(F.split(strip_cr("text"), "\n", -1)).alias("line_no", "line"),
    )


def screen_status(text: str = "text"):
    """'empty', 'invalid' or 'ok' for a capture text."""
    t = F.col(text)
    failed = (t.contains("Invalid input") | t.contains("No such file")
              | t.contains("%Error opening"))
    return (F.when(t.rlike(r"^\s*$"), F.lit("empty"))
            .when(failed, F.lit("invalid"))
            .otherwise(F.lit("ok")))


def screen_captures(captures: DataFrame) -> DataFrame:
    """Flag each distinct capture as 'empty', 'invalid' or 'ok' before parsing."""
    return unique_captures(captures).select(*CAPTURE_KEY, screen_status().alias("status"))


def latest_captures(captures: DataFrame) -> DataFrame:
    """The newest capture of each device and command, with the number of polls."""
    return latest_per_key(captures, ["device", "command"], ["captured_at", "text"], [],
                          extra_aggs=[F.count(F.lit(1)).alias("polls")])


def latest_usable(captures: DataFrame, command: str) -> DataFrame:
    """Each device's latest capture of ``command``, kept only if it screens 'ok'."""
    one = captures.where(F.col("command") == command)
    latest = latest_per_key(one, ["device", "command"], ["captured_at", "text"], [])
    return latest.where(screen_status() == "ok")


def latest_ok(captures: DataFrame, command: str) -> DataFrame:
    """Each device's latest capture of ``command`` among those that screen 'ok'."""
    usable = unique_captures(captures, command).where(screen_status() == "ok")
    return latest_per_key(usable, ["device", "command"], ["captured_at", "text"], [])


def read_capture_files(spark, path: str) -> DataFrame:
    """Load saved command output from files laid out as
    ``<root>/<device>/<command>/<captured_at>.txt``.

    Each file is one capture, read whole. The command folder name uses '_'
    for spaces; the file stem is the UTC capture time as 'yyyyMMddTHHmmss'
    (file names carry no ':'). CR is kept here and removed by the parsers.
    """
    raw = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("_path"), F.col("value").alias("text"))
    parts = F.split(F.regexp_replace(F.url_decode(F.col("_path")), r"^.*?/([^/]+)/([^/]+)/([^/]+)$",
                                     "$1\u0001$2\u0001$3"), "\u0001")
    stem = F.regexp_replace(F.get(parts, 2), r"\.[^.]*$", "")
    return raw.select(
        F.get(parts, 0).alias("device"),
        F.regexp_replace(F.get(parts, 1), "_", " ").alias("command"),
        F.to_timestamp(stem, "yyyyMMdd'T'HHmmss").alias("captured_at"), "text")
