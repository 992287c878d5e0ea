"""Saved input files: host, command and subnet lists, swap lists, startup configs.

The files are rows of ``input_files(path, kind, text)``. Lists are parsed with
array expressions per file, so no file is ever gathered with another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.functions.text import lines_of


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (any kind, not only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def list_items(files: DataFrame, kind: str, skip_header: bool = False) -> DataFrame:
    """Ordered items of list files: trimmed, non-blank lines numbered from 1."""
    chosen = files.where(F.col("kind") == kind)
    lines = lines_of("text")
    if skip_header:
        lines = F.slice(lines, 2, 1 << 30)
    items = F.filter(F.transform(lines, strip_ws), lambda x: x != "")
    exploded = chosen.select("path", F.posexplode(items).alias("pos", "item"))
    return exploded.select("path", (F.col("pos") + 1).cast("int").alias("pos"), "item")


def words_of(text: Column | str) -> Column:
    """The pieces of a list text between white space of any kind."""
    return F.regexp_extract_all(text, F.lit(r"(\S+)"), 1)


def read_list(spark: SparkSession, path: str, header: bool = False, words: bool = False) -> DataFrame:
    """Read list files from disk into ``(path, pos, item)`` rows.

    Items are lines, or with ``words`` the pieces between any white space.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("path"), F.lit("list").alias("kind"),
        F.col("value").alias("text"))
    if words:
        raw = raw.withColumn("text", F.array_join(words_of("text"), "\n"))
    return list_items(raw, "list", skip_header=header)


def csv_fields(line: Column) -> Column:
    """The trimmed fields of a CSV line; quoted ones may hold commas and doubled quotes."""
    fields = F.split(line, r',(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)
    return F.transform(fields, lambda x: strip_ws(F.regexp_replace(
        F.regexp_replace(strip_ws(x), r'^"(.*)"$', "$1"), '""', '"')))


def csv_rows(files: DataFrame, kind: str, required: Sequence[str]) -> DataFrame:
    """Rows of CSV files with a header, as trimmed text of the required columns.

    A file whose header lacks any required column is rejected as a whole;
    ``rejected_files`` lists such files.
    """
    chosen = files.where(F.col("kind") == kind).withColumn("_lines", lines_of("text"))
    header = csv_fields(F.get("_lines", 0))
    idx = {c: F.array_position(header, c) for c in required}
    ok = None
    for c in required:
        cond = idx[c] > 0
        ok = cond if ok is None else ok & cond
    good = chosen.where(ok).select("path", *[idx[c].alias(f"_i_{c}") for c in required],
                                   F.posexplode(F.slice("_lines", 2, 1 << 30)).alias("row_no", "_row"))
    good = good.where(strip_ws(F.col("_row")) != "")
    fields = csv_fields(F.col("_row"))
    return good.select("path", "row_no", *[
        F.get(fields, (F.col(f"_i_{c}") - 1).cast("int")).alias(c) for c in required])


# Unicode noncharacters, which no text holds: they end a field and a row.
FIELD_END, ROW_END = "\ufdd0", "\ufdd1"


def csv_records(text: Column | str) -> Column:
    """All rows of a CSV text as arrays of their fields, a header being a row like any other.

    Quoted fields may hold commas, line breaks and doubled quotes. Empty lines give no row.
    Every second piece between quote characters is quoted text, so commas and
    line breaks count in the others only.
    """
    ended = F.transform(F.split(text, '"', -1), lambda piece, i: F.when(
        i % 2 == 1, piece).otherwise(F.regexp_replace(F.translate(piece, ",", FIELD_END), r"\r?\n", ROW_END)))
    rows = F.filter(F.split(F.array_join(ended, '"'), ROW_END, -1), lambda row: row != "")
    return F.transform(rows, lambda row: F.transform(F.split(row, FIELD_END, -1), lambda field: F.replace(
        F.regexp_replace(field, r'(?s)^"(.*)"$', "$1"), F.lit('""'), F.lit('"'))))


def csv_line(fields: Column | str) -> Column:
    """Fields as one CSV row that ``csv_records`` reads back unchanged."""
    return F.array_join(F.transform(fields, lambda x: F.when(
        x.rlike('[",\r\n]') | (x == ""), F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))
    ).otherwise(x)), ",")


def unique_csv_rows(files: DataFrame, kind: str) -> DataFrame:
    """The distinct rows of all CSV files of ``kind``, read without a header, and their copies."""
    rows = files.where(F.col("kind") == kind).select(F.explode(csv_records("text")).alias("fields"))
    return rows.groupBy("fields").agg(F.count(F.lit(1)).alias("copies"))


def rejected_files(files: DataFrame, kind: str, required: Sequence[str]) -> DataFrame:
    """CSV files of ``kind`` whose header lacks a required column."""
    chosen = files.where(F.col("kind") == kind)
    header = csv_fields(F.get(lines_of("text"), 0))
    missing = F.filter(F.array(*[F.lit(c) for c in required]),
                       lambda c: ~F.array_contains(header, c))
    return chosen.select("path", missing.alias("missing")).where(F.size("missing") > 0)


def read_csv_table(spark: SparkSession, path: str, required: Sequence[str] = (),
                   header: bool = True) -> DataFrame:
    """Read CSV files as strings, failing if a required column is missing.

    Without ``header`` the first line is a row, and the columns are _c0, _c1 and so on.
    """
    df = (spark.read.option("header", header).option("escape", '"').option("inferSchema", False)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: missing required columns {missing}")
    return df
