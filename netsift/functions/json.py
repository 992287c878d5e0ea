"""JSON text helpers for saved API responses of any shape."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parsing into string maps keeps keys in document order, leaves strings
# unquoted and renders numbers, booleans, lists and objects as JSON text.
TEXT_MAP = "map<string,string>"


def top_level(body: Column | str) -> Column:
    """Top-level members of a JSON object as a map of key to value text."""
    return F.from_json(body, TEXT_MAP)


def records_of(value: Column) -> Column:
    """JSON texts of the records a value holds.

    A list gives its elements, an object gives itself (wrapped in brackets so
    it parses as a one-element list), anything else gives no records.
    """
    trimmed = F.ltrim(value)
    as_list = F.when(trimmed.startswith("["), value).when(
        trimmed.startswith("{"), F.concat(F.lit("["), value, F.lit("]")))
    return F.coalesce(F.from_json(as_list, "array<string>"), F.array().cast("array<string>"))
