"""Helpers for saved command output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(text: Column | str) -> Column:
    """Delete every carriage return, so CRLF and LF captures parse alike."""
    return F.regexp_replace(_col(text), "\r", "")


def lines_of(text: Column | str) -> Column:
    """The lines of a text after deleting CR, empty pieces included."""
    return F.split(strip_cr(text), "\n", -1)


def tokens(line: Column | str) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.regexp_extract_all(_col(line), F.lit(r"(\S+)"), 1)
