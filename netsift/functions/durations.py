"""Readable rendering of elapsed seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = {"day": 86_400, "hour": 3_600, "minute": 60, "second": 1}


def render_seconds(seconds: Column | str) -> Column:
    """Render seconds as e.g. '1 day, 0 hours, 2 minutes and 1 second'.

    Leading zero units are dropped, keeping at least seconds; the last two
    kept units are joined with ' and ', the others with ', '. Null stays null.
    """
    total = F.col(seconds) if isinstance(seconds, str) else seconds
    texts, kept, left = [], F.lit(1), total
    for name, size in UNITS.items():
        if size > 1:
            kept = kept + (total >= size).cast("int")
        count = F.floor(left / size)
        texts.append(F.concat(count.cast("string"), F.when(count == 1, f" {name}").otherwise(f" {name}s")))
        left = F.pmod(left, F.lit(size))
    listed = F.array_join(F.slice(F.array(*texts), -kept, kept), ", ")
    return F.regexp_replace(listed, ", ([^,]*)$", " and $1")
