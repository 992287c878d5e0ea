"""Short routing codes for CMDB support groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Support-group keywords and their codes, checked in this order; the first
# case-insensitive substring hit decides.
SUPPORT_GROUP_CODES = [
    ("commercial", "CMM"),
    ("manufacturing", "MFG"),
    ("data center", "DC"),
    ("wan", "WAN"),
    ("border", "BOR"),
]
NO_CODE = "NOT"


def support_group_code(group: Column | str) -> Column:
    """Code of a support group name; 'NOT' when nothing matches or it is null."""
    g = F.lower(F.col(group) if isinstance(group, str) else group)
    expr = None
    for word, code in SUPPORT_GROUP_CODES:
        cond = g.contains(word)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return F.coalesce(expr.otherwise(F.lit(NO_CODE)), F.lit(NO_CODE))
