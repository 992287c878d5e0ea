"""Reference SQL kept beside the jobs, used to check them with DuckDB.

Each ``<report>.sql`` file next to a plan module states, in plain SQL over the
input tables (as views named after them), what that report returns.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)
_FOLDERS = [os.path.join(_HERE, "plans"), os.path.join(_HERE, "streaming")]


def reference_sql() -> dict[str, str]:
    """Map of report name to its reference SQL text."""
    out = {}
    for folder in _FOLDERS:
        for fname in sorted(os.listdir(folder)):
            if fname.endswith(".sql"):
                with open(os.path.join(folder, fname), encoding="utf-8") as fh:
                    out[fname[:-4]] = fh.read()
    return out
