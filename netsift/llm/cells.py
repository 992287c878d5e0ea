"""Links between close documents that share a cell, however many a cell holds."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one cell that are compared in one task; larger cells are dealt into parts.
CELL_ROWS = 4096
# Rows of a task, which holds many cells.
TASK_ROWS = 1 << 15


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the smallest member of each one's group, after joining the groups of a and b."""
    root = root.copy()
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
    return root


def connect(cells: np.ndarray, nodes: np.ndarray, close: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node) that connect all nodes which share a cell and are close.

    ``cells`` is sorted. ``close(a, b)`` says for row numbers a and b which pairs are close; it
    isn't asked about nodes that are connected already.
    """
    names, node = np.unique(nodes, return_inverse=True)
    root, rows, shift = np.arange(len(names)), np.arange(len(cells)), 1
    starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])) if len(cells) else rows
    number = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(cells))))
    while True:
        rows = rows[:np.searchsorted(rows, len(cells) - shift)]
        rows = rows[number[rows] == number[rows + shift]]
        if not len(rows):
            return names[root != np.arange(len(names))], names[root[root != np.arange(len(names))]]
        asked = rows[root[node[rows]] != root[node[rows + shift]]]
        near = asked[close(asked, asked + shift)]
        if len(near):
            root = joined(root, node[near], node[near + shift])
        if shift & (shift - 1) == 0:  # at every power of two, leave out cells that are all connected
            groups = root[node]
            done = np.minimum.reduceat(groups, starts) == np.maximum.reduceat(groups, starts)
            rows = rows[~done[number[rows]]]
        shift += 1


def link_cells(rows: DataFrame, total: int, close: Callable) -> DataFrame:
    """Links (a, b) that connect the nodes of ``rows`` (cell, node, value) as ``connect`` does.

    ``close`` gets two arrays of values: numbers, or rows of bytes where values are
    binary, all of one length. ``total`` is about the number of rows.
    """
    # A crowded cell is dealt into parts, and each pair of parts is compared in one task.
    crowded = rows.groupBy("cell").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(
        F.least(other, "part").alias("a"), F.greatest(other, "part").alias("b")))
    tasks = rows.join(crowded, "cell", "left").withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int")).select(
        "cell", "node", "value", F.inline(pairs))

    def link(table: pa.Table) -> pa.Table:
        keys = np.stack([table[c].to_numpy() for c in ("b", "a", "cell")])
        order = np.lexsort(keys)
        cells = np.cumsum(np.append(0, (np.diff(keys[:, order]) != 0).any(0)))
        if pa.types.is_binary(table.schema.field("value").type):
            values = np.frombuffer(b"".join(table["value"].to_pylist()), np.uint8).reshape(len(order), -1)
        else:
            values = table["value"].to_numpy()
        values = values[order]
        a, b = connect(cells, table["node"].to_numpy()[order], lambda x, y: close(values[x], values[y]))
        return pa.table({"a": a, "b": b})

    task = F.pmod(F.xxhash64("cell", "a", "b"), F.lit(max(1, total // TASK_ROWS)))
    return tasks.groupBy(task.alias("task")).applyInArrow(link, "a bigint, b bigint")
