"""Near-duplicate documents by the distance of their SimHash fingerprints.

The bits of a fingerprint are counted in pairs, which makes it a point with 32
coordinates from 0 to 2. The Manhattan distance of two points is never more than the
number of differing bits. The coordinates are cut into so many parts that two close
points are at most 1 apart in one of them. Each part is a grid: a point goes to its own
cell and to the next cell up in every direction, so that points at most 1 apart share a
cell. Inside a cell, the fingerprints themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.cells import link_cells
from netsift.llm.frames import map_batches, stored, utf8
from netsift.llm.shingles import mix
from netsift.operators.components import components

SHINGLE = 3  # words in a shingle
SEED = 42  # of the shingles' XXH64
_LOW_BITS = np.uint64(0x5555555555555555)


def fingerprint(text: bytes) -> int:
    """The SimHash of the text's 3-word shingles, repeats included; 0 without words.

    A bit is set if it is set in over half of the shingles' XXH64.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()][:max(1, len(words) - SHINGLE + 1)]
    ends = [*spaces.tolist(), len(joined)][min(SHINGLE, len(words)) - 1:]
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts, ends)], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(batch: pa.RecordBatch) -> dict:
    values = np.array([fingerprint(text) for text in batch["text"].to_pylist()], np.uint64)
    return {"doc_id": batch["doc_id"], "fingerprint": values.view(np.int64)}


def pair_counts(prints: np.ndarray) -> np.ndarray:
    """The set bits of each pair of neighbouring bits, as 32 numbers of 2 bits."""
    return (prints & _LOW_BITS) + ((prints >> np.uint64(1)) & _LOW_BITS)


def grid_cells(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, cells): the cells of all ``prints``, so that those within ``distance`` share one."""
    counts = pair_counts(prints)
    for part, pairs in enumerate(np.array_split(np.arange(32, dtype=np.uint64), distance // 2 + 1)):
        steps = np.uint64(1) << (np.uint64(2) * pairs)
        seed, own = mix(np.uint64([part + 1])), counts & (steps * np.uint64(3)).sum(dtype=np.uint64)
        yield np.arange(len(prints)), mix(own + seed)
        for step in steps:
            below = np.flatnonzero(own & (np.uint64(2) * step) == 0)  # a count of 2 has no next cell
            yield below, mix(own[below] + step + seed)


def _cells(batch: pa.RecordBatch, distance: int) -> dict:
    prints, nodes = (batch[c].to_numpy() for c in ("fingerprint", "node"))
    rows, cells = map(np.concatenate, zip(*grid_cells(prints.view(np.uint64), distance)))
    return {"cell": cells.view(np.int64), "node": nodes[rows], "value": prints[rows]}


def close_fingerprints(classes: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) between the nodes of ``classes`` (fingerprint, node; both distinct).

    They connect exactly the nodes that are connected by steps of at most
    ``distance`` differing bits.
    """
    cells = map_batches(classes, lambda batch: _cells(batch, distance), "cell bigint, node bigint, value bigint")
    return link_cells(cells, classes.count() * 32, lambda a, b: np.bitwise_count(a ^ b) <= distance)


def fingerprint_groups(docs: DataFrame, distance: int = 3) -> DataFrame:
    """Connect the documents of ``docs`` (doc_id, text) whose fingerprints differ in at most ``distance`` bits.

    A-Z count as a-z and words end at ASCII white space; a text of one or two words
    is one shingle. Texts without words, nulls included, have the fingerprint 0 and
    are linked like any other. Returns one row per row of ``docs``: doc_id,
    fingerprint (16 hex digits) and component_id (the smallest doc_id it is connected
    to, itself included). Rows without a doc_id are linked with nothing and have no
    component_id. Other columns are ignored.
    """
    prints = stored(map_batches(docs.select("doc_id", utf8("text").alias("text")), _fingerprints,
                                "doc_id bigint, fingerprint bigint"), "fingerprints")
    classes = stored(prints.where("doc_id is not null").groupBy("fingerprint").agg(
        F.min("doc_id").alias("node")), "fingerprint-classes")
    groups = classes.join(components(close_fingerprints(classes, distance)), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
