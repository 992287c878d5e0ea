"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

The first values of a signature are cut into chunks of 6. Two signatures with at
most one difference in a chunk share one of the chunk's six keys that each leave
out one value. The lower the similarity sought, the more chunks there are
(8 at 85 %, 11 at 80 %), so that the chance that all chunks of two similar
documents hold two differences or more stays under 1 in 100,000.

Documents that share a key are compared by all 128 values of their signatures. Those
which differ in no more values than similar documents do, but for 1 in 100,000 of them,
are linked, and linked documents form blocks. Within a block, the full shingle sets of
such pairs are compared, so every link is exact. Pairs that are connected already are
skipped, and only enough links to connect each group leave a task.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.cells import joined, link_cells
from netsift.llm.frames import all_columns, map_batches, stored, utf8
from netsift.llm.shingles import mix, shingle_sets
from netsift.operators.components import components

WIDTH = 6  # values in a chunk
VALUES = 128  # in a signature
MISSED = 1e-5  # bound on the chance that two similar documents share no key, or are too far apart
# Shingles compared in one task; blocks with more are compared part against part.
TASK_SHINGLES = 1 << 19


def chunk_count(similarity: int) -> int:
    """The chunks that signatures need for documents ``similarity`` percent alike."""
    same = similarity / 100
    two_differ = 1 - same ** WIDTH - WIDTH * (1 - same) * same ** (WIDTH - 1)
    return max(1, math.ceil(math.log(MISSED) / math.log(two_differ))) if two_differ > 0 else 1


def most_differences(similarity: int) -> int:
    """The values in which signatures of documents ``similarity`` percent alike may differ."""
    differ, beyond = 1 - similarity / 100, 1.0
    for n in range(VALUES + 1):
        beyond -= math.comb(VALUES, n) * differ ** n * (1 - differ) ** (VALUES - n)
        if beyond < MISSED:
            return n
    return VALUES


@functools.cache
def _hashing(chunks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of the MinHash values, and factors and seeds of the chunks' keys."""
    random = np.random.default_rng(7)
    factors = random.integers(0, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    key_factors = random.integers(0, 2**63, (chunks, WIDTH, WIDTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    key_factors[:, range(WIDTH), range(WIDTH)] = 0  # key j of a chunk leaves out value j
    return factors, key_factors, random.integers(0, 2**63, (chunks, WIDTH), dtype=np.uint64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash values, 16 bits each, of sets that aren't empty: one row for each set."""
    offsets = np.cumsum([0, *map(len, sets)])[:-1]
    hashes = np.concatenate(sets)
    least = [np.minimum.reduceat(hashes * factor, offsets) for factor in _hashing(1)[0]]
    return np.stack(least, 1) & np.uint64(0xFFFF)


def chunk_keys(signature: np.ndarray, chunks: int) -> np.ndarray:
    """The keys of each signature: for every chunk, one without each of its values."""
    _, factors, seeds = _hashing(chunks)
    values = signature[:, :chunks * WIDTH].reshape(-1, chunks, 1, WIDTH)
    return mix((values * factors).sum(-1, dtype=np.uint64) + seeds).reshape(len(signature), -1)


def _summaries(batch: pa.RecordBatch, chunks: int) -> dict:
    counts, names, keys, short, waiting = [], [], [], [], []

    def flush():
        if waiting:
            signature = signatures(waiting)
            keys.append(chunk_keys(signature, chunks).view(np.int64))
            short.extend(row.tobytes() for row in signature.astype(np.uint8))
            waiting.clear()

    for hashes in shingle_sets(batch["text"].to_pylist()):
        counts.append(len(hashes))
        names.append(xxhash.xxh3_128_digest(hashes) if len(hashes) else None)
        if len(hashes):
            waiting.append(hashes)
            if len(waiting) == 500:
                flush()
    flush()
    sizes = np.where(np.array(counts) > 0, chunks * WIDTH, 0)
    flat = np.concatenate(keys).ravel() if keys else np.empty(0, np.int64)
    rest = iter(short)
    return {"doc_id": batch["doc_id"], "n_shingles": pa.array(counts, pa.int64()),
            "content": pa.array(names, pa.binary()),
            "keys": pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), flat),
            "signature": pa.array([next(rest) if n else None for n in counts], pa.binary())}


def _pack_sets(batch: pa.RecordBatch) -> dict:
    return {"node": batch["node"], "tasks": batch["tasks"], "signature": batch["signature"],
            "hashes": pa.array([s.tobytes() for s in shingle_sets(batch["text"].to_pylist())], pa.binary())}


def _far_apart(similarity: int):
    """Which of two arrays of signatures differ too much for documents ``similarity`` percent alike."""
    most = most_differences(similarity)
    return lambda a, b: np.count_nonzero(a != b, axis=1) > most


def _link(table: pa.Table, similarity: int) -> pa.Table:
    """Link each row (node, signature, hashes) to the smallest node that similar sets connect it to."""
    order = np.argsort([len(b) for b in table["hashes"].to_pylist()], kind="stable")
    table, far = table.take(order), _far_apart(similarity)
    sets = [np.frombuffer(b, np.uint64) for b in table["hashes"].to_pylist()]
    short = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(sets), VALUES)
    sizes = np.array([len(s) for s in sets])
    distinct, words = np.unique(np.concatenate(sets), return_inverse=True)
    words = np.split(words, np.cumsum(sizes)[:-1])
    inside = np.zeros(len(distinct), np.int32)
    group = np.arange(len(sets))
    for i in range(len(sets) - 1):
        # Larger sets that can still reach the similarity and aren't connected yet.
        end = np.searchsorted(sizes, sizes[i] * 100 // similarity, "right")
        others = np.flatnonzero(group[i + 1:end] != group[i]) + i + 1
        others = others[~far(short[others], short[i:i + 1])]
        if not len(others):
            continue
        inside[words[i]] = 1
        common = np.add.reduceat(inside[np.concatenate([words[j] for j in others])],
                                 np.append(0, np.cumsum(sizes[others])[:-1]))
        inside[words[i]] = 0
        alike = others[100 * common >= similarity * (sizes[i] + sizes[others] - common)]
        if len(alike):
            group = joined(group, np.full(len(alike), i), alike)
    nodes = table["node"].to_numpy()
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, group, nodes)
    linked = nodes != least[group]
    return pa.table({"a": nodes[linked], "b": least[group][linked]})


def blocks_of(summaries: DataFrame, classes: DataFrame, similarity: int) -> DataFrame:
    """(node, component): documents connected by shared keys and close signatures."""
    short = summaries.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "leftsemi").select(
        F.col("doc_id").alias("node"), "keys", F.col("signature").alias("value"))
    index = short.select("node", F.explode("keys").alias("cell"))
    shared = index.groupBy("cell").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    rows = stored(index.join(shared.select("cell"), "cell").join(short.select("node", "value"), "node"), "shared-keys")
    far = _far_apart(similarity)
    return components(link_cells(rows, rows.count(), lambda a, b: ~far(a, b)))


def _comparison_tasks(blocks: DataFrame, summaries: DataFrame, similarity: int) -> DataFrame:
    """(node, signature, tasks): the tasks in which each document of a block is compared.

    Sizes of similar sets differ by less than one size class, so a set is compared
    with those of its own size class and the next. A class with over
    TASK_SHINGLES is dealt into parts, with one task for each pair of parts.
    """
    size_class = F.floor(F.log(F.col("n_shingles")) / math.log(100 / (similarity - 1)))
    rows = blocks.join(summaries.select(F.col("doc_id").alias("node"), "n_shingles", "signature"), "node").select(
        "node", "signature", F.col("component").alias("block"), "n_shingles", size_class.alias("class"))
    rows = rows.withColumn("cell", F.explode(F.array("class", F.col("class") - 1)))
    loads = rows.groupBy("block", "cell").agg(
        F.ceil(F.sum("n_shingles") / TASK_SHINGLES).cast("int").alias("parts"), F.count("*").alias("rows"),
        F.max(F.col("class") == F.col("cell")).alias("owned")).where("rows > 1 and owned")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    task = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        "block", "cell", F.least(other, part).alias("a"), F.greatest(other, part).alias("b")))
    return rows.join(loads, ["block", "cell"]).groupBy("node").agg(
        F.first("signature").alias("signature"), F.flatten(F.collect_list(task)).alias("tasks"))


def near_groups(docs: DataFrame, similarity: int = 85) -> DataFrame:
    """Connect the documents of ``docs`` (doc_id, text) that are at least ``similarity`` percent alike.

    Alike is the share of common distinct 5-word shingles of the whole texts;
    A-Z count as a-z. A text of one to four words is one shingle; null texts
    and texts without words are linked with nothing. Returns one row per row of
    ``docs``: doc_id, n_shingles, component_id (smallest doc_id it is connected
    to, itself included) and kept (doc_id is component_id). Rows that share a
    doc_id count as one document; those without one are kept and not linked.
    """
    chunks = chunk_count(similarity)
    texts = docs.select("doc_id", utf8("text").alias("text"))
    summaries = stored(map_batches(
        texts, lambda batch: _summaries(batch, chunks),
        "doc_id bigint, n_shingles bigint, content binary, keys array<bigint>, signature binary"), "signatures")
    # Equal sets need one comparison: the smallest doc_id stands for them.
    classes = stored(summaries.where("n_shingles > 0 and doc_id is not null").groupBy("content").agg(
        F.min("doc_id").alias("node")), "shingle-sets")
    tasks = _comparison_tasks(blocks_of(summaries, classes, similarity), summaries, similarity)
    compared = map_batches(
        texts.withColumnRenamed("doc_id", "node").join(tasks, "node").select("node", "tasks", "signature", "text"), _pack_sets,
        "node bigint, tasks array<struct<block:bigint,cell:bigint,a:int,b:int>>, signature binary, hashes binary")
    links = compared.select("node", "signature", "hashes", F.explode("tasks").alias("task")).groupBy("task").applyInArrow(
        lambda table: _link(table, similarity), "a bigint, b bigint")
    groups = components(links)
    return (summaries.select("doc_id", "n_shingles", "content")
            .join(classes, "content", "left")
            .join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
                "component", "node", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame, similarity: int = 85) -> DataFrame:
    """The rows of ``docs`` with one document, the smallest doc_id, of each group of near copies.

    Near copies are at least ``similarity`` percent alike.
    """
    # The size of a stored table is known before the join: a short list of ids is
    # broadcast, and the texts needn't be shuffled.
    dropped = stored(near_groups(docs, similarity).where("not kept").select("doc_id"), "near-copies")
    return docs.join(dropped, "doc_id", "leftanti").select(*all_columns(docs))
