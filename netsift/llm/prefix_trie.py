"""The trie of conversation prefixes, with totals over every subtree.

Conversations are put in order of their prefixes, so that those which share a prefix
are neighbours. A node of the trie then covers an interval of conversations, and a
node lies below another if its interval lies in the other's. The trie is cut into
pieces by intervals: a piece holds all nodes inside one block of conversations, and
passes the totals of its trees up to the larger blocks' nodes.

Inside a piece, totals over subtrees come from a centroid decomposition, which takes as
many steps as the logarithm of the piece's size, however deep its trees are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.frames import map_batches, stored

ID_BYTES = 16  # of a node: a hash of the prefix
ROOT = bytes(ID_BYTES)
# Powers of two of the ranks in a block: 4096 conversations, one sorted partition, everything.
BLOCKS = (12, 33, 63)
# Ids that agree but for so many bits are joined into one text before they are hashed.
ENDS_BITS = 12


def _paths(batch: pa.RecordBatch) -> dict:
    """The ids of all prefixes of each conversation, shortest first, as one value."""
    paths = []
    for turns in batch["turns"].to_pylist():
        path = [ROOT]
        for turn in turns or ():
            path.append(hashlib.blake2b(path[-1] + turn, digest_size=ID_BYTES).digest())
        paths.append(b"".join(path))
    return {"conv_id": batch["conv_id"], "path": pa.array(paths, pa.binary()), "chars": batch["chars"]}


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, chars): the prefix ids of every conversation and the length of each one's last text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.sha2(F.concat(F.char_length(role), F.lit(":"), role, text), 256))
    turn = F.struct("turn", content.alias("content"), F.char_length(text).cast("long").alias("chars"))
    ordered = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        ordered = conversations.select("conv_id").where("conv_id is not null").distinct().join(ordered, "conv_id", "full")
    return map_batches(
        ordered.select("conv_id", F.col("turns.content").alias("turns"),
                       F.concat(F.array(F.lit(0).cast("long")), F.coalesce("turns.chars", F.array())).alias("chars")),
        _paths, "conv_id bigint, path binary, chars array<bigint>")


def trie_nodes(paths: DataFrame) -> DataFrame:
    """One row per distinct prefix, with the interval of conversations that start with it.

    weight is the number of turns that all these conversations have from here on.
    """
    ranked = paths.orderBy("path", "conv_id").withColumn("rank", F.monotonically_increasing_id())
    size = F.size("chars").cast("long")
    steps = ranked.select("conv_id", "path", "rank", size.alias("size"), F.posexplode("chars").alias("depth", "chars"))
    node = F.substring("path", F.col("depth") * ID_BYTES + 1, F.lit(ID_BYTES))
    parent = F.when(F.col("depth") > 0, F.substring("path", (F.col("depth") - 1) * ID_BYTES + 1, F.lit(ID_BYTES)))
    return steps.groupBy(node.alias("node"), parent.alias("parent"), F.col("depth").cast("long").alias("depth")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.sum(F.col("size") - F.col("depth")).alias("weight"), F.max("chars").alias("chars"),
        F.min("rank").alias("first"), F.max("rank").alias("last"))


def subtree_sums(piece: np.ndarray, first: np.ndarray, last: np.ndarray, depth: np.ndarray,
                 weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the subtree of every node, its top included.

    Nodes come in preorder; ``piece`` is the top of each node's tree. ``weight`` grows
    from every node to its parent. In each step, every piece is split at its centroid: the
    lowest node with over half of the piece's weight. The total below the centroid is
    added on the path from it to the top; its children and what lies above become pieces.
    """
    sums, piece, weight = np.zeros_like(values), piece.copy(), weight.copy()
    alive = np.lexsort((np.arange(len(piece)), piece))
    centroid = np.zeros(len(piece), np.int64)
    while len(alive):
        heavy = alive[2 * weight[alive] > weight[piece[alive]]]
        np.maximum.at(centroid, piece[heavy], heavy)
        c = centroid[piece[alive]]
        below = (first[c] <= first[alive]) & (last[alive] <= last[c]) & (depth[alive] >= depth[c])
        above = (first[alive] <= first[c]) & (last[c] <= last[alive]) & (depth[alive] < depth[c])
        totals = np.zeros_like(values)
        np.add.at(totals, c[below], values[alive[below]])
        own = alive == c
        sums[alive[own | above]] += totals[c[own | above]]
        weight[alive[above]] -= weight[c[above]]
        child = below & (depth[alive] == depth[c] + 1)
        top = np.maximum.accumulate(np.where(child, np.arange(len(alive)), 0))
        moved = below & ~own
        centroid[piece[alive]] = 0
        piece[alive[moved]] = alive[top[moved]]
        alive = alive[~own]
        alive = alive[np.lexsort((alive, piece[alive]))]
    return sums


def _roll_up(table: pa.Table) -> pa.Table:
    """Totals over the subtrees of all nodes in one block."""
    table = table.sort_by([("first", "ascending"), ("depth", "ascending")])
    first, last, depth, weight = (table[c].to_numpy() for c in ("first", "last", "depth", "weight"))
    nodes, parents = table["node"].to_pylist(), table["parent"].to_pylist()
    place = {node: i for i, node in enumerate(nodes)}
    parent = np.array([place.get(p, -1) for p in parents])
    piece = np.maximum.accumulate(np.where(parent < 0, np.arange(len(parent)), 0))
    children = table["n_children"].to_numpy() + np.bincount(parent[parent >= 0], minlength=len(parent))
    leaves = table["n_leaves"].to_numpy() + (children == 0)
    sums = subtree_sums(piece, first, last, depth, weight, np.stack([leaves, table["saved"].to_numpy()], 1))
    return pa.table({"node": table["node"], "parent": table["parent"], "top": parent < 0, "n_children": children,
                     "n_leaves": sums[:, 0], "saved": sums[:, 1]})


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """(node, n_children, n_leaves, saved) of every row of ``trie_nodes``.

    saved is summed over a subtree: the characters of each node's last text, once for
    every conversation but the first.
    """
    level = F.lit(len(BLOCKS) - 1)
    for number, bits in reversed(list(enumerate(BLOCKS[:-1]))):
        level = F.when(F.shiftright("first", bits) == F.shiftright("last", bits), number).otherwise(level)
    levels, done = nodes.withColumn("level", level), None
    for number, bits in enumerate(BLOCKS):
        rows = levels.where(F.col("level") == number).select(
            "node", "parent", "first", "last", "depth", "weight", ((F.col("n_convs") - 1) * F.col("chars")).alias("own"))
        if done is None:
            passed = rows.select("*", F.lit(0).cast("long").alias("n_children"), F.lit(0).cast("long").alias("n_leaves"),
                                 F.col("own").alias("saved"))
        else:
            below = done.where("top").groupBy(F.col("parent").alias("node")).agg(
                F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("below"))
            zero = F.lit(0).cast("long")
            passed = rows.join(below, "node", "left").select(
                *rows.columns, F.coalesce("n_children", zero).alias("n_children"),
                F.coalesce("n_leaves", zero).alias("n_leaves"), (F.col("own") + F.coalesce("below", zero)).alias("saved"))
        rolled = stored(passed.groupBy(F.shiftright("first", bits).alias("block")).applyInArrow(
            _roll_up, "node binary, parent binary, top boolean, n_children bigint, n_leaves bigint, saved bigint"), "trie")
        done = rolled if done is None else done.union(rolled)
    return done.select("node", "n_children", "n_leaves", "saved")


def _hash_ends(batches):
    """One row (node, SHA-256) for the joined texts of every node; rows come in order."""
    node, digest, done = None, None, []
    for batch in batches:
        for name, text in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if name != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
            done = []
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def end_digests(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256) of every node where conversations end: the SHA-256 of their sorted, comma-joined ids."""
    end = F.substring("path", -ID_BYTES, ID_BYTES)
    texts = paths.groupBy(end.alias("node"), F.shiftright("conv_id", ENDS_BITS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return texts.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(
        _hash_ends, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all prefixes of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, nulls first; those that share a number by a hash of
    their content. Null roles and texts are empty; repeated rows are repeated turns. ``conversations`` (conv_id)
    may name more conversations, which have no turns. Rows without a conv_id and other columns are
    ignored. A conversation's turns must fit in memory, as 16 bytes each; its texts needn't.

    Returns one row per distinct sequence of first turns, the empty one included: conv_id
    (the smallest that starts with it) and depth, which name the node, parent_conv_id, n_convs,
    n_children, n_leaves (childless nodes in its subtree), saved_tokens (characters that
    sharing saves in its subtree: of each node's last text, once for every conversation
    but one) and ends_sha256 (of the ids of conversations that end here, ascending and
    comma-joined). Without conversations there are no rows.
    """
    paths = stored(conversation_paths(turns, conversations), "paths")
    nodes = stored(trie_nodes(paths), "trie-nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(subtree_totals(nodes), "node").join(end_digests(paths), "node", "left")
            .join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
