"""Exact de-duplication over an extendible-hash index in shared files.

Every text gets a 63-bit hash. A directory over the leading hash bits says
which bucket, a range of hashes, owns a text: it starts with one bucket, and
while a bucket holds too many bytes the directory doubles and the bucket is
split. One task owns each bucket. It reads its texts in hash order, chains the
different texts that share a hash by comparing their bytes, and writes one
index entry per text.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.frames import all_columns, map_batches, quoted, schema_of, stored, utf8

HASH_BITS = 63
# The directory has at most 2**MAX_DEPTH slots of 16 bytes, so it can be sent to every task.
MAX_DEPTH = 20
# Bytes of different texts in a bucket, and what each row takes besides its text.
BUCKET_BYTES = 1 << 21
ROW_BYTES = 200


def _hashed(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """id, hash, digest, copies and size of ``rows`` (id, text), and the columns ``keep``.

    Copies within one Arrow batch are counted in the row with the largest id,
    the others get 0: a text with very many copies reaches its owner as one
    row per batch.
    """
    def fold(batch: pa.RecordBatch) -> dict:
        ids, texts = batch["id"].to_pylist(), batch["text"].to_pylist()
        digests = [hashlib.sha256(t.lower()).digest() for t in texts]
        first, copies = {}, [0] * len(ids)
        for i, digest in enumerate(digests):
            best = first.setdefault(digest, i)
            if _later(ids[i], ids[best]):
                copies[i], copies[best], first[digest] = copies[best], 0, i
            copies[first[digest]] += 1
        return {**{c: batch[c] for c in keep}, "id": batch["id"],
                "hash": pa.array([int.from_bytes(d[:8], "big") >> 1 for d in digests], pa.int64()),
                "digest": pa.array(digests, pa.binary()), "copies": pa.array(copies, pa.int64()),
                "size": pa.array([len(t) + ROW_BYTES for t in texts], pa.int64())}

    return map_batches(rows, fold, schema_of(rows, list(keep), "id bigint, hash bigint, digest binary, copies bigint, size bigint"))


def _later(a: int | None, b: int | None) -> bool:
    return b is None and a is not None or a is not None and a > b


def grow_directory(hashes: DataFrame, capacity: int, step: int = 8) -> tuple[int, list[int]]:
    """(depth, bucket of each of the 2**depth slots) for a table (hash, size).

    A bucket whose sizes add up to over ``capacity`` is split unless it has one hash only.
    Sums come from one aggregation per ``step`` doublings, and only over
    buckets that are still too full.
    """
    buckets: list[tuple[int, int]] = []  # (depth, prefix)
    full, depth = [(0, 0)], 0
    while full:
        deeper = min(depth + step, MAX_DEPTH)
        inside = hashes
        if depth:
            prefixes = hashes.sparkSession.createDataFrame([(p,) for _, p in full], "prefix bigint")
            inside = hashes.withColumn("prefix", F.shiftright("hash", HASH_BITS - depth)).join(
                F.broadcast(prefixes), "prefix", "leftsemi").drop("prefix")
        counted = inside.groupBy(F.shiftright("hash", HASH_BITS - deeper).alias("prefix")).agg(
            F.sum("size"), F.min("hash"), F.max("hash")).collect()
        levels = {deeper: {r[0]: tuple(r)[1:] for r in counted}}
        for level in range(deeper - 1, depth - 1, -1):
            sums = levels[level] = {}
            for prefix, (n, low, high) in levels[level + 1].items():
                m, l, h = sums.get(prefix >> 1, (0, low, high))
                sums[prefix >> 1] = (n + m, min(low, l), max(high, h))
        waiting, full = full, []
        while waiting:
            level, prefix = waiting.pop()
            n, low, high = levels[level].get(prefix, (0, 0, 0))
            if n <= capacity or low == high or level == MAX_DEPTH:
                buckets.append((level, prefix))
            elif level == deeper:
                full.append((level, prefix))
            else:
                waiting += [(level + 1, 2 * prefix), (level + 1, 2 * prefix + 1)]
        depth = deeper
    depth = max(level for level, _ in buckets)
    slots = [0] * (1 << depth)
    for bucket, (level, prefix) in enumerate(sorted(buckets, key=lambda b: b[1] << (depth - b[0]))):
        start, width = prefix << (depth - level), 1 << (depth - level)
        slots[start:start + width] = [bucket] * width
    return depth, slots


def _own(batches, columns: list[str]):
    """Merge the rows of one owner, sorted by hash and falling id, into index entries."""
    chain_hash, chain = None, []  # [text, copies, one-row table] per different text of the hash

    def entries():
        for number, (_, copies, row) in enumerate(chain):
            yield row, number, copies

    def table(done):
        rows = pa.concat_tables([r for r, _, _ in done]).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [*(rows[c].chunk(0) for c in columns), pa.array([n for _, n, _ in done], pa.int32()),
             pa.array([c for _, _, c in done], pa.int64())], names=[*columns, "chain", "group_size"])

    for batch in batches:
        rows, done = pa.Table.from_batches([batch]), []
        for i, (key, text, copies) in enumerate(zip(
                batch["hash"].to_pylist(), batch["text"].to_pylist(), batch["copies"].to_pylist())):
            text = text.lower()
            if key != chain_hash:
                done += entries()
                chain_hash, chain = key, []
            same = next((entry for entry in chain if entry[0] == text), None)
            if same:
                same[1] += copies
            else:
                chain.append([text, copies, rows.slice(i, 1)])
        if done:
            yield table(done)
    if chain:
        yield table(list(entries()))


def build_index(rows: DataFrame, bucket_bytes: int = BUCKET_BYTES,
                with_text: bool = False) -> tuple[DataFrame, DataFrame]:
    """(members, index) of ``rows`` (id, text as bytes, record), both in shared files.

    Members are the id and digest of every row. ``rows`` is read twice, first for
    the directory and then by the owners, so that no second copy of the texts is stored.
    The index has one row per different text: hash, chain (its place among the
    texts with that hash), group_size, and hash, digest, id, record and, if
    asked for, text of its row with the largest id.
    """
    spark = rows.sparkSession
    members = stored(_hashed(rows.select("id", "text")), "text-hashes")
    depth, slots = grow_directory(members.where("copies > 0").select("hash", "size"), bucket_bytes)
    directory = spark.createDataFrame(list(enumerate(slots)), "slot bigint, bucket int")
    leading = _hashed(rows, ("text", "record")).where("copies > 0")
    owned = (leading.withColumn("slot", F.shiftright("hash", HASH_BITS - depth) if depth else F.lit(0))
             .join(F.broadcast(directory), "slot")
             .repartition("bucket")
             .sortWithinPartitions("hash", F.desc_nulls_last("id"))
             .select("hash", "digest", "id", "text", "copies", "record"))
    columns = ["hash", "digest", "id", "record"] + ["text"] * with_text
    index = owned.mapInArrow(lambda batches: _own(batches, columns),
                             schema_of(owned, columns, "chain int, group_size bigint"))
    return members.select("id", "digest"), stored(index, "text-index")


def exact_groups(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by text, ignoring the case of A-Z.

    Returns one row per row of ``docs``: doc_id, keep_id (largest doc_id with
    this text), group_size, kept (doc_id is keep_id) and text_sha256 (of the
    normalized text). Null texts are empty; rows that repeat the kept doc_id
    are all marked kept. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").alias("id"), utf8("text").alias("text"),
                       F.struct(F.lit(True).alias("present")).alias("record"))
    members, index = build_index(rows)
    return members.withColumnRenamed("id", "doc_id").join(index.select("digest", F.col("id").alias("keep_id"), "group_size"), "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one row for each text, that with the largest doc_id.

    All columns are kept. Of rows with equal doc_id and text, any one stays.
    """
    others = all_columns(docs, "text")
    rows = docs.select(F.col("doc_id").alias("id"), utf8("text").alias("text"),
                       F.struct(F.struct(*others).alias("row"),
                                docs["text"].isNull().alias("no_text")).alias("record"))
    _, index = build_index(rows, with_text=True)
    text = F.when(~F.col("record.no_text"), F.col("text").cast("string"))
    return index.select(*[text.alias(c) if c == "text" else F.col(f"record.row.{quoted(c)}").alias(c)
                          for c in docs.columns])
