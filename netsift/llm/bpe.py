"""Byte-level BPE encoding and decoding with a public vocabulary.

A pre-token that is itself in the vocabulary is found by a minimal perfect hash.
Any other is split into bytes, which a heap of possible merges joins by rank.
Each task remembers the pre-tokens that it has encoded.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.frames import all_columns, map_batches, schema_of, utf8

# The split pattern that belongs to the vocabulary.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokens that a task remembers before it starts anew.
REMEMBERED = 150_000
# Longer ones are not remembered.
REMEMBERED_CHARS = 50


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks() -> dict[bytes, int]:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


class PerfectHash:
    """Maps each of n keys to its own slot of n, with one small number per bucket of keys."""

    def __init__(self, values: dict[bytes, int]):
        self.size = len(values)
        self.seeds = array("q", bytes(8 * self.size))
        self.keys: list[bytes] = [b""] * self.size
        self.values = array("l", bytes(array("l").itemsize * self.size))
        buckets: dict[int, list[bytes]] = {}
        for key in values:
            buckets.setdefault(xxhash.xxh3_64_intdigest(key) % self.size, []).append(key)
        free = bytearray(b"\x01") * self.size
        ordered = sorted(buckets.items(), key=lambda b: -len(b[1]))
        for bucket, keys in ordered:
            if len(keys) == 1:
                break
            seed = 1
            while True:
                slots = {xxhash.xxh3_64_intdigest(k, seed) % self.size for k in keys}
                if len(slots) == len(keys) and all(free[s] for s in slots):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for key in keys:
                self._put(xxhash.xxh3_64_intdigest(key, seed) % self.size, key, values[key], free)
        rest = (s for s in range(self.size) if free[s])
        for bucket, keys in ordered:
            if len(keys) == 1:  # a bucket of one names its slot
                slot = next(rest)
                self.seeds[bucket] = -1 - slot
                self._put(slot, keys[0], values[keys[0]], free)

    def _put(self, slot: int, key: bytes, value: int, free: bytearray) -> None:
        self.keys[slot], self.values[slot], free[slot] = key, value, 0

    def get(self, key: bytes) -> int | None:
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % self.size]
        slot = -1 - seed if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.size
        return self.values[slot] if self.keys[slot] == key else None


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of ``word``: neighbours are merged by lowest rank, leftmost first."""
    n = len(word)
    end = list(range(1, n + 1))  # of the part that starts here; 0 once it is merged into another
    before = list(range(-1, n))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(word[i:end[stop]])) is not None:
                heapq.heappush(heap, (rank, i, end[stop]))
        if i and (rank := ranks.get(word[before[i]:stop])) is not None:
            heapq.heappush(heap, (rank, before[i], stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i:end[i]]])
        i = end[i]
    return ids


class Encoder(dict):
    """Packed ids (little-endian, 32 bits each) by pre-token, made when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.whole = ranks, PerfectHash(ranks)
        self.split = regex.compile(PATTERN).findall

    def ids(self, piece: str) -> list[int]:
        word = piece.encode()
        token = self.whole.get(word)
        return merge_bytes(word, self.ranks) if token is None else [token]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        packed = np.array(self.ids(piece), "<u4").tobytes()
        if len(piece) <= REMEMBERED_CHARS:
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))


class WithEncoder:
    """A function of (encoder, batch) whose encoder is built once per task."""

    def __init__(self, function, ranks: dict[bytes, int], encoder_type: type = Encoder):
        self.function, self.ranks, self.encoder_type, self.encoder = function, ranks, encoder_type, None

    def __call__(self, batch: pa.RecordBatch) -> dict:
        if self.encoder is None:
            self.encoder = self.encoder_type(self.ranks)
        return self.function(self.encoder, batch)


def _encode(encoder: Encoder, batch: pa.RecordBatch) -> dict:
    return {"record": batch["record"], "ids": pa.array(
        [encoder.encode(t.decode()) for t in batch["text"].to_pylist()], pa.binary())}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with the BPE ids of their whole texts.

    Returns record (the row without its text) and ids (little-endian unsigned
    32-bit integers). Null and empty texts have no ids.
    """
    rows = docs.select(utf8("text").alias("text"), F.struct(
        F.lit(True).alias("present"), *all_columns(docs, "text")).alias("record"))
    return map_batches(rows, WithEncoder(_encode, ranks),
                       schema_of(rows, ["record"], "ids binary"))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add column text, the decoded bytes, to (record, ids)."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token

    def decode(batch: pa.RecordBatch) -> dict:
        texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                 for ids in batch["ids"].to_pylist()]
        return {"record": batch["record"], "ids": batch["ids"], "text": pa.array(texts, pa.binary())}

    return map_batches(encoded, decode, schema_of(encoded, ["record", "ids"], "text binary"))


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Digests of the ids of every text and of what they decode to.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256.
    """
    return decode_ids(encode_texts(docs.select("doc_id", "text"), ranks), ranks).select(
        F.col("record.doc_id").alias("doc_id"), F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
