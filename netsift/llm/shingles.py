"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Texts are hashed together up to this many bytes, which bounds the work arrays.
CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit ``values`` over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base % 2**64, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def shingle_sets(texts: list[bytes], size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A-Z count as a-z; words end at ASCII white space. A text of fewer words
    than ``size`` has one shingle, one without words has none.
    """
    chunk, used = [], 0
    for text in texts:
        words = text.lower().split()
        chunk.append((b" ".join(words), len(words)))
        used += len(text)
        if used >= CHUNK_BYTES:
            yield from _hash_chunk(chunk, size)
            chunk, used = [], 0
    yield from _hash_chunk(chunk, size)


def _hash_chunk(chunk: list[tuple[bytes, int]], size: int) -> Iterator[np.ndarray]:
    counts = np.array([n for _, n in chunk if n], np.int64)
    if not len(counts):
        yield from (np.empty(0, np.uint64) for _ in chunk)
        return
    joined = np.frombuffer(b" ".join(t for t, n in chunk if n), np.uint8)
    # The hash of bytes s..e is the polynomial sum over them divided by base**s.
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[joined] * _powers(_BASE, len(joined)), out=sums[1:])
    spaces = np.flatnonzero(joined == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(joined))
    made = np.maximum(counts - size + 1, 1)
    offsets = np.append(0, np.cumsum(made))
    first = np.repeat(np.cumsum(counts) - counts - offsets[:-1], made) + np.arange(offsets[-1])
    last = first + np.repeat(np.minimum(counts, size) - 1, made)
    inverse = _powers(pow(_BASE, -1, 2**64), len(joined))
    hashes = mix((sums[ends[last]] - sums[starts[first]]) * inverse[starts[first]])
    texts = iter(range(len(counts)))
    for _, n in chunk:
        if n:
            i = next(texts)
            yield np.unique(hashes[offsets[i]:offsets[i + 1]])
        else:
            yield np.empty(0, np.uint64)
