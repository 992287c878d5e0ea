"""Repeated passages inside a text: runs of words that repeat with one period.

Words are read as a sequence of numbers. Periods below ``SHORT`` are found by
comparing the sequence with itself, shifted. Longer ones are found at dyadic
scales: at scale w, a hash of every w words selects positions that depend only on
the 2w words that follow them, so equal passages have equal positions. A position
and the next one with the same 2w words propose their distance as a period, which
is then extended word by word. Stretches with a period of up to w/4 would select
too many positions; they are known from smaller scales and select none.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.frames import map_batches, utf8
from netsift.llm.shingles import mix

SHORT = 8  # the smallest period that scales look for; a power of two
REPEATS = 4  # periods that a run has at least
LEAST_WORDS = 6  # words that a run has at least
# Short texts are searched together up to this many words, which bounds the work arrays.
CHUNK_WORDS = 1 << 19
_NONE = np.uint64(2**64 - 1)


def _short_runs(words: np.ndarray) -> np.ndarray:
    """(start, end, period) of all runs with a period below SHORT."""
    found = []
    for period in range(1, min(SHORT, len(words))):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[:-period] == words[period:]
        edges = np.diff(same)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + period
        long = ends - starts >= REPEATS * period
        found.append(np.stack([starts[long], ends[long], np.full(long.sum(), period)], 1))
    if not found:
        return np.empty((0, 3), np.int64)
    runs = np.concatenate(found)
    # A run also repeats with the multiples of its period: the smallest comes first.
    _, first = np.unique(runs[:, 0] * (len(words) + 1) + runs[:, 1], return_index=True)
    return runs[first]


def _doubled(names: np.ndarray, width: int) -> np.ndarray:
    """Names of every 2 * width words, from those of every ``width`` words."""
    return mix(names[:-width] * np.uint64(0x9E3779B97F4A7C15) + names[width:])


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    blocks = np.full(-(-len(values) // width) * width, _NONE)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def _synchronised(names: np.ndarray, width: int, runs: np.ndarray) -> np.ndarray:
    """Positions chosen by the 2 * width words that follow them.

    There is one among any ``width`` neighbours, unless the words there repeat
    with a period of up to a quarter of ``width``.
    """
    periodic = runs[(runs[:, 2] * REPEATS <= width) & (runs[:, 1] - runs[:, 0] >= width)]
    if len(periodic):
        edges = np.zeros(len(names) + 1, np.int64)
        np.add.at(edges, periodic[:, 0], 1)
        np.add.at(edges, periodic[:, 1] - width + 1, -1)
        names = np.where(np.cumsum(edges[:-1]) > 0, _NONE, names)
    least = _window_least(names, width + 1)
    return np.flatnonzero((least != _NONE) & ((least == names[:-width]) | (least == names[width:])))


def _common(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words in a row are equal from a and from b on, read forwards or backwards."""
    total, block = 0, 64
    while True:
        n = min(block, len(words) - b if step > 0 else a + 1)
        if n <= 0:
            return total
        x, y = (words[a:a + n], words[b:b + n]) if step > 0 else (words[a - n + 1:a + 1][::-1], words[b - n + 1:b + 1][::-1])
        differs = x != y
        if differs.any():
            return total + int(differs.argmax())
        total, a, b, block = total + n, a + step * n, b + step * n, 2 * block


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """(start, end, period) of every run of at least REPEATS periods.

    ``words`` are numbers, equal for equal words; no run is longer than ``longest``.
    """
    runs = _short_runs(words)
    names, width = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while REPEATS * max(width, SHORT) <= longest:
        doubled = _doubled(names, width)
        if width >= SHORT:
            chosen = _synchronised(names, width, runs)
            context = doubled[chosen]
            order = np.argsort(context, kind="stable")
            a, b = chosen[order[:-1]], chosen[order[1:]]
            periods = b - a
            proposed = (context[order[:-1]] == context[order[1:]]) & (periods >= width) & (periods < 2 * width)
            a, periods = a[proposed], periods[proposed]
            order = np.lexsort((a, periods))
            found, end, last = [], -1, 0
            for at, period in zip(a[order].tolist(), periods[order].tolist()):
                if period == last and at + period < end:
                    continue  # inside the run just found
                start = at - _common(words, at - 1, at + period - 1, -1)
                end, last = at + period + _common(words, at, at + period, 1), period
                if end - start >= REPEATS * period:
                    found.append((start, end, period))
            if found:
                runs = np.concatenate([runs, np.array(found)])
        names, width = doubled, 2 * width
    return runs[runs[:, 1] - runs[:, 0] >= LEAST_WORDS]


def _chunks(sizes: list[int]) -> Iterator[list[int]]:
    """Texts of like size to be searched together."""
    chunk, total = [], 0
    for i in sorted(range(len(sizes)), key=sizes.__getitem__):
        if chunk and (sizes[i] > 2 * sizes[chunk[0]] or total + sizes[i] > CHUNK_WORDS):
            yield chunk
            chunk, total = [], 0
        if sizes[i] >= LEAST_WORDS:
            chunk.append(i)
            total += sizes[i]
    if chunk:
        yield chunk


def _collapse(batch: pa.RecordBatch) -> dict:
    texts = [text.split() for text in batch["text"].to_pylist()]
    found = [np.empty((0, 3), np.int64)] * len(texts)
    kept: dict[int, np.ndarray] = {}
    for chunk in _chunks([len(words) for words in texts]):
        numbers: defaultdict = defaultdict(count().__next__)
        # A number of its own ends each text, so that no run crosses into the next.
        words = np.fromiter((numbers[w] for i in chunk for w in (*texts[i], i)), np.int64)
        starts = np.cumsum([0, *(len(texts[i]) + 1 for i in chunk)])
        runs = find_runs(words, len(texts[chunk[-1]]))
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 1], -1)
        repeated = np.cumsum(edges) > 0
        parts = np.searchsorted(runs[:, 0], starts)
        for k in np.flatnonzero(np.diff(parts)):
            own = runs[parts[k]:parts[k + 1]]
            found[chunk[k]] = np.stack([own[:, 0] - starts[k], own[:, 1] - own[:, 0], own[:, 2]], 1)
            kept[chunk[k]] = ~repeated[starts[k]:starts[k + 1] - 1]
    values = np.concatenate(found)
    return {
        "doc_id": batch["doc_id"],
        "runs": pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, found)]).astype(np.int32),
            pa.StructArray.from_arrays([pa.array(v) for v in values.T], ["start", "length", "period"])),
        "collapsed": pa.array([b" ".join(compress(words, kept[i]) if i in kept else words)
                               for i, words in enumerate(texts)], pa.binary()),
    }


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text of ``docs`` (doc_id, text) and cut them to one period.

    A run is a stretch of words with a smallest period q (words q apart are
    equal) that no neighbouring word extends, with at least 4 q and at least 6
    words. Words end at ASCII white space and are compared exactly. Returns one row
    per row of ``docs``: doc_id, runs (array of start, length and period in words,
    by start, then period) and collapsed: the words outside runs and in the first
    period of theirs, joined by single spaces. A word inside several runs stays only
    if it is in the first period of each. A null or empty text has no runs and collapses to an empty
    one. Other columns are ignored.
    """
    found = map_batches(docs.select("doc_id", utf8("text").alias("text")), _collapse,
                        "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary")
    return found.withColumn("collapsed", F.decode("collapsed", "UTF-8"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs of every text of ``docs``, its longest run, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
