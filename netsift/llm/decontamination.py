"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every sequence of words that occurs in a benchmark item.
Reading a document word by word, it knows the longest run of words up to the
current one that stands in some item. Where that run is as long as a window of
an item, the window occurs in the document.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.frames import all_columns, map_batches, quoted, schema_of, stored, utf8

WINDOW = 10
# Words of the benchmark in one automaton; a larger benchmark takes several passes.
AUTOMATON_WORDS = 200_000
# Words are runs of digits, letters and characters beyond ASCII.
_SPLIT = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
               for c in range(256))
_WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return text.translate(_SPLIT).split()


class _Numbers(dict):
    def __missing__(self, word):
        return -1


class WindowAutomaton:
    """Finds the windows of benchmark items in documents.

    A window is ``WINDOW`` consecutive words of an item, or a whole shorter item.
    """

    def __init__(self, items: list[tuple[str, bytes]]):
        self.numbers = _Numbers()
        self.next, self.link, self.length = [{}], [-1], [0]
        self.owners: dict[int, set[str]] = {}  # state of a full window: its items
        self.short: dict[int, dict[int, set[str]]] = {}  # state: {words: whole short items}
        texts = [(item, [self.numbers.setdefault(w, len(self.numbers)) for w in words_of(text)])
                 for item, text in items]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for item, words in texts:
            self._own(item, words)
        self.shortest = min((min(len(w), WINDOW) for _, w in texts if w), default=0)

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            target = self.next[last][word]
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        state = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            self.link[state] = (target if self.length[target] == self.length[last] + 1
                                else self._split(last, word, target))
        return state

    def _split(self, last: int, word: int, target: int) -> int:
        copy = self._add(self.length[last] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while last >= 0 and self.next[last].get(word) == target:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _shrink(self, state: int, length: int) -> int:
        """The state of the last ``length`` words."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _own(self, item: str, words: list[int]) -> None:
        state = 0
        for i, word in enumerate(words):
            state = self.next[state][word]
            if i + 1 >= WINDOW:
                state = self._shrink(state, WINDOW)
                self.owners.setdefault(state, set()).add(item)
        if 0 < len(words) < WINDOW:
            self.short.setdefault(self._shrink(state, len(words)), {}).setdefault(len(words), set()).add(item)

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """([start, end) of the windows' occurrences, items they belong to)."""
        hits, items = [], set()
        if not self.shortest:
            return hits, items
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words))
        # A window only fits between words that no item has.
        edges = np.concatenate([[-1], np.flatnonzero(numbers < 0), [len(numbers)]])
        for gap in np.flatnonzero(np.diff(edges) > self.shortest):
            self._scan(numbers, edges[gap] + 1, edges[gap + 1], hits, items)
        return hits, items

    def _scan(self, numbers, start: int, end: int, hits: list, items: set) -> None:
        state = matched = 0
        following, link, length = self.next, self.link, self.length
        for position, word in enumerate(numbers[start:end].tolist(), int(start) + 1):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state][word]
            matched += 1
            if matched >= WINDOW:
                hits.append((position - WINDOW, position))
                items |= self.owners[self._shrink(state, WINDOW)]
            if self.short:
                at = state
                while at > 0:
                    for size, found in self.short.get(at, {}).items():
                        if size <= matched:
                            hits.append((position - size, position))
                            items |= found
                    at = link[at]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


_FOUND = "n_words bigint, spans array<struct<start:int,end:int>>, items array<string>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Occurrences of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    Returns one row per row of ``docs``: text (as bytes), record (the row's other
    columns), n_words, spans (word positions in windows that occur) and items
    (ids as text, sorted). Null and empty texts have no words, and an item
    without words never occurs. With an empty benchmark nothing is found.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             utf8("text").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + size // (4 * AUTOMATON_WORDS)
    found = docs.select(
        utf8("text").alias("text"),
        F.struct(F.lit(True).alias("present"), F.col("text").isNull().alias("no_text"),
                 F.struct(*all_columns(docs, "text")).alias("row")).alias("record"),
        F.lit(0).cast("bigint").alias("n_words"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
        F.array().cast("array<string>").alias("items"))
    schema = schema_of(found, ["text", "record"], _FOUND)
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).collect()
        found = map_batches(found, _Pass([(r.item, bytes(r.text)) for r in rows]), schema)
        if part + 1 < passes:  # only one part of the benchmark is held at a time
            found = stored(found, "benchmark-pass")
    return found


class _Pass:
    """One pass over documents; builds its automaton once per task."""

    def __init__(self, items: list[tuple[str, bytes]]):
        self.items, self.automaton = items, None

    def __call__(self, batch: pa.RecordBatch) -> dict:
        if self.automaton is None:
            self.automaton = WindowAutomaton(self.items)
        counts, spans, items = [], [], []
        for text, old_spans, old_items in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(),
                                              batch["items"].to_pylist()):
            words = words_of(text)
            hits, found = self.automaton.find(words)
            counts.append(len(words))
            spans.append([{"start": s, "end": e} for s, e in merge_spans(
                hits + [(s["start"], s["end"]) for s in old_spans])])
            items.append(sorted(found.union(old_items)))
        return {"text": batch["text"], "record": batch["record"], "n_words": pa.array(counts, pa.int64()),
                "spans": pa.array(spans, _SPANS), "items": pa.array(items, pa.list_(pa.string()))}


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    n_hit counts the words inside any window of an item that occurs.
    """
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return find_benchmark(docs.select("doc_id", "text"), benchmark).select(
        F.col("record.row.doc_id").alias("doc_id"), "n_words", hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans`` and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the passages they share with ``benchmark``.

    Words in windows of an item are cut from the text and n_chars, if there is
    such a column, is counted anew. A document with over ``max_coverage`` of its
    words in them is dropped. All other documents stay as they are.
    """
    def cut(batch: pa.RecordBatch) -> dict:
        texts = [cut_words(t.decode(), [(s["start"], s["end"]) for s in spans]).encode() if spans else t
                 for t, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist())]
        return {"text": pa.array(texts, pa.binary()), "record": batch["record"], "cut": pa.array(
            [bool(s) for s in batch["spans"].to_pylist()])}

    found = find_benchmark(docs, benchmark)
    hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    kept = map_batches(found.where(hit <= max_coverage * F.col("n_words")).select("text", "record", "spans"), cut,
                       schema_of(found, ["text", "record"], "cut boolean"))
    text = F.when(~F.col("record.no_text"), F.col("text").cast("string"))
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("cut"), F.char_length(text)).otherwise(
            F.col("record.row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return kept.select(*[new.get(c, F.col(f"record.row.{quoted(c)}")).alias(c) for c in docs.columns])
