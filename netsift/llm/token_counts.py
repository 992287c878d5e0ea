"""Token counts that follow edits without encoding a whole text again.

A document keeps a segment tree over its pre-tokens: characters and tokens of
each, summed up to the root. An edit encodes the text again from the last
pre-token that the edit can't change until a boundary of the old text is met,
and corrects the sums above the leaves in between.

Trees are a column that can be stored: its bytes are the (characters, tokens) of
the leaves in order, little-endian and 32 bits each. The sums above them are added
up again when the tree is next edited, which takes no encoding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from netsift.llm.bpe import PATTERN, REMEMBERED_CHARS, Encoder, WithEncoder
from netsift.llm.frames import map_batches, utf8

# The split pattern looks at most this many characters past the end of a pre-token.
CONTEXT = 3
# Pre-tokens that an edit adds may share a leaf up to this many characters; beyond it, leaves are added.
LEAF_CHARS = 64
# Pre-tokens whose counts a task remembers before it starts anew.
REMEMBERED = 500_000
_SPLIT = regex.compile(PATTERN)


class TokenCounter(dict):
    """Numbers of tokens by pre-token, made when first asked for; they take less memory than the ids."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.encoder = Encoder(ranks)
        self.split = self.encoder.split

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = len(self.encoder.ids(piece))
        if len(piece) <= REMEMBERED_CHARS:
            self[piece] = n
        return n


class CountTree:
    """Sums of (characters, tokens) over leaves of one or more whole pre-tokens."""

    def __init__(self, leaves: np.ndarray):
        self.grow(leaves)

    def grow(self, leaves: np.ndarray) -> None:
        """Hold ``leaves``, rows of (characters, tokens), in place of the present ones."""
        self.size = 1 << max(len(leaves) - 1, 0).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        self.sums[self.size:self.size + len(leaves)] = leaves
        level = self.size
        while level > 1:
            self.sums[level // 2:level] = self.sums[level:2 * level:2] + self.sums[level + 1:2 * level:2]
            level //= 2

    @classmethod
    def unpack(cls, stored: bytes) -> CountTree:
        return cls(np.frombuffer(stored, "<u4").reshape(-1, 2))

    def pack(self) -> bytes:
        """The leaves that hold any characters."""
        leaves = self.sums[self.size:]
        return leaves[leaves[:, 0] > 0].astype("<u4").tobytes()

    @property
    def n_chars(self) -> int:
        return int(self.sums[1, 0])

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, position: int) -> tuple[int, int]:
        """(leaf, its first character) at a character position before the end."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if position - start >= self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.size, start

    def replace(self, first: int, last: int, pieces: list[tuple[int, int]]) -> None:
        """Put ``pieces`` into the leaves first..last; those that don't fit share the last one or get new leaves."""
        room = last - first + 1
        new = np.array(pieces, np.int64).reshape(-1, 2)
        shared = new[room - 1:].sum(0)
        low, high = first + self.size, last + self.size
        if len(new) > room and shared[0] > LEAF_CHARS:
            old = np.concatenate([self.sums[self.size:low], new, self.sums[high + 1:]])
            self.grow(old[old[:, 0] > 0])
            return
        self.sums[low:high + 1] = 0
        self.sums[low:low + min(len(new), room - 1)] = new[:room - 1]
        self.sums[high] += shared
        while low > 1:
            low, high = low // 2, high // 2
            self.sums[low:high + 1] = self.sums[2 * low:2 * high + 2:2] + self.sums[2 * low + 1:2 * high + 2:2]


def build_tree(counter: TokenCounter, text: str) -> CountTree:
    pieces = counter.split(text)
    leaves = np.empty((len(pieces), 2), np.int64)
    leaves[:, 0] = np.fromiter(map(len, pieces), np.int64, len(pieces))
    leaves[:, 1] = np.fromiter(map(counter.__getitem__, pieces), np.int64, len(pieces))
    return CountTree(leaves)


def edit(counter: TokenCounter, tree: CountTree, text: str, start: int, end: int, new: str) -> tuple[str, int]:
    """Replace text[start:end] by ``new`` and correct ``tree``; (edited text, characters encoded again)."""
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    edited, moved = text[:start] + new + text[end:], len(new) - (end - start)
    first, begin = tree.find(min(max(start - CONTEXT, 0), len(text) - 1)) if text else (0, 0)
    last, at, pieces = tree.size - 1, begin, []
    for match in _SPLIT.finditer(edited, begin):
        at = match.end()
        pieces.append((at - match.start(), counter[match[0]]))
        if end <= at - moved < len(text):
            leaf, boundary = tree.find(at - moved)
            if boundary == at - moved and leaf > first:
                last = leaf - 1
                break
    tree.replace(first, last, pieces)
    return edited, at - begin


def count_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token counts of ``docs`` (doc_id, text) with the trees that keep them right under edits.

    Returns doc_id, text, tree and n_tokens. A null text is empty and has an empty
    tree. Repeated rows are counted each; other columns are ignored.
    """
    def count(counter: TokenCounter, batch: pa.RecordBatch) -> dict:
        trees = [build_tree(counter, text.decode()) for text in batch["text"].to_pylist()]
        return {"doc_id": batch["doc_id"], "text": batch["text"].cast(pa.string()),
                "tree": pa.array([tree.pack() for tree in trees], pa.binary()),
                "n_tokens": pa.array([tree.n_tokens for tree in trees], pa.int64())}

    return map_batches(docs.select("doc_id", utf8("text").alias("text")), WithEncoder(count, ranks, TokenCounter),
                       "doc_id bigint, text string, tree binary, n_tokens bigint")


def apply_edits(counted: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Edit texts whose trees are at hand: ``counted`` is (doc_id, text, tree, edits).

    edits is an array of structs (start, end, text): in turn, the characters
    [start, end) are replaced by text. Places beyond the text are its end; nulls
    count as 0 or empty. A tree that is null or doesn't cover its text is built anew.

    Returns doc_id, text and tree (both edited, ready for the next edits),
    n_tokens_before, n_tokens and n_encoded, the characters that had to be encoded.
    """
    def change(counter: TokenCounter, batch: pa.RecordBatch) -> dict:
        texts, trees, before, after, encoded = [], [], [], [], []
        for text, stored, edits in zip(*(batch[c].to_pylist() for c in ("text", "tree", "edits"))):
            text, again = text.decode(), 0
            tree = CountTree.unpack(stored or b"")
            if tree.n_chars != len(text):
                tree, again = build_tree(counter, text), len(text)
            before.append(tree.n_tokens)
            for e in filter(None, edits or []):
                text, n = edit(counter, tree, text, e["start"] or 0, e["end"] or 0, e["text"] or "")
                again += n
            texts.append(text)
            trees.append(tree.pack())
            after.append(tree.n_tokens)
            encoded.append(again)
        return {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string()), "tree": pa.array(trees, pa.binary()),
                "n_tokens_before": pa.array(before, pa.int64()), "n_tokens": pa.array(after, pa.int64()),
                "n_encoded": pa.array(encoded, pa.int64())}

    return map_batches(
        counted.select("doc_id", utf8("text").alias("text"), "tree", "edits"), WithEncoder(change, ranks, TokenCounter),
        "doc_id bigint, text string, tree binary, n_tokens_before bigint, n_tokens bigint, n_encoded bigint")
