"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics. Both classes get a
normal distribution whose covariance is shrunk towards the common one and
towards a multiple of the identity. A score is the difference of the log
densities, from Mahalanobis distances with Cholesky factors computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.llm.frames import map_batches, stored, utf8

SHARED, ROUND = 0.2, 0.02  # weights of the common covariance and of the identity
GOOD = 0.7  # score from which a text is predicted to be good

_CLASSES = np.zeros((7, 256))
for _row, _members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n", b".,;:!?", b"!", b"|",
                                 b"#$%&*@^~=<>{}[]\\/_+")):
    _CLASSES[_row, list(_members)] = 1


def statistics(text: bytes) -> np.ndarray:
    """Length, shares of character classes, and how much words and lines repeat."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.splitlines()
    n, n_words = max(len(text), 1), max(len(words), 1)
    distinct = len(set(words))
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    return np.concatenate([
        np.sqrt(_CLASSES @ counts / n),
        [np.log1p(len(words)), np.log1p(len(text)) - np.log1p(len(words)),
         np.log(max(distinct, 1)) / np.log(n_words + 1), np.sqrt(repeated / n_words),
         np.sqrt(1 - len(set(lines)) / max(len(lines), 1)), np.log1p(n_words / max(len(lines), 1))]])


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors and constants of the log densities."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``."""
        logs = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(1)
                for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(moments: dict[int, tuple[float, np.ndarray, np.ndarray]]) -> Discriminant | None:
    """From each class's number of rows, sums and sums of products; None without both classes."""
    if set(moments) != {0, 1}:
        return None
    means, scatters, sizes = [], [], []
    for label in (0, 1):
        n, sums, products = moments[label]
        means.append(sums / n)
        scatters.append(products - np.outer(sums, sums) / n)
        sizes.append(n)
    common = sum(scatters) / sum(sizes)
    size = len(common)
    factors, constants = [], []
    for scatter, n in zip(scatters, sizes):
        cov = (1 - SHARED - ROUND) * scatter / n + SHARED * common + ROUND * np.trace(common) / size * np.eye(size)
        lower = np.linalg.cholesky(cov + 1e-9 * np.eye(size))
        factors.append(np.linalg.inv(lower))
        constants.append(np.log(n / sum(sizes)) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(constants))


def held_out() -> Column:
    """Whether a document is kept from training: a quarter, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) as ``labels`` (doc_id, quality) marks quality.

    Returns doc_id, held_out, score and predicted. Learns from all labelled rows
    that aren't held out. Null texts are empty; labels other than 0 and 1 and
    repeated labels are ignored. Without labels of both classes all scores are 0.5.
    """
    def measure(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "x": pa.array(
            [statistics(t).tolist() for t in batch["text"].to_pylist()], pa.list_(pa.float64()))}

    def sum_up(batch: pa.RecordBatch) -> dict:
        x, labelled = np.array(batch["x"].to_pylist()), batch["quality"].to_numpy()
        found = [(label, np.concatenate([[len(r)], r.sum(0), (r.T @ r).ravel()]))
                 for label in (0, 1) if len(r := x[labelled == label])]
        return {"quality": pa.array([k for k, v in found for _ in v], pa.int32()),
                "place": pa.array([i for _, v in found for i in range(len(v))], pa.int32()),
                "value": pa.array([a for _, v in found for a in v.tolist()], pa.float64())}

    measured = stored(map_batches(docs.select("doc_id", utf8("text").alias("text")), measure,
                                  "doc_id bigint, x array<double>"), "text-statistics")
    marked = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sums = map_batches(measured.where(~held_out()).join(marked.distinct(), "doc_id").select("quality", "x"), sum_up,
                       "quality int, place int, value double").groupBy("quality", "place").agg(F.sum("value")).collect()
    moments = {}
    for label in {r[0] for r in sums}:
        values = np.array([v for _, v in sorted((r[1], r[2]) for r in sums if r[0] == label)])
        size = int(np.sqrt(len(values) - 0.75) - 0.5)  # 1 + size + size ** 2 values
        moments[label] = values[0], values[1:size + 1], values[size + 1:].reshape(size, size)
    model = fit(moments)

    def rate(batch: pa.RecordBatch) -> dict:
        scores = model.score(np.array(batch["x"].to_pylist())) if model else np.full(batch.num_rows, 0.5)
        return {"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= GOOD).astype(np.int32)}

    return map_batches(measured, rate, "doc_id bigint, score double, predicted int").select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")
