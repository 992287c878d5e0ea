"""Language identification with interpolated Kneser-Ney character models.

Texts become symbols: lower-case letters, with one symbol for every run of
anything else. Each language has a model of the next symbol after three others.
All probabilities of four-symbol grams seen in training stand in one table
sorted by gram. A text gets the language whose model gives it the lowest
cross-entropy per symbol. Models that are too large for that stay in Spark (see
``language_tables.py``); no gram is left out in either case.

A text is rejected when its cross-entropy is far above what its language usually has.
How far is set on texts kept out of training: of those, at most 1 in 1,000 is rejected.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.llm.frames import all_columns, limit_batches, map_batches, quoted, schema_of, stored, utf8
from netsift.llm.language_tables import StoredModels, kneser_ney

ORDER = 4
SYMBOL_BITS = np.uint64(16)  # a gram fills 64 bits
DISCOUNT = 0.75
# Models are sent to tasks if they have up to this many probabilities: one for each gram and language.
SENT_VALUES = 1 << 25
# A sixteenth of the texts is kept from training, to set the limits of rejection by.
CALIBRATION = 16
REJECTED = 0.001  # the share of such texts that may be rejected
OTHER, GAP = 1, 0  # symbols: a letter that training lacks, a run without letters
UNKNOWN = "und"
# Texts are read together up to this many characters, which bounds the work arrays.
CHUNK_CHARS = 1 << 18

_IS_LETTER = np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])
# Surrogates and private characters are no letters; letters beyond U+FFFF share their places.
_SPARE = range(0xD800, 0xF900)


def letters(text: str) -> np.ndarray:
    """The lower-cased letters of ``text``, 16 bits each; 0 once for every run without letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    points = np.where(_IS_LETTER[points], points, 0)
    points = np.where(points > 0xFFFF, _SPARE.start + points % len(_SPARE), points)
    return points[(points != 0) | (np.append(1, points[:-1]) != 0)]


def grams(symbols: np.ndarray) -> np.ndarray:
    """The gram that ends at each symbol, packed; what lies before the text is a gap."""
    padded = np.concatenate([np.zeros(ORDER - 1, np.uint64), symbols.astype(np.uint64)])
    keys = np.zeros(len(symbols), np.uint64)
    for i in range(ORDER):
        keys = (keys << SYMBOL_BITS) | padded[i:i + len(symbols)]
    return keys


def _without_first(keys: np.ndarray, order: int) -> np.ndarray:
    return keys & np.uint64((1 << int(SYMBOL_BITS) * (order - 1)) - 1)


def _look_up(keys: np.ndarray, table: tuple[np.ndarray, np.ndarray], default: float) -> np.ndarray:
    found = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return np.where(table[0][found] == keys, table[1][found], default)


class KneserNey:
    """The model of one language from its grams and their counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, n_symbols: int):
        self.n_symbols, self.seen, self.weights = n_symbols, [], []
        counts = counts.astype(float)
        for order in range(ORDER, 0, -1):
            contexts, at = np.unique(keys >> SYMBOL_BITS, return_inverse=True)
            total, kinds = np.bincount(at, counts), np.bincount(at)
            self.seen.append((keys, np.maximum(counts - DISCOUNT, 0) / total[at]))
            self.weights.append((contexts, DISCOUNT * kinds / total))
            # A shorter gram counts once for each symbol that stands before it.
            keys, counts = np.unique(_without_first(keys, order), return_counts=True)
            counts = counts.astype(float)

    def probability(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """The probability of each gram's last symbol after its others."""
        if order == 0:
            return np.full(len(keys), 1 / self.n_symbols)
        shorter = self.probability(_without_first(keys, order), order - 1)
        level = ORDER - order
        return (_look_up(keys, self.seen[level], 0.0)
                + _look_up(keys >> SYMBOL_BITS, self.weights[level], 1.0) * shorter)


@dataclass
class LanguageModels:
    """Models of several languages that share their symbols and table of grams."""

    languages: list[str]
    symbols: np.ndarray  # by code point
    limits: np.ndarray  # mean surprise beyond which a text is of no learned language
    spread: np.ndarray  # standard deviation of a symbol's surprise in the own language
    models: list[KneserNey]
    keys: np.ndarray
    surprise: np.ndarray  # nats by gram and language
    tables: StoredModels | None = None  # instead of the last three, if they are large

    def mean_surprise(self, texts: list[np.ndarray]) -> np.ndarray:
        """Cross-entropy per symbol by text and language; ``texts`` aren't empty."""
        keys = np.concatenate([grams(self.symbols[t]) for t in texts])
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        surprise = self.surprise[at]
        new = np.flatnonzero(self.keys[at] != keys)
        if len(new):
            other, where = np.unique(keys[new], return_inverse=True)
            surprise[new] = _surprise(self.models, other)[where]
        sizes = np.array([len(t) for t in texts])
        return np.add.reduceat(surprise, np.cumsum(sizes) - sizes, dtype=float) / sizes[:, None]


def _surprise(models: list[KneserNey], keys: np.ndarray) -> np.ndarray:
    return np.stack([-np.log(m.probability(keys)) for m in models], 1).astype(np.float32)


def train(docs: DataFrame) -> LanguageModels | None:
    """Learn from every row of ``docs`` (lang, text) that has both; None if there is none.

    Most texts give the models and the others, chosen by their content, the limits
    of rejection. A language that only has texts of the second kind is learned from them.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    kept = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION)) == 0
    counted = count_grams(known.select(F.concat(kept.cast("int"), "lang").alias("lang"), "text"))
    found = {r.lang for r in counted.select("lang").distinct().collect()}
    languages = sorted({lang[1:] for lang in found})
    if not languages:
        return None
    used = ["0" + lang if "0" + lang in found else "1" + lang for lang in languages]
    counted = counted.where(F.col("lang").isin(used)).withColumn("lang", F.expr("substring(lang, 2)"))
    if counted.count() * len(languages) > SENT_VALUES:
        models = store_models(languages, counted)
    else:
        found = counted.toPandas()
        tables = [(t["gram"].to_numpy().view(np.uint64), t["n"].to_numpy())
                  for t in (found[found["lang"] == lang] for lang in languages)]
        models = build_models(languages, tables)
    # Limits only ever rise, so few texts for calibration can't make them stricter.
    observed = identify(known.where(kept), models).where("excess is not null").groupBy("lang_pred").agg(
        F.percentile_approx("excess", 1 - REJECTED, 10_000)).collect()
    for lang, excess in observed:
        models.limits[languages.index(lang)] = max(excess, models.limits[languages.index(lang)])
    return models


def count_grams(docs: DataFrame) -> DataFrame:
    """(lang, gram, n) over the whole texts of ``docs`` (lang, text)."""
    def count(batches):
        counted: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        waiting: dict[str, list[np.ndarray]] = {}

        def fold(lang: str) -> None:
            found, n = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
            old, old_n = counted.get(lang, (found[:0], n[:0]))
            grams_seen, at = np.unique(np.concatenate([old, found]), return_inverse=True)
            counted[lang] = grams_seen, np.bincount(at, np.concatenate([old_n, n])).astype(np.int64)

        def rows_of(lang: str) -> pa.RecordBatch:
            keys, n = counted.pop(lang)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)],
                names=["lang", "gram", "n"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                waiting.setdefault(lang, []).append(grams(letters(text.decode())))
                if sum(map(len, waiting[lang])) > CHUNK_CHARS or len(waiting[lang]) > 200:
                    fold(lang)
                    if len(counted[lang][0]) > 2 * CHUNK_CHARS:
                        yield rows_of(lang)
        for lang in list(waiting):
            fold(lang)
        for lang in list(counted):
            yield rows_of(lang)

    limit_batches(docs.sparkSession)
    rows = docs.select("lang", utf8("text").alias("text"))
    return stored(rows.mapInArrow(count, "lang string, gram bigint, n bigint")
                     .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "letter-grams")


def _symbols(frequency: np.ndarray) -> tuple[np.ndarray, int]:
    """The symbol of every code point, and their number; a learned letter is its own."""
    learned = np.flatnonzero(frequency.any(0))
    symbols = np.where(_IS_LETTER[:0x10000], OTHER, GAP).astype(np.uint16)
    symbols[_SPARE] = OTHER
    symbols[learned] = learned
    return symbols, len(learned) + 2


def _limits(own: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """Halfway between the own language and uniformly random text of its own letters.

    Those leave out letters that make up less than 1 in 10,000, such as foreign names'.
    """
    ordered = -np.sort(-frequency, 1)
    alphabet = (np.cumsum(ordered, 1) < 0.9999 * ordered.sum(1, keepdims=True)).sum(1) + 1
    return (own + np.log(alphabet + 2)) / 2


def store_models(languages: list[str], counted: DataFrame) -> LanguageModels:
    """Models of any size from ``counted`` (lang, gram, n), as tables in Spark."""
    frequency = np.zeros((len(languages), 0x10000))
    last = F.col("gram").bitwiseAND(0xFFFF)
    for lang, letter, n in counted.where(last != GAP).groupBy("lang", last.alias("letter")).agg(F.sum("n")).collect():
        frequency[languages.index(lang), letter] = n
    symbols, n_symbols = _symbols(frequency)
    tables = kneser_ney(counted, languages, n_symbols, ORDER, int(SYMBOL_BITS), DISCOUNT)
    own = counted.join(tables.surprise(counted.select("gram").distinct()), ["lang", "gram"]).groupBy("lang").agg(
        (F.sum(F.col("n") * F.col("surprise")) / F.sum("n")).alias("mean"),
        (F.sum(F.col("n") * F.col("surprise") ** 2) / F.sum("n")).alias("square")).orderBy("lang").toPandas()
    mean = own["mean"].to_numpy()
    return LanguageModels(languages, symbols, _limits(mean, frequency),
                          np.sqrt(np.maximum(own["square"].to_numpy() - mean ** 2, 1e-6)), [], None, None, tables)


def build_models(languages: list[str], tables: list[tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Models from each language's grams of code points and their counts."""
    frequency = np.stack([np.bincount((keys & np.uint64(0xFFFF)).astype(np.int64), n, 0x10000) for keys, n in tables])
    frequency[:, GAP] = 0
    symbols, n_symbols = _symbols(frequency)
    packed = [(keys[order], n[order]) for keys, n in tables for order in [np.argsort(keys)]]
    models = [KneserNey(keys, n, n_symbols) for keys, n in packed]
    union = np.unique(np.concatenate([keys for keys, _ in packed]))
    surprise = _surprise(models, union)
    # Mean surprise of each language's training grams under each model.
    shares = np.zeros((len(models), len(union)))
    for i, (keys, n) in enumerate(packed):
        shares[i, np.searchsorted(union, keys)] = n / n.sum()
    mean = shares @ surprise
    own = np.diag(mean)
    spread = np.sqrt(np.maximum(np.diag(shares @ surprise ** 2) - own ** 2, 1e-6))
    return LanguageModels(languages, symbols, _limits(own, frequency), spread, models, union, surprise)


def identify(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """The language of every row of ``docs`` by its whole text.

    Returns record (the row), lang_pred, score (0 to 1, the share of the best
    language in the odds of all), rejected, and excess (cross-entropy less three
    standard errors). A text without letters, null
    texts included, is ``und`` with score 0 and rejected, as is every text when
    nothing was learned. Other texts are rejected when their cross-entropy
    exceeds the limit of their language by three standard errors.
    """
    rows = docs.select(utf8("text").alias("text"), F.struct(*all_columns(docs)).alias("record"))
    schema = schema_of(rows, ["record"], "lang_pred string, score double, rejected boolean, excess double")
    if models and models.tables:
        digest = F.sha2("text", 256)
        symbol_of = models.symbols
        means = models.tables.mean_surprise(rows.select("text"), lambda text: grams(symbol_of[letters(text.decode())]))
        rows = rows.withColumn("digest", digest).join(means, "digest", "left")
        models = replace(models, tables=None)  # tasks get the means only

    def predict(batch: pa.RecordBatch) -> dict:
        n = batch.num_rows
        langs, scores, rejected, excess = [UNKNOWN] * n, np.zeros(n), np.ones(n, bool), np.full(n, np.nan)
        waiting: list[tuple[int, np.ndarray]] = []

        def settle():
            if "means" in batch.schema.names:
                means = np.array([batch["means"][i].as_py() for i, _ in waiting])
            else:
                means = models.mean_surprise([s for _, s in waiting])
            for (i, symbols), mean in zip(waiting, means):
                best = int(mean.argmin())
                size = len(symbols)
                langs[i] = models.languages[best]
                # Neighbouring symbols depend on each other, so a text counts as few independent ones.
                scores[i] = 1 / np.exp((mean[best] - mean) * min(size, 40)).sum()
                excess[i] = mean[best] - 3 * models.spread[best] / np.sqrt(size)
                rejected[i] = excess[i] > models.limits[best]
            waiting.clear()

        used = 0
        for i, text in enumerate(batch["text"].to_pylist()):
            symbols = letters(text.decode())
            if models and symbols.any():
                waiting.append((i, symbols))
                used += len(symbols)
                if used > CHUNK_CHARS:
                    settle()
                    used = 0
        if waiting:
            settle()
        return {"record": batch["record"], "lang_pred": pa.array(langs), "score": scores, "rejected": rejected,
                "excess": pa.array(excess, from_pandas=True)}

    return map_batches(rows, predict, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """Learn from four fifths of ``docs`` (doc_id, text, lang) and predict all.

    Returns doc_id, held_out, lang_pred, score and rejected.
    """
    models = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), models).select(
        F.col("record.doc_id").alias("doc_id"), held_out("record.doc_id").alias("held_out"),
        "lang_pred", "score", "rejected")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that ``docs`` names."""
    found = identify(docs, train(docs.where(~held_out()))).where("not rejected")
    return found.select(*[F.col(f"record.{quoted(c)}").alias(c) for c in docs.columns])
