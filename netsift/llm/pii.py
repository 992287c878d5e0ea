"""Personal data in texts: exact patterns, and a semi-Markov conditional random
field that finds what the patterns miss.

The field reads regions: groups of digits with short separators between them, and
what stands around an @. It scores whole candidate segments, of up to as many digits
as a kind can have, by features of their text, and dynamic programming chooses the
boundaries and types of a region together. It learns from a sample of regions as the
patterns mark them, and from the same finds written in other ways: without a country's +,
with other separators, or with an @ spelled out.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.frames import map_batches, utf8

KINDS = ("email", "ip", "card", "phone")
MAX_DIGITS = 19  # in a payment card; other kinds have fewer
MAX_LOCAL = 64  # characters before the @ of an email address
# Regions that the field learns from; drawn by hash from the whole corpus.
TRAINING_REGIONS = 3000
EPOCHS = 6

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_NUMBERS = re.compile(r"\+?[0-9]+(?:(?:[ ./()-]|\[\.\]){1,3}\+?[0-9]+)*")
_GROUP = re.compile(r"\+?[0-9]+")
_AT = re.compile(r" ?(?:@|\[at\]|\(at\)) ?")
_SPELLED = re.compile(r"[\[(](?:at|\.)[\])]")
_BEFORE = re.compile(r"[0-9A-Za-zÀ-ɏ._%+-]+$")
_AFTER = re.compile(r"[0-9A-Za-zÀ-ɏ-]+(?:\.[0-9A-Za-zÀ-ɏ-]+)*")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str):
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        # What stands before this @ can't start a later address.
        end = domain.end() if domain else at + 1
        if domain:
            yield start, end
        at = text.find("@", end)


def exact_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of emails, IPv4 addresses, payment cards and phone numbers, in order."""
    found = [(start, "email", end) for start, end in _emails(text)]
    if _SIGN.search(text):
        found += [(m.start(), "ip", m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), "card", m.end()))
        found += [(m.start(), "phone", m.end()) for m in _PHONE.finditer(text)
                  if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def regions(text: str) -> list[list[tuple[int, int]]]:
    """Where each region's tokens stand: groups of digits, or a possible email address as one."""
    if not _SIGN.search(text) and not _SPELLED.search(text):
        return []
    found = [[m.span() for m in _GROUP.finditer(text, *run.span())] for run in _NUMBERS.finditer(text)]
    end = 0
    for at in _AT.finditer(text):
        local = _BEFORE.search(text[max(end, at.start() - MAX_LOCAL):at.start()])
        domain = _AFTER.match(text, at.end())
        if local and domain:
            end = domain.end()
            found.append([(at.start() - len(local[0]), end)])
    return found


def features(segment: str) -> list[str]:
    """What the field knows of a whole segment."""
    if _AT.search(segment):
        return ["address", f"sign {_AT.search(segment)[0].strip()}", f"dots {min(segment.rpartition(')')[2].count('.'), 4)}",
                f"ASCII {segment.isascii()}"]
    groups = _GROUP.findall(segment)
    digits = _NOT_DIGIT.sub("", segment)
    sizes = [len(g.lstrip("+")) for g in groups]
    return ["number", f"groups {sizes}", f"digits {len(digits)}", f"groups {len(groups)} digits {len(digits)}",
            f"like groups {len(groups)} {len(set(sizes[1:])) < 2}", f"plus {segment[0] == '+'} {'+' in segment[1:]}",
            f"separators {sorted(set(_GROUP.sub('', segment)))}",
            f"separators {sorted(set(_GROUP.sub('', segment)))} {len(groups)}", f"zero first {digits[0] == '0'} {len(digits)}",
            f"check digit {13 < len(digits) < 20 and luhn(digits)}",
            f"octets {len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)} {'.' in segment}"]


def rewritten(region: str, spans: list[tuple[int, str, int]]) -> tuple[str, list[tuple[int, str, int]]]:
    """``region`` with its personal data written in ways that the patterns don't know."""
    text, moved, at = "", [], 0
    for start, kind, end in spans:
        if start < at:
            continue
        old = region[start:end]
        choice = zlib.crc32(old.encode())
        groups = _GROUP.findall(old)
        if kind == "email":
            new = old.replace("@", (" [at] ", " (at) ", "(at)", "[at]")[choice % 4])
        elif kind == "ip":
            new = "[.]".join(groups)
        elif kind == "card":
            new = "./"[choice % 2].join(groups)
        else:
            digits = _NOT_DIGIT.sub("", old)
            national = "0" + digits[-9:]
            new = (old.lstrip("+"), " ".join(national[i:i + 2] for i in range(0, 10, 2)), national,
                   f"{digits[-10:-7]}-{digits[-7:-4]}-{digits[-4:]}", "-".join(national[i:i + 2] for i in range(0, 10, 2)),
                   f"{national[:4]} {national[4:]}")[choice % 6]
        text += region[at:start]
        moved.append((len(text), kind, len(text) + len(new)))
        text, at = text + new, end
    return text + region[at:], moved


class SegmentField:
    """Weights by (kind, feature). What is no personal data has weight 0 and is one token long."""

    def __init__(self):
        self.weights: dict[tuple[str, str], float] = defaultdict(float)

    def segments(self, text: str, tokens: list[tuple[int, int]]):
        """(first token, token after the last, features, score by kind) of all candidates."""
        for i in range(len(tokens)):
            digits = 0
            for j in range(i + 1, len(tokens) + 1):
                digits += tokens[j - 1][1] - tokens[j - 1][0]
                if digits > MAX_DIGITS + 1 and len(tokens) > 1:  # a + counts, too
                    break
                known = features(text[tokens[i][0]:tokens[j - 1][1]])
                yield i, j, known, {k: sum(self.weights.get((k, f), 0.0) for f in known) for k in KINDS}

    def learn(self, text: str, tokens: list[tuple[int, int]], truth: set[tuple[int, int, str]], rate: float) -> None:
        """One step up the log-likelihood of the true segments of a region."""
        n, candidates = len(tokens), list(self.segments(text, tokens))
        ahead, back = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
        by_end, by_start = defaultdict(list), defaultdict(list)
        for i, j, _, scores in candidates:
            total = _log_sum(scores.values())
            by_end[j].append((i, total))
            by_start[i].append((j, total))
        for j in range(1, n + 1):
            ahead[j] = _log_sum([ahead[j - 1], *(ahead[i] + s for i, s in by_end[j])])
        for i in range(n - 1, -1, -1):
            back[i] = _log_sum([back[i + 1], *(back[j] + s for j, s in by_start[i])])
        for i, j, known, scores in candidates:
            for kind, score in scores.items():
                step = rate * (((i, j, kind) in truth) - math.exp(ahead[i] + score + back[j] - back[0]))
                if abs(step) > 1e-6:
                    for feature in known:
                        self.weights[kind, feature] += step

    def best(self, text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, str, int]]:
        """The (start, kind, end) of the most likely segmentation of a region."""
        totals, choice = [0.0] + [-math.inf] * len(tokens), [None] * (len(tokens) + 1)
        by_end = defaultdict(list)
        for i, j, _, scores in self.segments(text, tokens):
            kind = max(KINDS, key=scores.__getitem__)
            by_end[j].append((i, kind, scores[kind]))
        for j in range(1, len(tokens) + 1):
            totals[j], choice[j] = totals[j - 1], (j - 1, None)
            for i, kind, score in by_end[j]:
                if totals[i] + score > totals[j]:
                    totals[j], choice[j] = totals[i] + score, (i, kind)
        found, j = [], len(tokens)
        while j:
            i, kind = choice[j]
            if kind:
                found.append((tokens[i][0], kind, tokens[j - 1][1]))
            j = i
        return found[::-1]


def _log_sum(values) -> float:
    values = list(values)
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values)) if top > -math.inf else top


def train(docs: DataFrame) -> SegmentField:
    """Learn from up to TRAINING_REGIONS regions of ``docs`` (text), as the patterns mark them."""
    def cut(batch: pa.RecordBatch) -> dict:
        found = [text[r[0][0]:r[-1][1]] for text in map(bytes.decode, batch["text"].to_pylist()) for r in regions(text)]
        return {"region": pa.array(found, pa.string())}

    found = map_batches(docs.select(utf8("text").alias("text")), cut, "region string").distinct()
    sample = [r.region for r in found.orderBy(F.xxhash64("region"), "region").limit(TRAINING_REGIONS).collect()]
    return fit(sample)


def fit(sample: list[str]) -> SegmentField:
    """The field learned from regions as the patterns mark them, and from the same rewritten."""
    # The patterns can't tell whether a spelled-out sign stands in personal data.
    marked = [(region, exact_spans(region)) for region in sample if not _SPELLED.search(region)]
    marked += [rewritten(region, spans) for region, spans in marked if spans]
    marked.sort(key=lambda m: zlib.crc32(m[0].encode()))  # a mixed order, the same each time
    field = SegmentField()
    for epoch in range(EPOCHS):
        for text, spans in marked:
            for tokens in regions(text):
                starts, ends = ({t[side]: i for i, t in enumerate(tokens)} for side in (0, 1))
                truth = {(starts[start], ends[end] + 1, kind) for start, kind, end in spans
                         if start in starts and end in ends}
                field.learn(text, tokens, truth, 0.3 / (1 + epoch))
    field.weights = dict(field.weights)
    return field


def apart(spans: list[tuple[int, str, int]], base: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """The sorted ``spans`` that touch none of ``base``, nor each other."""
    starts, ends, kept, last = [s for s, _, _ in base], list(accumulate((e for _, _, e in base), max)), [], 0
    for start, kind, end in spans:
        before = bisect_left(starts, end)  # base spans that start before this one ends
        if start >= last and (not before or ends[before - 1] <= start):
            kept.append((start, kind, end))
            last = end
    return kept


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (doc_id, text); null texts are empty.

    Returns doc_id, n_email, n_ip, n_card and n_phone (exact finds), base_sha256
    (of the exact spans) and spans, which adds the field's finds that touch no
    exact one. Spans are kind:start:end in code points, comma-joined in order.
    """
    field = train(docs)

    def joined(spans) -> str:
        return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)

    def find(batch: pa.RecordBatch) -> dict:
        exact, every = [], []
        for text in map(bytes.decode, batch["text"].to_pylist()):
            base = exact_spans(text)
            added = apart(sorted(s for tokens in regions(text) for s in field.best(text, tokens)), base)
            exact.append(base)
            every.append(sorted(base + added, key=lambda s: (s[0], KINDS.index(s[1]))))
        counts = {f"n_{kind}": pa.array([sum(s[1] == kind for s in spans) for spans in exact], pa.int64())
                  for kind in KINDS}
        return {"doc_id": batch["doc_id"], **counts, "base": pa.array(map(joined, exact), pa.string()),
                "spans": pa.array(map(joined, every), pa.string())}

    return map_batches(docs.select("doc_id", utf8("text").alias("text")), find,
                       "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
                       "base string, spans string").select(
        "doc_id", *[f"n_{kind}" for kind in KINDS], F.sha2("base", 256).alias("base_sha256"), "spans")
