"""Repeated passages against a brute-force search."""

import hashlib
import random

import numpy as np
import pytest

from netsift.llm import runs


def brute_force(words):
    """(start, end, period) of every run, by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e, p) for (s, e), p in found.items())


def repetitive(random_, size, letters, tails):
    words = [random_.randrange(letters) for _ in range(size)]
    for _ in range(tails):
        period, start = random_.randint(1, max(1, size // 4)), random_.randrange(size)
        for i in range(start + period, min(size, start + period * random_.randint(3, 7))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
def test_runs_equal_brute_force(letters):
    random_ = random.Random(letters)
    for size in [*range(1, 30), *[random_.randint(30, 400) for _ in range(150)]]:
        words = repetitive(random_, size, letters, random_.randint(0, 3))
        assert sorted(map(tuple, runs.find_runs(np.array(words), size).tolist())) == brute_force(words)


def test_long_period_and_nested_runs():
    unit = list(range(700)) + [1] * 9
    words = [5000, *unit * 5, 6000]
    found = sorted(map(tuple, runs.find_runs(np.array(words), len(words)).tolist()))
    assert (1, 1 + 5 * 709, 709) in found and len(found) == 6  # five short ones inside


def test_collapse_and_digests(spark):
    long = " ".join(f"w{i % 3000}" for i in range(12_500))
    texts = {1: "a b a b a b a b c", 2: None, 3: "", 4: "x x x x x", 5: "X x X x X x x x x x x x", 6: long, 7: "a b é \n\t é é é é é"}
    docs = spark.createDataFrame([(k, v, "extra") for k, v in texts.items()] + [(1, texts[1], "again")],
                                 "doc_id bigint, text string, runs string")
    rows = runs.collapse_runs(docs).collect()
    assert len(rows) == 8
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in rows}
    assert found[1] == ([(0, 8, 2)], "a b c")
    assert found[2] == found[3] == ([], "")
    assert found[4] == ([], "x x x x x")
    assert found[5] == ([(5, 7, 1)], "X x X x X x")
    assert found[6] == ([(0, 12_500, 3000)], " ".join(long.split()[:3000]))
    assert found[7] == ([(1, 6, 1)], "a b é")
    digests = {r.doc_id: r for r in runs.run_digests(docs).collect()}
    assert digests[6][1:6] == (1, 0, 12_500, 3000, 4166)
    assert digests[1].runs_sha256 == hashlib.sha256(b"0,8,2\n").hexdigest()
    assert digests[2][1:6] == (0, None, None, None, None)
    assert digests[2].collapsed_sha256 == digests[2].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert runs.run_digests(docs.limit(0)).count() == 0
