"""SimHash groups against a comparison of all fingerprints."""

import random

import numpy as np
import xxhash

from netsift.llm import cells, simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(prints, distance):
    """The smallest key connected to each key of ``prints``."""
    group = {k: k for k in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_close_prints_share_a_cell():
    random_ = random.Random(3)
    for distance in (1, 2, 3, 4, 7):
        a = np.array([random_.getrandbits(64) for _ in range(300)], np.uint64)
        flips = [sum(1 << b for b in random_.sample(range(64), distance)) for _ in a]
        shared = [set() for _ in range(600)]
        for rows, names in simhash.grid_cells(np.concatenate([a, a ^ np.array(flips, np.uint64)]), distance):
            for row, name in zip(rows.tolist(), names.tolist()):
                shared[row].add(name)
        assert all(shared[i] & shared[i + 300] for i in range(300))


def test_links_of_crowded_cells(spark, monkeypatch):
    """Chains of close fingerprints stay connected when a cell is dealt into many parts."""
    monkeypatch.setattr(cells, "CELL_ROWS", 7)
    random_ = random.Random(5)
    prints = {}
    for chain in range(12):
        value = random_.getrandbits(32)  # the upper half is 0 for all, so its cells are crowded
        for step in range(15):
            prints[chain * 100 + step] = value
            value ^= sum(1 << b for b in random_.sample(range(32), random_.choice([1, 3, 4])))
    prints = {k: v for v, k in {v: k for k, v in prints.items()}.items()}
    links = simhash.close_fingerprints(spark.createDataFrame(
        [(v, k) for k, v in prints.items()], "fingerprint bigint, node bigint")).collect()
    assert all(a != b for a, b in links)
    expected = groups_of(prints, 3)
    group = {k: k for k in prints}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {k: low if g == high else g for k, g in group.items()}
    assert group == expected


def test_documents(spark):
    random_ = random.Random(8)
    base = [f"word{random_.randrange(400)}" for _ in range(900)]
    texts = {10: " ".join(base), 11: " ".join(base).upper(), 12: " ".join([*base, "end"]), 13: None, 14: "", 15: " \n",
             16: "two words", 17: "Two\tWords", 18: "É x", 19: "é x", 20: "a b c"}
    texts |= {30 + i: " ".join(base[:-i - 1] + [f"other{i}"]) for i in range(8)}
    texts |= {100 + i: " ".join(random_.choices(base, k=random_.randint(1, 60))) for i in range(60)}
    docs = spark.createDataFrame([(k, v, "en") for k, v in texts.items()] + [(None, "two words", "en"), (16, "two words", "en")],
                                 "doc_id bigint, text string, component_id string")
    rows = simhash.fingerprint_groups(docs).collect()
    assert len(rows) == len(texts) + 2
    prints = {k: plain_fingerprint(v) for k, v in texts.items()}
    expected = groups_of(prints, 3)
    for row in rows:
        if row.doc_id is None:
            assert row.component_id is None
        else:
            assert row.fingerprint == f"{prints[row.doc_id]:016x}"
            assert row.component_id == expected[row.doc_id]
    assert expected[30] == 10 and expected[14] == expected[15] == 13
    assert simhash.fingerprint_groups(docs.limit(0)).count() == 0
