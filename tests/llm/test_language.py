"""Language models against Kneser-Ney estimates in plain Python."""

import random
from collections import Counter

import numpy as np
import pytest

from netsift.llm import language


def plain_probability(text, gram, alphabet):
    """Interpolated Kneser-Ney probability of the last symbol of ``gram``; ``text`` starts with gaps."""
    counts = Counter(text[i:i + 4] for i in range(len(text) - 3))
    levels = [counts]
    for _ in range(3):
        levels.append(Counter(g[1:] for g in levels[-1]))

    def estimate(gram, level):
        if level == 4:
            return 1 / alphabet
        followers = {g: n for g, n in levels[level].items() if g[:-1] == gram[:-1]}
        shorter = estimate(gram[1:], level + 1)
        if not followers:
            return shorter
        total = sum(followers.values())
        return max(followers.get(gram, 0) - .75, 0) / total + .75 * len(followers) / total * shorter
    return estimate(gram, 0)


def made_up_documents(seed=2):
    rnd = random.Random(seed)
    words = {"one": ["the", "water", "with", "this", "house"], "two": ["être", "maison", "leçon", "avec", "où"],
             "three": ["вода", "дом", "этот", "где"]}
    rows = [(i, " ".join(rnd.choices(words[lang], k=rnd.randint(4, 40))), lang)
            for i in range(240) for lang in [["one", "two", "three"][i % 3]]]
    return rows + [(900, None, "one"), (901, "123 !!", None), (902, "water", None), (903, "", "two"), (904, "дом être", None)]


@pytest.mark.parametrize("sent", [language.SENT_VALUES, 0])
def test_surprise_equals_plain_kneser_ney(spark, monkeypatch, sent):
    monkeypatch.setattr(language, "SENT_VALUES", sent)
    monkeypatch.setattr(language, "CALIBRATION", 1 << 40)
    text = "a cab bad abba dab cad"
    models = language.train(spark.createDataFrame([("x", text), ("y", "bbb b bb")], "lang string, text string"))
    padded = "   " + text
    tested = ["a ca", "  ab", "bbad", "dddd", "zz a"]
    codes = {c: ord(c) for c in "abcd"} | {" ": 0, "z": language.OTHER}
    keys = np.array([sum(codes[c] << 16 * (3 - i) for i, c in enumerate(g)) for g in tested], np.uint64)
    expected = [-np.log(plain_probability(padded, g, 6)) for g in tested]
    if models.tables:
        rows = models.tables.surprise(spark.createDataFrame([(int(k),) for k in keys], "gram bigint")).where("lang = 'x'").collect()
        found = [dict((r.gram, r.surprise) for r in rows)[int(k)] for k in keys]
    else:
        found = -np.log(models.models[0].probability(keys))
    assert np.allclose(found, expected)


def test_stored_models_predict_the_same(spark, monkeypatch):
    table = spark.createDataFrame(made_up_documents(), "doc_id bigint, text string, lang string")
    sent = {r.doc_id: r for r in language.document_languages(table).collect()}
    monkeypatch.setattr(language, "SENT_VALUES", 0)
    stored = {r.doc_id: r for r in language.document_languages(table).collect()}
    assert sent.keys() == stored.keys()
    for key, row in sent.items():
        assert (row.lang_pred, row.rejected) == (stored[key].lang_pred, stored[key].rejected)
        assert row.score == pytest.approx(stored[key].score, abs=1e-4)
    assert sum(sent[i].lang_pred == lang for i, _, lang in made_up_documents()[:240]) == 240


def test_no_gram_is_left_out(spark):
    """A language with over 200,000 different grams keeps all of them."""
    rnd = random.Random(1)
    text = "".join(chr(rnd.randrange(0x4E00, 0x9FA5)) for _ in range(260_000))
    rows = spark.createDataFrame([("zh", text), ("zh", "一二三"), ("en", "some words")], "lang string, text string")
    keys = language.train(rows).keys
    assert set(language.grams(language.letters(text)).tolist()) <= set(keys.tolist())


def test_few_clean_texts_are_rejected(spark):
    rows = [(i, text, lang) for i, text, lang in made_up_documents(5) if i < 900]
    table = spark.createDataFrame(rows + [(2000, "qx zzkw jjq vvx " * 30, None)], "doc_id bigint, text string, lang string")
    rejected = [r.doc_id for r in language.document_languages(table).where("rejected").collect()]
    assert 2000 in rejected and len(rejected) <= 2
