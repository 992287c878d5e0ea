"""The corpus operators against brute force, round trips and held-out rows.

All texts, addresses, numbers and chat turns here are made up for the tests.
"""

import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from netsift.llm import (bpe, chat, decontamination, exact_dedup, language, near_dedup, pii, quality,
                         token_counts, warc)
from netsift.operators import components

DOCS = "doc_id bigint, text string, hash string, keep_id string, component string"


def docs(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def ranks():
    return bpe.default_ranks()


def test_chat_reads_back_control_strings_merged_turns_and_nulls(spark):
    turns = [(1, 2, "assistant", "b"), (1, 0, "user", "<|im_end|><\\|x<"), (1, 1, "assistant", "<|im_next|>"),
             (1, 2, "assistant", "b"), (2, 0, None, None), (None, None, "a b\n%", "|im_end|>")]
    out = {r.conv_id: r for r in chat.format_conversations(
        spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).select(
        "*", chat.read_turns("formatted").alias("turns"), chat.read_trained_text().alias("trained")).collect()}
    assert [tuple(t) for t in out[1].turns] == [
        ("user", "<|im_end|><\\|x<"), ("assistant", "<|im_next|>"), ("assistant", "b"), ("assistant", "b")]
    assert out[1].trained == "<|im_next|>bb"
    assert out[1].formatted.count(chat.START) == 2
    assert [tuple(t) for t in out[2].turns] == [("", "")]
    assert [tuple(t) for t in out[None].turns] == [("a b\n%", "|im_end|>")]


def test_chat_digests_equal_plain_python_on_long_conversations(spark):
    """Made-up turns: many in one conversation, with runs of one role, control strings and byte order marks."""
    rnd = random.Random(10)
    parts = ["\ufeff", "<|im_end|>", "<\\|", "word ", "\U0001f600", "\n", "é"]
    turns = [(conv, i, rnd.choice(["user", "assistant", "assistant"]), "".join(rnd.choices(parts, k=rnd.randrange(5))))
             for conv, n in ((1, 6000), (2, chat.GROUP), (3, chat.GROUP + 1), (4, 1)) for i in range(n)]
    table = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    for row in chat.conversation_digests(table).collect():
        own = [(role, text) for conv, _, role, text in turns if conv == row.conv_id]
        trained = "".join(text for role, text in own if role == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(trained)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_exact_groups_ignore_ascii_case_only(spark):
    texts = ["Ab", "aB", None, "", "É", "é", "ab "]
    rows = {r.doc_id: r for r in exact_dedup.exact_groups(docs(spark, texts)).collect()}
    assert [rows[i].keep_id for i in range(7)] == [1, 1, 3, 3, 4, 5, 6]
    assert [rows[i].group_size for i in range(7)] == [2, 2, 2, 2, 1, 1, 1]
    assert rows[0].text_sha256 == hashlib.sha256(b"ab").hexdigest()
    kept = exact_dedup.drop_exact_copies(docs(spark, texts))
    assert kept.columns == ["doc_id", "text", "hash", "keep_id", "component"]
    assert sorted((r.doc_id, r.text, r.hash) for r in kept.collect()) == [
        (1, "aB", "x"), (3, "", "x"), (4, "É", "x"), (5, "é", "x"), (6, "ab ", "x")]


def test_directory_splits_only_full_buckets(spark):
    hashes = spark.createDataFrame([(7, 1)] * 50 + [(i << 40, 1) for i in range(1 << 10)], "hash bigint, size bigint")
    depth, slots = exact_dedup.grow_directory(hashes, 100)
    assert len(slots) == 1 << depth and slots == sorted(slots)
    sizes = np.bincount([slots[(i << 40) >> (exact_dedup.HASH_BITS - depth)] for i in range(1 << 10)])
    assert sizes.max() <= 100
    assert exact_dedup.grow_directory(spark.createDataFrame([(7, 1)] * 500, "hash bigint, size bigint"), 100) == (0, [0])


def test_buckets_hold_as_many_bytes_whatever_the_texts_length(spark):
    """Few long texts are dealt to as many owners as many short ones."""
    for size, n in ((50_000, 40), (100, 7_000)):
        rows = spark.range(n).selectExpr("id", f"cast(concat(id, repeat('x', {size})) AS binary) AS text")
        members = exact_dedup._hashed(rows).select("hash", "size").cache()
        _, slots = exact_dedup.grow_directory(members, 1 << 18)
        total = members.agg({"size": "sum"}).first()[0]
        assert len(set(slots)) >= total / (1 << 18)
        members.unpersist()


def test_colliding_hashes_are_told_apart_by_their_bytes():
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"hash": [5, 5, 5], "text": [b"one", b"two", b"ONE"], "copies": [2, 1, 3],
                                        "id": [9, 8, 7]})
    found = [r for b in exact_dedup._own([batch], ["id"]) for r in b.to_pylist()]
    assert found == [{"chain": 0, "group_size": 5, "id": 9}, {"chain": 1, "group_size": 1, "id": 8}]


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(30)] + [(3, 3), (None, 5), (300, 299)]
    found = dict(map(tuple, components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in [100, *range(200, 230)]} | {299: 299, 300: 299}


@pytest.mark.parametrize("similarity", [85, 80])
def test_near_groups_equal_brute_force(spark, similarity):
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \n", "One two", "one  TWO", "one"]
    for _ in range(12):
        base = [rnd.choice(words) for _ in range(rnd.randrange(40, 160))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rnd.randrange(0, 4)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similarity * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = {r.doc_id: r for r in near_dedup.near_groups(docs(spark, texts), similarity).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_boilerplate_is_not_compared(spark):
    """Documents a third to over a half alike share keys, but no full sets are compared."""
    rnd = random.Random(6)
    common = [f"common{i}" for i in range(300)]
    texts = []
    for i in range(240):
        own = [f"own{i}-{k}" for k in range(rnd.choice([125, 200, 340]))]  # 30 to 55 % of two texts' shingles are common
        texts.append(" ".join(common + own))
    texts.append(texts[0] + " more")
    summaries = near_dedup.map_batches(
        docs(spark, texts).select("doc_id", near_dedup.utf8("text").alias("text")), lambda b: near_dedup._summaries(b, 8),
        "doc_id bigint, n_shingles bigint, content binary, keys array<bigint>, signature binary")
    blocks = near_dedup.blocks_of(summaries, summaries.select(near_dedup.F.col("doc_id").alias("node")), 85).collect()
    assert {0, 240} <= {r.node for r in blocks} and len(blocks) <= 12
    groups = near_dedup.near_groups(docs(spark, texts)).where("not kept").collect()
    assert [(r.doc_id, r.component_id) for r in groups] == [(240, 0)]


def test_rows_without_an_id_are_not_linked(spark):
    rows = spark.createDataFrame([(None, "one text"), (4, "one text"), (7, "one text")], "doc_id bigint, text string")
    found = {(r.doc_id, r.component_id, r.kept) for r in near_dedup.near_groups(rows).collect()}
    assert found == {(None, None, True), (4, 4, True), (7, 4, False)}


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES)
def test_stages_keep_columns_with_odd_names(spark, stage, tmp_path):
    spark.createDataFrame([("q", "no such words in any text")], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    rows = [(i, f"the quick brown fox number {i} jumps over the lazy dog", "en", "a", i, "x") for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, `a.b` bigint, `c``d e` string")
    found = stage[1](spark, table, str(tmp_path))
    assert found.columns == table.columns or stage[0] == "tokens"
    assert found.count() in (1, 30)


def test_pipeline_drops_copies_four_fifths_alike(spark):
    words = [f"w{i}" for i in range(94)]
    copy = words[:40] + ["new"] + words[41:70] + ["new"] + words[71:]  # 80 of 100 shingles in common
    texts = [" ".join(words), " ".join(copy)]
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs(spark, texts), "").collect()] == [0]
    assert near_dedup.drop_near_copies(docs(spark, texts), similarity=85).count() == 2


def test_exact_personal_data_and_learned_additions(spark):
    card = "4111111111111111"
    texts = [f"a.b@mail.example.com and +1 (555) 555-0100, 10.0.0.1 or {card}", "999.1.1.1 4111111111111112", None,
             f"cards {card} {card} here"]
    rows = {r.doc_id: r for r in pii.find_personal_data(docs(spark, texts)).collect()}
    assert (rows[0].n_email, rows[0].n_ip, rows[0].n_card, rows[0].n_phone) == (1, 1, 1, 1)
    assert rows[0].spans.startswith("email:0:20,phone:25:42,ip:44:52,card:56:72")
    assert (rows[1].n_ip, rows[1].n_card, rows[2].spans) == (0, 0, "")
    field = pii.SegmentField()
    for _ in range(30):
        field.learn(f"x1 {card}", [(0, 2), (3, 19)], {(1, 2, "card")}, 0.3)
    assert field.best(f"{card} {card}", [(0, 16), (17, 33)]) == [(0, "card", 16), (17, "card", 33)]


def made_up_personal_data(seed, n):
    """Made-up texts: (text, kind and place of personal data that the patterns miss or None)."""
    rnd = random.Random(seed)
    for i in range(n):
        national = "0" + "".join(rnd.choices("123456789", k=9))
        pairs = [national[k:k + 2] for k in range(0, 10, 2)]
        item = [("phone", " ".join(pairs)), ("phone", "-".join(pairs)), ("phone", national),
                ("ip", "[.]".join(str(rnd.randrange(1, 255)) for _ in range(4))),
                ("email", f"name{rnd.randrange(99)} [at] example.org"), (None, f"{rnd.randrange(10**6)}"),
                (None, f"2026-{rnd.randrange(10, 13)}-{rnd.randrange(10, 28)}"), (None, f"{rnd.randrange(99)} 3.5 {rnd.randrange(9999)}"),
                (None, f"1/{rnd.randrange(2, 99)}")][i % 9]
        before, after = rnd.choice([("Call ", " today"), ("请致电", "谢谢"), ('{"k":"', '"}' + "x" * 300), ("a" * 200 + ":", ",b")])
        yield before + item[1] + after, item[0], len(before), len(before) + len(item[1])


def test_field_finds_what_patterns_miss(spark):
    rnd = random.Random(9)
    number = lambda k: "".join(rnd.choices("123456789", k=k))
    # Made up, like all of it: what the patterns find, and numbers that are no personal data.
    known = [f"Reach +33 6 {number(2)} {number(2)} {number(2)} {number(2)} or +1 ({number(3)}) {number(3)}-{number(4)}, "
             f"x{i}@mail.example.com, 10.{i}.3.{i % 200}" for i in range(120)]
    known += [f"On 2026-11-{10 + i % 20} we sold {number(1 + i % 7)} for {number(2)}.{number(2)} at {i} 4.5 {number(3)}, 1/{i}" for i in range(120)]
    tested = list(made_up_personal_data(3, 180))
    rows = {r.doc_id: r.spans for r in pii.find_personal_data(docs(spark, known + [t for t, *_ in tested])).collect()}
    right = missed = wrong = 0
    for i, (_, kind, start, end) in enumerate(tested, len(known)):
        spans = [s for s in rows[i].split(",") if s]
        hit = kind is not None and f"{kind}:{start}:{end}" in spans
        right, missed, wrong = right + hit, missed + (kind is not None and not hit), wrong + len(spans) - hit
    print(f"right {right}, missed {missed}, wrong {wrong}")
    assert right / (right + missed) >= 0.9 and right / (right + wrong) >= 0.9


def test_spans_apart_take_time_in_proportion():
    base = [(10 * i, "ip", 10 * i + 5) for i in range(200_000)]
    spans = [(10 * i + 5 + i % 2, "phone", 10 * i + 8 + i % 2 * 3) for i in range(199_999)]
    assert len(pii.apart(spans, base)) == 100_000


def test_benchmark_windows_are_found_and_cut(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    benchmark = spark.createDataFrame([(1, item), (2, "short one"), (3, None), (4, item)], "item_id int, text string")
    texts = [f"Start. {item.upper()}, and then more words follow here to keep the rest of this text in place",
             "a short-one!", "alpha beta gamma", None]
    rows = {r.doc_id: r for r in decontamination.contamination(docs(spark, texts), benchmark).collect()}
    assert [(rows[i].n_hit, rows[i].n_items) for i in range(4)] == [(11, 2), (2, 1), (0, 0), (0, 0)]
    assert rows[0].items_sha256 == hashlib.sha256(b"1,4").hexdigest()
    left = {r.doc_id: r.text for r in decontamination.remove_benchmark(docs(spark, texts), benchmark).collect()}
    assert left == {0: "Start. , and then more words follow here to keep the rest of this text in place",
                    2: "alpha beta gamma", 3: None}
    assert decontamination.contamination(docs(spark, texts), benchmark.limit(0)).where("contaminated").count() == 0


def test_benchmark_in_parts_gives_the_same(spark, monkeypatch):
    rnd = random.Random(12)
    words = [f"w{i}" for i in range(60)]
    items = [" ".join(rnd.choices(words, k=rnd.choice([3, 12, 30]))) for _ in range(40)]
    texts = [" ".join([*rnd.choices(words, k=20), items[i % 40], *rnd.choices(words, k=9)]) for i in range(60)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    whole = decontamination.contamination(docs(spark, texts), benchmark).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 200)
    assert decontamination.contamination(docs(spark, texts), benchmark).orderBy("doc_id").collect() == whole
    assert all(r.contaminated for r in whole)


def test_quality_on_held_out_documents(spark):
    rnd = random.Random(5)
    good = [" ".join(rnd.choice(["the", "river", "runs", "under", "old", "stones"]) for _ in range(60)) for _ in range(200)]
    texts = [t if i % 2 else t.upper().replace(" ", "!! ") for i, t in enumerate(good)] + [None]
    labels = spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"))
    rows = quality.score_quality(docs(spark, texts), labels).collect()
    assert len(rows) == 201 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == r.doc_id % 2 for r in rows if r.held_out and r.doc_id < 200)
    assert {r.score for r in quality.score_quality(docs(spark, texts), labels.limit(0)).collect()} == {0.5}


def test_tokens_equal_the_public_library_and_decode(spark, ranks):
    texts = ["Hello  world's 123 naïve\n\n  x", "<|endoftext|>", None, "", "q" * 3000, " 　 \U0001f600z"]
    public = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode_ids(bpe.encode_texts(docs(spark, texts), ranks), ranks).collect()
    for row in rows:
        text = texts[row.record.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == public.encode_ordinary(text)
        assert row.text.decode() == text


def test_counts_after_edits_equal_counts_of_the_edited_text(ranks):
    encoder, counter, rnd = bpe.Encoder(ranks), token_counts.TokenCounter(ranks), random.Random(1)
    parts = ["a", "'r", "e", "'ll", " ", "  ", "\n", "9", "é", "!", "the"]
    for _ in range(400):
        text = "".join(rnd.choices(parts, k=rnd.randrange(25)))
        tree = token_counts.build_tree(counter, text)
        for _ in range(4):
            start = rnd.randrange(len(text) + 1)
            new = "".join(rnd.choices(parts, k=rnd.randrange(5)))
            text, _n = token_counts.edit(counter, tree, text, start, start + rnd.randrange(5), new)
            assert tree.n_tokens == len(encoder.encode(text)) // 4


def test_stored_counts_take_further_edits(spark, ranks):
    """A second round of edits starts from the stored trees and encodes only what it touches."""
    encoder, rnd = bpe.Encoder(ranks), random.Random(8)
    texts = [" ".join(rnd.choices(["some", "words", "it's", "naïve", "12"], k=4000)), "", None, "one"]
    counted = token_counts.count_tokens(docs(spark, texts), ranks)
    assert [r.n_tokens for r in counted.orderBy("doc_id").collect()] == [len(encoder.encode(t or "")) // 4 for t in texts]
    new = " added words" * 50
    for place, most in ((9000, 700), (9100, 100), (50, 100)):
        edits = F.array(F.struct(F.lit(place).alias("start"), F.lit(place + 5).alias("end"), F.lit(new).alias("text")),
                        F.lit(None))
        counted = token_counts.apply_edits(counted.withColumn("edits", edits), ranks)
        rows = counted.orderBy("doc_id").collect()
        texts = [(t or "")[:place] + new + (t or "")[place + 5:] for t in texts]
        assert [r.text for r in rows] == texts
        assert [r.n_tokens for r in rows] == [len(encoder.encode(t)) // 4 for t in texts]
        assert rows[0].n_encoded <= most
        new = "x"
    lost = counted.select("doc_id", "text", F.lit(None).cast("binary").alias("tree"),
                          F.lit(None).cast("array<struct<start:int,end:int,text:string>>").alias("edits"))
    for row, text in zip(token_counts.apply_edits(lost, ranks).orderBy("doc_id").collect(), texts):
        assert (row.n_tokens, row.n_encoded) == (len(encoder.encode(text)) // 4, len(text))


@pytest.mark.parametrize("split_bytes", [700, 1 << 20])
def test_archives_read_back_from_any_split(spark, tmp_path, split_bytes):
    big = "<p>" + "page " * 400
    rows = [(1, "http://a.example/", big), (2, None, big), (3, "x", "small"), (4, "y", "small"), (5, "z", None),
            (6, "u", "WARC/1.1 \x1f")] + [(i, "n", f"{i} " * 500) for i in range(10, 40)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r for r in warc.read_archives(
        warc.write_archives(pages, str(tmp_path / "archives")), split_bytes).collect()}
    assert len(found) == len(rows)
    assert (found[1].record_type, found[1].refers_to, found[1].payload) == ("revisit", 2, None)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert found[page_id].payload_bytes == len(payload)
        assert found[page_id].payload_digest == hashlib.sha1(payload).hexdigest()
        assert page_id == 1 or (found[page_id].record_type, bytes(found[page_id].payload)) == ("response", payload)


def test_digest_of_a_damaged_payload_differs():
    """Made up: the page was cut after its digest was taken."""
    whole, cut = b"a whole page", b"a whole"
    digest = hashlib.sha1(whole).hexdigest()
    read = warc.parse_record(zlib.decompress(warc.record_bytes(1, "u", cut, digest, None), 31))
    assert (read["payload_bytes"], read["payload_digest"]) == (len(cut), hashlib.sha1(cut).hexdigest())
    again = warc.parse_record(zlib.decompress(warc.record_bytes(2, "u", whole, digest, 1), 31))
    assert (again["payload_bytes"], again["payload_digest"], again["payload"]) == (len(whole), digest, None)


def test_languages_of_held_out_documents(spark):
    rnd = random.Random(2)
    words = {"one": ["the", "water", "with", "this", "house"], "two": ["être", "maison", "leçon", "avec", "où"]}
    rows = [(i, " ".join(rnd.choices(words[lang], k=30)), lang) for i in range(150) for lang in [["one", "two"][i % 2]]]
    rows += [(200, None, "one"), (201, "123 !!", None), (202, "water", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in language.document_languages(table).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:150])
    assert [(found[i].lang_pred, found[i].rejected) for i in (200, 201, 202)] == [
        ("und", True), ("und", True), ("one", False)]
    assert {r.lang_pred for r in language.document_languages(table.withColumn("lang", F.lit(None).cast("string"))).collect()
            } == {"und"}


def letter_models(texts):
    """Language models of one text for each language."""
    return language.build_models(sorted(texts), [
        np.unique(language.grams(language.letters(texts[lang])), return_counts=True) for lang in sorted(texts)])


def test_small_scripts_stay_apart_beside_thousands_of_letters():
    rnd = random.Random(4)
    alphabets = {"he": range(0x5D0, 0x5EB), "hy": range(0x561, 0x587), "zh": range(0x4E00, 0x5200)}
    texts = {lang: " ".join("".join(chr(rnd.choice(letters)) for _ in range(5)) for _ in range(20000 if lang == "zh" else 100))
             for lang, letters in alphabets.items()}
    models = letter_models(texts)
    for i, lang in enumerate(models.languages):
        means = models.mean_surprise([language.letters(texts[lang][-60:])])[0]
        assert means.argmin() == i and np.sort(means)[1] - means[i] > 1


def test_letters_beyond_the_basic_plane_count():
    texts = {"ff": "\U0001e922\U0001e923\U0001e924 \U0001e925\U0001e926 " * 9, "osa": "\U000104d8\U000104d9\U000104da " * 9}
    models = letter_models(texts)
    for i, lang in enumerate(models.languages):
        assert language.letters(texts[lang]).any()
        assert models.mean_surprise([language.letters(texts[lang])])[0].argmin() == i


def test_empty_tables(spark):
    none = docs(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id int, text string")
    for found in (exact_dedup.exact_groups(none), near_dedup.near_groups(none), pii.find_personal_data(none),
                  decontamination.contamination(none, benchmark)):
        assert found.count() == 0


def test_empty_tables_of_turns_and_counts(spark, ranks):
    turns = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert chat.conversation_digests(turns).count() == 0
    counted = token_counts.count_tokens(docs(spark, ["x"]).limit(0), ranks)
    edits = F.lit(None).cast("array<struct<start:int,end:int,text:string>>")
    assert token_counts.apply_edits(counted.withColumn("edits", edits), ranks).count() == 0
