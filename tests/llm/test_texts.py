"""Corpus operators on small made-up texts, against brute force and exact round trips."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pricetide.llm import language, measures, packing, quality_ranking, quality_rules, simhash, surrogates, trie_bpe
from tests.conftest import data_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, score double, shard int"
ODD = [None, "", " \n\t", "one", "a  b   c\n\n d", "x" * 5000, "it's I'LL 12 日本語 ñ É<|endoftext|>z", "the same text again " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: odd texts, repeated rows, NULL keys, and columns named like results."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = ODD + [" ".join(rng.choices(words, k=60)) for _ in range(60)]
    texts += [t.replace("w1 ", "w2 ", 1) for t in texts[-20:]] + ["the same text again " * 40]
    rows = [(i, t, "en" if i % 3 else None, "s" if i % 2 else None, 0.1, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[10], (None, "no id", None, None, None, None)], SCHEMA)


def definition(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_simhash_groups_equal_all_pairs(docs):
    got = [(r.doc_id, r.fp, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    texts = {(r.doc_id, simhash.fingerprint_text(r.text)) for r in docs.collect()}
    assert {(d, f) for d, f, _ in got} == texts
    prints = np.array([f for _, f, _ in got], np.int64).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    group = np.array([d if d is not None else 10**9 for d, _, _ in got])
    while not (least := np.where(near, group[None, :], 10**9).min(axis=1)).tolist() == group.tolist():
        group = least
    assert [c if c is not None else 10**9 for _, _, c in got] == group.tolist()
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id IS NOT NULL").count() == len({c for d, _, c in got if c is not None and d is not None})


def test_anchors_join_all_near_fingerprints(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(50)]
    flipped = [b ^ sum(1 << i for i in rng.sample(range(64), 3)) for b in base]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    rows = spark.createDataFrame([(signed(v),) for v in base + flipped], "fp bigint")
    assert {frozenset(r) for r in simhash.near_links(rows).collect()} == {frozenset(map(signed, p)) for p in zip(base, flipped)}


@pytest.mark.parametrize("scale", [None, "odd"])
def test_trie_encoding_equals_the_tokenizer(spark, docs, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/documents.parquet") if scale else docs
    file = definition("byte_bpe_50k.json")
    known, ids = Tokenizer.from_file(file), trie_bpe.encode(F.col("text"), shared := trie_bpe.read_definition(spark, file))
    for row in rows.select("text", ids.alias("ids")).withColumn("back", trie_bpe.decode(F.col("ids"), shared)).collect():
        want = known.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, np.uint32).tolist() == want
        assert row.back == known.decode(want, skip_special_tokens=False)


def test_every_token_lies_in_one_window(spark, docs):
    file = definition("word_bpe_49k.json")
    known = Tokenizer.from_file(file)
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    pieces = packing.pack(unique, trie_bpe.read_definition(spark, file), tiers=(16, 32, 64)).collect()
    texts = {r.doc_id: r.text for r in unique.collect()}
    for doc_id, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, np.uint32) for p in own]).tolist()
        assert ids == known.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own[:-1]]).tolist()
    windows = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == windows.get(p.sequence_id, 0)
        windows[p.sequence_id] = p.offset + p.length
        assert windows[p.sequence_id] <= p.window


def test_step_groups_hold_equal_tokens_and_mixes(spark):
    """Made-up documents of which most fill long windows and some leave short ones."""
    rng = random.Random(6)
    sizes = [rng.choice([10, 14, 30, 60, 200, 640]) for _ in range(800)]
    rows = spark.createDataFrame([(i, "the " * (n - 1)) for i, n in enumerate(sizes)], "doc_id bigint, text string").coalesce(1)
    pieces = packing.pack(rows, trie_bpe.read_definition(spark, definition("word_bpe_49k.json")), tiers=(16, 32, 64), step_tokens=4096)
    windows = pieces.select("sequence_id", "window", "step_group").distinct().toPandas()
    groups = windows.groupby("step_group")["window"].sum()
    assert len(groups) == -(-windows["window"].sum() // 4096) and groups.max() - groups.min() <= 2 * (16 + 32 + 64)
    mix = windows.groupby(["window", "step_group"]).size().unstack(fill_value=0)
    assert len(mix) > 1 and (mix.max(axis=1) - mix.min(axis=1)).max() <= 1


def test_repeated_windows_equal_a_plain_count():
    rng = random.Random(5)
    for _ in range(200):
        words = rng.choices("ab", k=rng.randint(0, 40))
        grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        inside = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(8)}
        text = " ".join(words)
        assert measures.measure_text(text)[measures.FIELDS.index("n_repeat_words")] == len(inside)


def test_rules_drop_junk_of_a_group(spark):
    rng = random.Random(2)
    clean = [" ".join(f"word{rng.randint(0, 999)}" for _ in range(50)) for _ in range(300)]
    junk = [t.replace(" ", "### ") for t in clean[:20]]
    rows = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(clean + junk + [None])], "doc_id int, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.judged(rows).where("kept").collect()}
    assert kept == set(range(300))


def test_a_source_with_much_junk_keeps_none_of_it(spark):
    """Made-up documents: two of five in the hot source are full of symbols; another source has many by nature."""
    rng = random.Random(2)
    text = lambda share: " ".join(f"word{rng.randint(0, 999)}" + "#" * (rng.random() < share) * 3 for _ in range(60))
    rows = [("hot", i % 5 < 2, text(0.9 if i % 5 < 2 else 0.0)) for i in range(1000)]
    rows += [("calm", False, text(0.0)) for _ in range(1500)] + [("code", False, text(0.5)) for _ in range(300)]
    table = spark.createDataFrame([(i, t, "en", s, j) for i, (s, j, t) in enumerate(rows)], "doc_id int, text string, lang string, source string, junk boolean")
    kept = {(r.source, r.junk): r.share for r in quality_rules.judged(table).groupBy("source", "junk").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept["hot", True] == 0 and min(kept["hot", False], kept["calm", False], kept["code", False]) > 0.99


def test_held_out_quality_and_language(spark):
    folder = data_dir("sf0.01")
    scores = quality_ranking.quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    assert scores.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    found = language.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_odd_rows_have_a_language_and_a_score(docs, spark):
    rows = {r.doc_id: r._language for r in language.with_language(docs, docs).collect()}
    assert rows[0].lang == rows[1].lang == rows[2].lang == "und" and rows[3].lang == "en"
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r.score for r in quality_ranking.ranked(docs, none).collect()} == {0.5}


def test_rare_languages_are_learned_too(spark):
    """Made-up languages of which one has 3 documents in 5,000."""
    rows = spark.range(5000).selectExpr("id doc_id", "if(id % 2000 = 7, 'xyzzy plugh quux', 'the cat sat on the mat') text", "if(id % 2000 = 7, 'rare', 'common') lang")
    model = language.learn(rows, docs_per_language=20)
    assert model["langs"] == ["common", "rare"]
    assert language.learn(rows, max_languages=1)["langs"] == ["common"] and language.learn(rows.limit(0))["langs"] == []


def test_texts_in_unlearned_languages_have_a_low_score(spark):
    """Short declarations in languages and a script that the corpus doesn't have, beside its own texts."""
    known = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text", "lang")
    foreign = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
               "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
               "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。"]
    rows = known.union(spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(foreign)], known.schema))
    found = language.with_language(rows, known.where(~language.held_out())).where(language.held_out() | (F.col("doc_id") < 0)).collect()
    assert all(r._language.score < 0.2 and r._language.lang != "und" for r in found if r.doc_id < 0)
    assert np.mean([r._language.score >= 0.4 for r in found if r.doc_id >= 0 and len(r.text or "") > 200]) > 0.99
    kept = corpus_pipeline.in_a_known_language(spark, rows, "").where("doc_id < 0")
    assert kept.count() == 0


def test_surrogates_are_distinct_and_consistent():
    key = b"made up for this test"
    assert len({surrogates.permute(f"{i:04d}", key, "n") for i in range(10_000)}) == 10_000
    text = "Write to ann.7@mail1.example.com or ANN.7@mail1.example.com, +1 (743) 555-3824, from 10.1.2.3."  # made up
    new, found = surrogates.replace(text, key)
    assert [e[0] for e in found] == ["email", "email", "phone", "ip"] and found[0][3] == found[1][3]
    assert new[found[0][1]:found[0][2]].lower() == new[found[1][1]:found[1][2]].lower()
    assert "ann.7" not in new.lower() and "555-3824" not in new and "10.1.2.3" not in new
    plain = "Licensed under the Apache License, Version 2.0. Nothing personal in 2024."
    assert surrogates.replace(plain, key) == (plain, []) and surrogates.replace(None, key) == (None, [])


@pytest.mark.parametrize("text, private", [
    ("Yours, Robert Smith", ["Robert", "Smith"]), ("by Susan B. O'Connor-McDonald.", ["Susan", "Connor", "Donald"]),
    ('{"user": 1, "password": "tr0ub4dor&3 x", "on": true}', ["tr0ub", "dor", "3 x"]), ("DB_PASSWORD=hun!ter2&more", ["hun", "ter2", "more"]),
    ("my_api_key=ab12cd", ["ab12cd"]), ('"{\\"secret\\": \\"k3y!k3y\\"}"', ["k3y"])])
def test_names_and_secrets_are_found_in_common_forms(text, private):
    """The names and credentials are made up for this test."""
    new, found = surrogates.replace(text, b"made up for this test")
    assert found and not [part for part in private if part in new] and len(new) == len(text)
    for plain in ('"password": "", "user": "someone"', "def f(token: str)", '"token_count": 512', "The Red House"):
        assert surrogates.replace(plain, b"made up for this test") == (plain, [])


def test_surrogates_differ_from_their_entities_and_each_other(spark):
    """The numbers and names are made up for this test."""
    key = b"made up for this test"
    names = [a + b for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou"]
    assert all(surrogates.surrogate("name", n, key) != n for n in names)
    assert len({surrogates.surrogate("name", n, key) for n in names}) == len(names)
    usual = lambda number: number[0] > "1" and number[4] > "1"
    phones = [f"{a}43-{b}55-38{c:02d}" for a in range(10) for b in range(10) for c in range(20)]
    assert all(usual(surrogates.surrogate("phone", n, key)) == usual(n) for n in phones)
    row = lambda entity: (("Wu", [("name", 0, 2, entity)]),)
    schema = "p struct<text:string,entities:array<struct<kind:string,start:int,end:int,entity_id:string>>>"
    assert surrogates.checked(spark.createDataFrame([row("a"), row("a")], schema), "p").count() == 2
    with pytest.raises(RuntimeError):
        surrogates.checked(spark.createDataFrame([row("a"), row("b")], schema), "p")
