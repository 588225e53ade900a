"""Sketches of shingles against sets of shingles."""

import random

import pytest
from pyspark.sql import functions as F

from pricetide.llm.fingerprints import SIZE, as_text, containment, distinct_shingles, merged, resemblance, sketch


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up(n, seed, of=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(of)}" for _ in range(n))


LONG = made_up(3000, 1)
TEXTS = [None, "", " \t\n", "one", "One", "two  words", "two words", "a b c d e", "a b c d e f", made_up(60, 2), made_up(60, 2) + " and more", "same " * 500,
         LONG, LONG[:9000] + made_up(1500, 3), made_up(200_000, 4, of=10**6), "Ünï " + LONG]


@pytest.fixture(scope="module")
def pairs(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").withColumn("s", sketch(F.col("text")))
    other = rows.select(F.col("id").alias("id2"), F.col("s").alias("t"))
    return rows.join(other, F.lit(True)).select("id", "id2", as_text(F.col("s")).alias("text"), distinct_shingles(F.col("s")).alias("n"),
                                                resemblance(F.col("s"), F.col("t")).alias("alike"),
                                                containment(F.col("s"), F.col("t")).alias("within")).collect()


def test_estimates_follow_the_sets(pairs):
    """Exact for small texts, and within four standard errors for long ones."""
    for r in pairs:
        a, b = shingles(TEXTS[r.id]), shingles(TEXTS[r.id2])
        alike = len(a & b) / len(a | b) if a | b else 1.0
        within = len(a & b) / len(a) if a else 1.0
        small = len(a | b) <= SIZE
        assert r.alike == pytest.approx(alike, abs=1e-9 if small else 0.18)
        assert r.within == pytest.approx(within, abs=1e-9 if small else 0.25)
        assert r.n == pytest.approx(len(a), rel=1e-9 if len(a) < SIZE else 0.36)


def test_equal_shingles_give_equal_fingerprints(pairs):
    """And others differ, as long as the sketch holds all shingles."""
    text = {r.id: r.text for r in pairs}
    for i in text:
        for j in text:
            same = shingles(TEXTS[i]) == shingles(TEXTS[j])
            if same or len(text[i]) < 16 * SIZE:
                assert (text[i] == text[j]) == same


def test_sketches_of_parts_merge_into_that_of_all(spark):
    """Parts share shingles; a key without any shingle has no row."""
    parts = spark.createDataFrame([(1, LONG[:9000]), (1, LONG[6000:]), (1, LONG[6000:]), (1, None), (2, "a b c"), (3, "")], "k int, text string") \
        .withColumn("s", sketch(F.col("text")))
    got = {r.k: r.s for r in merged(parts, "k", "s").collect()}
    every = sorted({h for r in parts.where("k = 1").withColumn("s", sketch(F.col("text"), size=10**6)).collect() for h in r.s})
    assert got[1] == every[:SIZE] and len(got[2]) == 1 and 3 not in got
    assert merged(parts.limit(0), "k", "s").count() == 0
