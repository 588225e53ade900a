"""Languages of whole texts, with spans where a text mixes them.

Every word gets a score for each candidate language from letter trigrams.  The
script of the word narrows the candidates to languages seen in that script.
The Viterbi algorithm then finds the best sequence of languages over all words
of a text, where each change of language costs a fixed penalty, so a stray
foreign-looking word doesn't open a span of its own.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: First code points of the ranges told apart; a range reaches to the next one.
SCRIPT_RANGES = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0900: "devanagari", 0x0980: "other indic", 0x0E00: "thai", 0x0E80: "other", 0x10A0: "georgian", 0x1100: "hangul",
    0x1200: "other", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "other",
    0x3400: "han", 0xA000: "other", 0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "other", 0x20000: "han",
    0x32000: "other",
}
SCRIPTS = sorted(set(SCRIPT_RANGES.values()))
BUCKETS = 1 << 16
#: Documents of a language that teach the model, whole texts, chosen by a hash; and how many languages it knows at most.
DOCS_PER_LANGUAGE = 5_000
MAX_LANGUAGES = 200
#: What a change of language costs, in nats.
SWITCH = 12.0
#: A language is a candidate for a script that holds this share of its letters.
SCRIPT_SHARE = 0.01
#: Nats a letter between text in a language and text in another one: bounds for what the learned languages show.
LEAST_GAP, MOST_GAP = 3.0, 6.0
#: Letters of perfect fit added to every text, so that a few odd words don't decide over a short one.
PRIOR_LETTERS = 20
#: Characters handled at a time, which bounds a task's memory; a longer text is handled alone.
SLICE = 1_000_000


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower-case letter (0 for no letter), and its script's number."""
    folded = np.zeros(0x110000, np.uint32)
    for start, end in ((0, 0x3400), (0xA000, 0xAC00), (0xF900, 0x20000)):
        for c in range(start, end):
            if 0xD800 <= c < 0xE000:
                continue
            if unicodedata.category(chr(c))[0] == "L":
                lower = chr(c).lower()
                folded[c] = ord(lower) if len(lower) == 1 else c
    for start, end in ((0x3400, 0xA000), (0xAC00, 0xD7A4), (0x20000, 0x32000)):  # ideographs and syllables
        folded[start:end] = np.arange(start, end)
    scripts = np.zeros(0x110000, np.uint8)
    for start, name in SCRIPT_RANGES.items():
        scripts[start:] = SCRIPTS.index(name)
    return folded, scripts


class Words:
    """The words (runs of letters) of several texts, with a trigram bucket for each letter."""

    def __init__(self, texts: list[str]):
        folded, scripts = _tables()
        points = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)
        letters = np.concatenate([np.zeros(1, np.uint32), folded[points], np.zeros(1, np.uint32)])
        inside = letters != 0
        self.starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
        self.lengths = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1 - self.starts
        at = np.flatnonzero(inside[1:-1])
        mixed = letters[at] * np.uint32(0x9E3779B1) ^ letters[at + 1] * np.uint32(0x85EBCA77) ^ letters[at + 2] * np.uint32(0xC2B2AE3D)
        self.buckets = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(16)
        self.first = np.cumsum(self.lengths) - self.lengths  # of each word, among the letters
        self.scripts = scripts[points[self.starts]]
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.text_starts = ends - [len(t) + 1 for t in texts]
        self.bounds = np.searchsorted(self.starts, np.r_[0, ends])


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Letters by language and trigram bucket; scripts follow the buckets."""
    for batch in batches:
        for lang, group in batch.groupby("lang"):
            for texts in _slices(group["text"].tolist()):
                words = Words(texts)
                n = np.bincount(words.buckets, minlength=BUCKETS + len(SCRIPTS))
                n[BUCKETS:] = np.bincount(words.scripts, words.lengths, len(SCRIPTS))
                seen = np.flatnonzero(n)
                yield pd.DataFrame({"lang": lang, "bucket": seen, "n": n[seen]})


def _slices(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > SLICE:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def learn(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE, max_languages: int = MAX_LANGUAGES) -> dict:
    """A model from ``text`` and ``lang`` of ``docs``; rows with a NULL in either teach nothing.

    About ``docs_per_language`` documents of each language teach it, all of them
    where there are fewer, so that rare languages are learned too.  Of very many
    values of ``lang``, the ``max_languages`` most frequent count.  The model has the
    same size whatever the number of documents: one number for each language and
    trigram bucket.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("_n"), "lang").limit(max_languages)
    chance = F.xxhash64("doc_id", F.lit("language")).bitwiseAND(2 ** 63 - 1) / F.lit(2.0 ** 63)
    sample = known.select("doc_id", "text", "lang").join(F.broadcast(sizes), "lang").where(chance < docs_per_language / F.col("_n"))
    rows = sample.select("text", "lang").mapInPandas(_counts, "lang string, bucket int, n bigint") \
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    n = np.zeros((BUCKETS + len(SCRIPTS), len(langs)))
    n[rows["bucket"], rows["lang"].map(langs.index).astype(int)] = rows["n"]
    letters, scripts = n[:BUCKETS] + 0.2, n[BUCKETS:]
    scores = np.log(letters / letters.sum(axis=0)) if langs else letters
    usual, gap = _levels(n[:BUCKETS], scores)
    return {"langs": langs, "scores": scores.astype(np.float32), "usual": usual, "gap": gap,
            "allowed": scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)}


def _levels(n: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each language: the mean score of a letter of new text in it, and how far below other languages lie.

    Each letter is scored as if it had not been learned, so a small sample doesn't promise too much.
    """
    share = n / np.maximum(n.sum(axis=0), 1)
    unlearned = np.log((np.maximum(n - 1, 0) + 0.2) / (np.maximum(n.sum(axis=0) - 1, 0) + 0.2 * BUCKETS))
    usual = (share * unlearned).sum(axis=0)
    cross = share.T @ scores
    others = (cross.sum(axis=0) - cross.diagonal()) / max(len(cross) - 1, 1) if len(cross) > 1 else usual - MOST_GAP
    return usual, np.clip(usual - others, LEAST_GAP, MOST_GAP)


def _best_path(scores: np.ndarray, bounds: np.ndarray, switch: float) -> np.ndarray:
    """The language of every word: Viterbi over all texts at once, a word of each at a time."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = bounds[:-1][order], sizes[order]
    steps = int(sizes.max(initial=0))
    active = np.searchsorted(-sizes, -np.arange(steps), side="left")  # texts longer than t words
    stays = np.ones(scores.shape, bool)
    leader = np.zeros(len(scores), np.int16)
    total = np.zeros((len(starts), scores.shape[1]), np.float32)
    for t in range(steps):
        at, now = starts[:active[t]] + t, total[:active[t]]
        if t:
            best = now.argmax(axis=1)
            jump = now[np.arange(len(now)), best] - switch
            leader[at], stays[at] = best, now >= jump[:, None]
            np.maximum(now, jump[:, None], out=now)
            now -= jump[:, None]  # keeps the sums small over long texts
        now += scores[at]
    path = np.zeros(len(scores), np.int16)
    state = total.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        at, now = starts[:active[t]] + t, state[:active[t]]
        path[at] = now
        state[:active[t]] = np.where(stays[at, now], now, leader[at])
    return path


def _label(texts: list[str], model: dict, switch: float) -> list[tuple]:
    langs, words = model["langs"], Words(texts)
    if not langs or not len(words.starts):
        return [(UNKNOWN, 0.0, [])] * len(texts)
    sums = np.add.reduceat(model["scores"][words.buckets], words.first, axis=0)
    allowed = model["allowed"][words.scripts]
    seen = allowed.any(axis=1)
    sums[~allowed & seen[:, None]] -= 100.0
    sums[~seen] = 0.0  # a script that no language was seen in tells nothing
    path = _best_path(sums, words.bounds, switch)
    known = words.lengths * seen
    fits = known + np.where(seen, sums[np.arange(len(path)), path] - known * model["usual"][path], 0.0) / model["gap"][path]
    out = []
    for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        if not known[a:b].any():
            out.append((langs[0] if b > a else UNKNOWN, 0.0, []))
            continue
        letters = np.bincount(path[a:b], known[a:b], len(langs))
        turns = np.r_[a, a + 1 + np.flatnonzero(path[a + 1:b] != path[a:b - 1])]
        last = np.r_[turns[1:], b] - 1
        spans = [(int(s), int(e), langs[k]) for s, e, k in zip(
            words.starts[turns] - words.text_starts[i], words.starts[last] + words.lengths[last] - words.text_starts[i], path[turns])]
        size = words.lengths[a:b].sum()
        fit = (fits[a:b].sum() + PRIOR_LETTERS) / (size + PRIOR_LETTERS)
        out.append((langs[int(letters.argmax())], float(max(0.0, min(letters.max() / size, fit))), spans))
    return out


def identify(text: Column, model, switch: float = SWITCH) -> Column:
    """A struct for each text: ``lang``, ``score`` and ``spans``.

    ``model`` is a broadcast result of :func:`learn`.  ``spans`` lists start, end
    (in characters) and language of each stretch; ``lang`` is the language with
    most letters.  ``score`` is their share of all letters or, if that is less, how
    well the text fits the languages of its spans: about 1 for text like that
    learned, about 0 for text in a language that the model doesn't know.  Letters of
    a script that no language was seen in count for neither.  A NULL text, and one
    without a letter, is ``und`` with score 0 and no span; so is every text if the
    model knows no language.  A text with letters of other scripts only has score 0
    and no span either, and is given the first language.  Ties go to the first language in
    alphabetical order.
    """
    @F.pandas_udf("lang string, score double, spans array<struct<start:int,end:int,lang:string>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = [row for part in _slices([t or "" for t in texts]) for row in _label(part, model.value, switch)]
        return pd.DataFrame(rows, columns=["lang", "score", "spans"])

    return of(text)


def held_out() -> Column:
    """True for the fifth of documents that never teach the model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def with_language(docs: DataFrame, training: DataFrame, name: str = "_language") -> DataFrame:
    """``docs`` with a struct column ``name`` (see :func:`identify`), learned from ``training``."""
    model = docs.sparkSession.sparkContext.broadcast(learn(training))
    return docs.withColumn(name, identify(F.col("text"), model))


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of those with a known one."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return with_language(docs.select("doc_id", "text"), docs.where(~held_out())) \
        .select("doc_id", held_out().alias("held_out"), F.col("_language.lang").alias("lang_pred"),
                F.col("_language.score").alias("score"), F.size("_language.spans").alias("n_spans"))
