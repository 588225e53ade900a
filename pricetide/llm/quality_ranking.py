"""Quality scores learned from preference pairs (Bradley-Terry).

Each training pair holds a preferred and a rejected document.  The probability
that one beats the other is the logistic function of the difference of their
scores, and a score is a weighted sum of the text's features; so the weights are
those of a logistic regression on feature differences without an intercept.
A quantile of the training scores then separates good from bad.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.measures import measures
from pricetide.session import stored

#: Preference pairs the fit uses at most; more labels than that are sampled by a hash of their features.
MAX_PAIRS = 200_000
#: Documents of a pairing group on average.
GROUP_ROWS = 64
#: Score quantiles tried as the threshold.
STEPS = 200

#: What the model sees of a text, as SQL over its counts: shares on a logarithmic scale, so that a little junk already shows.
FEATURES = {
    "length": "log1p(n_words)",
    "short": "greatest(0.0D, 1 - n_words / 20)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "log1p(50 * n_symbols / greatest(word_chars, 1))",
    "upper": "log1p(10 * n_upper / greatest(word_chars, 1))",
    "digits": "log1p(10 * n_digits / greatest(word_chars, 1))",
    "exclaim": "log1p(10 * n_exclaim / greatest(n_words, 1))",
    "dup_lines": "log1p(5 * n_dup_lines / greatest(n_lines, 1))",
    "repeats": "log1p(5 * n_repeat_words / greatest(n_words, 1))",
    "echo": "log1p(10 * n_echo_words / greatest(n_words, 1))",
    "line_length": "log1p(n_words / greatest(n_lines, 1))",
}


def _pairs(labelled: DataFrame, max_pairs: int) -> DataFrame:
    """Feature differences of preferred and rejected documents, each pair in both directions.

    Documents fall into groups by a hash; inside a group, each one of the larger
    class meets one of the smaller class in turn.  Texts with the same features
    and label teach once, so groups stay small however many copies a text has.
    """
    labelled = stored(labelled.select("row", "quality", "features").dropDuplicates(["row", "quality"]))
    order = F.xxhash64("row", F.lit("group"))
    total = labelled.count()
    part = min(1.0, max_pairs / max(total, 1))
    n_groups = max(1, int(total * part) // GROUP_ROWS)
    rows = labelled.where(F.pmod(F.xxhash64("row", F.lit("part")), F.lit(1_000_000)) < int(1_000_000 * part)) \
        .withColumn("g", F.pmod(order, F.lit(n_groups)))
    sides = rows.groupBy("g").agg(
        F.sort_array(F.collect_list(F.when(F.col("quality") == 1, F.struct("row", "features")))).alias("good"),
        F.sort_array(F.collect_list(F.when(F.col("quality") == 0, F.struct("row", "features")))).alias("bad")) \
        .where((F.size("good") > 0) & (F.size("bad") > 0))
    turns = F.explode(F.sequence(F.lit(0), F.greatest(F.size("good"), F.size("bad")) - 1))
    met = sides.select("good", "bad", turns.alias("i")).select(
        F.expr("good[i % size(good)].features").alias("x"), F.expr("bad[i % size(bad)].features").alias("y"))
    ahead = F.zip_with("x", "y", lambda a, b: a - b)
    return met.select(F.explode(F.array(F.struct(ahead.alias("d"), F.lit(1.0).alias("won")),
                                        F.struct(F.transform(ahead, lambda a: -a).alias("d"), F.lit(0.0).alias("won"))))
                      .alias("p")).select("p.*")


def _weights(labelled: DataFrame, max_pairs: int) -> list[float] | None:
    """Weights of the features, or None where there is no pair."""
    names = list(FEATURES)
    pairs = stored(_pairs(labelled, max_pairs).select("won", *[F.col("d")[i].alias(n) for i, n in enumerate(names)]))
    if pairs.isEmpty():
        return None
    rows = VectorAssembler(inputCols=names, outputCol="x").transform(pairs)
    fit = LogisticRegression(featuresCol="x", labelCol="won", fitIntercept=False, regParam=1e-3, maxIter=50).fit(rows)
    return fit.coefficients.toArray().tolist()


def _threshold(scored: DataFrame) -> float:
    """The score quantile of the training rows that separates the labels best (balanced accuracy)."""
    cuts = scored.agg(F.percentile_approx("raw", [i / STEPS for i in range(1, STEPS)], 10_000)).first()[0]
    cuts = sorted(set(cuts))
    place = F.aggregate(F.lit(cuts), F.lit(0), lambda n, c: n + (F.col("raw") >= c).cast("int"))
    counts = {(r["place"], r["quality"]): r["count"] for r in scored.groupBy(place.alias("place"), "quality").count().collect()}
    total = {q: sum(n for (_, k), n in counts.items() if k == q) for q in (0, 1)}
    below, best = {0: 0, 1: 0}, []
    for i, _ in enumerate(cuts):
        for q in (0, 1):
            below[q] += counts.get((i, q), 0)
        best.append(below[0] / max(total[0], 1) + 1 - below[1] / max(total[1], 1))
    at = best.index(max(best))
    return (cuts[at] + cuts[at - 1]) / 2 if at else cuts[at]


def ranked(docs: DataFrame, labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """A quality score for every text of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; NULL and other values
    are ignored).  Returns ``doc_id`` and ``score`` from 0 to 1; 0.5 and more means
    good.  Scores depend on the text alone.  Features of a NULL text are those of
    an empty one.  Repeated rows score alike.  Without labels of both kinds every
    score is 0.5.
    """
    counted = docs.select("doc_id", measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    rows = stored(counted.select("doc_id", F.array(*[F.expr(f).cast("double") for f in FEATURES.values()]).alias("features")))
    known = labels.where("quality IN (0, 1)").select(F.col("doc_id"), F.col("quality").cast("int").alias("quality"))
    train = stored(rows.join(known, "doc_id").select("quality", "features", F.xxhash64("features").alias("row")))
    weights = _weights(train, max_pairs)
    if weights is None:
        return rows.select("doc_id", F.lit(0.5).alias("score"))
    raw = sum((F.col("features")[i] * F.lit(w) for i, w in enumerate(weights)), F.lit(0.0))
    cut = _threshold(train.select("quality", raw.alias("raw")))
    return rows.select("doc_id", (1 / (1 + F.exp(-(raw - F.lit(cut))))).alias("score"))


def held_out(third: int = 1) -> Column:
    """True for the third of documents that never teach the model."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == third


def quality_scores(spark, tables_dir: str) -> DataFrame:
    """Scores of all documents, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return ranked(docs, labels).select("doc_id", held_out().alias("held_out"), "score",
                                       (F.col("score") >= 0.5).cast("int").alias("predicted"))
