"""Document filter whose thresholds adapt to each language and source.

Instead of fixed cut-offs, the spread of every measure is summarised by a
quantile sketch for each (language, source).  Sketches merge, so the thresholds
of a small source come from its language's merged sketch, and those of a small
language from all documents.  Each document is then joined with its group's
thresholds and judged.

Junk may fill a good part of one source.  So a group's limit starts from its
median, and its spread counts only as far as the lower half of the group or the
documents of other sources show it too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.measures import measures
from pricetide.session import stored

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: A group needs this many documents for thresholds of its own.
MIN_GROUP = 200
#: A document fails beyond this many interquartile ranges from the quartile, plus the slack of the measure.
RANGES = 6.0

#: Measures, as SQL over a text's counts, with the slack that keeps groups without any spread usable.
RATES = {
    "symbol_rate": ("n_symbols / greatest(word_chars, 1)", 0.05),
    "dup_line_rate": ("n_dup_lines / greatest(n_lines, 1)", 0.30),
    "repeat_rate": ("n_repeat_words / greatest(n_words, 1)", 0.25),
    "echo_rate": ("n_echo_words / greatest(n_words, 1)", 0.10),
    "upper_rate": ("n_upper / greatest(word_chars, 1)", 0.20),
}


def _base_failed() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with column ``_m``: the counts and rates of each text."""
    return docs.withColumn("_m", measures(F.col("text")))


def thresholds(counted: DataFrame, min_group: int = MIN_GROUP, ranges: float = RANGES) -> DataFrame:
    """Upper limits for each (lang, source) of ``counted``, one column for each measure.

    Only documents that pass the fixed base rules shape the thresholds.
    """
    sketches = stored(counted.where(~_base_failed()).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(F.expr(rate).cast("double")).alias(name)
                                        for name, (rate, _) in RATES.items()]))
    merge = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in RATES]]
    by_lang = sketches.groupBy("lang").agg(*merge)
    overall = sketches.agg(*merge).where("n > 0")

    def quartiles(level: DataFrame, keys: list[str], tag: str) -> DataFrame:
        rows = level if tag == "all" else level.where(F.col("n") >= min_group)
        return rows.select(*[F.col(k).alias(f"_{tag}_{k}") for k in keys], F.struct(*[
            F.array(*[F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.5, 0.75)]).alias(name)
            for name in RATES]).alias(f"_{tag}"))

    groups = counted.select("lang", "source").distinct()
    own, lang = quartiles(sketches, ["lang", "source"], "own"), quartiles(by_lang, ["lang"], "lang")
    last = quartiles(overall, [], "all").first()  # one row, for groups and languages that are too small
    every = F.struct(*[F.array(*[F.lit(last["_all"][name][i] if last else None).cast("double") for i in range(3)]).alias(name)
                       for name in RATES])

    def limit(name: str) -> Column:
        low, middle, high = (F.col("_group")[name][i] for i in range(3))
        common = F.least(*[F.col(level)[name][2] - F.col(level)[name][0] for level in ("_lang", "_every")])
        return F.least(high + ranges * (high - low),
                       middle + (ranges + 1) * F.greatest(2 * (middle - low), common)) + RATES[name][1]

    same = lambda tag, keys: reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{tag}_{k}")) for k in keys])
    return groups.join(own, same("own", ["lang", "source"]), "left").join(lang, same("lang", ["lang"]), "left") \
        .withColumn("_every", every).withColumn("_group", F.coalesce("_own", "_lang", "_every")) \
        .select("lang", "source", F.struct(*[limit(name).alias(name) for name in RATES]).alias("limits"))


def judged(docs: DataFrame, keep_text: bool = True, min_group: int = MIN_GROUP) -> DataFrame:
    """``docs`` with the counts of each text, ``base_failed`` and ``kept``.

    ``docs`` has ``text``, ``lang`` and ``source``.  Columns of the same names as
    the results are replaced.  A document fails the base rules with fewer than 20
    words, or when over 30 % of its words lie in repeated windows of eight words.
    Others are dropped where a measure exceeds the limit of their group.

    NULL and empty texts have zero words and fail.  NULL languages and sources are
    groups like any other.  Repeated rows are judged alike.
    """
    results = [*COUNTS, "base_failed", "kept"]
    own = [c for c in docs.columns if c not in results and (keep_text or c != "text")]
    counted = stored(measured(docs).select(F.struct(*own).alias("_doc"), "lang", "source", "_m.*"))
    limits = stored(thresholds(counted, min_group)).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    within = reduce(lambda a, b: a & b, [F.expr(rate) <= F.col(f"limits.{name}") for name, (rate, _) in RATES.items()])
    return counted.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")),
                        "left") \
        .withColumn("base_failed", _base_failed()) \
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False))) \
        .select("_doc.*", *results)


def quality_verdicts(spark, tables_dir: str) -> DataFrame:
    """The counts and the verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return judged(docs, keep_text=False).select("doc_id", *COUNTS, "base_failed", "kept")
