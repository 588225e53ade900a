"""From raw documents to packed training windows.

``STAGES`` lists the steps in order.  Each function takes ``(spark, docs, tables_dir)``
and returns what the next one reads; all but the last keep the columns of the
documents.  :func:`run` stores every step's result before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import language, packing, quality_rules, simhash, surrogates, trie_bpe
from pricetide.session import stored


def in_a_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text has a language that the corpus knows, for a good part of its letters.

    NULL texts, texts without a letter, those in other languages or scripts, and
    even mixtures of three or more languages go.  The ``lang`` column
    teaches the model and is not changed.
    """
    return language.with_language(docs, docs).where("_language.lang != 'und' AND _language.score >= 0.4").select(*docs.columns)


def of_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents within the quality limits of their language and source."""
    keyed = docs.select("text", "lang", "source", F.struct(*docs.columns).alias("_document"))
    return quality_rules.judged(keyed).where("kept").select("_document.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest ``doc_id``."""
    return simhash.keep_one(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data; ``n_chars`` follows the new text."""
    found = docs.withColumn("_private", surrogates.private(F.col("text"), surrogates.job_key(None))).drop("text")
    private = surrogates.checked(found, "_private").withColumn("text", F.col("_private.text")).select(*docs.columns)
    return private.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else private


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of all documents in training windows."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, trie_bpe.read_definition(spark, file))


STAGES = [
    ("language", in_a_known_language),
    ("quality rules", of_good_quality),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
