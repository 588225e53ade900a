"""Streaming search: fetch plans for new cache misses, and answers as requests arrive."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import search as ops
from pricetide.operators.offers import KEY
from pricetide.schemas import DEFAULT_AS_OF
from pricetide.sources.pages import load_shops
from pricetide.sources.tables import load_table
from pricetide.streaming.common import (
    latest_per_key, read_sink, read_table_stream, run_available, run_folder, write_batch, write_keyed_batch,
)


def _cache_keys(searches: DataFrame, offers: DataFrame) -> DataFrame:
    keyed = offers.select("product_search_id", "page_number", "filters").join(
        searches.select("product_search_id", F.col("searched_product_name").alias("term")),
        "product_search_id")
    return keyed.select(*KEY).distinct()


def start_fetch_plan_stream(spark: SparkSession, requests: DataFrame, searches: DataFrame,
                            offers: DataFrame, store_source: DataFrame, folder: str):
    """Emit each new missed key's fetch instructions once, whatever the batching.

    Misses are found with a stream-static anti-join against the cached keys;
    keys already emitted are remembered in checkpointed de-duplication state.
    """
    valid = ops.normalize_requests(requests).filter("valid").select(*KEY)
    misses = valid.join(_cache_keys(searches, offers), list(KEY), "left_anti").dropDuplicates(list(KEY))
    plan = ops.plan_fetches(misses, load_shops(store_source))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.path.join(folder, "plan"), batch_id)

    run_available(plan.writeStream.foreachBatch(sink).option(
        "checkpointLocation", os.path.join(folder, "checkpoint")))
    return plan.schema


def stream_fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_fetch_plan")
    schema = start_fetch_plan_stream(
        spark, read_table_stream(spark, tables_dir, "search_request"),
        load_table(spark, tables_dir, "product_search"), load_table(spark, tables_dir, "scraped_product"),
        load_table(spark, tables_dir, "store_source"), folder)
    return read_sink(spark, os.path.join(folder, "plan"), schema)


STORED_KEY = ["searched_product_name", "filters", "page_number"]


def start_search_stream(spark: SparkSession, requests: DataFrame, searches: DataFrame, offers: DataFrame,
                        raw_page: DataFrame, store_source: DataFrame, folder: str,
                        as_of: _dt.datetime = DEFAULT_AS_OF):
    """Answer each micro-batch of requests against the static cache and landed pages.

    Answers never depend on rows the stream itself stored, so batching cannot
    change them.  Missed keys get one search row over the whole stream: keys
    stored by earlier batches are read back and excluded.
    """
    answers_dir = os.path.join(folder, "answers")
    searches_dir = os.path.join(folder, "product_search")
    # The cache and the landed pages are static: rank and extract them once.
    index = ops.SearchIndex(searches, offers, raw_page, store_source, materialize=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        answers = ops.search_offers(batch, searches, offers, raw_page, store_source, as_of, index)
        write_batch(answers, answers_dir, batch_id)
        new_searches, _ = ops.store_offers(batch, searches, offers, raw_page, store_source, as_of, index)
        # Keys stored by earlier batches only: a replayed batch must store its keys again.
        stored = latest_per_key(spark, searches_dir, new_searches.schema, STORED_KEY, upto=batch_id - 1)
        fresh = new_searches.join(stored.select(*STORED_KEY), STORED_KEY, "left_anti")
        write_keyed_batch(fresh, searches_dir, batch_id, new_searches.schema, STORED_KEY)
        batch.unpersist()

    run_available(requests.writeStream.foreachBatch(sink).option(
        "checkpointLocation", os.path.join(folder, "checkpoint")))


def stream_search_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_search_offers")
    args = [load_table(spark, tables_dir, n) for n in
            ("product_search", "scraped_product", "raw_page", "store_source")]
    start_search_stream(spark, read_table_stream(spark, tables_dir, "search_request"), *args, folder)
    schema = ops.search_offers(load_table(spark, tables_dir, "search_request").limit(0), *args).schema
    return read_sink(spark, os.path.join(folder, "answers"), schema)
