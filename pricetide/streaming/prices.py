"""Streaming price collection and incremental previous-price pairing."""

from __future__ import annotations

import base64
import math
import os
import pickle

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from pricetide.operators.collect import observation_id
from pricetide.sources.pages import load_shops
from pricetide.sources.product_pages import finish_prices, read_product_pages, usable_product_pages
from pricetide.sources.tables import load_table
from pricetide.streaming.common import (
    latest_per_key, read_parquet_if_present, read_sink, read_table_stream, run_available, run_folder, write_batch, write_keyed_batch,
)

COLLECTED = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("tracked_product_id", T.LongType()),
    T.StructField("price", T.DecimalType(10, 2)), T.StructField("discount", T.DecimalType(10, 2)),
    T.StructField("recorded_at", T.TimestampNTZType()), T.StructField("parse_ok", T.BooleanType()),
])
REJECTED = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("tracked_product_id", T.LongType()),
    T.StructField("reason", T.StringType()),
])


def not_yet_read(spark: SparkSession, batch: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """The rows of ``batch`` whose page no earlier batch has written as an observation or a reject.

    Only files that hold page ids in the range of this batch's are opened, so the
    search stays short as long as pages come roughly in order of their ids.
    """
    low, high = batch.agg(F.min("page_id"), F.max("page_id")).first()
    for name in ("observations", "rejects"):
        written = read_parquet_if_present(spark, os.path.join(folder, name))
        if written is not None and low is not None:
            earlier = written.where((F.col("batch") < batch_id) & F.col("page_id").between(low, high)).select("page_id")
            batch = batch.join(earlier, "page_id", "left_anti")
    return batch


def start_price_stream(spark: SparkSession, pages: DataFrame, products: DataFrame,
                       store_source: DataFrame, folder: str):
    """Collect prices from a stream of landed pages into ``folder``.

    Each page is routed, read and joined to the static tracked products
    (stream-static join).  Pages may be delivered again at any time, so each batch
    looks its page ids up in what earlier batches wrote (see :func:`not_yet_read`);
    the stream itself keeps no state that would grow.  Each micro-batch is written
    under its batch id, so a restart after a stop neither loses nor doubles an
    observation.  Observation ids are derived from the page id.
    """
    shops = load_shops(store_source)
    usable = usable_product_pages(pages, shops)
    read = finish_prices(read_product_pages(usable, keep=("url", "fetched_at")), keep=("url", "fetched_at"))
    tracked = products.select("tracked_product_id", F.col("product_link").alias("url"))
    matched = read.join(tracked, "url")
    out = matched.select(
        "page_id", "tracked_product_id", "price", "discount",
        F.col("fetched_at").alias("recorded_at"), "parse_ok", "reject_reason")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["page_id"]).persist()
        fresh = not_yet_read(spark, batch, folder, batch_id).persist()
        good = fresh.filter(F.col("reject_reason").isNull()).drop("reject_reason")
        write_batch(good, os.path.join(folder, "observations"), batch_id)
        write_batch(good.select(observation_id(F.col("page_id")).alias("price_history_id"),
                                "tracked_product_id", "price", "discount", "recorded_at",
                                F.to_date("recorded_at").alias("day")),
                    os.path.join(folder, "price_history"), batch_id)
        write_batch(fresh.filter(F.col("reject_reason").isNotNull()).select(
            "page_id", "tracked_product_id", F.col("reject_reason").alias("reason")),
            os.path.join(folder, "rejects"), batch_id)
        fresh.unpersist()
        batch.unpersist()

    writer = out.writeStream.foreachBatch(sink).option(
        "checkpointLocation", os.path.join(folder, "checkpoint"))
    run_available(writer)


def collected_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_sink(spark, os.path.join(folder, "observations"), COLLECTED)


def stream_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the price stream over the landed pages and return the collected observations."""
    folder = run_folder(spark, "stream_prices")
    start_price_stream(spark, read_table_stream(spark, tables_dir, "raw_page"),
                       load_table(spark, tables_dir, "tracked_product"),
                       load_table(spark, tables_dir, "store_source"), folder)
    return collected_rows(spark, folder)


# ---------------------------------------------------------------- previous price

CHANGE = T.StructType([
    T.StructField("price_history_id", T.LongType()), T.StructField("tracked_product_id", T.LongType()),
    T.StructField("old_price", T.DecimalType(10, 2)), T.StructField("new_price", T.DecimalType(10, 2)),
    T.StructField("recorded_at", T.TimestampNTZType()), T.StructField("late", T.BooleanType()),
])
LATEST = T.StructType([
    T.StructField("tracked_product_id", T.LongType()),
    T.StructField("latest", T.StructType([
        T.StructField("t_null", T.BooleanType()), T.StructField("t", T.TimestampNTZType()),
        T.StructField("id", T.LongType()), T.StructField("price", T.DecimalType(10, 2))])),
])


def in_history_order() -> Column:
    """An observation as a struct that compares by time (NULL last), then id."""
    return F.struct(F.col("recorded_at").isNull().alias("t_null"), F.col("recorded_at").alias("t"),
                    F.col("price_history_id").alias("id"), F.col("price").alias("price"))


def id_ranges(rows: DataFrame, ranges: int) -> DataFrame:
    """``rows`` with ``_range``: at least two, about equally large, in the order of ``price_history_id``."""
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = rows.agg(F.percentile_approx(F.col("price_history_id").cast("double"), shares, 10 * ranges)).first()[0] or [0.0]
    cut = Bucketizer(splits=[-math.inf, *sorted(set(cuts)), math.inf], inputCol="_at", outputCol="_range")
    return cut.transform(rows.withColumn("_at", F.col("price_history_id").cast("double"))).withColumn("_range", F.col("_range").cast("int")).drop("_at")


def pair_batch(rows: DataFrame, carried: DataFrame, ranges: int = 1) -> DataFrame:
    """Each new row with the latest one, in history order, among those of its product with a smaller id.

    ``carried`` holds each product's latest row of earlier batches.  A row that is
    older than the latest one is late, and never becomes the latest itself.

    The latest row so far is a running maximum.  It is taken within ``ranges`` of
    ids, and what the ranges before have as their maximum is carried over, so the
    rows of one product are spread over as many tasks.
    """
    product, earlier = "tracked_product_id", (Window.unboundedPreceding, -1)
    marked = id_ranges(rows.withColumn("_row", in_history_order()), ranges)
    within = Window.partitionBy(product, "_range").orderBy("price_history_id").rowsBetween(*earlier)
    borders = marked.groupBy(product, "_range").agg(F.max("_row").alias("_most")).join(carried, product, "left") \
        .withColumn("_before", F.greatest(F.max("_most").over(Window.partitionBy(product).orderBy("_range").rowsBetween(*earlier)), F.col("latest")))
    return marked.withColumn("_so_far", F.max("_row").over(within)).join(borders.select(product, "_range", "_before"), [product, "_range"]) \
        .withColumn("_last", F.greatest("_so_far", "_before")) \
        .select("price_history_id", product, F.col("_last.price").alias("old_price"), F.col("price").alias("new_price"), "recorded_at",
                F.coalesce(F.col("_last") > F.col("_row"), F.lit(False)).alias("late"))


def start_change_stream(spark: SparkSession, history: DataFrame, folder: str):
    """Incremental previous-price pairing that carries one row for each product between batches."""
    latest_dir = os.path.join(folder, "latest")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        carried = latest_per_key(spark, latest_dir, LATEST, ["tracked_product_id"], upto=batch_id - 1).drop("batch_id")
        write_batch(pair_batch(batch, carried, spark.sparkContext.defaultParallelism), os.path.join(folder, "changes"), batch_id)
        newest = batch.groupBy("tracked_product_id").agg(F.max(in_history_order()).alias("_new")) \
            .join(carried, "tracked_product_id", "left") \
            .select("tracked_product_id", F.greatest("_new", "latest").alias("latest"))
        write_keyed_batch(newest, latest_dir, batch_id, LATEST, ["tracked_product_id"])
        batch.unpersist()

    rows = history.select("price_history_id", "tracked_product_id", "price", "recorded_at")
    run_available(rows.writeStream.foreachBatch(sink).option(
        "checkpointLocation", os.path.join(folder, "checkpoint")))


def stream_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the previous-price stream over the price history and return every emitted row."""
    folder = run_folder(spark, "stream_price_changes")
    start_change_stream(spark, read_table_stream(spark, tables_dir, "price_history"), folder)
    return read_sink(spark, os.path.join(folder, "changes"), CHANGE)


# ---------------------------------------------------------------- activity feed

FEED_K = 20
EVENT = T.StructType([
    T.StructField("tracked_product_id", T.LongType()), T.StructField("price_history_id", T.LongType()),
    T.StructField("old_price", T.DecimalType(10, 2)), T.StructField("new_price", T.DecimalType(10, 2)),
    T.StructField("recorded_at", T.TimestampNTZType()),
])
TOP_STATE = T.StructType([T.StructField("rows", T.StringType())])


def newest_events_with_state(key, batches, state):
    """Keep each product's newest k+1 rows in history order; emit its current k newest events.

    Rows older than the newest k+1 can never be an event of the feed or the
    predecessor of one, so the state stays small however late rows arrive.
    """
    parts = [pickle.loads(base64.b64decode(state.get[0]))] if state.exists else []
    parts.extend(pdf[["price_history_id", "price", "recorded_at"]] for pdf in batches)
    rows = pd.concat([p for p in parts if len(p)], ignore_index=True).drop_duplicates("price_history_id")
    rows = rows.assign(_null=rows["recorded_at"].isna(), _t=rows["recorded_at"].fillna(pd.Timestamp.max))
    rows = rows.sort_values(["_null", "_t", "price_history_id"], ascending=False).head(FEED_K + 1)
    rows = rows.drop(columns=["_null", "_t"]).reset_index(drop=True)
    state.update((base64.b64encode(pickle.dumps(rows)).decode("ascii"),))
    prev = rows["price"].shift(-1)
    events = pd.DataFrame({
        "tracked_product_id": key[0], "price_history_id": rows["price_history_id"],
        "old_price": prev, "new_price": rows["price"], "recorded_at": rows["recorded_at"]})
    events = events[prev.notna()].head(FEED_K)
    events["recorded_at"] = pd.to_datetime(events["recorded_at"])
    yield events


def user_feed(events: DataFrame, watchlist: DataFrame, products: DataFrame, k: int = FEED_K) -> DataFrame:
    """Per user, the k newest events of watched products."""
    named = events.join(products.select("tracked_product_id", "product_name"), "tracked_product_id")
    pooled = watchlist.select("user_id", "tracked_product_id").join(named, "tracked_product_id")
    w = Window.partitionBy("user_id").orderBy(F.col("recorded_at").desc_nulls_first(),
                                              F.col("price_history_id").desc())
    ranked = pooled.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "price_history_id", "tracked_product_id", "product_name",
                         "old_price", "new_price", "recorded_at")


def start_feed_stream(spark: SparkSession, history: DataFrame, watchlist: DataFrame, products: DataFrame,
                      folder: str):
    """Maintain product events in state and refresh the feeds of the users they touch."""
    events = history.select("price_history_id", "tracked_product_id", "price", "recorded_at") \
        .groupBy("tracked_product_id").applyInPandasWithState(
            newest_events_with_state, EVENT, TOP_STATE, "update", GroupStateTimeout.NoTimeout)
    events_dir, feed_dir = os.path.join(folder, "product_events"), os.path.join(folder, "feed")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        changed = batch.select("tracked_product_id").distinct()
        write_keyed_batch(batch, events_dir, batch_id, EVENT, ["tracked_product_id"])
        current = latest_per_key(spark, events_dir, EVENT, ["tracked_product_id"], upto=batch_id)
        users = watchlist.join(changed, "tracked_product_id", "left_semi").select("user_id").distinct()
        feed = user_feed(current.drop("batch_id"), watchlist.join(users, "user_id", "left_semi"), products)
        # A user whose feed is recomputed gets all of its rows replaced (an empty
        # feed writes a marker row so the older rows stop counting).
        marked = feed.unionByName(users.join(feed.select("user_id").distinct(), "user_id", "left_anti")
                                  .select("user_id", *[F.lit(None).cast(f.dataType).alias(f.name)
                                                       for f in FEED.fields if f.name != "user_id"]))
        write_keyed_batch(marked, feed_dir, batch_id, FEED, ["user_id"])
        batch.unpersist()

    run_available(events.writeStream.outputMode("update").foreachBatch(sink).option(
        "checkpointLocation", os.path.join(folder, "checkpoint")))


FEED = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("rank", T.IntegerType()),
    T.StructField("price_history_id", T.LongType()), T.StructField("tracked_product_id", T.LongType()),
    T.StructField("product_name", T.StringType()), T.StructField("old_price", T.DecimalType(10, 2)),
    T.StructField("new_price", T.DecimalType(10, 2)), T.StructField("recorded_at", T.TimestampNTZType()),
])


def current_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's newest refreshed feed."""
    latest = latest_per_key(spark, os.path.join(folder, "feed"), FEED, ["user_id"])
    return latest.filter(F.col("rank").isNotNull()).drop("batch_id")


def stream_activity_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_activity_feed")
    start_feed_stream(spark, read_table_stream(spark, tables_dir, "price_history"),
                      load_table(spark, tables_dir, "watchlist"),
                      load_table(spark, tables_dir, "tracked_product"), folder)
    return current_feeds(spark, folder)
