"""Dashboard stats kept current while price observations stream in.

Two rows a product decide whether its price dropped within the last day: its
newest observation and the last one from before that day.  Both are maxima, so
batches may bring observations in any order and split.  Only when a batch turns a
product's answer round do its watchers hear of it: each gets a correction to the
number of drops, and nobody else's numbers are touched.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.functions.columns import ntz
from pricetide.operators.dashboard import count_tracked
from pricetide.schemas import DEFAULT_AS_OF
from pricetide.sources.tables import load_table
from pricetide.streaming.common import latest_per_key, read_table_stream, run_available, run_folder, write_keyed_batch
from pricetide.streaming.prices import LATEST, in_history_order

PRODUCT = "tracked_product_id"
OBSERVATION = LATEST["latest"].dataType
#: What is known of each product.
ENDS = T.StructType([T.StructField(PRODUCT, T.LongType()), T.StructField("newest", OBSERVATION), T.StructField("previous", OBSERVATION)])
DROPS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("drops", T.LongType())])


def _dropped(side: str) -> F.Column:
    return F.coalesce(F.col(f"{side}newest.price") < F.col(f"{side}previous.price"), F.lit(False)).cast("int")


def start_stats_stream(spark: SparkSession, history: DataFrame, watchlist: DataFrame, folder: str,
                       as_of: _dt.datetime = DEFAULT_AS_OF) -> None:
    """Consume ``history`` and keep every product's two rows and every user's drops under ``folder``.

    A batch reads what the batches before it left and writes under its own id, so
    one that runs again after a stop gives the same.
    """
    ends_dir, drops_dir = os.path.join(folder, "products"), os.path.join(folder, "drops")
    cutoff = ntz(as_of - _dt.timedelta(hours=24))

    def sink(batch: DataFrame, batch_id: int) -> None:
        row = in_history_order()
        new = batch.groupBy(PRODUCT).agg(F.max(row).alias("_newest"), F.max(F.when(F.col("recorded_at") < cutoff, row)).alias("_previous"))
        known = latest_per_key(spark, ends_dir, ENDS, [PRODUCT], upto=batch_id - 1).drop("batch_id")
        merged = new.join(known.withColumn("before", F.struct("newest", "previous")).drop("newest", "previous"), PRODUCT, "left").select(
            PRODUCT, F.greatest("_newest", "before.newest").alias("newest"), F.greatest("_previous", "before.previous").alias("previous"), "before")
        merged = merged.withColumn("change", _dropped("") - _dropped("before.")).persist()
        write_keyed_batch(merged.select(*ENDS.names), ends_dir, batch_id, ENDS, [PRODUCT])
        corrections = watchlist.join(merged.where("change != 0").select(PRODUCT, "change"), PRODUCT) \
            .groupBy("user_id").agg(F.sum("change").alias("change"))
        counted = latest_per_key(spark, drops_dir, DROPS, ["user_id"], upto=batch_id - 1).drop("batch_id")
        write_keyed_batch(corrections.join(counted, "user_id", "left").select("user_id", (F.coalesce("drops", F.lit(0)) + F.col("change")).alias("drops")),
                          drops_dir, batch_id, DROPS, ["user_id"])
        merged.unpersist()

    run_available(history.select("price_history_id", PRODUCT, "price", "recorded_at").writeStream.foreachBatch(sink)
                  .option("checkpointLocation", os.path.join(folder, "checkpoint")))


def current_stats(spark: SparkSession, folder: str, profile: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The stats of every user after all batches so far (see :func:`operators.dashboard.dashboard_stats`)."""
    drops = latest_per_key(spark, os.path.join(folder, "drops"), DROPS, ["user_id"]).select("user_id", "drops")
    return count_tracked(profile, watchlist).join(drops, "user_id", "left").select(
        "user_id", "total_tracked", F.coalesce("drops", F.lit(0)).cast("bigint").alias("price_drops_today"), F.lit(0).alias("active_alerts"))


def stream_dashboard_stats(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run the stream over the whole price history and return every user's stats."""
    folder = run_folder(spark, "stream_dashboard_stats")
    profile, watchlist = load_table(spark, tables_dir, "profile"), load_table(spark, tables_dir, "watchlist")
    start_stats_stream(spark, read_table_stream(spark, tables_dir, "price_history"), watchlist, folder, as_of)
    return current_stats(spark, folder, profile, watchlist)
