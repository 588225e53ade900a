"""Alerts for watched products whose price has come down to the user's target."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.columns import history_order_key
from pricetide.operators.history import PRODUCT, ROW_ID, TIME, time_bucket


def target_levels(history: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """For every product, since which observation its price has stayed at or below a target.

    The answer changes only where a price exceeds all later ones, so a product has
    few rows, one for each range of targets: from ``low`` to below ``high`` (NULL:
    no end).  ``since`` holds the id and time of the observation.  A target below
    the product's last price lies in no range.

    Later prices are looked up within (product, time bucket) and, beyond that, in a
    table with one row per bucket, so a long series is spread over many tasks.
    """
    seen = history.where("price > 0").select(PRODUCT, "price", F.struct(ROW_ID, TIME).alias("at"), ROW_ID, TIME,
                                             time_bucket(bucket_hours).alias("_bucket"))
    newest_first = Window.partitionBy(PRODUCT, "_bucket").orderBy(F.col(TIME).desc_nulls_first(), F.col(ROW_ID).desc())
    later_buckets = Window.partitionBy(PRODUCT).orderBy(F.col("_bucket").desc())
    later = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    buckets = seen.groupBy(PRODUCT, "_bucket").agg(
        F.max("price").alias("_top"), F.min_by("at", history_order_key()).alias("_first"))
    borders = buckets.select(PRODUCT, "_bucket", F.max("_top").over(later(later_buckets)).alias("_later_top"),
                             F.lag("_first").over(later_buckets).alias("_later_first"))
    rows = seen.select(PRODUCT, "_bucket", "price", F.max("price").over(later(newest_first)).alias("_top"),
                       F.lag("at").over(newest_first).alias("_next"))
    peaks = rows.join(borders, [PRODUCT, "_bucket"]).select(
        PRODUCT, F.greatest("_top", "_later_top").alias("low"), F.col("price").alias("high"),
        F.coalesce("_next", "_later_first").alias("since")).where("high > low")
    always = buckets.groupBy(PRODUCT).agg(F.max("_top").alias("low"), F.min_by("_first", "_bucket").alias("since"))
    return peaks.unionByName(always.withColumn("high", F.lit(None).cast("decimal(10,2)")))


def price_alerts(watchlist: DataFrame, products: DataFrame, history: DataFrame) -> DataFrame:
    """One row per watch with notification on whose product costs no more than the target.

    ``price_history_id`` and ``reached_at`` name the observation since which the
    price has stayed there.  Observations of price 0 showed no price and don't count.
    """
    wanted = watchlist.where("notify AND target_price > 0").select("user_id", PRODUCT, "target_price") \
        .dropDuplicates(["user_id", PRODUCT])
    current = history.where("price > 0").groupBy(PRODUCT).agg(F.max_by("price", history_order_key()).alias("price"))
    levels = target_levels(history).withColumnRenamed(PRODUCT, "_product")
    reached = (F.col(PRODUCT) == F.col("_product")) & (F.col("target_price") >= F.col("low")) \
        & (F.col("high").isNull() | (F.col("target_price") < F.col("high")))
    return wanted.join(levels, reached).join(current, PRODUCT) \
        .join(products.select(PRODUCT, "product_name", "product_link"), PRODUCT) \
        .select("user_id", PRODUCT, "product_name", "product_link", "target_price", "price",
                F.col(f"since.{ROW_ID}").alias(ROW_ID), F.col(f"since.{TIME}").alias("reached_at"))
