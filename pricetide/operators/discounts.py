"""Discounts that shops claim, compared with what they really charged before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.operators.history import PRODUCT, ROW_ID, TIME


def _microseconds_of_day():
    seconds = F.hour(TIME) * 3600 + F.minute(TIME) * 60 + F.date_part(F.lit("SECOND"), F.col(TIME))
    return (seconds * 1_000_000).cast("bigint")


def highest_before(prices: DataFrame, asked: DataFrame, days: int) -> DataFrame:
    """``asked`` with ``highest``: the product's highest price in the ``days`` before, an equal time excluded.

    Both have a product, ``day`` and ``at``, the microseconds since midnight.  The
    time before a row is put together from three parts: the end of the first day,
    the whole days after it, and the start of the row's own day.  Rows are compared
    within a product's day only, and whole days by their maxima, so a product with
    very many observations is spread over as many tasks as it has days.
    """
    # A row also asks on the first day of its span, where it has no price of its own.
    first = asked.select(PRODUCT, (F.col("day") - days).alias("day"), "at", F.lit(None).cast("decimal(10,2)").alias("price"), ROW_ID)
    own = asked.select(PRODUCT, "day", "at", F.lit(None).cast("decimal(10,2)"), ROW_ID)
    rows = prices.select(PRODUCT, "day", "at", "price", F.lit(None).cast("bigint").alias(ROW_ID), F.lit(0).alias("part")) \
        .union(first.withColumn("part", F.lit(1))).union(own.withColumn("part", F.lit(2)))
    # Both maxima run on from the day's end that they start at; a frame up to the far end is read anew for each row.
    in_day = Window.partitionBy(PRODUCT, "day")
    edges = rows.withColumn("_from", F.max("price").over(in_day.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_until", F.max("price").over(in_day.orderBy("at").rangeBetween(Window.unboundedPreceding, -1))) \
        .where("part > 0").groupBy(ROW_ID).agg(F.max(F.when(F.col("part") == 1, F.col("_from")).otherwise(F.col("_until"))).alias("_edge"))
    # Days with a price or a question, each with the highest price of the whole days before it.
    by_day = prices.groupBy(PRODUCT, "day").agg(F.max("price").alias("_most")).unionByName(
        asked.select(PRODUCT, "day", F.lit(None).cast("decimal(10,2)").alias("_most"))).groupBy(PRODUCT, "day").agg(F.max("_most").alias("_most"))
    between = F.max("_most").over(Window.partitionBy(PRODUCT).orderBy("day").rangeBetween(1 - days, -1)) if days > 1 else F.lit(None)
    whole = by_day.withColumn("_whole", between).drop("_most")
    return asked.join(edges, ROW_ID).join(whole, [PRODUCT, "day"]).withColumn("highest", F.greatest("_edge", "_whole")).drop("_edge", "_whole")


def check_discounts(history: DataFrame, days: int = 30) -> DataFrame:
    """Every discounted price with the list price that the shop claims, and whether it was charged lately.

    Only observations with a price above 0 and a time count.  ``is_real`` is NULL
    where the product has no earlier price within ``days``.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    counted = history.where(f"price > 0 AND {TIME} IS NOT NULL") \
        .withColumns({"day": F.unix_date(F.to_date(TIME)), "at": _microseconds_of_day()})
    list_price = (F.col("price") + F.col("discount")).cast("decimal(11,2)")
    return highest_before(counted, counted.where("discount > 0"), days).select(
        ROW_ID, PRODUCT, TIME, "price", list_price.alias("list_price"), F.col("highest").alias("highest_price"), (F.col("highest") >= list_price).alias("is_real"))
