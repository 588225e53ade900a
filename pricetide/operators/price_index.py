"""How each shop's price level moves from week to week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.columns import history_order_key
from pricetide.operators.history import PRODUCT, TIME
from pricetide.sources.pages import route_pages


def shop_price_index(history: DataFrame, products: DataFrame, store_source: DataFrame) -> DataFrame:
    """One row per shop and week with the number of priced products and an index that starts at 100.

    The index follows the geometric mean of the products' price changes, each
    product compared with itself, so a new one doesn't move it.  A product without
    an observation in a week keeps its price, which changes a sum of logarithms by
    nothing: only weeks with an observation are ever computed, and the shops' weeks
    are put together from their sums.
    """
    day = F.to_date(TIME)
    last = history.where(f"price > 0 AND {TIME} IS NOT NULL").groupBy(PRODUCT, F.date_sub(day, F.weekday(day)).alias("week")) \
        .agg(F.max_by("price", history_order_key()).cast("double").alias("price"))
    before = F.lag("price").over(Window.partitionBy(PRODUCT).orderBy("week"))
    moves = last.withColumn("move", F.log(F.col("price") / before)).join(route_pages(products, store_source), PRODUCT) \
        .groupBy("source", "week").agg(F.sum("move").alias("moved"), F.count_if(F.col("move").isNull()).alias("new"))
    # A shop's weeks have no gaps and end with the last one of all shops.
    weeks = moves.groupBy("source").agg(F.min("week").alias("start")).withColumn("end", moves.agg(F.max("week")).scalar()) \
        .select(F.col("source").alias("of"), F.explode(F.expr("sequence(start, end, INTERVAL 7 DAYS)")).alias("at"))
    so_far = Window.partitionBy("of").orderBy("at")
    priced = weeks.join(moves, F.col("of").eqNullSafe(F.col("source")) & (F.col("at") == F.col("week")), "left") \
        .withColumn("products", F.coalesce(F.sum("new").over(so_far), F.lit(0)))
    change = F.coalesce(F.col("moved") / F.nullif(F.col("products") - F.coalesce("new", F.lit(0)), F.lit(0)), F.lit(0.0))
    return priced.withColumn("change", change).select(
        F.col("of").alias("source"), F.col("at").alias("week"), "products", (100 * F.exp(F.sum("change").over(so_far))).alias("price_index"))
