"""Price history condensed to periods of constant price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.history import PRODUCT, ROW_ID, TIME
from pricetide.operators.ranking import row_number_within


def price_periods(history: DataFrame) -> DataFrame:
    """One row per longest run of neighbouring observations with the same price.

    Observations are numbered within their product, and neighbours meet in joins on
    (product, number); no step gathers a product's series in one task.
    """
    order = [F.col(TIME).asc_nulls_last(), F.col(ROW_ID).asc()]
    rows = row_number_within(history.select(PRODUCT, ROW_ID, "price", TIME), [PRODUCT], order, "n", number_type="bigint")
    before = rows.select(PRODUCT, (F.col("n") + 1).alias("n"), F.col("price").alias("before"))
    starts = rows.join(before, [PRODUCT, "n"], "left").where("before IS NULL OR before != price").drop("before")
    periods = row_number_within(starts, [PRODUCT], [F.col("n").asc()], "period", number_type="bigint")
    following = periods.select(PRODUCT, (F.col("period") - 1).alias("period"), F.col("n").alias("next_n"),
                               F.col(TIME).alias("valid_to"))
    totals = rows.groupBy(PRODUCT).agg(F.max("n").alias("total"))
    return periods.join(following, [PRODUCT, "period"], "left").join(totals, PRODUCT).select(
        PRODUCT, "period", "price",
        F.col(ROW_ID).alias("first_price_history_id"), F.col(TIME).alias("valid_from"), "valid_to",
        (F.coalesce("next_n", F.col("total") + 1) - F.col("n")).alias("observations"))
