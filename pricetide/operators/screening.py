"""Newly collected prices compared with what their product usually costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.history import PRODUCT


def usual_prices(history: DataFrame) -> DataFrame:
    """Each product's middle price above 0 (the lower one of two).

    The aggregate keeps a count for each distinct price, and is combined before the
    shuffle, so a product with very many observations is no burden.
    """
    middle = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)")
    return history.where("price > 0").groupBy(PRODUCT).agg(middle.cast("decimal(10,2)").alias("usual_price"))


def screened(rows: DataFrame, history: DataFrame, factor: int = 10) -> DataFrame:
    """Collected ``rows`` with ``usual_price`` and ``status``.

    ``no_price``: NULL, 0 or less.  ``suspect``: ``factor`` times cheaper or dearer than
    usual, or more, as a misread page gives it.  Others are ``good``, also where the
    product has no earlier price.
    """
    usual = usual_prices(history.join(rows.select(PRODUCT).distinct(), PRODUCT, "left_semi"))
    price, middle = F.col("price"), F.col("usual_price")
    return rows.join(usual, PRODUCT, "left").withColumn("status", F.when(price.isNull() | (price <= 0), "no_price")
        .when((price * factor <= middle) | (price >= middle * factor), "suspect").otherwise("good"))
