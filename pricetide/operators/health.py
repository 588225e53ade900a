"""How well the shops' pages can be fetched and read, by shop and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.sources.listings import listing_offers
from pricetide.sources.pages import block_reason, load_shops
from pricetide.sources.product_pages import finish_prices, read_product_pages, usable_product_pages


def page_outcomes(raw_page: DataFrame, store_source: DataFrame) -> DataFrame:
    """Each distinct page with its outcome: ``blocked``, ``good`` (it gives an offer or a price) or ``empty``.

    Every page goes to the one extractor that is for it, where it lies; only the
    ids of pages that gave something are joined back, so those that an extractor
    passes over are counted too.
    """
    pages = raw_page.select("page_id", "source", "kind", F.to_date("fetched_at").alias("day"), block_reason().isNotNull().alias("blocked")) \
        .dropDuplicates(["page_id"])
    prices = finish_prices(read_product_pages(usable_product_pages(raw_page, load_shops(store_source)))).where("parse_ok")
    good = listing_offers(raw_page, store_source).select("page_id").unionByName(prices.select("page_id")).distinct().withColumn("good", F.lit(True))
    return pages.join(good, "page_id", "left").withColumn(
        "outcome", F.when(F.col("blocked"), "blocked").when(F.col("good"), "good").otherwise("empty")).drop("blocked", "good")


def shop_health(raw_page: DataFrame, store_source: DataFrame) -> DataFrame:
    """Pages by shop, kind and day, and how many were blocked, empty and good."""
    count = lambda outcome: F.count_if(F.col("outcome") == outcome).alias(outcome)
    return page_outcomes(raw_page, store_source).groupBy("source", "kind", "day") \
        .agg(F.count(F.lit(1)).alias("pages"), count("blocked"), count("empty"), count("good"))
