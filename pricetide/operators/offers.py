"""Offer pooling, validation, display shaping and export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.columns import indian_money, site_of
from pricetide.sources.listings import listing_offers
from pricetide.sources.pages import load_shops, with_block_flags

KEY = ("term", "filters", "page_number")

# Stored precision of an offer price: DECIMAL(10,2).
PRICE_LIMIT = 100_000_000


def newest_listing_pages(raw_page: DataFrame) -> DataFrame:
    """Per search key and shop, the newest usable listing page (by fetched_at, then page_id)."""
    pages = with_block_flags(raw_page.filter(F.col("kind") == "listing")).filter("usable")
    newest = pages.groupBy(*KEY, "source").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return newest


def pooled_offers(raw_page: DataFrame, store_source: DataFrame) -> DataFrame:
    """The three shops' offers per search key in shop order, with a wide ``price``.

    Only the newest usable page of each shop counts for a key; identical
    offers from different shops or positions all stay.  ``pool_rank``
    numbers a key's rows by shop rank, then position.  A key holds at most
    one page per shop, so the ranking window is small for every key.
    """
    shops = load_shops(store_source)
    rank_of = F.lit(None).cast("int")
    for row in shops:
        rank_of = F.when(F.col("source") == F.lit(row["source"]), F.lit(row["source_rank"])).otherwise(rank_of)
    chosen = newest_listing_pages(raw_page).withColumn("source_rank", rank_of.cast("int"))
    offers = listing_offers(raw_page, store_source).drop("platform")
    pooled = offers.join(chosen, "page_id")
    w = Window.partitionBy(*KEY).orderBy("source_rank", "position")
    return pooled.withColumn("pool_rank", F.row_number().over(w).cast("int"))


def union_offers(raw_page: DataFrame, store_source: DataFrame) -> DataFrame:
    """Pooled offers with their full price, also where it is too large to be stored."""
    pooled = pooled_offers(raw_page, store_source)
    return pooled.select(*KEY, "pool_rank", "source_rank", "page_id", "position", "name", "rating",
                         "price", "link", "image", "description")


def offer_reject_reason(name="name", price="price") -> F.Column:
    """First failing storage rule of an offer, NULL when it can be stored.

    Listings give an offer without a price the price 0; NULL means too large for any column.
    """
    missing = (F.col(name).isNull() | F.col("link").isNull() | F.col("image").isNull()
               | F.col("description").isNull() | F.col("rating").isNull())
    return (F.when(missing, F.lit("missing_field"))
            .when(F.length(F.col(name)) > 255, F.lit("name_too_long"))
            .when(F.col(price).isNull() | (F.col(price) >= PRICE_LIMIT), F.lit("price_out_of_range")))


def validated_offers(raw_page: DataFrame, store_source: DataFrame) -> DataFrame:
    """Pooled offers with ``good`` and ``reject_reason`` (wide price kept for the check)."""
    pooled = pooled_offers(raw_page, store_source)
    reason = offer_reject_reason()
    return pooled.withColumn("reject_reason", reason).withColumn("good", reason.isNull())


def validate_offers(raw_page: DataFrame, store_source: DataFrame) -> DataFrame:
    """One row per pooled offer: storable or not, and the first failing rule."""
    return validated_offers(raw_page, store_source).select(*KEY, "pool_rank", "good", "reject_reason")


def write_validated_offers(validated: DataFrame, out_dir: str) -> dict[str, str]:
    """Good offers and rejected offers (with reason) into separate folders, in one pass.

    The pooled offers are extracted from page bodies, so they are written
    once, partitioned by ``good``: ``good=true`` holds the storable offers and
    ``good=false`` the rejects with their reason.
    """
    root = os.path.join(out_dir, "validated_offers")
    validated.write.mode("overwrite").partitionBy("good").parquet(root)
    return {"good": os.path.join(root, "good=true"), "rejects": os.path.join(root, "good=false")}


def display_columns() -> list[F.Column]:
    """Offer fields as the browser shows them: defaults, zero price as unknown, a site label."""
    link = F.when(F.col("link").isNull() | (F.col("link") == ""), F.lit("#")).otherwise(F.col("link"))
    zero = F.lit(0).cast("decimal(10,2)")
    return [
        F.coalesce("name", F.lit("")).alias("product_name"),
        F.coalesce("rating", F.lit(0.0)).alias("rating"),
        F.nullif(F.col("price"), zero).alias("price"),
        link.alias("product_link"),
        F.coalesce("image", F.lit("")).alias("image_url"),
        F.coalesce("description", F.lit("")).alias("description"),
        site_of(link).alias("source_site"),
    ]


def normalize_offers(offers: DataFrame) -> DataFrame:
    """Cached offers as the browser shows them (see :func:`display_columns`)."""
    return offers.select("scraped_product_id", *display_columns())


def format_offer_cards(offers: DataFrame) -> DataFrame:
    """Price text with Indian grouping (or ``Price N/A``) and rating with one decimal."""
    price_text = F.when(F.col("price").isNull() | (F.col("price") == 0), F.lit("Price N/A")) \
        .otherwise(indian_money("price"))
    rating = F.col("rating")
    rating_text = F.when(rating.isNull() | (rating == 0), F.lit("")).otherwise(
        F.round(rating.cast("decimal(38,10)"), 1).cast("decimal(38,1)").cast("string"))
    return offers.select("scraped_product_id", price_text.alias("price_text"),
                         rating_text.alias("rating_text"))


def export_results_json(offers: DataFrame) -> DataFrame:
    """Each offer as the JSON object the search answer returns (NULL fields written as null)."""
    obj = F.struct(
        F.col("name").alias("product_name"), F.col("rating").alias("rating"),
        F.col("price").alias("price"), F.col("description").alias("description"),
        F.col("link").alias("product_link"), F.col("image").alias("image_url"))
    return offers.select("scraped_product_id",
                         F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def write_results_json(exported: DataFrame, path: str) -> None:
    """Write the JSON objects as a JSON-lines folder."""
    exported.select("json").write.mode("overwrite").text(path)
