"""Which product pages the next price collection must fetch."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.columns import ntz
from pricetide.schemas import DEFAULT_AS_OF
from pricetide.sources.pages import block_reason, load_shops, platform_source, route_url


def plan_price_checks(products: DataFrame, raw_page: DataFrame, store_source: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF,
                      interval: _dt.timedelta = _dt.timedelta(hours=5)) -> DataFrame:
    """Products without a successful fetch within ``interval``, and how often fetching failed since the last one.

    A fetch fails if its page is blocked or missing; such a product is due again at
    once.  Page bodies are judged where they lie; only ids, addresses and times move.
    """
    fetches = raw_page.where("kind = 'product'").where(F.col("fetched_at") <= ntz(as_of)) \
        .select("page_id", "url", "fetched_at", block_reason().isNull().alias("ok")).dropDuplicates(["page_id"])
    last = fetches.where("ok").groupBy("url").agg(F.max("fetched_at").alias("last_success"))
    failures = fetches.where("not ok").join(last, "url", "left") \
        .where("last_success IS NULL OR fetched_at > last_success").groupBy("url").agg(F.count(F.lit(1)).alias("failures"))
    shops, url = load_shops(store_source), F.col("url")
    return products.select("tracked_product_id", F.col("product_link").alias("url")).join(last, "url", "left").join(failures, "url", "left") \
        .where(F.col("last_success").isNull() | (F.col("last_success") <= ntz(as_of - interval))) \
        .select("tracked_product_id", platform_source(route_url(url, shops), shops).alias("source"), "url", "last_success",
                F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))
