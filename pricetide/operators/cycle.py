"""One run of the tracker: watch commands first, then the prices of what is still tracked.

A run starts from the tables of the run before and takes only what is new: the
commands without an outcome, and the pages not yet read for a product.  A page
counts once for each product, so one that landed before its link was tracked is
read when a command adds the link, as if both had come in one run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators import watch
from pricetide.operators.collect import number_new_rows, read_tracked_pages, split_rejects
from pricetide.operators.history import PRODUCT, latest_prices
from pricetide.session import stored


@dataclass
class Cycle:
    """The tables after a run, and what it did: an outcome for each command, a result for each page it read."""

    products: DataFrame
    watchlist: DataFrame
    history: DataFrame
    outcomes: DataFrame
    readings: DataFrame


def due_pages(raw_page: DataFrame, products: DataFrame, readings: DataFrame | None = None) -> DataFrame:
    """Product pages of tracked links that have no reading for the present product: ``page_id`` and product id."""
    tracked = products.select(PRODUCT, F.col("product_link").alias("url"))
    pages = raw_page.where("kind = 'product'").select("page_id", "url").join(tracked, "url").select("page_id", PRODUCT).distinct()
    return pages if readings is None else pages.join(readings, ["page_id", PRODUCT], "left_anti")


def run_cycle(commands: DataFrame, profile: DataFrame, products: DataFrame, watchlist: DataFrame, history: DataFrame,
              raw_page: DataFrame, store_source: DataFrame, readings: DataFrame | None = None) -> Cycle:
    """Apply ``commands`` one at a time in ``seq`` order, then read the pages of the products they leave.

    New observations sort after stored ones with an equal time, and among
    themselves by page.  ``readings`` are those of earlier runs; with them, page
    bodies are looked up by the ids that are due.
    """
    result = watch.apply_commands(commands, profile, products, watchlist, history)
    left, kept = stored(result.products), stored(result.history)
    due = stored(due_pages(raw_page, left, readings))
    bodies = raw_page if readings is None else raw_page.join(due.select("page_id"), "page_id", "left_semi")
    matched = stored(read_tracked_pages(bodies, left, store_source))
    rows, _ = split_rejects(matched)
    found = matched.select("page_id", F.coalesce("reject_reason", F.lit("read")).alias("result"))
    return Cycle(left, result.watchlist, kept.unionByName(number_new_rows(kept, rows).drop("page_id")), result.outcomes,
                 due.join(found, "page_id", "left").withColumn("result", F.coalesce("result", F.lit("unusable"))))


def current_watches(watchlist: DataFrame, products: DataFrame, history: DataFrame) -> DataFrame:
    """Every watch with its product and current price: the newest observation, else the first-seen price, else 0."""
    newest = latest_prices(history).select(PRODUCT, F.col("price").alias("_newest"))
    described = products.select(PRODUCT, "product_link", "product_name", "latest_price").join(newest, PRODUCT, "left")
    return watchlist.join(described, PRODUCT).select(
        "user_id", "product_link", "product_name",
        F.coalesce("_newest", "latest_price", F.lit(0)).cast("decimal(10,2)").alias("price"), "target_price", "notify")
