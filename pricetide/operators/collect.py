"""Price collection: product pages of tracked products become price observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.ranking import row_number_within
from pricetide.sources.pages import load_shops
from pricetide.sources.product_pages import finish_prices, read_product_pages, usable_product_pages

#: Bits of ids derived by hash; the half of the range above them is for rows numbered in order.
ID_MASK = 0x3FFFFFFFFFFFFFFF
ID_LIMIT = 2 ** 63 - 2 ** 40


def observation_id(page_id) -> F.Column:
    """Stable, positive observation id derived from the page id.

    Streams use it, because a micro-batch that runs again must give its rows the
    same ids; batch jobs number rows above the stored ones (:func:`number_new_rows`).
    """
    return F.xxhash64(F.lit("price_history"), page_id).bitwiseAND(F.lit(ID_MASK))


def read_tracked_pages(raw_page: DataFrame, products: DataFrame, store_source: DataFrame) -> DataFrame:
    """What each distinct usable product page says whose URL is a tracked link.

    Pages are routed by URL, read in place (a
    narrow map over the scan), and only the small extracted rows are joined
    to the tracked products and de-duplicated by page id.  A page without any
    price is recorded as 0 with ``parse_ok`` false; an unreadable WooCommerce
    or Odoo price gives a reject row instead.
    """
    shops = load_shops(store_source)
    pages = usable_product_pages(raw_page, shops)
    read = finish_prices(read_product_pages(pages, keep=("url", "fetched_at")),
                         keep=("url", "fetched_at"))
    tracked = products.select("tracked_product_id", F.col("product_link").alias("url"))
    return read.join(tracked, "url").dropDuplicates(["page_id"])


def split_rejects(matched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)`` of :func:`read_tracked_pages`: observations, and pages with an unreadable price."""
    rows = matched.filter(F.col("reject_reason").isNull()).select(
        "page_id", "tracked_product_id", "price", "discount",
        F.col("fetched_at").alias("recorded_at"), "parse_ok")
    rejects = matched.filter(F.col("reject_reason").isNotNull()).select(
        "page_id", "tracked_product_id", F.col("reject_reason").alias("reason"))
    return rows, rejects


def collect_prices(raw_page: DataFrame, products: DataFrame, store_source: DataFrame
                   ) -> tuple[DataFrame, DataFrame]:
    """One observation per distinct usable product page of a tracked link, and the rejected pages."""
    return split_rejects(read_tracked_pages(raw_page, products, store_source))


def number_new_rows(history: DataFrame, rows: DataFrame) -> DataFrame:
    """Collected rows as history rows (keeping ``page_id``) with ids above every existing id.

    The rows are numbered by ``page_id``, so they sort after existing rows with an
    equal time and among themselves by page.  The numbers have no gaps: together
    with ids derived by hash, which fill the lower half of the range, there is
    always room.
    """
    top = history.agg(F.max("price_history_id")).first()[0] or 0
    if top >= ID_LIMIT:
        raise OverflowError("no room for new observation ids above the existing ones")
    return row_number_within(rows, [], [F.col("page_id").asc()], "_number", number_type="bigint").select(
        (F.col("_number") + F.lit(top)).alias("price_history_id"),
        "tracked_product_id", "price", "discount", "recorded_at", "page_id")
