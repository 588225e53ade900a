"""Search jobs over requests, the result cache and landed listing pages."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import compare
from pricetide.operators import offers as offer_ops
from pricetide.operators.ids import check_new_ids
from pricetide.operators import search as ops
from pricetide.schemas import DEFAULT_AS_OF
from pricetide.sources.pages import load_shops
from pricetide.session import reliable_checkpoint
from pricetide.sources.tables import load_table
from pricetide.streaming.common import read_parquet_if_present


def _t(spark, tables_dir, name):
    return load_table(spark, tables_dir, name)


def _cache(spark, tables_dir):
    return (_t(spark, tables_dir, "search_request"), _t(spark, tables_dir, "product_search"),
            _t(spark, tables_dir, "scraped_product"))


def normalize_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.normalize_requests(_t(spark, tables_dir, "search_request"))


def expand_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.expand_category(_t(spark, tables_dir, "search_request"))


def latest_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_search(_t(spark, tables_dir, "product_search"))


def rank_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rank_offers(_t(spark, tables_dir, "scraped_product"))


def cached_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cached_offers(*_cache(spark, tables_dir))


def cache_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cache_misses(*_cache(spark, tables_dir))


def filter_relevant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.filter_relevant(*_cache(spark, tables_dir))


def compare_shops(spark: SparkSession, tables_dir: str, similarity: float = 0.8) -> DataFrame:
    return compare.compare_shops(_t(spark, tables_dir, "scraped_product"), similarity)


def mark_tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.mark_tracked(*_cache(spark, tables_dir), _t(spark, tables_dir, "watchlist"),
                            _t(spark, tables_dir, "tracked_product"))


def plan_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    misses = ops.cache_misses(*_cache(spark, tables_dir))
    return ops.plan_fetches(misses, load_shops(_t(spark, tables_dir, "store_source")))


def union_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offer_ops.union_offers(_t(spark, tables_dir, "raw_page"), _t(spark, tables_dir, "store_source"))


def validate_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offer_ops.validate_offers(_t(spark, tables_dir, "raw_page"), _t(spark, tables_dir, "store_source"))


def validate_offers_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write pooled offers split into storable ones and rejects with their reason."""
    return offer_ops.write_validated_offers(
        offer_ops.validated_offers(_t(spark, tables_dir, "raw_page"), _t(spark, tables_dir, "store_source")),
        out_dir)


def normalize_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offer_ops.normalize_offers(_t(spark, tables_dir, "scraped_product"))


def format_offer_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offer_ops.format_offer_cards(_t(spark, tables_dir, "scraped_product"))


def export_results_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offer_ops.export_results_json(_t(spark, tables_dir, "scraped_product"))


def search_offers(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return ops.search_offers(*_cache(spark, tables_dir), _t(spark, tables_dir, "raw_page"),
                             _t(spark, tables_dir, "store_source"), as_of)


def search_offers_job(spark: SparkSession, tables_dir: str, out_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> dict[str, str]:
    """Write the answers to all requests, the requests refused with their reason, and what must be fetched.

    The fetch plan covers missed searches for which no usable page has landed.
    What was fetched is stored by :func:`store_offers_job`.
    """
    cache, pages, shops = _cache(spark, tables_dir), _t(spark, tables_dir, "raw_page"), _t(spark, tables_dir, "store_source")
    landed = offer_ops.newest_listing_pages(pages).select(*offer_ops.KEY).distinct()
    waiting = ops.cache_misses(*cache).join(landed, list(offer_ops.KEY), "left_anti")
    results = {"search_answer": ops.search_offers(*cache, pages, shops, as_of), "search_reject": ops.rejected_requests(cache[0]),
               "fetch_plan": ops.plan_fetches(waiting, load_shops(shops))}
    for name, rows in results.items():
        rows.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return {name: os.path.join(out_dir, name) for name in results}


def store_offers(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return ops.store_offers(*_cache(spark, tables_dir), _t(spark, tables_dir, "raw_page"),
                            _t(spark, tables_dir, "store_source"), as_of)[1]


def search_results_page(spark: SparkSession, tables_dir: str,
                        as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return ops.search_results_page(*_cache(spark, tables_dir), _t(spark, tables_dir, "raw_page"),
                                   _t(spark, tables_dir, "store_source"), as_of)


def page_summary(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Equal searches show the same page, which is made and counted once."""
    requests, *cache = _cache(spark, tables_dir)
    equal = ops.first_of_equal(requests, ["product_search", "category", "filters", "page_number"])
    firsts = ops.only_first(requests, equal)
    page = ops.search_results_page(firsts, *cache, _t(spark, tables_dir, "raw_page"), _t(spark, tables_dir, "store_source"), as_of)
    summary = ops.page_summary(firsts, page).withColumnRenamed("request_id", "first_id")
    return equal.join(summary, "first_id").select("request_id", "offer_count", "has_more")


def approx_term_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_term_reach(_t(spark, tables_dir, "search_request"))


def store_offers_job(spark: SparkSession, tables_dir: str, out_dir: str,
                     as_of: _dt.datetime = DEFAULT_AS_OF) -> dict[str, str]:
    """Append one search row per distinct missed key and its good offers (with new unique ids).

    Ids derive from the key and ``as_of``; rows that an earlier run already
    appended under ``out_dir`` are skipped by their own id.  Offers are written
    before their searches, so a run that stopped in between is completed by the next.
    """
    searches = _t(spark, tables_dir, "product_search")
    offers = _t(spark, tables_dir, "scraped_product")
    paths = {"product_search": os.path.join(out_dir, "product_search"),
             "scraped_product": os.path.join(out_dir, "scraped_product")}
    new_searches, new_offers = ops.store_offers(_t(spark, tables_dir, "search_request"), searches, offers,
                                                _t(spark, tables_dir, "raw_page"),
                                                _t(spark, tables_dir, "store_source"), as_of)
    rows = new_offers.select(
        F.xxhash64(F.lit("scraped_product"), "product_search_id", "source_rank", "position")
        .bitwiseAND(F.lit(ops.ID_MASK)).alias("scraped_product_id"),
        "product_search_id", "page_number", "filters", "name", "rating", "price", "description", "link",
        "image", "source_rank", "position")
    new_searches = new_searches.select("product_search_id", "searched_product_name", "created_at")
    done = read_parquet_if_present(spark, paths["product_search"])
    if done is not None:
        new_searches = new_searches.join(done.select("product_search_id"), "product_search_id", "left_anti")
    done = read_parquet_if_present(spark, paths["scraped_product"])
    if done is not None:
        rows = rows.join(done.select("scraped_product_id"), "scraped_product_id", "left_anti").select(*rows.columns)
    new_searches = reliable_checkpoint(new_searches)
    check_new_ids(new_searches, searches, "product_search_id", "product_search")
    rows = reliable_checkpoint(rows)
    check_new_ids(rows, offers, "scraped_product_id", "scraped_product")
    rows.write.mode("append").parquet(paths["scraped_product"])
    new_searches.write.mode("append").parquet(paths["product_search"])
    return paths
