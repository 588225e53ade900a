"""Search inputs that the sample tables lack: many rare terms, and listing bodies that are nearly JSON."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from pricetide.operators import search
from pricetide.operators.offers import union_offers, validate_offers
from pricetide.operators.search import approx_term_reach, page_summary, search_results_page
from pricetide.schemas import TABLE_SCHEMAS
from pricetide.sources import listings
from pricetide.sources.listings import json_listing_offers
from pricetide.sources.tables import load_table


def _table(rows, name):
    """``rows`` with the columns of a table; those it lacks are NULL."""
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in TABLE_SCHEMAS[name].fields])


def test_reach_of_rare_terms(spark):
    requests = _table(spark.range(200_000).select(
        F.col("id").alias("request_id"), F.concat(F.lit("term "), (F.col("id") % 20_000).cast("string")).alias("product_search"),
        F.xxhash64("id").alias("user_id"), F.lit(1).alias("page_number")), "search_request")
    reach = approx_term_reach(requests)
    assert reach.count() == 20_000
    assert reach.where("abs(approx_users - 10) > 0.5").count() == 0


def test_bodies_that_are_nearly_json(spark, tables_dir):
    shops = load_table(spark, tables_dir, "store_source")
    source = shops.where("platform = 'json'").first()["source"]
    good = '{"data": {"rows": [{"name": "Lamp", "averageRating": 4.333333333333333}]}}'  # pages made up for this test
    bodies = [(1, good), (2, good + " tail"), (3, good.replace('"', "'")), (4, good[:-1])]
    pages = _table(spark.createDataFrame(bodies, "page_id long, body string").withColumns(
        {"kind": F.lit("listing"), "source": F.lit(source), "status": F.lit(200)}), "raw_page")
    offers, rejects = json_listing_offers(pages, shops)
    assert [(r["page_id"], r["rating"]) for r in offers.collect()] == [(1, 4.333333333333333)]
    assert {(r["page_id"], r["reason"]) for r in rejects.collect()} == {(i, "invalid_json") for i in (2, 3, 4)}


def test_very_large_prices_are_reported_and_spare_the_other_offers(spark, tables_dir):
    """Every page, made up for this test, offers things for 5, for as many digits as its id says, and for something unreadable."""
    shops = load_table(spark, tables_dir, "store_source")
    bodies = {
        "json": lambda p: '{"data": {"rows": [{"name": "a", "defaultVariant": {"price": "5.005"}}, {"name": "b", "defaultVariant": {"price": %s}}]}}' % p,
        "woo": lambda p: "".join(f'<li class="type-product"><span class="woocommerce-Price-amount">{x}</span></li>' for x in ("5.005", p, "1.2.3")),
        "odoo": lambda p: "".join(f'<form action="/shop/cart/update"><b itemprop="price">{x}</b></form>' for x in ("5.005", p, "1.2.3"))}
    digits = (8, 9, 30, 36, 37, 60)
    rows = [(1000 * shop.source_rank + n, shop.source, f"{shop.platform} {n}", bodies[shop.platform]("9" * n)) for shop in shops.collect() for n in digits]
    pages = _table(spark.createDataFrame(rows, "page_id long, source string, term string, body string").withColumns(
        {"kind": F.lit("listing"), "status": F.lit(200), "filters": F.lit("relevance"), "page_number": F.lit(1)}), "raw_page")
    prices = {(r.page_id, r.position): r.price for r in union_offers(pages, shops).collect()}
    reasons = {(r.term, r.pool_rank): r.reject_reason for r in validate_offers(pages, shops).collect()}
    for page_id, _, term, _ in rows:
        n = page_id % 1000
        assert prices[page_id, 0] == Decimal("5.01") and prices[page_id, 1] == (Decimal("9" * n) if n <= 36 else None)
        assert prices.get((page_id, 2), 0) == 0
        assert reasons[term, 1] is None and reasons[term, 2] == (None if n == 8 else "price_out_of_range")


def test_results_page_and_its_summary(spark):
    """Made-up cache: a search shows the offers that hold one of its words, ten of which bring a load-more button."""
    cache = [(f"Zen Laptop {i}", "laptop zen") for i in range(10)] + [("Mouse", "laptop zen"), ("Phone", "phone"), ("Case", "phone")]
    searches = _table(spark.createDataFrame([(1, "laptop zen"), (2, "phone")], "product_search_id long, searched_product_name string"), "product_search")
    offers = _table(spark.createDataFrame([(i, 1 if term == "laptop zen" else 2, name, i) for i, (name, term) in enumerate(cache)],
                                          "scraped_product_id long, product_search_id long, name string, position int")
                    .withColumns({"filters": F.lit("relevance"), "page_number": F.lit(1), "source_rank": F.lit(0)}), "scraped_product")
    requests = _table(spark.createDataFrame([(1, " Laptop Zen ", "all"), (2, "zen", "laptop"), (3, "PHONE", "phone"), (4, "x", "all"), (5, "nothing", "all")],
                                            "request_id long, product_search string, category string"), "search_request")
    none, shops = _table(spark.range(0), "raw_page"), _table(spark.range(0), "store_source")
    page = search_results_page(requests, searches, offers, none, shops)
    shown = {}
    for r in sorted(page.collect(), key=lambda r: (r.request_id, r.rank)):
        shown.setdefault(r.request_id, []).append((r.rank, r.product_name))
    laptops = [(i + 1, f"Zen Laptop {i}") for i in range(10)]
    assert shown == {1: laptops, 2: laptops, 3: [(1, "Phone")]}
    summary = {r.request_id: (r.offer_count, r.has_more) for r in page_summary(requests, page).collect()}
    assert summary == {i: (len(shown.get(i, [])), len(shown.get(i, [])) >= 10) for i in (1, 2, 3, 5)}


def test_equal_searches_share_their_answer(spark, monkeypatch):
    """Made-up searches on one popular term: parts of an answer reach every request, and what is equal is worked out once."""
    monkeypatch.setattr(search, "PART_RANKS", 7)
    searches = _table(spark.createDataFrame([(1, "lamp"), (2, "lamp")], "product_search_id long, searched_product_name string"), "product_search")
    offers = _table(spark.range(40).select(
        F.col("id").alias("scraped_product_id"), (F.col("id") % 2 + 1).alias("product_search_id"), F.col("id").alias("position"),
        F.concat(F.when(F.col("id") % 3 == 0, "Lamp ").otherwise("Bulb "), F.col("id").cast("string")).alias("name"), F.concat(F.lit("l"), (F.col("id") % 10).cast("string")).alias("link"))
        .withColumns({"filters": F.lit("relevance"), "page_number": F.lit(1), "source_rank": F.lit(0)}), "scraped_product")
    requests = _table(spark.range(30).select(F.col("id").alias("request_id"), F.lit("lamp").alias("product_search"), F.nullif(F.col("id") % 3, F.lit(0)).alias("user_id")), "search_request")
    watchlist = _table(spark.createDataFrame([(1, 5), (1, 6), (2, 6)], "user_id long, tracked_product_id long"), "watchlist")
    products = _table(spark.createDataFrame([(5, "l5"), (6, "l6")], "tracked_product_id long, product_link string"), "tracked_product")

    assert {tuple(r) for r in search.cached_offers(requests, searches, offers).collect()} == {(r, o + 1, o, 2) for r in range(30) for o in range(40)}
    assert {tuple(r) for r in search.filter_relevant(requests, searches, offers).collect()} == {(r, o, o + 1) for r in range(30) for o in range(0, 40, 3)}
    tracked = {0: (), 1: (5, 6), 2: (6,)}
    assert {tuple(r) for r in search.mark_tracked(requests, searches, offers, watchlist, products).collect()} == {
        (r, o, o % 10 in tracked[r % 3]) for r in range(30) for o in range(40)}
    equal = search.first_of_equal(requests, ["product_search", "filters"])
    assert {tuple(r) for r in equal.collect()} == {(r, 0) for r in range(30)} and search.only_first(requests, equal).count() == 1


def test_an_offer_is_repeated_for_many_requests_in_a_row(spark, monkeypatch):
    """Made-up searches on one popular term: groups of requests get whole answers, in runs of equal offers."""
    monkeypatch.setattr(search, "PART_RANKS", 7)
    monkeypatch.setattr(search, "PART_REQUESTS", 10, raising=False)
    searches = _table(spark.createDataFrame([(1, "lamp")], "product_search_id long, searched_product_name string"), "product_search")
    offers = _table(spark.range(40).select(F.col("id").alias("scraped_product_id"), F.lit(1).alias("product_search_id"), F.col("id").alias("position"))
                    .withColumns({"filters": F.lit("relevance"), "page_number": F.lit(1), "source_rank": F.lit(0)}), "scraped_product")
    requests = _table(spark.range(30).select(F.col("id").alias("request_id"), F.lit("lamp").alias("product_search")), "search_request")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # large tables are not broadcast either
    try:
        rows = search.cached_offers(requests, searches, offers).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(tuple(r) for r in rows) == [(r, o + 1, o, 1) for r in range(30) for o in range(40)]
    assert 1 + sum(a.rank != b.rank for a, b in zip(rows, rows[1:])) <= 40 * 3


def test_cards_are_handed_on_a_few_pages_at_a_time():
    """Made-up pages of two cards each."""
    body = '<li class="type-product"><h3 class="product-title">Lamp</h3></li>' * 2
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(250)), "platform": ["woo"] * 250, "body": [body] * 250})
    parts = list(listings._read_cards(iter([batch])))
    assert [part.num_rows for part in parts] == [200, 200, 100]
    assert [(r["page_id"], r["position"], r["name"]) for part in parts for r in part.to_pylist()] == [(i, k, "Lamp") for i in range(250) for k in (0, 1)]
