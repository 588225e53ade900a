"""The whole user journey on made-up tables: search, track, collect a new price, see the dashboard."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricetide.operators import collect, dashboard, search, watch
from pricetide.plans.refresh import extend_history
from pricetide.schemas import DEFAULT_AS_OF, TABLE_SCHEMAS


def test_search_track_collect_dashboard(spark):
    s = TABLE_SCHEMAS
    day = dt.timedelta(days=1)
    shops = spark.createDataFrame([
        ("jsonshop", 0, "json", r"jsonshop\.example", "https://jsonshop.example", "https://api.jsonshop.example/s",
         {"relevance": "relevance:0", "price-asc": "price:1"}),
        ("wooshop", 1, "woo", r"wooshop\.example", "https://wooshop.example", "/shop/page/{page}/",
         {"relevance": "relevance", "price-asc": "price"}),
        ("odooshop", 2, "odoo", r"odooshop\.example", "https://odooshop.example", "/shop/page/{page}",
         {"relevance": "create_date desc", "price-asc": "lis_prce asc"}),
    ], s["store_source"])
    profile = spark.createDataFrame([(7, "asha", "Asha", None, None, None, None)], s["profile"])
    requests = spark.createDataFrame([(1, 7, "  Gaming Laptop ", "all", "price-asc", None, DEFAULT_AS_OF - 3 * day)],
                                     s["search_request"])
    empty_searches = spark.createDataFrame([], s["product_search"])
    empty_offers = spark.createDataFrame([], s["scraped_product"])
    listing = ('{"data":{"rows":[{"name":"Zen Gaming Laptop","slug":"zen-gl","defaultVariant":{"price":90000}},'
               '{"name":"Aero Gaming Laptop","slug":"aero-gl","defaultVariant":{"price":80000}}]}}')
    link = "https://jsonshop.example/zen-gl"
    product_page = ('<script type="application/ld+json">{"offers":{"price":85000,"highPrice":90000}}</script>')
    pages = spark.createDataFrame([
        (1, "listing", "jsonshop", "https://api.jsonshop.example/s", "gaming laptop", "price-asc", 1, 200,
         listing, DEFAULT_AS_OF - 3 * day),
        (2, "product", "jsonshop", link, None, None, None, 200, product_page, DEFAULT_AS_OF - 2 * day / 48),
    ], s["raw_page"])

    # 1. A miss answered from the landed listing, cheapest first, and stored in the cache.
    answers = search.search_offers(requests, empty_searches, empty_offers, pages, shops).orderBy("rank").collect()
    assert [(a["origin"], a["name"], a["price"]) for a in answers] == [
        ("fetched", "Aero Gaming Laptop", Decimal("80000.00")), ("fetched", "Zen Gaming Laptop", Decimal("90000.00"))]
    new_searches, new_offers = search.store_offers(requests, empty_searches, empty_offers, pages, shops)
    cache = new_offers.select(
        F.monotonically_increasing_id().alias("scraped_product_id"), "product_search_id", "page_number", "filters",
        "name", "rating", "price", "description", "link", "image", "source_rank", "position")
    searches = new_searches.select("product_search_id", "searched_product_name", "created_at")
    again = search.search_offers(requests, searches, cache, pages, shops).collect()
    assert {a["origin"] for a in again} == {"cache"} and len(again) == 2

    # 2. The user tracks the Zen laptop at the price they saw.
    cmd = spark.createDataFrame([(1, "track", 7, link, "Zen Gaming Laptop", "90000", None, None, None,
                                  DEFAULT_AS_OF - 3 * day)], s["watch_command"])
    result = watch.apply_commands(cmd, profile, spark.createDataFrame([], s["tracked_product"]),
                                  spark.createDataFrame([], s["watchlist"]),
                                  spark.createDataFrame([], s["price_history"]))
    assert [r["status"] for r in result.outcomes.collect()] == ["new_product"]

    # 3. Its product page lands with a lower price; collection appends the observation.
    rows, rejects = collect.collect_prices(pages, result.products, shops)
    assert rejects.count() == 0
    assert [(r["price"], r["discount"]) for r in rows.collect()] == [(Decimal("85000.00"), Decimal("5000.00"))]
    history = extend_history(result.history, rows)

    # 4. The dashboard shows one tracked product, one drop today and the mover.
    stats = dashboard.dashboard_stats(profile, result.watchlist, history).collect()
    assert [(r["total_tracked"], r["price_drops_today"], r["active_alerts"]) for r in stats] == [(1, 1, 0)]
    movers = dashboard.top_movers(result.watchlist, result.products, history).collect()
    assert [(m["delta_amount"], m["delta_pct"], m["source_site"]) for m in movers] == [
        (Decimal("5000.00"), 5.6, "jsonshop.example")]
    feed = dashboard.activity_feed(result.watchlist, result.products, history).collect()
    assert [(f["old_price"], f["new_price"]) for f in feed] == [(Decimal("90000.00"), Decimal("85000.00"))]
