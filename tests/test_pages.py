"""Page extraction on hand-written pages (all made up for the tests), odd pages included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pricetide.schemas import TABLE_SCHEMAS
from pricetide.sources import listings, pages, product_pages
from pricetide.sources.product_pages import jsonld_price

T0 = dt.datetime(2026, 11, 1, 10, 0, 0)


@pytest.fixture(scope="module")
def shops(spark):
    rows = [
        ("jsonshop", 0, "json", r"jsonshop\.example", "https://shop.example.com", "/api/search",
         {"price-asc": "price:1", "relevance": "relevance:0"}),
        ("wooshop", 1, "woo", r"wooshop\.example", "https://shop.example.com", "/shop/page/{page}/",
         {"price-asc": "price", "relevance": "relevance"}),
        ("odooshop", 2, "odoo", r"odooshop\.example", "https://shop.example.com", "/shop/page/{page}",
         {"price-asc": "lis_prce asc", "relevance": "create_date desc"}),
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["store_source"])


def _pages(spark, rows):
    full = [(pid, kind, source, url, None, None, None, status, body, T0) for pid, kind, source, url, status, body in rows]
    return spark.createDataFrame(full, TABLE_SCHEMAS["raw_page"])


def test_flags_blocked_pages(spark):
    df = _pages(spark, [
        (1, "product", "wooshop", "https://wooshop.example/p/1", 200, "<p>fine</p>"),
        (2, "product", "wooshop", "https://wooshop.example/p/2", 200, '<div class="G-reCAPTCHA"></div>'),
        (3, "product", "wooshop", "https://wooshop.example/p/3", 503, "<p>fine</p>"),
        (4, "product", "wooshop", "https://wooshop.example/p/4", 200, None),
        (5, "product", "wooshop", "https://wooshop.example/p/5", 0, None),
        (1, "product", "wooshop", "https://wooshop.example/p/1", 200, "<p>fine</p>"),
        (6, "product", "wooshop", "https://wooshop.example/p/6", 200, "cf-challenge running"),
    ])
    got = {r["page_id"]: (r["usable"], r["reason"]) for r in pages.flag_blocked_pages(df).collect()}
    assert got == {1: (True, None), 2: (False, "captcha"), 3: (False, "status"), 4: (False, "no_body"),
                   5: (False, "status"), 6: (False, "captcha")}


def test_jsonld_fold_cases():
    assert jsonld_price(["{bad", '{"offers":{"lowPrice":"90","highPrice":120}}']) == (90, 30)
    assert jsonld_price(['{"children":"{\\"offers\\":{\\"price\\":55}}"}']) == (55, 0)
    assert jsonld_price(['{"offers":[{"price":55}]}']) == (0, 0)
    # a malformed highPrice keeps the price but does not stop the fold
    assert jsonld_price(['{"offers":{"price":10,"highPrice":"x"}}', '{"offers":{"price":20}}']) == (20, 0)
    # the first completed script with a positive price stops the fold
    assert jsonld_price(['{"offers":{"price":10,"highPrice":15}}', '{"offers":{"price":20}}']) == (10, 5)
    assert jsonld_price(['{"offers":{"price":0,"lowPrice":"7"}}']) == (7, 0)
    assert jsonld_price(['{"offers":{"price":"0","lowPrice":"7"}}']) == (0, 0)  # a price written as text is one
    assert jsonld_price(['{"offers":{"price":"abc"}}', None, "[1,2]"]) == (0, 0)


def test_product_page_extractors(spark, shops):
    ld = '<script type="application/ld+json">{"offers":{"lowPrice":"90","highPrice":120}}</script>'
    df = _pages(spark, [
        (1, "product", "jsonshop", "https://jsonshop.example/p/1", 200, ld),
        (2, "product", "wooshop", "https://wooshop.example/p/2", 200,
         '<p class="price"><del>2,000</del><ins>1,500</ins></p>'),
        (3, "product", "wooshop", "https://wooshop.example/p/3", 200, '<p class="price">Call us</p>'),
        (4, "product", "wooshop", "https://wooshop.example/p/4", 200, "<div>no price here</div>"),
        (5, "product", "odooshop", "https://odooshop.example/p/5", 200,
         '<span class="oe_price">900</span><span class="oe_default_price d-none">1,000</span>'),
        (6, "product", "odooshop", "https://odooshop.example/p/6", 200,
         '<span class="oe_price">900</span><span class="oe_default_price">800</span>'),
        (7, "product", "odooshop", "https://odooshop.example/p/7", 200, '<span class="oe_price">1.2.3</span>'),
        (8, "product", "wooshop", "https://wooshop.example/p/8", 200,
         '<p class="price">Rs. 1,500<br></p><p class="price">999</p>'),
    ])
    got = {r["page_id"]: (r["price"], r["discount"], r["parse_ok"])
           for r in product_pages.extract_jsonld_price(df, shops).collect()}
    assert got == {1: (Decimal("90.00"), Decimal("30.00"), True)}
    got = {r["page_id"]: (r["price"], r["discount"], r["parse_ok"], r["reject_reason"] is not None)
           for r in product_pages.extract_woo_price(df, shops).collect()}
    assert got == {2: (Decimal("1500.00"), Decimal("500.00"), True, False),
                   3: (None, None, False, True),
                   4: (Decimal("0.00"), Decimal("0.00"), False, False),
                   8: (Decimal("0.15"), Decimal("0.00"), True, False)}
    got = {r["page_id"]: (r["price"], r["discount"], r["reject_reason"] is not None)
           for r in product_pages.extract_odoo_price(df, shops).collect()}
    assert got == {5: (Decimal("900.00"), Decimal("0.00"), False),
                   6: (Decimal("900.00"), Decimal("-100.00"), False),
                   7: (None, None, True)}


def test_listing_extractors(spark, shops):
    json_body = ('{"data":{"rows":[{"name":"Red Gear","slug":"red-gear","averageRating":4.5,'
                 '"defaultVariant":{"price":1200},"image":{"cdn":"https://cdn.example.com/1.png"}},{},7]}}')
    woo_body = ('<div class="type-product"><h3 class="product-title"><a href="/p/1">Fast <b>SSD</b></a></h3>'
                '<del><span class="woocommerce-Price-amount">2,000</span></del>'
                '<ins><span class="woocommerce-Price-amount">1,500</span></ins>'
                '<img src="x" data-lazy-src="/i.png"></div>'
                '<div class="product-grid-item"><a class="product-image-link" href="/p/2"></a></div>')
    odoo_body = ('<form action="/shop/cart/update"><a itemprop="name" href="/shop/bolt-3">Bolt</a>'
                 '<span class="oe_currency_value">1,25,000.00</span></form>')
    df = _pages(spark, [
        (1, "listing", "jsonshop", "https://api.jsonshop.example/s", 200, json_body),
        (2, "listing", "jsonshop", "https://api.jsonshop.example/s", 200, '{"data":{"rows":[]}}'),
        (3, "listing", "jsonshop", "https://api.jsonshop.example/s", 200, '{"data":{"rows":[{"name":"x",'),
        (4, "listing", "jsonshop", "https://api.jsonshop.example/s", 200,
         '{"data":{"rows":[{"name":"y","defaultVariant":{"price":"Rs. 5"}}]}}'),
        (5, "listing", "wooshop", "https://wooshop.example/shop", 200, woo_body),
        (6, "listing", "odooshop", "https://odooshop.example/shop", 200, odoo_body),
    ])
    rows = sorted(tuple(r) for r in listings.extract_json_listing(df, shops).collect())
    assert rows == [
        (1, 0, "Red Gear", 4.5, Decimal("1200.00"), "https://shop.example.com/red-gear",
         "https://cdn.example.com/1.png", "Red Gear"),
        (1, 1, "", 0.0, Decimal("0.00"), "", "", ""),
        (1, 2, "", 0.0, Decimal("0.00"), "", "", ""),
    ]
    rejects = {r["page_id"]: r["reason"] for r in listings.json_listing_offers(df, shops)[1].collect()}
    assert rejects == {3: "invalid_json", 4: "unreadable_number"}
    rows = sorted(tuple(r) for r in listings.extract_woo_listing(df, shops).collect())
    assert rows == [
        (5, 0, "FastSSD", 0.0, Decimal("2000.00"), "https://shop.example.com/p/1",
         "https://shop.example.com/i.png", "FastSSD"),
        (5, 1, "Unknown Product", 0.0, Decimal("0.00"), "https://shop.example.com/p/2", "", "Unknown Product"),
    ]
    rows = [tuple(r) for r in listings.extract_odoo_listing(df, shops).collect()]
    assert rows == [(6, 0, "Bolt", 0.0, Decimal("125000.00"), "https://shop.example.com/shop/bolt-3", "",
                     "Bolt")]


def test_route_pages(spark, shops):
    products = spark.createDataFrame(
        [(1, "https://www.odooshop.example/x", "a", None, T0), (2, "https://jsonshop.example/y", "b", None, T0),
         (3, "https://elsewhere.example/z", "c", None, T0), (4, "https://jsonshop.example/odooshop.example", "d", None, T0)],
        TABLE_SCHEMAS["tracked_product"])
    got = {r[0]: (r[1], r[2]) for r in pages.route_pages(products, shops).collect()}
    assert got == {1: ("odoo", "odooshop"), 2: ("json", "jsonshop"), 3: ("woo", "wooshop"),
                   4: ("odoo", "odooshop")}


def test_page_rows_move_only_on_request(spark):
    rows = spark.range(100, numPartitions=2)
    assert pages.spread_for_python(rows) is rows
    assert pages.spread_for_python(rows, 5).rdd.getNumPartitions() == 5
    spark.conf.set(pages.PARSE_TASKS, "3")
    assert pages.spread_for_python(rows).rdd.getNumPartitions() == 3
    spark.conf.unset(pages.PARSE_TASKS)


def test_many_shops(spark):
    """More shops than platforms are no reason to fail."""
    columns = "source, source_rank, platform, host_pattern, base_url, search_path, sort_map"
    shops = spark.range(65).selectExpr("concat('shop', id) source", "cast(id as int) source_rank", "'woo' platform",
                                       "'x' host_pattern", "'http://x' base_url", "'/' search_path",
                                       "map('relevance', '') sort_map").selectExpr(*columns.split(", "))
    assert len(pages.load_shops(shops)) == 65
