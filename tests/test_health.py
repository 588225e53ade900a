"""Page outcomes on made-up pages, and against the extractors' own rows."""

from __future__ import annotations

import datetime as dt
from pricetide.operators.checks import plan_price_checks
from pricetide.operators.health import page_outcomes, shop_health
from pricetide.schemas import TABLE_SCHEMAS

NOON = dt.datetime(2026, 11, 30, 12)
JSON = '{"data": {"rows": [%s]}}'
CARD = '<li class="type-product"><span class="woocommerce-Price-amount">5</span></li>'
WOO = '<p class="price"><ins><bdi>%s</bdi></ins></p>'


def test_outcome_of_every_kind_of_page(spark):
    shops = spark.createDataFrame([("j", 0, "json", r"j\.example", "https://j.example", "/", {}), ("w", 1, "woo", r"w\.example", "https://w.example", "/", {})],
                                  TABLE_SCHEMAS["store_source"])
    page = lambda kind, source, body, status=200, url="https://w.example/x": (kind, source, url, None, None, None, status, body, NOON)
    pages = {
        "good": [page("listing", "j", JSON % "{}"), page("listing", "w", CARD), page("product", "w", WOO % "12"), page("product", "gone", WOO % "12")],
        "empty": [page("listing", "j", JSON % ""), page("listing", "j", "{"), page("listing", "w", "<p>none</p>"), page("listing", "gone", CARD),
                  page("product", "w", WOO % "1.2.3"), page("product", "w", WOO % "0"), page("product", "w", ""), page("other", "w", CARD)],
        "blocked": [page("listing", "w", CARD, 503), page("product", "w", None), page("product", "w", WOO % "12" + "reCAPTCHA")]}
    rows = [(outcome, row) for outcome, of in pages.items() for row in of]
    table = spark.createDataFrame([(i, *row) for i, (_, row) in enumerate(rows)] + [(0, *rows[0][1])], TABLE_SCHEMAS["raw_page"])
    assert {r.page_id: r.outcome for r in page_outcomes(table, shops).collect()} == {i: outcome for i, (outcome, _) in enumerate(rows)}
    found = {(r.source, r.kind): tuple(r)[2:] for r in shop_health(table, shops).collect()}
    assert found["w", "product"] == (NOON.date(), 6, 2, 3, 1) and found["j", "listing"] == (NOON.date(), 3, 0, 2, 1)


def test_pages_due_for_the_next_collection(spark):
    """Made-up fetches, hours before the next run: ``+`` worked, ``-`` didn't."""
    now = dt.datetime(2026, 12, 1)
    fetches = {"fresh": "+4", "old": "+5 -9", "never": "", "dead": "+50 -40 -30 -3", "hopeless": "-2 -1", "back": "-9 +4", "later": "+-1 -6"}
    shops = spark.createDataFrame([("w", 1, "woo", r"w\.example", "https://w.example", "/", {})], TABLE_SCHEMAS["store_source"])
    products = spark.createDataFrame([(i, name, name, None, None) for i, name in enumerate(fetches)], TABLE_SCHEMAS["tracked_product"])
    rows = [("product", "w", name, None, None, None, 200 if f[0] == "+" else 500, "", now - dt.timedelta(hours=int(f[1:]))) for name, all_ in fetches.items() for f in all_.split()]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)] + [(0, *rows[0])], TABLE_SCHEMAS["raw_page"])
    got = {r.url: (r.last_success and (now - r.last_success).total_seconds() / 3600, r.failures, r.source) for r in plan_price_checks(products, pages, shops, now).collect()}
    assert got == {"old": (5, 0, "w"), "never": (None, 0, "w"), "dead": (50, 3, "w"), "hopeless": (None, 2, "w"), "later": (None, 1, "w")}
