"""Dashboard answers on a hand-built watchlist of seven products (made-up data)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pricetide.operators import dashboard, history
from pricetide.plans import dashboard as plans
from pricetide.schemas import DEFAULT_AS_OF, TABLE_SCHEMAS
from pricetide.sources.tables import load_table


def _h(hours):
    return DEFAULT_AS_OF - dt.timedelta(hours=hours)


@pytest.fixture(scope="module")
def tables(spark):
    obs = [  # (id, product, price, hours before as_of)
        (1, 1, "100", 48), (2, 1, "80", 1),
        (3, 2, "100", 48), (4, 2, "70", 30), (5, 2, "120", 1),
        (6, 3, "50", 48), (7, 3, "50", 1),
        (8, 4, "60", 24), (9, 4, "50", 1),
        (10, 5, "40", 48), (11, 5, "0", 1),
        (12, 7, "10", 1), (13, 7, "9", 1),
    ]
    hist = spark.createDataFrame(
        [(i, p, Decimal(v), Decimal(0), _h(h)) for i, p, v, h in obs], TABLE_SCHEMAS["price_history"])
    products = spark.createDataFrame(
        [(p, f"https://www.shop{p}.example/item", f"Item {p}", Decimal("25") if p == 6 else None, _h(100 - p))
         for p in range(1, 8)], TABLE_SCHEMAS["tracked_product"])
    watch = spark.createDataFrame([(9, p, None, None) for p in range(1, 8)], TABLE_SCHEMAS["watchlist"])
    profile = spark.createDataFrame([(9, "nine", None, None, None, None, None),
                                     (10, "ten", None, None, None, None, None)], TABLE_SCHEMAS["profile"])
    return hist, products, watch, profile


def test_stats(tables):
    hist, products, watch, profile = tables
    got = {r[0]: tuple(r[1:]) for r in dashboard.dashboard_stats(profile, watch, hist).collect()}
    assert got == {9: (7, 2, 0), 10: (0, 0, 0)}


def test_top_movers_order_and_amounts(tables):
    hist, products, watch, _ = tables
    rows = sorted(dashboard.top_movers(watch, products, hist).collect(), key=lambda r: r["rank"])
    assert [r["tracked_product_id"] for r in rows] == [5, 2, 1, 4, 7]
    assert [(r["current_price"], r["delta_amount"], r["delta_pct"]) for r in rows] == [
        (Decimal("0.00"), Decimal("40.00"), 100.0), (Decimal("70.00"), Decimal("30.00"), 30.0),
        (Decimal("80.00"), Decimal("20.00"), 20.0), (Decimal("50.00"), Decimal("10.00"), 16.7),
        (Decimal("9.00"), Decimal("1.00"), 10.0)]
    assert {r["source_site"] for r in rows} == {f"shop{p}.example" for p in (1, 2, 4, 5, 7)}


def test_feed_counts_every_step(tables):
    hist, products, watch, _ = tables
    rows = dashboard.activity_feed(watch, products, hist).collect()
    per_product = {}
    for r in rows:
        per_product[r["tracked_product_id"]] = per_product.get(r["tracked_product_id"], 0) + 1
    assert per_product == {1: 1, 2: 2, 3: 1, 4: 1, 5: 1, 7: 1}
    assert sorted(r["rank"] for r in rows) == list(range(1, 8))


def test_watchlist_view_prices(tables):
    hist, products, watch, _ = tables
    got = {r["tracked_product_id"]: r["price"] for r in dashboard.watchlist_view(watch, products, hist).collect()}
    assert got[6] == Decimal("25.00") and got[2] == Decimal("120.00") and got[7] == Decimal("9.00")


def test_previous_price_across_day_buckets(spark):
    # One product observed every 7 hours for 30 days, plus two rows without a time.
    rows = [(i, 1, Decimal(1000 - i), Decimal(0), dt.datetime(2026, 10, 1) + dt.timedelta(hours=7 * i))
            for i in range(1, 100)]
    rows += [(500, 1, Decimal(5), Decimal(0), None), (400, 1, Decimal(6), Decimal(0), None)]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["price_history"])
    got = {r["price_history_id"]: r["prev_price_history_id"]
           for r in history.price_changes(df, bucket_hours=24).collect()}
    want = {i: (i - 1 if i > 1 else None) for i in range(1, 100)}
    want.update({400: 99, 500: 400})
    assert got == want


def test_overview_nests_the_ranked_view(spark, monkeypatch):
    """Users made up for this test, with no, one and many watches; small parts give the same."""
    monkeypatch.setattr(dashboard, "OVERVIEW_PART", 7)
    profile = spark.createDataFrame([(1, "none"), (2, "one"), (3, "many")], "user_id long, username string")
    view = spark.createDataFrame([(2, 1, "x")] + [(3, i, f"p{i}") for i in range(40, 0, -1)] + [(9, 1, "no account")], "user_id long, rank int, product_name string")
    rows = {r.username: [(item.rank, item.product_name) for item in r.tracked_products] for r in dashboard.user_overview(profile, view).collect()}
    assert rows == {"none": [], "one": [(1, "x")], "many": [(i, f"p{i}") for i in range(1, 41)]}


def test_overview_holds_every_watch(spark, tables_dir):
    view = {(r.user_id, r.rank): r.product_link for r in plans.watchlist_view(spark, tables_dir).collect()}
    rows = plans.user_overview(spark, tables_dir).collect()
    assert {(r.user_id, i): item.product_link for r in rows for i, item in enumerate(r.tracked_products, 1)} == view
    assert len(rows) == load_table(spark, tables_dir, "profile").count()


def test_price_quantiles_lie_near_their_rank(spark, tables_dir):
    """Exact where a product has few prices, and next to the wanted rank for the one with most."""
    prices = {}
    for r in load_table(spark, tables_dir, "price_history").select("tracked_product_id", "price").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in history.approx_price_quantiles(load_table(spark, tables_dir, "price_history")).collect():
        known = sorted(prices.pop(r.tracked_product_id))
        slack = len(known) // 5000
        for share, got in ((0.5, r.p50), (0.9, r.p90)):
            rank = max(-(-len(known) * int(share * 10) // 10) - 1, 0)
            assert r.n == len(known) and known[max(rank - slack, 0)] <= got <= known[min(rank + slack, len(known) - 1)]
    assert not prices
