"""Screening of collected prices, on made-up prices and over repeated runs."""

import os
import random
from decimal import Decimal

from pricetide.operators.screening import screened, usual_prices


def test_usual_price_is_the_middle_one(spark):
    rng = random.Random(6)
    prices = {p: [Decimal(rng.randint(0, 9)) for _ in range(p)] for p in range(1, 40)}
    rows = spark.createDataFrame([(p, v) for p, values in prices.items() for v in values],
                                 "tracked_product_id bigint, price decimal(10,2)")
    want = {p: sorted(v for v in values if v > 0) for p, values in prices.items()}
    want = {p: values[(len(values) + 1) // 2 - 1] for p, values in want.items() if values}
    assert {r.tracked_product_id: r.usual_price for r in usual_prices(rows).collect()} == want


def test_status_at_the_limits(spark):
    schema = "tracked_product_id bigint, price decimal(10,2)"
    history = spark.createDataFrame([(1, Decimal(1500))], schema)
    prices = [None, "0", "-1", "150", "150.01", "14999.99", "15000"]
    rows = spark.createDataFrame([(1, p and Decimal(p)) for p in prices] + [(2, Decimal("0.15"))], schema)
    found = {(r.tracked_product_id, r.price and str(r.price)): r.status for r in screened(rows, history).collect()}
    assert list(found.values()).count("no_price") == 3 and found[2, "0.15"] == "good"
    assert found[1, "150.00"] == found[1, "15000.00"] == "suspect"
    assert found[1, "150.01"] == found[1, "14999.99"] == "good"
