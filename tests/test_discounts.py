"""Claimed discounts against a plain look back, for spans of any length."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from pricetide.operators.discounts import check_discounts
from pricetide.schemas import TABLE_SCHEMAS


@pytest.mark.parametrize("days", [1, 2, 30])
def test_highest_price_before_equals_a_plain_look_back(spark, days):
    """Made-up prices with equal times, exact spans, NULLs and times to the microsecond."""
    rng, start = random.Random(days), dt.datetime(2026, 10, 20, 23, 30)
    steps = [dt.timedelta(days=1), dt.timedelta(days=days), dt.timedelta(hours=5), dt.timedelta(microseconds=1), dt.timedelta(0)]
    times = [start]
    for _ in range(250):
        times.append(rng.choice(times[-6:]) + rng.choice(steps) * rng.choice([1, 1, -1]))
    rows = [(i, i % 2, Decimal(rng.randrange(0, 30)), rng.choice([None, Decimal(0), Decimal(5), Decimal(-1)]), None if i % 40 == 9 else t) for i, t in enumerate(times)]
    counted = [r for r in rows if r[2] > 0 and r[4]]
    want = {}
    for i, product, price, discount, at in counted:
        if discount and discount > 0:
            before = [r[2] for r in counted if r[1] == product and at - dt.timedelta(days=days) <= r[4] < at]
            want[i] = (price + discount, max(before, default=None), max(before) >= price + discount if before else None)
    got = {r.price_history_id: (r.list_price, r.highest_price, r.is_real) for r in check_discounts(spark.createDataFrame(rows, TABLE_SCHEMAS["price_history"]), days).collect()}
    assert got == want


def test_no_frame_reaches_to_the_far_end_of_a_day(spark):
    """Such a frame is read anew for each row, so a day with many prices of a product would take its square."""
    prices = spark.createDataFrame([], TABLE_SCHEMAS["price_history"])
    plan = check_discounts(prices)._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding$()" in plan and "unboundedfollowing$()" not in plan
