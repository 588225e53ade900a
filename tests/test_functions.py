"""Column functions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricetide.functions.columns import (
    abs_pct_or_zero, clean_price, day_label, indian_money, iso_timestamp, pct_one_decimal, site_of,
    strip_unicode,
)
from pricetide.operators.search import keyword_match


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_clean_price_cases(spark):
    cases = {
        "1,25,000.00": Decimal("125000.00"),
        "Rs. 1,500": Decimal("0.15"),
        "१२३": Decimal("123.00"),
        "": Decimal("0.00"),
        "1,000 - 2,000": Decimal("10002000.00"),
        "Rs. 1,500.00": None,
        "12.345": Decimal("12.35"),
        "৪২": Decimal("42.00"),
    }
    for text, want in cases.items():
        assert _one(spark, clean_price(F.col("v")), text) == want, text
    assert _one(spark, clean_price(F.col("v"), empty_as_zero=False), "Call us") is None
    strict = {"Rs. 1,500.00": Decimal("1500.00"), "1,000 - 2,000": Decimal("1000.00"), "Call us": Decimal("0.00"),
              "१,२३४.५": Decimal("1234.50")}
    for text, want in strict.items():
        assert _one(spark, clean_price(F.col("v"), strict=True), text) == want, text


def test_site_of_cases(spark):
    cases = {
        "https://WWW.Ex.com:80/a": "ex.com",
        "https://a.www.ex.com/": "a.www.ex.com",
        "https://ex.com/a b": "ex.com",
        "#": "",
        "": "",
        "http://user:pw@Shop.Example:8080/x?y#z": "shop.example",
        "https://www.www.ex.com": "www.ex.com",
    }
    for url, want in cases.items():
        assert _one(spark, site_of(F.col("v")), url) == want, url
    assert _one(spark, site_of(F.col("v")), None) == ""


def test_percentages_round_half_up(spark):
    df = spark.createDataFrame([(Decimal("400.00"), Decimal("399.00")), (Decimal("100.00"), Decimal("0.00")),
                                (Decimal("0.00"), Decimal("5.00"))], "prev decimal(10,2), price decimal(10,2)")
    got = [r[0] for r in df.select(pct_one_decimal(F.col("prev") - F.col("price"), F.col("prev"))).collect()]
    assert got == [0.3, 100.0, None]
    got = [r[0] for r in df.select(abs_pct_or_zero(F.col("price") - F.col("prev"), F.col("prev"))).collect()]
    assert got == [0.3, 100.0, 0.0]


def test_display_texts(spark):
    df = spark.createDataFrame(
        [(Decimal("125000.00"), dt.datetime(2026, 11, 5, 7, 8, 9, 120000)),
         (Decimal("999.00"), dt.datetime(2026, 9, 9, 0, 0, 0)),
         (Decimal("0.00"), None), (Decimal("1234567.50"), None)],
        "p decimal(10,2), t timestamp_ntz")
    rows = df.select(indian_money("p"), iso_timestamp("t"), day_label("t")).collect()
    assert [tuple(r) for r in rows] == [
        ("Rs 1,25,000.00", "2026-11-05T07:08:09.120000", "05 Nov"),
        ("Rs 999.00", "2026-09-09T00:00:00", "09 Sep"),
        ("Rs 0.00", None, "-"),
        ("Rs 12,34,567.50", None, "-")]


def test_strip_unicode_removes_all_white_space(spark):
    assert _one(spark, strip_unicode(F.col("v")), "\t  gaming  laptop 　\n") == "gaming  laptop"


def test_keyword_match_drops_leading_category(spark):
    df = spark.createDataFrame([("laptop bag", "Travel Bag"), ("laptop bag", "Gaming Laptop"),
                                ("a b", "anything"), ("Phone  case", None), ("watch", "Smart Watch")],
                               "q string, name string")
    got = [r[0] for r in df.select(keyword_match(F.col("q"), F.col("name"))).collect()]
    assert got == [True, False, True, False, True]
    got = [r[0] for r in df.select(keyword_match(F.col("q"), F.col("name"), strip_category=False)).collect()]
    assert got == [True, True, True, False, True]
