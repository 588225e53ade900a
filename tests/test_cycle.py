"""The whole tracking run: repeated, in parts, and on made-up tables with known results."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricetide.operators.cycle import current_watches
from pricetide.plans.cycle import tracking_cycle, tracking_cycle_job
from pricetide.schemas import TABLE_SCHEMAS
from pricetide.sources.tables import load_tables, table_path
from tests.conftest import data_dir

NOON = dt.datetime(2026, 11, 30, 12)
SHOP = "https://shop.example/"


def views(spark, version):
    """Watches and price histories of a version by link, since ids may differ."""
    products, watchlist, history = load_tables(spark, version, "tracked_product", "watchlist", "price_history")
    by_link = history.join(products, "tracked_product_id").select("product_link", "price", "discount", "recorded_at")
    return [sorted(map(str, df.collect())) for df in (current_watches(watchlist, products, history), by_link)]


def part_of(spark, tables_dir, folder, commands, pages):
    """A tables folder with some commands and pages of ``tables_dir``, and all of its other tables."""
    os.makedirs(folder)
    for name, keep in (("watch_command", commands), ("raw_page", pages)):
        spark.read.parquet(table_path(tables_dir, name)).where(keep).write.parquet(table_path(folder, name))
    for name in ("profile", "tracked_product", "watchlist", "price_history", "store_source"):
        os.symlink(table_path(tables_dir, name), table_path(folder, name))
    return folder


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_runs_in_parts_end_where_one_run_does(spark, scratch_dir, scale):
    tables_dir = data_dir(scale)
    middle = [spark.read.parquet(table_path(tables_dir, name)).approxQuantile(key, [0.5], 0.01)[0] for name, key in (("watch_command", "seq"), ("raw_page", "page_id"))]
    first = part_of(spark, tables_dir, os.path.join(scratch_dir, "half"), f"seq <= {middle[0]:.0f}", f"page_id <= {middle[1]:.0f}")
    out, whole = os.path.join(scratch_dir, "parts"), os.path.join(scratch_dir, "whole")
    tracking_cycle_job(spark, first, out)
    second = tracking_cycle_job(spark, tables_dir, out)
    assert tracking_cycle_job(spark, tables_dir, out) == second  # nothing new, so nothing changes
    assert views(spark, second) == views(spark, tracking_cycle_job(spark, tables_dir, whole))
    assert views(spark, second)[0] == sorted(map(str, tracking_cycle(spark, tables_dir).collect()))
    outcomes = spark.read.parquet(table_path(second, "watch_outcome"))
    assert outcomes.count() == outcomes.select("seq").distinct().count() == load_tables(spark, tables_dir, "watch_command")[0].select("seq").distinct().count()


def woo(price):
    return f'<p class="price"><del><bdi>900</bdi></del><ins><bdi>{price}</bdi></ins></p>'


def test_run_on_made_up_tables(spark, scratch_dir):
    """One product stays, one goes with its history, one is new.  A link tracked later gets its old page read."""
    def write(name, rows):
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.mode("overwrite").parquet(table_path(scratch_dir, name))

    page = lambda i, link, body, status=200: (i, "product", "woo", SHOP + link, None, None, None, status, body, NOON)
    track = lambda seq, link, price: (seq, "track", 1, SHOP + link, link, price, None, None, None, NOON)
    pages = [page(90, "stays", woo(700)), page(80, "stays", woo(800)), page(70, "goes", woo(1)), page(60, "new", woo(650)), page(50, "later", woo(55)),
             page(40, "stays", None, 500), page(30, "new", '<p class="price"><ins><bdi>soon</bdi></ins></p>')]
    write("profile", [(1, "asha", None, None, None, None, None)])
    write("store_source", [("woo", 1, "woo", r"shop\.example", SHOP, "/", {})])
    write("tracked_product", [(10, SHOP + "stays", "stays", None, NOON), (11, SHOP + "goes", "goes", None, NOON)])
    write("watchlist", [(1, 10, Decimal(500), True), (1, 11, None, None)])
    write("price_history", [(5000, 10, Decimal(900), None, NOON), (5001, 11, Decimal(2), None, NOON)])
    write("watch_command", [track(1, "new", "600"), (2, "untrack", 1, SHOP + "goes", None, None, None, None, None, NOON)])
    write("raw_page", pages)
    out = os.path.join(scratch_dir, "out")

    def prices(version):
        products, watchlist, history = load_tables(spark, version, "tracked_product", "watchlist", "price_history")
        assert history.join(products, "tracked_product_id", "left_anti").count() == 0
        return {r.product_name: (int(r.price), r.notify) for r in current_watches(watchlist, products, history).collect()}

    first = tracking_cycle_job(spark, scratch_dir, out)
    assert prices(first) == {"stays": (700, True), "new": (650, False)}  # of equal times, the last page counts
    readings = {r.page_id: r.result for r in spark.read.parquet(table_path(first, "page_reading")).collect()}
    assert readings.keys() == {90, 80, 60, 40, 30} and readings[90] == "read" and readings[40] == "unusable" and readings[30] not in ("read", "unusable")
    write("watch_command", [track(1, "new", "600"), track(3, "later", "50")])
    assert prices(tracking_cycle_job(spark, scratch_dir, out)) == {"stays": (700, True), "new": (650, False), "later": (55, False)}
    stats = spark.read.parquet(table_path(first, "dashboard_stats")).collect()
    assert [(r.user_id, r.total_tracked) for r in stats] == [(1, 2)]
    assert spark.read.parquet(table_path(first, "top_movers")).where(F.col("product_name") == "stays").count() == 1
