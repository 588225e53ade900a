"""The whole tracking run: commands, prices and dashboards on one set of tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import cycle as ops
from pricetide.operators import dashboard
from pricetide.operators.ids import check_new_ids
from pricetide.operators.maintenance import current_snapshot, publish_snapshot
from pricetide.schemas import DEFAULT_AS_OF
from pricetide.sources.tables import load_table, load_tables, table_path

STATE = "tracked_product", "watchlist", "price_history"


def tracking_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every watch after one run over all commands and pages, with the product's current price."""
    done = ops.run_cycle(*load_tables(spark, tables_dir, "watch_command", "profile", *STATE, "raw_page", "store_source"))
    return ops.current_watches(done.watchlist, done.products, done.history)


def tracking_cycle_job(spark: SparkSession, tables_dir: str, out_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> str:
    """Run the tracker once and publish its tables as a new version under ``out_dir``; returns that version's folder.

    The first run starts from the tables in ``tables_dir``, every later one from
    the version before it.  Commands, pages, accounts and shops always come from
    ``tables_dir``.  A version also holds what it includes (``watch_outcome`` by
    command, ``page_reading`` by page, with the reason where a page gave no price)
    and the dashboards.  Without new commands or pages no version is written.
    """
    commands, profile, pages, shops = load_tables(spark, tables_dir, "watch_command", "profile", "raw_page", "store_source")
    before = current_snapshot(spark, out_dir)
    products, watchlist, history = load_tables(spark, before or tables_dir, *STATE)
    outcomes = readings = None
    if before:
        outcomes, readings = (spark.read.parquet(table_path(before, name)) for name in ("watch_outcome", "page_reading"))
        commands = commands.join(outcomes.select("seq"), "seq", "left_anti").select(*commands.columns)
        if commands.isEmpty() and ops.due_pages(pages, products, readings).isEmpty():
            return before
    done = ops.run_cycle(commands, profile, products, watchlist, history, pages, shops, readings)
    for new, old, key in ((done.products, products, "tracked_product_id"), (done.history, history, "price_history_id")):
        check_new_ids(new.join(old.select(key), key, "left_anti"), old, key, key.removesuffix("_id"))
    return publish_snapshot(spark, {
        "tracked_product": done.products, "watchlist": done.watchlist, "price_history": done.history,
        "watch_outcome": done.outcomes if outcomes is None else outcomes.unionByName(done.outcomes),
        "page_reading": done.readings if readings is None else readings.unionByName(done.readings),
        "dashboard_stats": dashboard.dashboard_stats(profile, done.watchlist, done.history, as_of),
        "top_movers": dashboard.top_movers(done.watchlist, done.products, done.history),
        "activity_feed": dashboard.activity_feed(done.watchlist, done.products, done.history)}, out_dir)
