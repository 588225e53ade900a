"""The scheduled refresh: collect new prices, then recompute every dashboard."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import collect as collect_ops
from pricetide.operators import dashboard
from pricetide.plans.pages import append_observations, extended_history
from pricetide.schemas import DEFAULT_AS_OF
from pricetide.session import reliable_checkpoint
from pricetide.sources.tables import load_table


def extend_history(history: DataFrame, rows: DataFrame) -> DataFrame:
    """The history with the collected rows appended (see :func:`collect_ops.number_new_rows`)."""
    return history.unionByName(collect_ops.number_new_rows(history, rows).drop("page_id"))


def _collected(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _ = collect_ops.collect_prices(load_table(spark, tables_dir, "raw_page"),
                                         load_table(spark, tables_dir, "tracked_product"),
                                         load_table(spark, tables_dir, "store_source"))
    return rows


def refresh_dashboards(spark: SparkSession, tables_dir: str,
                       as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Dashboard stats of every user after adding the newly collected observations."""
    rows = reliable_checkpoint(_collected(spark, tables_dir))
    history = extend_history(load_table(spark, tables_dir, "price_history"), rows)
    return dashboard.dashboard_stats(load_table(spark, tables_dir, "profile"),
                                     load_table(spark, tables_dir, "watchlist"), history, as_of)


def refresh_dashboards_job(spark: SparkSession, tables_dir: str, out_dir: str,
                           as_of: _dt.datetime = DEFAULT_AS_OF) -> dict[str, str]:
    """Append the new observations (partitioned by day), then write the three dashboard tables.

    Only newly collected rows are written to ``out_dir/price_history`` (with
    their ``page_id``, so pages collected by an earlier run are skipped); the
    dashboards read the stored history together with everything appended,
    so the history itself is never rewritten.
    """
    paths = {name: os.path.join(out_dir, name) for name in
             ("price_history", "dashboard_stats", "top_movers", "activity_feed")}
    append_observations(spark, tables_dir, out_dir)
    history = extended_history(spark, tables_dir, out_dir)
    watchlist = load_table(spark, tables_dir, "watchlist")
    products = load_table(spark, tables_dir, "tracked_product")
    dashboard.dashboard_stats(load_table(spark, tables_dir, "profile"), watchlist, history, as_of) \
        .write.mode("overwrite").parquet(paths["dashboard_stats"])
    dashboard.top_movers(watchlist, products, history).write.mode("overwrite").parquet(paths["top_movers"])
    dashboard.activity_feed(watchlist, products, history).write.mode("overwrite").parquet(paths["activity_feed"])
    return paths
