"""Per-user dashboard jobs."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import alerts
from pricetide.operators import dashboard as ops
from pricetide.schemas import DEFAULT_AS_OF
from pricetide.session import reliable_checkpoint
from pricetide.sources.tables import load_table
from pricetide.streaming.common import read_parquet_if_present


def top_movers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return ops.top_movers(load_table(spark, tables_dir, "watchlist"),
                          load_table(spark, tables_dir, "tracked_product"),
                          load_table(spark, tables_dir, "price_history"), k)


def activity_feed(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return ops.activity_feed(load_table(spark, tables_dir, "watchlist"),
                             load_table(spark, tables_dir, "tracked_product"),
                             load_table(spark, tables_dir, "price_history"), k)


def dashboard_stats(spark: SparkSession, tables_dir: str,
                    as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return ops.dashboard_stats(load_table(spark, tables_dir, "profile"),
                               load_table(spark, tables_dir, "watchlist"),
                               load_table(spark, tables_dir, "price_history"), as_of)


def count_tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.count_tracked(load_table(spark, tables_dir, "profile"),
                             load_table(spark, tables_dir, "watchlist"))


def count_price_drops(spark: SparkSession, tables_dir: str,
                      as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return ops.count_price_drops(load_table(spark, tables_dir, "watchlist"),
                                 load_table(spark, tables_dir, "price_history"), as_of)


def watchlist_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.watchlist_view(load_table(spark, tables_dir, "watchlist"),
                              load_table(spark, tables_dir, "tracked_product"),
                              load_table(spark, tables_dir, "price_history"))


def user_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.user_overview(load_table(spark, tables_dir, "profile"), watchlist_view(spark, tables_dir))


def product_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.product_sites(load_table(spark, tables_dir, "tracked_product"))


def orphan_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.orphan_products(load_table(spark, tables_dir, "tracked_product"),
                               load_table(spark, tables_dir, "watchlist"),
                               load_table(spark, tables_dir, "price_history"))


def price_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.price_alerts(load_table(spark, tables_dir, "watchlist"),
                               load_table(spark, tables_dir, "tracked_product"),
                               load_table(spark, tables_dir, "price_history"))


def price_alerts_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Append alerts to ``out_dir/price_alert``, each (user, product, observation) once over all runs."""
    path, due = os.path.join(out_dir, "price_alert"), price_alerts(spark, tables_dir)
    key = ["user_id", "tracked_product_id", "price_history_id"]
    sent = read_parquet_if_present(spark, path)
    fresh = reliable_checkpoint(due if sent is None else due.join(sent.select(*key), key, "left_anti").select(*due.columns))
    fresh.write.mode("append").parquet(path)
    return {"alerts": fresh.count()}
