"""Jobs over the price history table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import discounts, periods, price_index
from pricetide.operators import history as ops
from pricetide.schemas import DEFAULT_AS_OF
from pricetide.sources.tables import load_table, load_tables


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "price_history")


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.price_changes(_history(spark, tables_dir))


def price_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.price_periods(_history(spark, tables_dir))


def latest_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_drop(_history(spark, tables_dir))


def latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_prices(_history(spark, tables_dir))


def history_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.history_arrays(_history(spark, tables_dir))


def price_as_of(spark: SparkSession, tables_dir: str,
                cutoff: _dt.datetime = DEFAULT_AS_OF - _dt.timedelta(hours=24)) -> DataFrame:
    return ops.price_as_of(_history(spark, tables_dir), cutoff)


def sparkline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sparkline(_history(spark, tables_dir))


def last_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.last_movement(_history(spark, tables_dir))


def delta_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.delta_log(_history(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_price_quantiles(_history(spark, tables_dir))


def format_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.format_history_report(_history(spark, tables_dir))


def load_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed scan of the price history (fails naming the column on a type mismatch)."""
    return _history(spark, tables_dir)


def check_discounts(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    return discounts.check_discounts(load_table(spark, tables_dir, "price_history"), days)


def shop_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_index.shop_price_index(*load_tables(spark, tables_dir, "price_history", "tracked_product", "store_source"))
