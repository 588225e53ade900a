"""File exports: per-user watchlist CSV files and search results as JSON lines."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import offers as offer_ops
from pricetide.operators.dashboard import watchlist_view
from pricetide.sources.tables import load_table

CSV_HEADER = ("Product Name", "Latest Price", "Target Price", "Notify", "Source", "Rating")


def shortest_numeral(amount: Column) -> Column:
    """A money value as the shortest decimal numeral (``145000``, ``1499.5``); 0 and NULL as ''."""
    text = amount.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    return F.when(amount.isNull() | (amount == 0), F.lit("")).otherwise(trimmed)


def watchlist_csv_rows(view: DataFrame) -> DataFrame:
    """The cell texts of every watchlist view row, in the view's rank order per user."""
    return view.select(
        "user_id", "rank", "product_name",
        shortest_numeral(F.col("latest_price")).alias("latest_price"),
        shortest_numeral(F.col("target_price")).alias("target_price"),
        F.when(F.col("notify"), F.lit("true")).otherwise(F.lit("")).alias("notify"),
        F.col("source_site").alias("source"),
        F.lit("").alias("rating"))


def write_watchlist_csv(rows: DataFrame, path: str) -> None:
    """One CSV file per user (folder ``user_id=<id>``), header first, RFC 4180 quoting.

    Rows are shuffled by user so each user's rows land in one task and one
    file, sorted by rank within it.
    """
    cells = rows.repartition("user_id").sortWithinPartitions("user_id", "rank").select(
        "user_id", *[F.col(src).alias(dst) for src, dst in zip(
            ("product_name", "latest_price", "target_price", "notify", "source", "rating"), CSV_HEADER)])
    (cells.write.mode("overwrite").partitionBy("user_id")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def export_watchlist_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = watchlist_view(load_table(spark, tables_dir, "watchlist"),
                          load_table(spark, tables_dir, "tracked_product"),
                          load_table(spark, tables_dir, "price_history"))
    return watchlist_csv_rows(view)


def export_watchlist_csv_job(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    path = os.path.join(out_dir, "watchlist_csv")
    write_watchlist_csv(export_watchlist_csv(spark, tables_dir), path)
    return path


def export_results_json_job(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    path = os.path.join(out_dir, "results_json")
    offer_ops.write_results_json(
        offer_ops.export_results_json(load_table(spark, tables_dir, "scraped_product")), path)
    return path
