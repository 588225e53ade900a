"""Table maintenance: search-cache retention, referential clean-up and snapshot publishing."""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.columns import ntz

from pricetide.schemas import DEFAULT_AS_OF
from pricetide.sources.tables import table_path


def purge_search_cache(searches: DataFrame, offers: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF,
                       ttl: _dt.timedelta = _dt.timedelta(0)) -> tuple[DataFrame, DataFrame]:
    """``(kept_searches, kept_offers)``: searches created before ``as_of - ttl`` go with their offers.

    A NULL creation time is kept.  Offers are kept by a semi-join on the
    removed searches' complement, so orphans of other causes stay untouched.
    """
    cutoff = ntz(as_of - ttl)
    removed = searches.filter(F.coalesce(F.col("created_at") < cutoff, F.lit(False)))
    kept = searches.filter(~F.coalesce(F.col("created_at") < cutoff, F.lit(False)))
    kept_offers = offers.join(removed.select("product_search_id"), "product_search_id", "left_anti")
    return kept, kept_offers


def search_cache_report(kept: DataFrame, kept_offers: DataFrame) -> DataFrame:
    """Each kept search with the number of offers it still owns."""
    counts = kept_offers.groupBy("product_search_id").agg(F.count(F.lit(1)).alias("n_offers"))
    return kept.join(counts, "product_search_id", "left").select(
        "product_search_id", "searched_product_name", "created_at",
        F.coalesce("n_offers", F.lit(0)).cast("long").alias("n_offers"))


def table_counts(spark: SparkSession, name_col: str, parts: list[tuple[str, DataFrame, DataFrame]]
                 ) -> DataFrame:
    """One row per table with kept and removed row counts, all from one union of aggregates."""
    rows = None
    for name, before, after in parts:
        counted = before.select(F.lit(1).alias("_b"), F.lit(0).alias("_k")).unionByName(
            after.select(F.lit(0).alias("_b"), F.lit(1).alias("_k")))
        agg = counted.agg(F.coalesce(F.sum("_b"), F.lit(0)).alias("_before"),
                          F.coalesce(F.sum("_k"), F.lit(0)).alias("kept")).select(
            F.lit(name).alias(name_col), F.col("kept").cast("long").alias("kept"),
            (F.col("_before") - F.col("kept")).cast("long").alias("removed"))
        rows = agg if rows is None else rows.unionByName(agg)
    return rows


def cascade_delete(searches: DataFrame, offers: DataFrame, profile: DataFrame,
                   products: DataFrame, watchlist: DataFrame, history: DataFrame
                   ) -> dict[str, DataFrame]:
    """Surviving rows of the three child tables: every parent link must find its parent."""
    return {
        "scraped_product": offers.join(searches.select("product_search_id"), "product_search_id", "left_semi"),
        "watchlist": watchlist.join(profile.select("user_id"), "user_id", "left_semi")
                              .join(products.select("tracked_product_id"), "tracked_product_id", "left_semi"),
        "price_history": history.join(products.select("tracked_product_id"), "tracked_product_id", "left_semi"),
    }


def publish_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> str:
    """Write several tables as one new snapshot version, then publish it.

    Each table goes to ``root/v=<id>/<name>.parquet``, so a version is a tables
    folder that any job reads.  Only after every write has committed is the
    version id written to ``root/CURRENT``, so readers see either the old or the
    new set of tables, never a mix.
    """
    version = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    base = os.path.join(root, f"v={version}")
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(table_path(base, name))
    spark.createDataFrame([(version,)], "version STRING").coalesce(1).write.mode("overwrite").text(
        os.path.join(root, "CURRENT"))
    return base


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the published snapshot version under ``root``; None before the first one."""
    try:
        version = spark.read.text(os.path.join(root, "CURRENT")).first()[0]
    except AnalysisException:
        return None
    return os.path.join(root, f"v={version}")
