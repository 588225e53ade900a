"""Per-user dashboard questions answered for every user at once.

Work is reduced per product first (one latest drop, at most k newest events,
one newest/previous pair) and only then joined to the watchers, so a product
watched by many users is processed once.  No side is broadcast by hint: the
watcher join is a shuffle join on the product id unless Spark's own size
estimate puts one side under ``spark.sql.autoBroadcastJoinThreshold``, and
adaptive execution splits the partition of a hot product.  Per-user top-k
uses a ``row_number`` limit that Spark applies partially before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.columns import ntz

from pricetide.functions.columns import history_order_desc, history_order_key, site_of
from pricetide.operators.history import PRODUCT, ROW_ID, TIME, latest_drop, latest_prices, newest_steps
from pricetide.operators.ranking import row_number_within
from pricetide.schemas import DEFAULT_AS_OF


def _ts(value: _dt.datetime):
    return ntz(value)


def product_sites(products: DataFrame) -> DataFrame:
    """Short site label of every tracked product link."""
    return products.select(PRODUCT, site_of("product_link").alias("source_site"))


def top_movers(watchlist: DataFrame, products: DataFrame, history: DataFrame, k: int = 5,
               bucket_hours: int = 24) -> DataFrame:
    """Per user, the ``k`` watched products with the largest latest drop by amount.

    Ties go to the smaller product id.  ``current_price`` is the price at that
    drop, even when the price rose again later.
    """
    drops = latest_drop(history, bucket_hours).select(
        PRODUCT, "current_price", "delta_amount", "delta_pct")
    described = drops.join(products.select(PRODUCT, "product_name", "product_link"), PRODUCT)
    candidates = watchlist.select("user_id", PRODUCT).join(described, PRODUCT)
    w = Window.partitionBy("user_id").orderBy(F.col("delta_amount").desc(), F.col(PRODUCT).asc())
    ranked = candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "user_id", F.col("rank").cast("int").alias("rank"), PRODUCT, "product_name",
        "product_link", "current_price", "delta_amount", "delta_pct",
        site_of("product_link").alias("source_site"))


def activity_feed(watchlist: DataFrame, products: DataFrame, history: DataFrame,
                  k: int = 20) -> DataFrame:
    """Per user, the ``k`` newest observations of watched products that have a predecessor.

    Unchanged prices and repeated observations are events too.  Each product
    contributes at most its ``k`` newest events, computed once for all watchers.
    """
    events = newest_steps(history.select(ROW_ID, PRODUCT, "price", TIME), k).select(
        ROW_ID, PRODUCT, F.col("prev_price").alias("old_price"),
        F.col("price").alias("new_price"), TIME)
    named = events.join(products.select(PRODUCT, "product_name"), PRODUCT)
    pooled = watchlist.select("user_id", PRODUCT).join(named, PRODUCT)
    w = Window.partitionBy("user_id").orderBy(*history_order_desc())
    ranked = pooled.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "user_id", F.col("rank").cast("int").alias("rank"), ROW_ID, PRODUCT, "product_name",
        "old_price", "new_price", TIME)


def product_drop_flags(history: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF,
                       window: _dt.timedelta = _dt.timedelta(hours=24)) -> DataFrame:
    """Per product: did the newest price fall below the last price older than ``window``?

    One aggregation reads the history once for both rows (newest overall and
    newest strictly before ``as_of - window``; NULL times never qualify for the
    latter).  Products lacking either row get ``dropped = false``.
    """
    cutoff = _ts(as_of - window)
    key = history_order_key()
    older_key = F.when(F.col(TIME) < cutoff, key)
    flags = history.groupBy(PRODUCT).agg(
        F.max_by("price", key).alias("newest"),
        F.max_by("price", older_key).alias("previous"))
    return flags.select(
        PRODUCT, F.coalesce(F.col("newest") < F.col("previous"), F.lit(False)).alias("dropped"))


def count_tracked(profile: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Number of watched products per profile row, zero included."""
    counts = watchlist.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_tracked"))
    return profile.select("user_id").join(counts, "user_id", "left").select(
        "user_id", F.coalesce("total_tracked", F.lit(0)).cast("long").alias("total_tracked"))


def count_price_drops(watchlist: DataFrame, history: DataFrame,
                      as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per user in the watchlist, how many watched products dropped within the last 24 hours."""
    flagged = watchlist.select("user_id", PRODUCT).join(
        product_drop_flags(history, as_of), PRODUCT, "left")
    return flagged.groupBy("user_id").agg(
        F.count_if(F.coalesce("dropped", F.lit(False))).cast("long").alias("price_drops"))


def dashboard_stats(profile: DataFrame, watchlist: DataFrame, history: DataFrame,
                    as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per profile: tracked products, drops in the last 24 hours, active alerts (always 0).

    Targets are stored but never compared with prices, so there are no alerts.
    """
    flagged = watchlist.select("user_id", PRODUCT).join(
        product_drop_flags(history, as_of), PRODUCT, "left")
    per_user = flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_tracked"),
        F.count_if(F.coalesce("dropped", F.lit(False))).alias("price_drops_today"))
    return profile.select("user_id").join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("total_tracked", F.lit(0)).cast("long").alias("total_tracked"),
        F.coalesce("price_drops_today", F.lit(0)).cast("long").alias("price_drops_today"),
        F.lit(0).cast("int").alias("active_alerts"))


def watchlist_view(watchlist: DataFrame, products: DataFrame, history: DataFrame) -> DataFrame:
    """Every watch with current price, first-seen price, target, notify flag and site.

    ``price`` is the newest observation, else the stored ``latest_price``, else
    0.  A target of 0 reads as unset.  Rows are ranked per user newest-tracked
    product first (NULL creation time first, ties to the smaller id).
    """
    newest = latest_prices(history).select(PRODUCT, F.col("price").alias("_newest"))
    prods = products.select(PRODUCT, "product_name", "product_link", "latest_price", "created_at")
    enriched = prods.join(newest, PRODUCT, "left")
    rows = watchlist.select("user_id", PRODUCT, "target_price", "notify").join(enriched, PRODUCT)
    # Every watch is numbered, so a user with a very long watchlist is split
    # across tasks rather than windowed in one.
    rows = row_number_within(rows, ["user_id"], [F.col("created_at").desc_nulls_first(),
                                                 F.col(PRODUCT).asc()], "rank")
    zero = F.lit(0).cast("decimal(10,2)")
    return rows.select(
        "user_id", "rank", PRODUCT, "product_name",
        "product_link",
        F.coalesce("_newest", "latest_price", zero).alias("price"),
        F.coalesce("latest_price", zero).alias("latest_price"),
        F.nullif(F.col("target_price"), zero).alias("target_price"),
        F.coalesce("notify", F.lit(False)).alias("notify"),
        site_of("product_link").alias("source_site"))


OVERVIEW_PART = 1000


def user_overview(profile: DataFrame, view: DataFrame) -> DataFrame:
    """Each user with the watched products nested in order; an empty array without watches.

    ``view`` is that of :func:`watchlist_view`, whose rows are ranked already.  They
    are gathered in parts of ``OVERVIEW_PART`` ranks, so that a very long watchlist
    is sorted in many tasks and only the finished array lies in one.
    """
    item = F.struct("rank", *[c for c in view.columns if c not in ("user_id", "rank")])
    parts = view.groupBy("user_id", F.floor(F.col("rank") / OVERVIEW_PART).alias("part")).agg(F.array_sort(F.collect_list(item)).alias("items"))
    nested = parts.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("part", "items"))).alias("parts")) \
        .select("user_id", F.flatten("parts.items").alias("tracked_products"))
    return profile.select("user_id", "username").join(nested, "user_id", "left") \
        .withColumn("tracked_products", F.coalesce("tracked_products", F.array().cast(nested.schema["tracked_products"].dataType)))


def orphan_products(products: DataFrame, watchlist: DataFrame, history: DataFrame) -> DataFrame:
    """Tracked products nobody watches, with the number of their observations."""
    orphans = products.join(watchlist.select(PRODUCT), PRODUCT, "left_anti")
    sizes = history.groupBy(PRODUCT).agg(F.count(F.lit(1)).alias("n_history"))
    return orphans.join(sizes, PRODUCT, "left").select(
        PRODUCT, "product_link", "product_name",
        F.coalesce("n_history", F.lit(0)).cast("long").alias("n_history"))
