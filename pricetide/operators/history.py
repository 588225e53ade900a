"""Price-history operators: previous prices, latest rows, drops, charts and quantiles.

History order is (recorded_at, price_history_id) with a NULL recorded_at after
every time.  One product may hold a large share of all observations, so no
operator here sends a whole product's series through one window task:

* the previous-row pairing (:func:`price_changes`) windows over
  (product, time bucket) and stitches bucket borders with a small table of
  bucket tails;
* "newest k rows" questions use a ``row_number`` limit, which Spark runs as a
  partial ``WindowGroupLimit`` before the shuffle;
* single-row answers (newest, as-of, min/max, quantiles) are aggregates with
  map-side partial aggregation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.columns import (
    abs_pct_or_zero, day_label, history_order_desc, history_order_key, indian_money,
    iso_timestamp, ntz, pct_one_decimal,
)

PRODUCT = "tracked_product_id"
ROW_ID = "price_history_id"
TIME = "recorded_at"

# Rows with a NULL time sort after every time; they share one final bucket.
_NULL_TIME_BUCKET = 2**62


def time_bucket(bucket_hours: int):
    """Monotone, time-zone free bucket number of ``recorded_at``."""
    hours = F.unix_date(F.to_date(F.col(TIME))).cast("long") * 24 + F.hour(F.col(TIME))
    return F.coalesce(F.floor(hours / F.lit(bucket_hours)).cast("long"), F.lit(_NULL_TIME_BUCKET))


def with_previous(history: DataFrame, carry: tuple[str, ...] = ("price", ROW_ID),
                  bucket_hours: int = 24) -> DataFrame:
    """Add a ``_prev`` struct holding ``carry`` of the row before, per product, in history order.

    Rows are windowed per (product, time bucket); the first row of each bucket
    takes the tail of the product's previous non-empty bucket from a table with
    one row per (product, bucket).  A product with a huge series is therefore
    spread over many tasks.
    """
    keyed = history.withColumn("_bucket", time_bucket(bucket_hours))
    carried = F.struct(*[F.col(c) for c in carry])
    inner = Window.partitionBy(PRODUCT, "_bucket").orderBy(
        F.col(TIME).asc_nulls_last(), F.col(ROW_ID).asc())
    rows = keyed.withColumn("_prev", F.lag(carried).over(inner))
    tails = (keyed.groupBy(PRODUCT, "_bucket")
             .agg(F.max_by(carried, history_order_key()).alias("_tail")))
    tails = tails.select(
        PRODUCT, "_bucket",
        F.lag("_tail").over(Window.partitionBy(PRODUCT).orderBy("_bucket")).alias("_border"))
    return (rows.join(tails, [PRODUCT, "_bucket"], "left")
            .withColumn("_prev", F.coalesce("_prev", "_border"))
            .drop("_border", "_bucket"))


def price_changes(history: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """Every observation with the previous price and id of the same product (NULL for the first)."""
    paired = with_previous(history.select(ROW_ID, PRODUCT, "price", TIME), bucket_hours=bucket_hours)
    return paired.select(
        ROW_ID, PRODUCT, "price", TIME,
        F.col("_prev.price").alias("prev_price"),
        F.col(f"_prev.{ROW_ID}").alias("prev_price_history_id"))


def latest_drop(history: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """Each product's last observation whose previous price was higher, with amount and percentage.

    The drop is the newest *drop*, even if the price rose afterwards; a fall to
    0 is a 100.0% drop.
    """
    changes = price_changes(history, bucket_hours)
    drops = changes.filter(F.col("prev_price") > F.col("price"))
    best = drops.groupBy(PRODUCT).agg(
        F.max_by(F.struct(ROW_ID, TIME, "price", "prev_price"), history_order_key()).alias("d"))
    delta = (F.col("d.prev_price") - F.col("d.price")).cast("decimal(10,2)")
    return best.select(
        PRODUCT,
        F.col(f"d.{ROW_ID}").alias(ROW_ID),
        F.col(f"d.{TIME}").alias(TIME),
        F.col("d.price").alias("current_price"),
        F.col("d.prev_price").alias("prev_price"),
        delta.alias("delta_amount"),
        pct_one_decimal(delta, F.col("d.prev_price")).alias("delta_pct"))


def latest_prices(history: DataFrame) -> DataFrame:
    """Each product's newest observation (a NULL time counts as newest; larger id wins ties)."""
    newest = history.groupBy(PRODUCT).agg(
        F.max_by(F.struct(ROW_ID, "price", "discount", TIME), history_order_key()).alias("n"))
    return newest.select(PRODUCT, f"n.{ROW_ID}", "n.price", "n.discount", f"n.{TIME}")


def price_as_of(history: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Each product's last observation strictly before ``cutoff`` (NULL times never qualify)."""
    before = history.filter(F.col(TIME) < ntz(cutoff))
    last = before.groupBy(PRODUCT).agg(
        F.max_by(F.struct(ROW_ID, "price", TIME), history_order_key()).alias("p"))
    return last.select(PRODUCT, f"p.{ROW_ID}", "p.price", f"p.{TIME}")


def history_arrays(history: DataFrame) -> DataFrame:
    """Per product, the whole series as a newest-first array of (price, recorded_at).

    The answer holds one array per product by definition; the list is built
    with partial aggregation and sorted once per product.
    """
    elem = F.struct(F.col(TIME).isNull().alias("t_null"), F.col(TIME).alias("t"),
                    F.col(ROW_ID).alias("id"), F.col("price").alias("price"))
    grouped = history.groupBy(PRODUCT).agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(elem), asc=False).alias("h"))
    return grouped.select(
        PRODUCT, "n",
        F.transform("h", lambda x: F.struct(x["price"].alias("price"), x["t"].alias(TIME)))
        .alias("history"))


def newest_rows(history: DataFrame, k: int) -> DataFrame:
    """The newest ``k`` rows of each product, numbered ``_rn`` from 1 (newest).

    The ``row_number`` filter becomes a partial WindowGroupLimit, so each map
    task forwards at most ``k`` rows per product to the shuffle.
    """
    w = Window.partitionBy(PRODUCT).orderBy(*history_order_desc())
    return history.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)


def newest_steps(history: DataFrame, k: int) -> DataFrame:
    """The newest ``k`` rows that have a predecessor, each with ``prev_price``.

    Only the newest ``k + 1`` rows of a product are needed to know the
    predecessors of its newest ``k``.
    """
    top = newest_rows(history, k + 1)
    w = Window.partitionBy(PRODUCT).orderBy(F.col("_rn").asc())
    paired = top.withColumn("prev_price", F.lead("price").over(w))
    return paired.filter(F.col("prev_price").isNotNull() & (F.col("_rn") <= k))


def last_movement(history: DataFrame) -> DataFrame:
    """Latest step of every product with two or more rows: size and direction (no change = up)."""
    step = newest_steps(history.select(ROW_ID, PRODUCT, "price", TIME), 1)
    diff = F.col("price") - F.col("prev_price")
    return step.select(
        PRODUCT, ROW_ID, "price", "prev_price",
        abs_pct_or_zero(diff, F.col("prev_price")).alias("pct"),
        F.when(diff < 0, F.lit("down")).otherwise(F.lit("up")).alias("direction"))


def delta_log(history: DataFrame, n: int = 4) -> DataFrame:
    """The last ``n`` steps of every product, newest first, with signed delta and labels."""
    steps = newest_steps(history.select(ROW_ID, PRODUCT, "price", TIME), n)
    delta = (F.col("price") - F.col("prev_price")).cast("decimal(11,2)")
    return steps.select(
        PRODUCT, F.col("_rn").cast("int").alias("step"), ROW_ID, TIME, "price", "prev_price",
        delta.alias("delta"),
        abs_pct_or_zero(delta, F.col("prev_price")).alias("pct"),
        (delta < 0).alias("is_drop"),
        day_label(TIME).alias("day_label"))


def sparkline(history: DataFrame, n: int = 7) -> DataFrame:
    """Bar heights of the last ``n`` prices scaled against the whole series, with peaks flagged.

    height = round_half_up(80 * (price - lo) / range) + 10 where lo/hi span all
    of the product's rows and a zero range counts as 1.
    """
    h = history.select(ROW_ID, PRODUCT, "price", TIME)
    bounds = h.groupBy(PRODUCT).agg(F.min("price").alias("lo"), F.max("price").alias("hi"))
    bars = newest_rows(h, n)
    count = Window.partitionBy(PRODUCT)
    bars = bars.withColumn("_n", F.count(F.lit(1)).over(count)).withColumn(
        "_top", F.max("price").over(count))
    joined = bars.join(bounds, PRODUCT)
    rng = F.col("hi") - F.col("lo")
    rng = F.when(rng == 0, F.lit(1).cast("decimal(10,2)")).otherwise(rng)
    height = F.round((F.col("price") - F.col("lo")) * 80 / rng, 0).cast("int") + 10
    return joined.select(
        PRODUCT, (F.col("_n") - F.col("_rn") + 1).cast("int").alias("bar"), ROW_ID, "price",
        height.alias("height"), (F.col("price") == F.col("_top")).alias("is_peak"))


def approx_price_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product, row count and approximate median and 90th percentile of prices.

    ``percentile_approx`` keeps mergeable quantile summaries (partial
    aggregation), so a hot product never needs its rows in one place; with the
    default accuracy the rank error is at most n/10000.
    """
    q = history.groupBy(PRODUCT).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("q"))
    return q.select(PRODUCT, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def format_history_report(history: DataFrame) -> DataFrame:
    """Display texts of every observation: Indian-grouped money, ISO time and day label."""
    return history.select(
        ROW_ID, indian_money("price").alias("price_text"),
        iso_timestamp(TIME).alias("recorded_iso"), day_label(TIME).alias("day_label"))
