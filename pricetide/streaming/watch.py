"""Streaming watchlist commands, exact under any batching and arrival order.

Commands of one product link only affect that link.  Each link keeps its
whole command log (one row per seq) in checkpointed state; when new commands
for a link arrive, the link's log is re-applied from the initial snapshot in
seq order, so a command arriving late is placed where its seq says.  The
micro-batch sink keeps the newest result per link.
"""

from __future__ import annotations

import base64
import os
import pickle

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from pricetide.operators import watch as ops
from pricetide.sources.tables import load_table
from pricetide.streaming.common import latest_per_key, read_table_stream, run_available, run_folder, write_keyed_batch

LOG_STATE = T.StructType([T.StructField("log", T.StringType())])


def _encode(frame: pd.DataFrame) -> str:
    return base64.b64encode(pickle.dumps(frame)).decode("ascii")


def _decode(text: str) -> pd.DataFrame:
    return pickle.loads(base64.b64decode(text.encode("ascii")))


def replay_link_log(key, batches, state):
    """Merge new commands into the link's log and re-apply the whole log in seq order."""
    parts = [_decode(state.get[0])] if state.exists else []
    parts.extend(batches)
    log = pd.concat([p for p in parts if len(p)], ignore_index=True)
    log = log.drop_duplicates("seq").sort_values("seq").reset_index(drop=True)
    state.update((_encode(log),))
    yield ops._frame(ops.apply_link_commands(list(log.itertuples(index=False))))


def start_watch_stream(spark: SparkSession, commands: DataFrame, profile: DataFrame, products: DataFrame,
                       watchlist: DataFrame, folder: str):
    prepared = ops.prepare_commands(commands, profile, products, watchlist,
                                    ("track", "untrack", "remove", "update"))
    # A command without a known product finds none under a key of its own, so it gets its outcome
    # there; a track command without a link creates nothing, because its name is taken away.
    alone = F.col("link").isNull()
    keyed = prepared.withColumn("product_name", F.when(~alone, F.col("product_name"))) \
        .withColumn("link", F.coalesce("link", F.concat(F.lit("?"), F.col("seq"))))
    results = ops.ids_as_text(keyed).groupBy("link").applyInPandasWithState(
        replay_link_log, ops.FOLD_OUT, LOG_STATE, "update", GroupStateTimeout.NoTimeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_keyed_batch(batch, os.path.join(folder, "links"), batch_id, ops.FOLD_OUT, ["link"])

    run_available(results.writeStream.outputMode("update").foreachBatch(sink).option(
        "checkpointLocation", os.path.join(folder, "checkpoint")))


def latest_link_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each link's newest replay result."""
    return latest_per_key(spark, os.path.join(folder, "links"), ops.FOLD_OUT, ["link"]).drop("batch_id")


def command_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per command, with its status after all commands that have arrived so far."""
    return latest_link_results(spark, folder).filter(F.col("kind") == "outcome").select("seq", "status", "product_deleted")


def current_watchlist(spark: SparkSession, folder: str, products: DataFrame, watchlist: DataFrame
                      ) -> DataFrame:
    """Final watches by link: untouched initial watches plus each link's newest replay result."""
    results = latest_link_results(spark, folder)
    touched = results.filter(F.col("kind") == "touched").select("user_id", "tracked_product_id")
    dropped = results.filter(F.col("kind") == "dropped").select("tracked_product_id")
    by_link = products.select("tracked_product_id", F.col("product_link").alias("link"))
    untouched = watchlist.join(touched, ["user_id", "tracked_product_id"], "left_anti").join(
        dropped, "tracked_product_id", "left_anti").join(by_link, "tracked_product_id").select(
        "user_id", F.col("link").alias("product_link"), "target_price", "notify")
    replayed = results.filter(F.col("kind") == "watch").select(
        "user_id", F.col("link").alias("product_link"), "target_price", "notify")
    return untouched.unionByName(replayed)


def stream_watch_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_watch_commands")
    products = load_table(spark, tables_dir, "tracked_product")
    watchlist = load_table(spark, tables_dir, "watchlist")
    start_watch_stream(spark, read_table_stream(spark, tables_dir, "watch_command"),
                       load_table(spark, tables_dir, "profile"), products, watchlist, folder)
    return current_watchlist(spark, folder, products, watchlist)
