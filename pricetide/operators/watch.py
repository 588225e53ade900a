"""Watchlist commands: track, untrack, remove and update, applied in sequence order.

Commands on one product never affect another product, so the log is split by
product link (``remove`` and ``update`` name a product id, which is mapped to
the link of the product that had it).  Each link's commands are then applied
one at a time, in ``seq`` order, by a small state machine in
``applyInPandas``.  A link's group carries only its commands, the commanding
users' existing watches and the number of other watchers, never the whole
watcher list, so a popular product does not gather its watchlist in one task.
Watches of users who send no command for a product pass through unchanged.

One user's commands matter to another only where they create or delete the
product.  As long as someone watches it who never leaves, it stays, so the log of
such a product is split further, by user (:func:`with_fold`).
"""

from __future__ import annotations

import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.operators.collect import ID_MASK
from pricetide.operators.ids import check_new_ids
from pricetide.operators.maintenance import publish_snapshot
from pricetide.session import reliable_checkpoint

PRICE_LIMIT = Decimal(100_000_000)
# A typed price: optional spaces and sign, digits, an optional point and digits.
_PLAIN_PRICE = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$", re.ASCII)

FOLD_OUT = T.StructType([
    T.StructField("kind", T.StringType()),            # outcome | watch | product | observation | dropped
    T.StructField("link", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("product_deleted", T.BooleanType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("tracked_product_id", T.LongType()),
    T.StructField("observation_id", T.LongType()),
    T.StructField("target_price", T.DecimalType(10, 2)),
    T.StructField("notify", T.BooleanType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("at", T.TimestampNTZType()),
])


def _stable_id(*parts) -> int:
    """Positive 62-bit id from the natural key of a new row."""
    return xxhash.xxh64_intdigest("\x1f".join(str(p) for p in parts)) & ID_MASK


def parse_typed_price(text) -> Decimal | None:
    """A typed price: plain decimal text rounded half away from zero to cents, within DECIMAL(10,2)."""
    if text is None or not _PLAIN_PRICE.match(text):
        return None
    try:
        value = Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < PRICE_LIMIT else None


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    return v


def apply_link_commands(rows: list) -> list[dict]:
    """Apply one link's commands (rows sorted by seq) and report outcomes and the final state."""
    first = rows[0]
    link = first.link
    init_id = _none(first.init_product_id)
    init_id = int(init_id) if init_id is not None else None
    exists, cur_id, is_new = init_id is not None, init_id, False
    initial_deleted = False
    watch: dict[int, tuple] = {}
    for row in rows:
        if bool(_none(row.init_watch)):
            watch[int(row.user_id)] = (_none(row.init_target), _none(row.init_notify))
    others = int(_none(first.init_watchers) or 0) - len(watch)
    # Initial watches of commanding users are governed by this fold from now on.
    governed = list(watch)
    created = None
    out = []

    def outcome(seq, status, deleted=None):
        out.append({"kind": "outcome", "link": link, "seq": seq, "status": status,
                    "product_deleted": deleted})

    for row in rows:
        seq, user, action = int(row.seq), int(row.user_id), row.action
        known = bool(_none(row.known_user))
        ref = _none(row.ref_product_id)
        if action == "track":
            if not known:
                outcome(seq, "rejected")
            elif exists:
                if user in watch:
                    outcome(seq, "already_tracked")
                else:
                    watch[user] = (None, False)
                    outcome(seq, "added_watch")
            else:
                name = _none(row.product_name)
                price = parse_typed_price(_none(row.latest_price))
                if name is None or len(name) > 255 or price is None:
                    outcome(seq, "rejected")
                else:
                    exists, is_new = True, True
                    cur_id = _stable_id("tracked_product", link, seq)
                    created = {"name": name, "price": price, "at": _none(row.issued_at), "seq": seq}
                    watch = {user: (None, False)}
                    others = 0
                    outcome(seq, "new_product")
        elif action in ("untrack", "remove"):
            if not known:
                outcome(seq, "rejected", False)
            elif action == "remove" and (not exists or ref is None or int(ref) != cur_id):
                outcome(seq, "not_found", False)
            elif not exists:
                outcome(seq, "removed", False)
            else:
                watch.pop(user, None)
                if not watch and others <= 0:
                    if not is_new:
                        initial_deleted = True
                    exists, cur_id, is_new, created = False, None, False, None
                    outcome(seq, "removed", True)
                else:
                    outcome(seq, "removed", False)
        elif action == "update":
            target, notify = _none(row.target_price), _none(row.notify)
            if target is None and notify is None:
                outcome(seq, "rejected")
                continue
            if exists and ref is not None and int(ref) == cur_id and user in watch:
                old_target, old_notify = watch[user]
                watch[user] = (target if target is not None else old_target,
                               bool(notify) if notify is not None else old_notify)
            outcome(seq, "updated")

    if exists:
        for user, (target, notify) in watch.items():
            out.append({"kind": "watch", "link": link, "user_id": user, "tracked_product_id": cur_id,
                        "target_price": target, "notify": notify})
    if exists and is_new:
        out.append({"kind": "product", "link": link, "tracked_product_id": cur_id,
                    "product_name": created["name"], "price": created["price"], "at": created["at"]})
        out.append({"kind": "observation", "link": link, "seq": created["seq"],
                    "observation_id": _stable_id("price_history", link, created["seq"]),
                    "tracked_product_id": cur_id, "price": created["price"], "at": created["at"]})
    if initial_deleted:
        out.append({"kind": "dropped", "link": link, "tracked_product_id": init_id})
    for user in governed:
        out.append({"kind": "touched", "link": link, "user_id": user, "tracked_product_id": init_id})
    return out


def _frame(out: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame({f.name: pd.Series([row.get(f.name) for row in out],
                                            dtype="Int64" if f.dataType.typeName() == "long" else object)
                          for f in FOLD_OUT.fields})
    for name in ("kind", "link", "status", "product_name"):
        frame[name] = [v if isinstance(v, str) else None for v in frame[name]]
    frame["at"] = pd.to_datetime(frame["at"])
    return frame


def fold_sorted_partition(batches):
    """Apply the commands of each ``fold``; input is clustered by it and sorted by (fold, seq).

    Its commands may span Arrow batches, so the open group is carried from one
    batch to the next.
    """
    group: list = []
    for pdf in batches:
        out: list[dict] = []
        for row in pdf.itertuples(index=False):
            if group and row.fold != group[0].fold:
                out.extend(apply_link_commands(group))
                group = []
            group.append(row)
        if out:
            yield _frame(out)
    if group:
        yield _frame(apply_link_commands(group))


def ids_as_text(df: DataFrame) -> DataFrame:
    """Ids that may be NULL, as text: pandas would turn them into floats and lose the last digits."""
    return df.withColumns({name: F.col(name).cast("string") for name in ("ref_product_id", "init_product_id")})


def prepare_commands(commands: DataFrame, profile: DataFrame, products: DataFrame,
                     watchlist: DataFrame, actions: tuple[str, ...]) -> DataFrame:
    """Commands of the given kinds, one per seq, keyed by link, with what the fold needs."""
    cmds = commands.filter(F.col("action").isin(*actions)).dropDuplicates(["seq"])
    cmds = cmds.join(profile.select("user_id").distinct().withColumn("known_user", F.lit(True)),
                     "user_id", "left")
    by_id = products.select(F.col("tracked_product_id").alias("ref_product_id"),
                            F.col("product_link").alias("_ref_link"))
    cmds = cmds.withColumn("ref_product_id", F.when(F.col("action").isin("remove", "update"),
                                                    F.col("tracked_product_id")))
    cmds = cmds.join(by_id, "ref_product_id", "left").withColumn(
        "link", F.when(F.col("action").isin("remove", "update"), F.col("_ref_link"))
        .otherwise(F.col("product_link")))
    by_link = products.select(F.col("product_link").alias("link"),
                              F.col("tracked_product_id").alias("init_product_id"))
    watchers = watchlist.groupBy("tracked_product_id").agg(F.count(F.lit(1)).alias("init_watchers"))
    cmds = cmds.join(by_link, "link", "left").join(
        watchers.withColumnRenamed("tracked_product_id", "init_product_id"), "init_product_id", "left")
    own = watchlist.select("user_id", F.col("tracked_product_id").alias("init_product_id"),
                           F.lit(True).alias("init_watch"), F.col("target_price").alias("init_target"),
                           F.col("notify").alias("init_notify"))
    cmds = cmds.join(own, ["user_id", "init_product_id"], "left")
    return cmds.select(
        "link", "seq", "action", "user_id", F.coalesce("known_user", F.lit(False)).alias("known_user"),
        "ref_product_id", "product_name", "latest_price", "target_price", "notify", "issued_at",
        "init_product_id", F.coalesce("init_watchers", F.lit(0)).alias("init_watchers"),
        F.coalesce("init_watch", F.lit(False)).alias("init_watch"), "init_target", "init_notify")


def with_fold(prepared: DataFrame) -> DataFrame:
    """Name the commands that must be applied together in ``fold``: those of a link, or of one user of it.

    The latter is enough where the product exists and has a watcher at the start
    who sends no command to leave it.  It is then never deleted nor created anew,
    whatever the others do.
    """
    leaving = prepared.where(F.col("init_watch") & F.col("action").isin("untrack", "remove")) \
        .groupBy("link").agg(F.count_distinct("user_id").alias("_leaving"))
    stays = F.col("init_watchers") > F.coalesce("_leaving", F.lit(0))
    return prepared.join(leaving, "link", "left").withColumn(
        "fold", F.when(stays, F.concat_ws("\n", F.col("user_id").cast("string"), "link")).otherwise(F.concat(F.lit("\n"), "link"))).drop("_leaving")


class CommandResult:
    """Outcome rows and the next snapshot of the three watch tables."""

    def __init__(self, outcomes, products, watchlist, history):
        self.outcomes = outcomes
        self.products = products
        self.watchlist = watchlist
        self.history = history


def apply_commands(commands: DataFrame, profile: DataFrame, products: DataFrame,
                   watchlist: DataFrame, history: DataFrame,
                   actions: tuple[str, ...] = ("track", "untrack", "remove", "update")) -> CommandResult:
    """Apply the commands of the given kinds exactly as if one at a time in seq order."""
    prepared = prepare_commands(commands, profile, products, watchlist, actions)
    routed = prepared.filter(F.col("link").isNotNull())
    clustered = ids_as_text(with_fold(routed)).repartition("fold").sortWithinPartitions("fold", "seq")
    # The fold feeds four outputs; materialise it once (a reliable checkpoint
    # in the shared checkpoint folder, which also cuts the lineage).
    folded = reliable_checkpoint(clustered.mapInPandas(fold_sorted_partition, FOLD_OUT))
    # Commands whose product id names no product and whose link is unknown.
    orphans = prepared.filter(F.col("link").isNull()).select(
        "seq",
        F.when(F.col("action") == "track", F.lit("rejected"))
        .when(~F.col("known_user") & F.col("action").isin("untrack", "remove"), F.lit("rejected"))
        .when(F.col("action") == "remove", F.lit("not_found"))
        .when((F.col("action") == "update") & F.col("target_price").isNull() & F.col("notify").isNull(),
              F.lit("rejected"))
        .when(F.col("action") == "update", F.lit("updated"))
        .otherwise(F.lit("removed")).alias("status"),
        F.when(F.col("action").isin("untrack", "remove"), F.lit(False)).alias("product_deleted"))
    outcomes = folded.filter(F.col("kind") == "outcome").select("seq", "status", "product_deleted") \
        .unionByName(orphans)
    dropped = folded.filter(F.col("kind") == "dropped").select("tracked_product_id")
    touched = routed.filter(F.col("init_product_id").isNotNull()).select(
        "user_id", F.col("init_product_id").alias("tracked_product_id")).distinct()
    kept_watches = watchlist.join(touched, ["user_id", "tracked_product_id"], "left_anti") \
        .join(dropped, "tracked_product_id", "left_anti")
    new_watches = folded.filter(F.col("kind") == "watch").select(
        "user_id", "tracked_product_id", "target_price", "notify")
    new_products = folded.filter(F.col("kind") == "product").select(
        "tracked_product_id", F.col("link").alias("product_link"), "product_name",
        F.col("price").alias("latest_price"), F.col("at").alias("created_at"))
    new_history = folded.filter(F.col("kind") == "observation").select(
        F.col("observation_id").alias("price_history_id"), "tracked_product_id", "price",
        F.lit(0).cast("decimal(10,2)").alias("discount"), F.col("at").alias("recorded_at"))
    next_products = products.join(dropped, "tracked_product_id", "left_anti").unionByName(new_products)
    next_watchlist = kept_watches.select("user_id", "tracked_product_id", "target_price", "notify") \
        .unionByName(new_watches)
    next_history = history.join(dropped, "tracked_product_id", "left_anti").unionByName(new_history)
    return CommandResult(outcomes, next_products, next_watchlist, next_history)


def patch_watchlist(commands: DataFrame, watchlist: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(watchlist, outcomes)`` after updates: the last non-NULL target and flag per watch win.

    NULL leaves a field alone, so a target can be replaced (0 included) but
    never cleared; a command with both fields NULL is rejected.
    """
    updates = commands.filter(F.col("action") == "update").dropDuplicates(["seq"])
    rejected = F.col("target_price").isNull() & F.col("notify").isNull()
    outcomes = updates.select("seq", F.when(rejected, F.lit("rejected"))
                              .otherwise(F.lit("updated")).alias("status"))
    latest = updates.filter(~rejected).groupBy("user_id", "tracked_product_id").agg(
        F.max_by("target_price", F.when(F.col("target_price").isNotNull(), F.col("seq"))).alias("_t"),
        F.max_by("notify", F.when(F.col("notify").isNotNull(), F.col("seq"))).alias("_n"))
    merged = watchlist.join(latest, ["user_id", "tracked_product_id"], "left")
    return merged.select(
        "user_id", "tracked_product_id",
        F.coalesce("_t", "target_price").alias("target_price"),
        F.coalesce("_n", "notify").alias("notify")), outcomes


def final_watchlist(result: CommandResult) -> DataFrame:
    """Final watches identified by product link."""
    return result.watchlist.join(
        result.products.select("tracked_product_id", "product_link"), "tracked_product_id").select(
        "user_id", "product_link", "target_price", "notify")


def write_command_snapshot(spark: SparkSession, result: CommandResult, root: str,
                           products: DataFrame | None = None, history: DataFrame | None = None) -> str:
    """Publish the three tables together and write the outcomes beside them.

    When the previous ``products`` and ``history`` are given, new ids are
    first checked against them.
    """
    if products is not None:
        fresh = result.products.join(products.select("tracked_product_id"), "tracked_product_id", "left_anti")
        check_new_ids(fresh, products, "tracked_product_id", "tracked_product")
    if history is not None:
        fresh = result.history.join(history.select("price_history_id"), "price_history_id", "left_anti")
        check_new_ids(fresh, history, "price_history_id", "price_history")
    base = publish_snapshot(spark, {"tracked_product": result.products, "watchlist": result.watchlist,
                                    "price_history": result.history}, root)
    result.outcomes.write.mode("overwrite").parquet(os.path.join(base + "_outcomes"))
    return base
