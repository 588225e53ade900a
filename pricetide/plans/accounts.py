"""Account, session, retention and watchlist-command jobs."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import accounts as acc
from pricetide.operators import maintenance as mnt
from pricetide.operators import watch
from pricetide.operators.ids import check_new_ids
from pricetide.schemas import DEFAULT_AS_OF
from pricetide.session import reliable_checkpoint
from pricetide.sources.tables import conform_table, load_table


def _t(spark, tables_dir, name):
    return load_table(spark, tables_dir, name)


def profile_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.profile_view(_t(spark, tables_dir, "profile"))


def valid_sessions(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return acc.valid_sessions(_t(spark, tables_dir, "user_session"), as_of)


def resolve_users(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return acc.resolve_users(_t(spark, tables_dir, "user_session"), _t(spark, tables_dir, "profile"), as_of)


def purge_sessions(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return acc.purge_sessions(_t(spark, tables_dir, "user_session"), as_of)[0]


def merge_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.merge_accounts(_t(spark, tables_dir, "account_event"), _t(spark, tables_dir, "profile"))[0]


def merge_accounts_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Append accepted sign-ups to a new profile snapshot and write one outcome per sign-up."""
    profile = _t(spark, tables_dir, "profile")
    accepted, outcomes = acc.merge_accounts(_t(spark, tables_dir, "account_event"), profile)
    accepted = reliable_checkpoint(accepted)
    check_new_ids(accepted, profile, "user_id", "profile")
    paths = {"profile": os.path.join(out_dir, "profile"), "outcomes": os.path.join(out_dir, "signup_outcome")}
    profile.unionByName(acc.new_profile_rows(accepted)).write.mode("overwrite").parquet(paths["profile"])
    outcomes.write.mode("overwrite").parquet(paths["outcomes"])
    return paths


def current_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.current_sessions(_t(spark, tables_dir, "account_event"), _t(spark, tables_dir, "profile"))


def patch_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.patch_profiles(_t(spark, tables_dir, "account_event"), _t(spark, tables_dir, "profile"))[0]


def purge_search_cache(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                       ttl: _dt.timedelta = _dt.timedelta(0)) -> DataFrame:
    kept, kept_offers = mnt.purge_search_cache(_t(spark, tables_dir, "product_search"),
                                               _t(spark, tables_dir, "scraped_product"), as_of, ttl)
    return mnt.search_cache_report(kept, kept_offers)


def retention_sweep(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                    ttl: _dt.timedelta = _dt.timedelta(0)) -> DataFrame:
    sessions = _t(spark, tables_dir, "user_session")
    searches = _t(spark, tables_dir, "product_search")
    offers = _t(spark, tables_dir, "scraped_product")
    kept_sessions, _ = acc.purge_sessions(sessions, as_of)
    kept_searches, kept_offers = mnt.purge_search_cache(searches, offers, as_of, ttl)
    return mnt.table_counts(spark, "table_name", [
        ("user_session", sessions, kept_sessions), ("product_search", searches, kept_searches),
        ("scraped_product", offers, kept_offers)])


def cascade_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = {n: _t(spark, tables_dir, n) for n in (
        "product_search", "scraped_product", "profile", "tracked_product", "watchlist", "price_history")}
    kept = mnt.cascade_delete(t["product_search"], t["scraped_product"], t["profile"],
                              t["tracked_product"], t["watchlist"], t["price_history"])
    return mnt.table_counts(spark, "child_table", [(n, t[n], kept[n]) for n in kept])


def _command_tables(spark, tables_dir):
    return (_t(spark, tables_dir, "watch_command"), _t(spark, tables_dir, "profile"),
            _t(spark, tables_dir, "tracked_product"), _t(spark, tables_dir, "watchlist"),
            _t(spark, tables_dir, "price_history"))


def apply_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = watch.apply_commands(*_command_tables(spark, tables_dir), actions=("track",))
    return result.outcomes.select("seq", "status")


def apply_untracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = watch.apply_commands(*_command_tables(spark, tables_dir), actions=("untrack", "remove"))
    return result.outcomes.select("seq", "status", F.coalesce("product_deleted", F.lit(False))
                                  .alias("product_deleted"))


def patch_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watch.patch_watchlist(_t(spark, tables_dir, "watch_command"), _t(spark, tables_dir, "watchlist"))[0]


def replay_watch_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watch.final_watchlist(watch.apply_commands(*_command_tables(spark, tables_dir)))


def conform_watchlist(spark: SparkSession, watchlist: DataFrame,
                      as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Bring a watchlist snapshot (possibly of an older schema) up to the current one."""
    return conform_table(watchlist, "watchlist", as_of)


def _write(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def purge_sessions_job(spark: SparkSession, tables_dir: str, out_dir: str,
                       as_of: _dt.datetime = DEFAULT_AS_OF) -> dict[str, str]:
    """Write the kept sessions as the new snapshot and the purged ones apart."""
    kept, purged = acc.purge_sessions(_t(spark, tables_dir, "user_session"), as_of)
    return {"user_session": _write(kept, os.path.join(out_dir, "user_session")),
            "purged": _write(purged, os.path.join(out_dir, "user_session_purged"))}


def retention_sweep_job(spark: SparkSession, tables_dir: str, out_dir: str,
                        as_of: _dt.datetime = DEFAULT_AS_OF,
                        ttl: _dt.timedelta = _dt.timedelta(0)) -> dict[str, str]:
    """Write new snapshots of the sessions and the search cache, and the kept/removed report."""
    kept_sessions, _ = acc.purge_sessions(_t(spark, tables_dir, "user_session"), as_of)
    kept_searches, kept_offers = mnt.purge_search_cache(_t(spark, tables_dir, "product_search"),
                                                        _t(spark, tables_dir, "scraped_product"), as_of, ttl)
    paths = {"user_session": _write(kept_sessions, os.path.join(out_dir, "user_session")),
             "product_search": _write(kept_searches, os.path.join(out_dir, "product_search")),
             "scraped_product": _write(kept_offers, os.path.join(out_dir, "scraped_product"))}
    paths["report"] = _write(retention_sweep(spark, tables_dir, as_of, ttl), os.path.join(out_dir, "retention_report"))
    return paths


def cascade_delete_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the surviving rows of each child table as its new snapshot."""
    t = {n: _t(spark, tables_dir, n) for n in (
        "product_search", "scraped_product", "profile", "tracked_product", "watchlist", "price_history")}
    kept = mnt.cascade_delete(t["product_search"], t["scraped_product"], t["profile"],
                              t["tracked_product"], t["watchlist"], t["price_history"])
    return {name: _write(df, os.path.join(out_dir, name)) for name, df in kept.items()}


def patch_watchlist_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    watchlist, outcomes = watch.patch_watchlist(_t(spark, tables_dir, "watch_command"),
                                                _t(spark, tables_dir, "watchlist"))
    return {"watchlist": _write(watchlist, os.path.join(out_dir, "watchlist")),
            "outcomes": _write(outcomes, os.path.join(out_dir, "watch_update_outcome"))}


def patch_profiles_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    profile, outcomes = acc.patch_profiles(_t(spark, tables_dir, "account_event"), _t(spark, tables_dir, "profile"))
    return {"profile": _write(profile, os.path.join(out_dir, "profile")),
            "outcomes": _write(outcomes, os.path.join(out_dir, "profile_update_outcome"))}


def watch_commands_job(spark: SparkSession, tables_dir: str, snapshot_root: str,
                       actions: tuple[str, ...] = ("track", "untrack", "remove", "update")) -> str:
    """Apply the command log and publish tracked_product, watchlist and price_history together."""
    tables = _command_tables(spark, tables_dir)
    result = watch.apply_commands(*tables, actions=actions)
    return watch.write_command_snapshot(spark, result, snapshot_root, products=tables[2], history=tables[4])
