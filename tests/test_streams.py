"""Streams fed in many small batches, out of order and with a restart, against the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from pricetide.operators import dashboard as dashboard_ops
from pricetide.operators.watch import apply_commands
from pricetide.plans import accounts, dashboard, search
from pricetide.sources.tables import load_table
from pricetide.streaming import common, prices, watch
from pricetide.streaming import dashboard as dashboard_stream
from pricetide.streaming import search as search_stream
from pricetide.streaming.common import read_sink, read_table_stream


def _split(tables_dir, name, out_dir, parts, shuffle_seed=None, sort_by=None, repeat_first=False):
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
    if sort_by:
        table = table.sort_by(sort_by)
    idx = list(range(table.num_rows))
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(idx)
    chunks = [idx[i::parts] if shuffle_seed is not None else idx[i * len(idx) // parts:(i + 1) * len(idx) // parts]
              for i in range(parts)]
    os.makedirs(out_dir, exist_ok=True)
    files = []
    for n, chunk in enumerate(chunks):
        path = os.path.join(out_dir, f"part-{n:03d}.parquet")
        pq.write_table(table.take(sorted(chunk) if shuffle_seed is None else chunk), path)
        files.append(path)
    if repeat_first:
        path = os.path.join(out_dir, f"part-{parts:03d}.parquet")
        pq.write_table(table.take(chunks[0]), path)
        files.append(path)
    return files


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _sequential_changes(tables_dir):
    rows = sorted(pq.read_table(os.path.join(tables_dir, "price_history.parquet")).to_pylist(),
                  key=lambda r: r["price_history_id"])
    state, out = {}, {}
    for r in rows:
        key = (r["recorded_at"] is None, r["recorded_at"] or 0, r["price_history_id"])
        last = state.get(r["tracked_product_id"])
        late = last is not None and last[0] > key
        out[r["price_history_id"]] = (last[1] if last else None, late)
        if not late:
            state[r["tracked_product_id"]] = (key, r["price"])
    return out


def test_change_stream_equals_one_at_a_time(spark, tables_dir, scratch_dir):
    parts = os.path.join(scratch_dir, "history")
    _split(tables_dir, "price_history", parts, 5, sort_by="price_history_id")
    folder = os.path.join(scratch_dir, "run")
    prices.start_change_stream(spark, read_table_stream(spark, parts, "price_history", 1, file_glob="*.parquet"), folder)
    got = {r["price_history_id"]: (r["old_price"], r["late"])
           for r in read_sink(spark, os.path.join(folder, "changes"), prices.CHANGE).collect()}
    assert got == _sequential_changes(tables_dir)


@pytest.mark.parametrize("ranges", [1, 9])
def test_running_latest_over_ranges_equals_one_at_a_time(spark, ranges):
    """One made-up product with most of a batch, late rows and NULL times; some products have earlier rows."""
    rng = random.Random(2)
    start = dt.datetime(2026, 11, 1)
    rows = [(i * 7, rng.choice([1, 1, 1, 2, 3]), Decimal(rng.randrange(9)), start + dt.timedelta(hours=i + rng.choice([0, 0, 0, -9])) if rng.random() < 0.98 else None)
            for i in range(1, 400)]
    table = spark.createDataFrame(rows, "price_history_id long, tracked_product_id long, price decimal(10,2), recorded_at timestamp_ntz")
    order = lambda row: (row[3] is None, row[3] or start, row[0])
    latest = {1: (3, 1, Decimal(5), start + dt.timedelta(hours=40))}
    carried = spark.createDataFrame([(p, (False, r[3], r[0], r[2])) for p, r in latest.items()], prices.LATEST)
    want = {}
    for row in rows:
        last = latest.get(row[1])
        want[row[0]] = (last[2] if last else None, last is not None and order(last) > order(row))
        latest[row[1]] = row if last is None or order(row) > order(last) else last
    assert {r.price_history_id: (r.old_price, r.late) for r in prices.pair_batch(table, carried, ranges).collect()} == want
    assert prices.pair_batch(table.limit(0), carried, ranges).count() == 0


def test_change_stream_with_files_read_together(spark, tables_dir, scratch_dir):
    parts = os.path.join(scratch_dir, "history")
    _split(tables_dir, "price_history", parts, 4, shuffle_seed=13)
    folder = os.path.join(scratch_dir, "run")
    prices.start_change_stream(spark, read_table_stream(spark, parts, "price_history", file_glob="*.parquet"), folder)
    got = {r["price_history_id"]: (r["old_price"], r["late"])
           for r in read_sink(spark, os.path.join(folder, "changes"), prices.CHANGE).collect()}
    assert got == _sequential_changes(tables_dir)


def test_feed_stream_with_late_rows_equals_batch(spark, tables_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(common, "COMPACT_EVERY", 2)
    parts = os.path.join(scratch_dir, "history")
    _split(tables_dir, "price_history", parts, 4, shuffle_seed=3)
    folder = os.path.join(scratch_dir, "run")
    prices.start_feed_stream(spark, read_table_stream(spark, parts, "price_history", 1, file_glob="*.parquet"),
                             load_table(spark, tables_dir, "watchlist"),
                             load_table(spark, tables_dir, "tracked_product"), folder)
    assert _rows(prices.current_feeds(spark, folder)) == _rows(dashboard.activity_feed(spark, tables_dir))


def test_stats_stream_is_current_after_every_stop(spark, tables_dir, scratch_dir, monkeypatch):
    """Shuffled files, one of them twice: the stats always equal those of the rows that have come."""
    monkeypatch.setattr(common, "COMPACT_EVERY", 2)
    staging, landing, folder = (os.path.join(scratch_dir, name) for name in ("staging", "landing", "run"))
    files = _split(tables_dir, "price_history", staging, 4, shuffle_seed=5, repeat_first=True)
    os.makedirs(landing)
    profile, watchlist = load_table(spark, tables_dir, "profile"), load_table(spark, tables_dir, "watchlist")
    for batch in (files[:1], files[1:]):
        for f in batch:
            shutil.copy(f, landing)
        dashboard_stream.start_stats_stream(spark, read_table_stream(spark, landing, "price_history", 1, file_glob="*.parquet"), watchlist, folder)
        seen = spark.read.parquet(landing).dropDuplicates(["price_history_id"])
        got = _rows(dashboard_stream.current_stats(spark, folder, profile, watchlist))
        assert got == _rows(dashboard_ops.dashboard_stats(profile, watchlist, seen)) and any(row[2] for row in got)
    assert got == _rows(dashboard.dashboard_stats(spark, tables_dir))


def test_watch_stream_out_of_order_equals_replay(spark, tables_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(common, "COMPACT_EVERY", 2)
    parts = os.path.join(scratch_dir, "commands")
    _split(tables_dir, "watch_command", parts, 4, shuffle_seed=11, repeat_first=True)
    folder = os.path.join(scratch_dir, "run")
    products = load_table(spark, tables_dir, "tracked_product")
    watchlist = load_table(spark, tables_dir, "watchlist")
    watch.start_watch_stream(spark, read_table_stream(spark, parts, "watch_command", 1, file_glob="*.parquet"),
                             load_table(spark, tables_dir, "profile"), products, watchlist, folder)
    got = _rows(watch.current_watchlist(spark, folder, products, watchlist))
    assert got == _rows(accounts.replay_watch_commands(spark, tables_dir))
    batch = apply_commands(load_table(spark, tables_dir, "watch_command"), load_table(spark, tables_dir, "profile"),
                           products, watchlist, load_table(spark, tables_dir, "price_history"))
    status = lambda df: {r["seq"]: (r["status"], r["product_deleted"]) for r in df.collect()}
    assert status(watch.command_outcomes(spark, folder)) == status(batch.outcomes)


def test_fetch_plan_stream_emits_each_key_once(spark, tables_dir, scratch_dir):
    parts = os.path.join(scratch_dir, "requests")
    _split(tables_dir, "search_request", parts, 4, shuffle_seed=5)
    folder = os.path.join(scratch_dir, "run")
    schema = search_stream.start_fetch_plan_stream(
        spark, read_table_stream(spark, parts, "search_request", 1, file_glob="*.parquet"),
        load_table(spark, tables_dir, "product_search"), load_table(spark, tables_dir, "scraped_product"),
        load_table(spark, tables_dir, "store_source"), folder)
    got = read_sink(spark, os.path.join(folder, "plan"), schema).drop("params")
    got_rows = [tuple(r) for r in got.collect()]
    assert len(got_rows) == len(set(got_rows))
    assert sorted(got_rows) == _rows(search.plan_fetches(spark, tables_dir).drop("params"))


@pytest.mark.parametrize("parts_count", [3])
def test_search_stream_equals_batch(spark, tables_dir, scratch_dir, parts_count):
    parts = os.path.join(scratch_dir, "requests")
    _split(tables_dir, "search_request", parts, parts_count, shuffle_seed=2)
    folder = os.path.join(scratch_dir, "run")
    static = [load_table(spark, tables_dir, n) for n in
              ("product_search", "scraped_product", "raw_page", "store_source")]
    search_stream.start_search_stream(spark, read_table_stream(spark, parts, "search_request", 1, file_glob="*.parquet"), *static, folder)
    batch = search.search_offers(spark, tables_dir)
    got = read_sink(spark, os.path.join(folder, "answers"), batch.schema)
    assert _rows(got.drop("product_search_id")) == _rows(batch.drop("product_search_id"))
    stored = spark.read.parquet(os.path.join(folder, "product_search"))
    keys = [tuple(r) for r in stored.select("searched_product_name", "filters", "page_number").collect()]
    assert len(keys) == len(set(keys))
    assert len(keys) == search.cache_misses(spark, tables_dir).select("term", "filters", "page_number") \
        .distinct().count()


def _land_in_two_runs(files, landing, start):
    """Land the first half of the files, run the stream, land the rest, run it again.

    Landing times increase with the file order, as files arriving one after
    another would have them.
    """
    os.makedirs(landing)
    t0 = 1_700_000_000
    for batch in (files[: len(files) // 2], files[len(files) // 2:]):
        for f in batch:
            target = os.path.join(landing, os.path.basename(f))
            shutil.copy(f, target)
            os.utime(target, (t0 + files.index(f), t0 + files.index(f)))
        start()


def test_watch_stream_restart_equals_replay(spark, tables_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(common, "COMPACT_EVERY", 3)
    files = _split(tables_dir, "watch_command", os.path.join(scratch_dir, "staging"), 6, shuffle_seed=4,
                   repeat_first=True)
    landing, folder = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "run")
    products = load_table(spark, tables_dir, "tracked_product")
    watchlist = load_table(spark, tables_dir, "watchlist")
    profile = load_table(spark, tables_dir, "profile")
    _land_in_two_runs(files, landing, lambda: watch.start_watch_stream(
        spark, read_table_stream(spark, landing, "watch_command", 1, file_glob="*.parquet"),
        profile, products, watchlist, folder))
    got = _rows(watch.current_watchlist(spark, folder, products, watchlist))
    assert got == _rows(accounts.replay_watch_commands(spark, tables_dir))


def test_feed_stream_restart_equals_batch(spark, tables_dir, scratch_dir):
    files = _split(tables_dir, "price_history", os.path.join(scratch_dir, "staging"), 4, shuffle_seed=9)
    landing, folder = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "run")
    watchlist = load_table(spark, tables_dir, "watchlist")
    products = load_table(spark, tables_dir, "tracked_product")
    _land_in_two_runs(files, landing, lambda: prices.start_feed_stream(
        spark, read_table_stream(spark, landing, "price_history", 1, file_glob="*.parquet"),
        watchlist, products, folder))
    assert _rows(prices.current_feeds(spark, folder)) == _rows(dashboard.activity_feed(spark, tables_dir))


def test_change_stream_restart_equals_one_at_a_time(spark, tables_dir, scratch_dir):
    files = _split(tables_dir, "price_history", os.path.join(scratch_dir, "staging"), 4,
                   sort_by="price_history_id")
    landing, folder = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "run")
    _land_in_two_runs(files, landing, lambda: prices.start_change_stream(
        spark, read_table_stream(spark, landing, "price_history", 1, file_glob="*.parquet"), folder))
    got = {r["price_history_id"]: (r["old_price"], r["late"])
           for r in read_sink(spark, os.path.join(folder, "changes"), prices.CHANGE).collect()}
    assert got == _sequential_changes(tables_dir)
