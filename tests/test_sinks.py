"""Written outputs read back: CSV, JSON lines, appended observations and published snapshots."""

from __future__ import annotations

import csv
import glob
import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from pricetide.operators import watch
from pricetide.operators.maintenance import current_snapshot
from pricetide.plans import exports, importing, search
from pricetide.schemas import TABLE_SCHEMAS
from pricetide.sources.tables import SchemaMismatch, conform_table, load_table
from tests.conftest import data_dir


def test_watchlist_csv_reads_back(spark, tables_dir, scratch_dir):
    path = exports.export_watchlist_csv_job(spark, tables_dir, scratch_dir)
    rows = {(r["user_id"], r["rank"]): r for r in exports.export_watchlist_csv(spark, tables_dir).collect()}
    users = {uid for uid, _ in rows}
    folders = glob.glob(os.path.join(path, "user_id=*"))
    assert len(folders) == len(users)
    for folder in folders:
        files = glob.glob(os.path.join(folder, "*.csv"))
        assert len(files) == 1
        uid = int(folder.rsplit("=", 1)[1])
        with open(files[0], newline="", encoding="utf-8") as fh:
            read = list(csv.reader(fh))
        assert tuple(read[0]) == exports.CSV_HEADER
        for rank, cells in enumerate(read[1:], start=1):
            r = rows[(uid, rank)]
            assert cells == [r["product_name"], r["latest_price"], r["target_price"], r["notify"],
                             r["source"], r["rating"]]


def test_csv_quotes_odd_names(spark, scratch_dir):
    # Made-up names holding quotes, commas and a line break.
    rows = spark.createDataFrame(
        [(1, 1, 'Say "hi", ok', "1499.5", "", "true", "x.example", ""),
         (1, 2, "two\nlines", "145000", "10", "", "y.example", "")],
        "user_id long, rank int, product_name string, latest_price string, target_price string,"
        " notify string, source string, rating string")
    exports.write_watchlist_csv(rows, os.path.join(scratch_dir, "csv"))
    (path,) = glob.glob(os.path.join(scratch_dir, "csv", "user_id=1", "*.csv"))
    with open(path, newline="", encoding="utf-8") as fh:
        read = list(csv.reader(fh))
    assert read[1][0] == 'Say "hi", ok' and read[2][0] == "two\nlines"
    assert read[1][1:3] == ["1499.5", ""]


def test_shortest_numeral(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(Decimal("145000.00"),), (Decimal("1499.50"),), (Decimal("1499.99"),),
                                (Decimal("0.00"),), (None,)], "v decimal(10,2)")
    assert [r[0] for r in df.select(exports.shortest_numeral(F.col("v"))).collect()] == [
        "145000", "1499.5", "1499.99", "", ""]


def test_results_json_lines(spark, tables_dir, scratch_dir):
    path = exports.export_results_json_job(spark, tables_dir, scratch_dir)
    objects = [json.loads(line) for f in glob.glob(os.path.join(path, "part-*")) for line in open(f)]
    stored = pq.read_table(os.path.join(tables_dir, "scraped_product.parquet")).to_pylist()
    assert len(objects) == len(stored)
    assert all(set(o) == {"product_name", "rating", "price", "description", "product_link", "image_url"}
               for o in objects)
    want = sorted((r["name"] or "", r["link"] or "") for r in stored)
    assert sorted((o["product_name"] or "", o["product_link"] or "") for o in objects) == want


def test_command_snapshot_published_together(spark, tables_dir, scratch_dir):
    tables = [load_table(spark, tables_dir, n) for n in
              ("watch_command", "profile", "tracked_product", "watchlist", "price_history")]
    result = watch.apply_commands(*tables, actions=("track",))
    root = os.path.join(scratch_dir, "snapshots")
    base = watch.write_command_snapshot(spark, result, root, products=tables[2], history=tables[4])
    assert current_snapshot(spark, root) == base
    for name in ("tracked_product", "watchlist", "price_history"):
        assert load_table(spark, base, name).columns == TABLE_SCHEMAS[name].names
    new_products = load_table(spark, base, "tracked_product")
    links = [r[0] for r in new_products.select("product_link").collect()]
    assert len(links) == len(set(links))
    ids = [r[0] for r in new_products.select("tracked_product_id").collect()]
    assert len(ids) == len(set(ids))


def test_load_table_refuses_other_types(spark, scratch_dir):
    bad = spark.createDataFrame([(1, 2, "9.99", None, None)],
                                "price_history_id long, tracked_product_id long, price string,"
                                " discount decimal(10,2), recorded_at timestamp_ntz")
    bad.write.parquet(os.path.join(scratch_dir, "price_history.parquet"))
    with pytest.raises(SchemaMismatch, match="price_history.*price"):
        load_table(spark, scratch_dir, "price_history")


def test_conform_fills_added_columns(spark, tables_dir):
    current = load_table(spark, tables_dir, "watchlist")
    old = current.drop("target_price", "notify")
    conformed = conform_table(old, "watchlist")
    assert conformed.schema == TABLE_SCHEMAS["watchlist"] or \
        [f.dataType for f in conformed.schema] == [f.dataType for f in TABLE_SCHEMAS["watchlist"]]
    assert conformed.filter("target_price IS NOT NULL OR notify").count() == 0
    assert sorted(map(tuple, conform_table(current, "watchlist").collect())) == sorted(map(tuple, current.collect()))
    sessions = conform_table(load_table(spark, tables_dir, "user_session").drop("expired_at"), "user_session")
    assert sessions.filter("expired_at = TIMESTAMP_NTZ'2026-12-08 00:00:00'").count() == sessions.count()


def test_maintenance_jobs_write_snapshots(spark, tables_dir, scratch_dir):
    from pricetide.plans import accounts, search
    paths = accounts.retention_sweep_job(spark, tables_dir, scratch_dir)
    report = {r["table_name"]: (r["kept"], r["removed"]) for r in spark.read.parquet(paths["report"]).collect()}
    for name in ("user_session", "product_search", "scraped_product"):
        assert spark.read.parquet(paths[name]).count() == report[name][0]
    paths = accounts.merge_accounts_job(spark, tables_dir, scratch_dir)
    merged = spark.read.parquet(paths["profile"])
    names = [r[0] for r in merged.select("username").collect()]
    assert len(names) == len(set(names))
    paths = search.store_offers_job(spark, tables_dir, scratch_dir)
    stored = spark.read.parquet(paths["product_search"])
    keys = stored.count()
    assert keys == search.cache_misses(spark, tables_dir).select("term", "filters", "page_number").distinct().count()
    offers = spark.read.parquet(paths["scraped_product"])
    assert offers.select("scraped_product_id").distinct().count() == offers.count()
    search.store_offers_job(spark, tables_dir, scratch_dir)
    assert spark.read.parquet(paths["product_search"]).count() == keys
    assert spark.read.parquet(paths["scraped_product"]).count() == offers.count()


def test_offers_survive_a_stop_between_writes(spark, tables_dir, scratch_dir):
    from pricetide.plans import search
    whole = search.store_offers_job(spark, tables_dir, os.path.join(scratch_dir, "whole"))
    stopped = os.path.join(scratch_dir, "stopped")  # holds what a run has written before it stops
    spark.read.parquet(whole["scraped_product"]).write.parquet(os.path.join(stopped, "scraped_product"))
    again = search.store_offers_job(spark, tables_dir, stopped)
    for name in whole:
        assert spark.read.parquet(again[name]).count() == spark.read.parquet(whole[name]).count() > 0


def test_validated_offers_written_apart(spark, tables_dir, scratch_dir):
    from pricetide.plans import search as search_jobs
    paths = search_jobs.validate_offers_job(spark, tables_dir, scratch_dir)
    outcomes = search_jobs.validate_offers(spark, tables_dir)
    assert spark.read.parquet(paths["good"]).count() == outcomes.filter("good").count()
    rejects = spark.read.parquet(paths["rejects"])
    assert rejects.count() == outcomes.filter("NOT good").count()
    assert rejects.filter("reject_reason IS NULL").count() == 0


def test_every_request_is_answered_rejected_or_planned(spark, tables_dir, scratch_dir):
    paths = search.search_offers_job(spark, tables_dir, scratch_dir)
    answers, rejects, plan = (spark.read.parquet(paths[name]) for name in ("search_answer", "search_reject", "fetch_plan"))
    requests = search.normalize_requests(spark, tables_dir)
    answered = {r[0] for r in answers.select("request_id").distinct().collect()}
    assert {(r.request_id, r.reason) for r in rejects.collect()} == {(r.request_id, "unknown_sort_mode") for r in requests.where("not valid").collect()}
    missed = search.cache_misses(spark, tables_dir).collect()
    planned = {(r.term, r.filters, r.page_number) for r in plan.collect()}
    keys = {r.request_id: (r.term, r.filters, r.page_number) for r in missed}
    assert planned and planned <= set(keys.values())
    assert not {i for i in answered if keys.get(i) in planned}
    assert plan.count() == len(planned) * load_table(spark, tables_dir, "store_source").count()
    assert load_table(spark, tables_dir, "search_request").count() == len(answered | {r.request_id for r in rejects.collect()} | set(keys))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_imported_tables_are_refused_nothing_again(spark, scratch_dir, scale):
    report = {r.table_name: (r.kept, r.refused) for r in importing.import_snapshot(spark, data_dir(scale)).collect()}
    paths = importing.import_snapshot_job(spark, data_dir(scale), scratch_dir)
    again = {r.table_name: (r.kept, r.refused) for r in importing.import_snapshot(spark, scratch_dir).collect()}
    assert again == {name: (kept, 0) for name, (kept, _) in report.items()}
    refused = spark.read.parquet(paths["import_quarantine"]).groupBy("table_name").count().collect()
    assert {r["table_name"]: r["count"] for r in refused} == {name: n for name, (_, n) in report.items() if n} and refused
