"""Property tests on generated inputs: partitioning choices never change results, and
command batches equal one-at-a-time application.  All rows are generated for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricetide.operators import history, watch
from pricetide.operators.ranking import row_number_within
from pricetide.schemas import TABLE_SCHEMAS
from tests import sequential_model as model

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2026, 10, 1)

observation = st.tuples(
    st.integers(1, 4),                                        # product
    st.one_of(st.none(), st.integers(0, 24 * 60)),            # hours after T0, or no time
    st.integers(0, 500),                                      # price
)


@SETTINGS
@given(st.lists(observation, min_size=1, max_size=60))
def test_previous_price_does_not_depend_on_buckets(spark, rows):
    data = [(i + 1, p, Decimal(v), Decimal(0), None if h is None else T0 + dt.timedelta(hours=h))
            for i, (p, h, v) in enumerate(rows)]
    df = spark.createDataFrame(data, TABLE_SCHEMAS["price_history"])
    ordered = sorted(data, key=lambda r: (r[1], r[4] is None, r[4] or T0, r[0]))
    want, last = {}, {}
    for r in ordered:
        want[r[0]] = last.get(r[1])
        last[r[1]] = r[0]
    for hours in (1, 24, 24 * 365):
        got = {r[0]: r[1] for r in history.price_changes(df, bucket_hours=hours)
               .select("price_history_id", "prev_price_history_id").collect()}
        assert got == want, hours


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 5))), min_size=1, max_size=80),
       st.integers(1, 7))
def test_row_number_within_equals_window(spark, rows, partitions):
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(rows)], "g int, v int, id long")
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    got = row_number_within(df, ["g"], order, "r", partitions=partitions)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("int"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


command = st.tuples(
    st.sampled_from(["track", "untrack", "remove", "update"]),
    st.integers(1, 4),                                        # user (4 is unknown)
    st.integers(0, 3),                                        # link index / product id
    st.sampled_from(["10", "1,500", "N/A", "99.995", None]),  # typed price
    st.one_of(st.none(), st.sampled_from([Decimal("0"), Decimal("5.50")])),
    st.one_of(st.none(), st.booleans()),
)


@SETTINGS
@given(st.lists(command, min_size=1, max_size=25))
def test_command_log_equals_one_at_a_time(spark, cmds):
    links = [f"https://shop.example/p/{i}" for i in range(4)]
    products = {100: links[0], 101: links[1]}
    watches = {(1, 100): (None, False), (2, 100): (Decimal("3.00"), True), (3, 101): (None, None)}
    rows = []
    for seq, (action, user, k, price, target, notify) in enumerate(cmds, start=1):
        link = links[k] if action in ("track", "untrack") else None
        pid = 100 + k if action in ("remove", "update") else None
        rows.append((seq, action, user, link, f"Item {k}" if action == "track" else None,
                     price if action == "track" else None, pid,
                     target if action == "update" else None, notify if action == "update" else None,
                     T0 + dt.timedelta(minutes=seq)))
    commands = spark.createDataFrame(rows, TABLE_SCHEMAS["watch_command"])
    profile = spark.createDataFrame([(u, f"user{u}", None, None, None, None, None) for u in (1, 2, 3)],
                                    TABLE_SCHEMAS["profile"])
    prod_df = spark.createDataFrame([(i, link, f"Item {i}", None, T0) for i, link in products.items()],
                                    TABLE_SCHEMAS["tracked_product"])
    watch_df = spark.createDataFrame([(u, p, t, n) for (u, p), (t, n) in watches.items()],
                                     TABLE_SCHEMAS["watchlist"])
    hist = spark.createDataFrame([(1, 100, Decimal(1), Decimal(0), T0)], TABLE_SCHEMAS["price_history"])
    records = [dict(zip(TABLE_SCHEMAS["watch_command"].fieldNames(), r)) for r in rows]
    want_out, want_final = model.replay_watch(records, {1, 2, 3}, products, watches,
                                              ("track", "untrack", "remove", "update"))
    result = watch.apply_commands(commands, profile, prod_df, watch_df, hist)
    got_out = {r["seq"]: (r["status"], r["product_deleted"]) for r in result.outcomes.collect()}
    assert {s: v[0] for s, v in got_out.items()} == {s: v[0] for s, v in want_out.items()}
    for seq, (_, deleted) in want_out.items():
        if deleted is not None:
            assert got_out[seq][1] == deleted
    got_final = {(r["user_id"], r["product_link"]): (r["target_price"], r["notify"])
                 for r in watch.final_watchlist(result).collect()}
    assert got_final == want_final
    # A product removed with its history takes its observations along.
    kept_products = {r[0] for r in result.products.select("tracked_product_id").collect()}
    assert {r[0] for r in result.history.select("tracked_product_id").collect()} <= kept_products
