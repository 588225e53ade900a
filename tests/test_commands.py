"""Set-based command jobs against one-at-a-time models on the sample tables."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from pricetide.operators.watch import with_fold
from pricetide.plans import accounts
from tests import sequential_model as model
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    return data_dir(request.param)


def _records(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _nan_free(v):
    return None if isinstance(v, float) and math.isnan(v) else v


@pytest.fixture(scope="module")
def watch_state(tables_dir):
    profile_ids = {r["user_id"] for r in _records(tables_dir, "profile")}
    products = {r["tracked_product_id"]: r["product_link"] for r in _records(tables_dir, "tracked_product")}
    watchlist = {(r["user_id"], r["tracked_product_id"]): (r["target_price"], r["notify"])
                 for r in _records(tables_dir, "watchlist")}
    commands = _records(tables_dir, "watch_command")
    return commands, profile_ids, products, watchlist


@pytest.mark.parametrize("job,actions", [
    ("apply_tracks", ("track",)),
    ("apply_untracks", ("untrack", "remove")),
])
def test_command_outcomes_equal_one_at_a_time(spark, tables_dir, watch_state, job, actions):
    commands, profile_ids, products, watchlist = watch_state
    want, _ = model.replay_watch(commands, profile_ids, products, watchlist, actions)
    got = {r["seq"]: r for r in getattr(accounts, job)(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for seq, (status, deleted) in want.items():
        assert got[seq]["status"] == status, seq
        if deleted is not None:
            assert got[seq]["product_deleted"] == deleted, seq


def test_replay_equals_one_at_a_time(spark, tables_dir, watch_state):
    commands, profile_ids, products, watchlist = watch_state
    _, want = model.replay_watch(commands, profile_ids, products, watchlist,
                                 ("track", "untrack", "remove", "update"))
    rows = accounts.replay_watch_commands(spark, tables_dir).collect()
    got = {(r["user_id"], r["product_link"]): (r["target_price"], r["notify"]) for r in rows}
    assert len(rows) == len(got)
    assert got == want


def test_patch_watchlist_equals_one_at_a_time(spark, tables_dir, watch_state):
    commands, profile_ids, products, watchlist = watch_state
    _, want = model.replay_watch(commands, profile_ids, products, watchlist, ("update",))
    rows = accounts.patch_watchlist(spark, tables_dir).collect()
    got = {(r["user_id"], products[r["tracked_product_id"]]): (r["target_price"], r["notify"])
           for r in rows}
    assert got == want


def test_sessions_and_signups_equal_one_at_a_time(spark, tables_dir):
    events = _records(tables_dir, "account_event")
    names = [r["username"] for r in _records(tables_dir, "profile")]
    accepted, sessions = model.replay_sessions(events, names)
    got_acc = {r["username"]: (r["full_name"], r["created_at"])
               for r in accounts.merge_accounts(spark, tables_dir).collect()}
    assert got_acc == accepted
    got_sessions = {r["session_id"]: (r["username"], r["created_at"], r["expired_at"])
                    for r in accounts.current_sessions(spark, tables_dir).collect()}
    assert got_sessions == sessions


def test_patch_profiles_equals_one_at_a_time(spark, tables_dir):
    events = sorted({e["seq"]: e for e in _records(tables_dir, "account_event")}.values(),
                    key=lambda e: e["seq"])
    profiles = {r["user_id"]: dict(r) for r in _records(tables_dir, "profile")}
    for e in events:
        if e["action"] != "profile_update":
            continue
        fields = {k: e[k] for k in ("full_name", "email", "phone_number")}
        if all(v is None for v in fields.values()) or e["user_id"] not in profiles:
            continue
        for k, v in fields.items():
            if v is not None:
                profiles[e["user_id"]][k] = v.strip()
    got = {r["user_id"]: r.asDict() for r in accounts.patch_profiles(spark, tables_dir).collect()}
    assert got == profiles


def test_large_ids_keep_every_digit(spark):
    """Ids above 2**53 pass through the fold unchanged, also beside NULLs."""
    import pandas as pd

    from pricetide.operators.watch import FOLD_OUT, _frame

    large = 2**62 + 12345
    frame = _frame([{"kind": "dropped", "link": "x", "tracked_product_id": large}, {"kind": "outcome", "link": "x", "seq": 1}])
    rows = spark.range(0, 1, 1, 1).mapInPandas(lambda batches: iter([frame]), FOLD_OUT).collect()
    assert [r["tracked_product_id"] for r in rows] == [large, None]


def test_log_of_a_product_that_stays_is_split_by_user(spark):
    """Made-up commands on three products: user 9 watches the first and sends nothing, users 1 and 2 may both leave the second."""
    row = lambda link, seq, action, user, watchers, watching: (link, seq, action, user, watchers, watching)
    rows = [row("stays", 1, "untrack", 1, 2, True), row("stays", 2, "track", 2, 2, False), row("stays", 3, "track", 1, 2, True),
            row("may go", 4, "untrack", 1, 2, True), row("may go", 5, "remove", 2, 2, True), row("may go", 6, "track", 3, 2, False),
            row("new", 7, "track", 1, 0, False), row("new", 8, "track", 2, 0, False)]
    prepared = spark.createDataFrame(rows, "link string, seq long, action string, user_id long, init_watchers long, init_watch boolean")
    folds = {}
    for r in with_fold(prepared).collect():
        folds.setdefault(r.fold, set()).add(r.seq)
    assert sorted(map(sorted, folds.values())) == [[1, 3], [2], [4, 5, 6], [7, 8]]
