"""Corpus operators on small made-up tables, against brute force."""

import json
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricetide.llm import sharding, vector_join
from pricetide.llm.components import connected_components
from pricetide.llm.tool_calls import linked_calls


def test_components_of_a_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()}
    assert all(found[i] == 0 for i in range(1, 41)) and all(found[i] == 100 for i in range(101, 130)) and 200 not in found


@pytest.mark.parametrize("rows", [4000, 7])
def test_vector_groups_equal_all_pairs(spark, monkeypatch, rows):
    """Made-up vectors: noisy copies, equal rows, and such that link with nothing.  Small cells give the same."""
    monkeypatch.setattr(vector_join, "CELL_ROWS", rows)
    monkeypatch.setattr(vector_join, "GROUP_ROWS", rows)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(15, 6))
    vectors = [(v + rng.normal(scale=0.05, size=6)).tolist() for v in base for _ in range(5)] + [base[0].tolist()] * 6
    table = [(i, v, i % 2) for i, v in enumerate(vectors)]
    table += [(500, None, 1), (501, [0.0] * 6, 1), (502, [float("nan")] + [1.0] * 5, 1), (503, vectors[0], None), (504, [], 0)]
    got = {r.vec_id: r for r in vector_join.near_vectors(spark.createDataFrame(table, "vec_id bigint, embedding array<double>, label int")).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(vectors)) % 2
    near = (units @ units.T >= 0.98) & (label[:, None] == label)
    group = np.arange(len(vectors))
    while (least := np.where(near, group[None, :], 10**9).min(axis=1)).tolist() != group.tolist():
        group = least
    for i in range(len(vectors)):
        assert (got[i].n_links, got[i].component_id) == (near[i].sum() - 1, group[i])
    assert all(got[i].n_links == 0 and got[i].kept for i in range(500, 505))


@pytest.mark.parametrize("n", [0, 1, 5, 1000])
def test_shards_hold_every_row_once(spark, scratch_dir, n):
    spark.range(n).selectExpr("id", "cast(null as string) text", "9 shard").write.parquet(f"{scratch_dir}/t")
    rows = sharding.uniform_shards(spark.read.parquet(f"{scratch_dir}/t"), 7).collect()
    assert sorted(r.id for r in rows) == list(range(n))
    for shard in range(7):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n // 7 + (shard < n % 7)))


def test_communication_matrix_sums():
    matrix = sharding.communication_matrix([50, 50, 3], [35, 34, 34], 1)
    assert [sum(line) for line in matrix] == [50, 50, 3] and [sum(c) for c in zip(*matrix)] == [35, 34, 34]
    rng = random.Random(0)
    draws = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(draws) - 6) < 0.15 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.4


def test_tool_calls_are_ordered_checked_and_canonical(spark):
    """The chat turns are made up for this test."""
    call = lambda i, name, args: {"id": i, "name": name, "arguments": args}
    said = lambda *calls: json.dumps({"tool_calls": calls})
    answer = lambda i, text: json.dumps({"tool_call_id": i, "content": text})
    turns = [(1, 0, "assistant", said(call("late", "f", {"x": 1, "after": "$early"}), call("early", "f", '{"x": 2.50}'))),
             (1, 1, "tool", answer("late", "L")), (1, 2, "tool", answer("early", "E")), (1, 2, "tool", answer("early", "E")),
             (1, 3, "tool", answer("ghost", "?")), (1, 4, "assistant", said(call("loop", "f", {"x": 1, "after": "$loop"}))),
             (1, 5, "assistant", said(call("bad", "f", {"x": "one"}), call("new", "g", {}), call("mute", "f", {"x": 3}))),
             (1, 6, "user", None), (2, 0, "assistant", "no json"), (None, 0, "assistant", said(call("early", "f", {"x": 1})))]
    tools = spark.createDataFrame([("f", "x", "number", True), ("f", "after", "string", False)], "name string, parameter string, type string, required boolean")
    rows = linked_calls(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"), tools).collect()
    found = {r.call_id: r for r in rows if r.conv_id == 1}
    assert {i: r.status for i, r in found.items()} == {"late": "ok", "early": "ok", "ghost": "no call", "loop": "cycle",
                                                       "bad": "invalid", "new": "invalid", "mute": "unanswered"}
    assert found["early"].position < found["late"].position
    assert found["early"].json == '{"arguments":{"x":2.5},"id":"early","name":"f","result":"E"}'
    assert found["bad"].errors == ["wrong type of x"] and len(rows) == 8


def test_repeated_identifiers_lose_no_call_and_no_result(spark):
    """Made-up chats that count their calls anew in each turn, and messages that belong to no chat."""
    call = lambda i, **args: json.dumps({"tool_calls": [{"id": i, "name": "f", "arguments": args}]})
    answer = lambda i, text: json.dumps({"tool_call_id": i, "content": text})
    turns = [(1, 0, "tool", answer("c", "early")), (1, 1, "assistant", call("c", x=1)), (1, 2, "tool", answer("c", "A")),
             (1, 3, "assistant", call("c", x=2)), (1, 3, "assistant", call("c", x=2)), (1, 4, "tool", answer("c", "B")), (1, 5, "tool", answer("c", "C")),
             (1, 6, "assistant", call("d", x="$c")), (1, 7, "assistant", call("e", x="$5 only")),
             (None, 1, "assistant", call("c", x=7)), (None, 1, "assistant", call("c", x=8)), (None, 2, "tool", answer("c", "whose?"))]
    tools = spark.createDataFrame([("f", "x", "integer", True)], "name string, parameter string, type string, required boolean")
    rows = linked_calls(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"), tools).collect()
    found = sorted((r.conv_id or 0, r.call_id, r.status, json.loads(r.json).get("result") or "", str(json.loads(r.json).get("arguments"))) for r in rows)
    assert found == [(0, "c", "no call", "whose?", "None"), (0, "c", "unanswered", "", "{'x': 7}"), (0, "c", "unanswered", "", "{'x': 8}"),
                     (1, "c", "no call", "early", "None"), (1, "c", "ok", "A", "{'x': 1}"), (1, "c", "ok", "B", "{'x': 2}"), (1, "c", "repeated result", "C", "None"),
                     (1, "d", "unanswered", "", "{'x': '$c'}"), (1, "e", "invalid", "", "{'x': '$5 only'}")]


def test_pivots_spare_comparisons(spark):
    """Vectors made up at random, which lie far from each other: cells meet only near the plane between them."""
    rng = np.random.default_rng(1)
    units = rng.normal(size=(2400, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    pivots = SimpleNamespace(value={(0, 64): units[:24]})
    cells = vector_join._cells(pivots, 0.2).func(pd.Series([0] * 2400), pd.Series(list(units)))
    rows = Counter((min(near[0], other), max(near[0], other), near[0]) for near in cells for other in near)
    pairs = sum(n * rows[a, b, b] if a != b else n * n / 2 for (a, b, home), n in rows.items() if home == a)
    assert pairs < 0.6 * 2400 ** 2 / 2
