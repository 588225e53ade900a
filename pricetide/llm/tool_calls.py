"""Tool calls of chat transcripts linked with their results, checked and ordered.

Calls and results are matched by identifier in a hash join.  A call may use the
result of another one by naming it (an argument ``"$<call id>"``), so calls are put
in an order in which each follows those that it needs.  Arguments are checked
against the tools' declared parameters, and every linked call becomes one line of
canonical JSON: sorted keys, no spare white space, one spelling for each number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.operators.ranking import row_number_within
from pricetide.session import stored

CALLS = "tool_calls array<struct<id string, name string, arguments string>>"
RESULT = "tool_call_id string, content string"


def _calls(messages: DataFrame) -> DataFrame:
    """Every call, with ``nth`` to tell those of one identifier apart; only repeated messages are dropped."""
    own_id = F.concat_ws("/", F.lit("?"), "turn", "place")  # a call without an identifier links with nothing
    rows = messages.where("role = 'assistant'") \
        .select("conv", "conv_id", "turn", F.posexplode(F.from_json("text", CALLS)["tool_calls"]).alias("place", "call")) \
        .where("call IS NOT NULL").distinct() \
        .select("conv", F.coalesce("call.id", own_id).alias("id"), "conv_id", "turn", "place", "call.name", "call.arguments")
    order = Window.partitionBy("conv", "id").orderBy("turn", "place", "name", "arguments")
    return rows.withColumn("nth", F.row_number().over(order))


def _with_nearest(mentions: DataFrame, calls: DataFrame) -> DataFrame:
    """``mentions`` of an identifier (``conv``, ``id``, ``turn``) with ``nth``, the last such call up to their turn; 0 if none."""
    events = calls.select("conv", "id", "turn", F.lit(0).alias("kind"), F.lit(None).cast(mentions.select(F.struct("*")).schema[0].dataType).alias("mention")) \
        .union(mentions.select("conv", "id", "turn", F.lit(1), F.struct("*")))
    until = Window.partitionBy("conv", "id").orderBy("turn", "kind")
    return events.withColumn("nth", F.count_if(F.col("kind") == 0).over(until).cast("int")).where("kind = 1").select("mention.*", "nth")


def _results(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Every result with the call that it answers; of several for one call, the first is number 1."""
    rows = messages.where("role = 'tool'").select("conv", "conv_id", "turn", F.from_json("text", RESULT).alias("r")) \
        .where("r.tool_call_id IS NOT NULL").distinct().select("conv", "conv_id", "turn", F.col("r.tool_call_id").alias("id"), "r.content")
    order = Window.partitionBy("conv", "id", "nth").orderBy("turn", "content")
    return _with_nearest(rows, calls).withColumn("number", F.row_number().over(order)) \
        .select("conv", "id", F.when((F.col("nth") > 0) & (F.col("number") == 1), F.col("nth")).alias("nth"), (F.col("nth") > 0).alias("answered"),
                F.col("conv_id").alias("r_conv_id"), F.col("turn").alias("r_turn"), "content")


def _needs(calls: DataFrame) -> DataFrame:
    """Which call needs which: the nearest with the identifier up to its turn, else the first one after."""
    named = F.array_distinct(F.regexp_extract_all("canonical", F.lit(r'"\$([^"\\]+)"'), F.lit(1)))
    rows = calls.select("conv", "turn", F.col("id").alias("by"), F.col("nth").alias("by_nth"), F.explode(named).alias("id"))
    found = _with_nearest(rows, calls).withColumn("nth", F.greatest("nth", F.lit(1)))
    return found.join(calls.select("conv", "id", "nth"), ["conv", "id", "nth"]) \
        .select("conv", F.col("by").alias("id"), F.col("by_nth").alias("nth"), F.col("id").alias("need"), F.col("nth").alias("need_nth"))


def _levels(needs: DataFrame) -> DataFrame:
    """``level`` of every call that needs others: one more than the highest of those; NULL on or behind a cycle.

    Each round places all calls whose needs are placed, so the rounds number as
    many as the longest chain of needs.
    """
    call, rounds, waiting = ["conv", "id", "nth"], [], needs
    placed = needs.select("conv", F.col("need").alias("id"), F.col("need_nth").alias("nth")).distinct().join(needs, call, "left_anti")
    while True:
        left = stored(waiting.join(placed.toDF("conv", "need", "need_nth"), ["conv", "need", "need_nth"], "left_anti"))
        placed = stored(waiting.select(*call).distinct().join(left, call, "left_anti"))
        if placed.isEmpty():
            break
        rounds.append(placed.withColumn("level", F.lit(len(rounds) + 1)))
        waiting = left
    rounds.append(waiting.select(*call).distinct().withColumn("level", F.lit(None).cast("int")))
    return reduce(DataFrame.unionByName, rounds)


def _kind(value: Column) -> Column:
    """The JSON type of a VARIANT."""
    found = F.regexp_extract(F.schema_of_variant(value), r"^\w+", 0)
    names = {"BIGINT": "integer", "STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object",
             "VOID": "null"}
    return F.coalesce(F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[found], F.lit("number"))


def _errors() -> Column:
    """What is wrong with the arguments ``given`` to a tool that declares ``parameters``.

    The name of another call stands for its result, whose type isn't known before.
    """
    wrong = F.transform(F.map_entries("given"), lambda e: F.when(
        ~F.map_contains_key("parameters", e["key"]), F.concat(F.lit("unexpected "), e["key"])).when(
        F.coalesce(F.array_contains("needs", F.regexp_extract(F.try_variant_get(e["value"], "$", "string"), r"^\$(.+)$", 1)), F.lit(False)), None).when(
        (F.col("parameters")[e["key"]]["type"] != _kind(e["value"]))
        & ~((F.col("parameters")[e["key"]]["type"] == "number") & (_kind(e["value"]) == "integer")),
        F.concat(F.lit("wrong type of "), e["key"])))
    missing = F.transform(F.filter(F.map_entries("parameters"), lambda e: e["value"]["required"]
                                   & ~F.map_contains_key("given", e["key"])),
                          lambda e: F.concat(F.lit("missing "), e["key"]))
    return F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool"))) \
        .when(F.col("given").isNull(), F.array(F.lit("arguments are no JSON object"))) \
        .otherwise(F.sort_array(F.array_compact(F.concat(wrong, missing))))


def linked_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each tool call, and for each result without a call.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  An assistant's
    text may be ``{"tool_calls": [{"id", "name", "arguments"}]}``, with the arguments
    as an object or as its text; a tool's is ``{"tool_call_id", "content"}``.  Other
    texts, NULLs and broken JSON hold no call.  ``tools`` has a row for each
    parameter: ``name``, ``parameter``, ``type`` (a JSON type) and ``required``; a
    tool without parameters has one row with a NULL parameter.

    Returns ``conv_id``, ``position`` (from 1, in an order in which calls follow
    those they need), ``call_id``, ``name``, ``status``, ``errors`` and ``json``.
    ``status`` is ``ok``, ``invalid`` (see ``errors``), ``unanswered``, ``cycle`` (it needs
    itself in the end), ``no call`` (a result before any call with its identifier)
    or ``repeated result`` (a further one for the same call); the first that applies
    in the order cycle, invalid, unanswered.

    Identifiers may be used again: a result belongs to the last call with its
    identifier up to its turn, and so does a name in an argument.  Exactly repeated
    messages count once.  A message without a ``conv_id`` is a conversation of its own.
    """
    alone = F.concat(F.lit("?"), F.sha2(F.concat_ws("/", F.coalesce(F.col("turn").cast("string"), F.lit("")), "role", "text"), 256))
    rows = messages.select(F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), alone).alias("conv"), "conv_id", "turn", "role", "text")
    declared = tools.groupBy("name").agg(F.map_from_entries(F.array_compact(F.collect_set(
        F.when(F.col("parameter").isNotNull(), F.struct("parameter", F.struct("type", "required")))))).alias("parameters"))
    call = ["conv", "id", "nth"]
    calls = stored(_calls(rows).withColumn("canonical", F.to_json(F.try_parse_json("arguments"))))
    needs = stored(_needs(calls))
    linked = calls.withColumn("is_call", F.lit(True)).join(needs.groupBy(*call).agg(F.collect_set("need").alias("needs")), call, "left") \
        .join(_levels(needs).withColumn("late", F.lit(True)), call, "left") \
        .join(_results(rows, calls), call, "full").join(declared, "name", "left") \
        .withColumn("given", F.from_json("canonical", "map<string, variant>")) \
        .withColumn("errors", F.when(F.col("is_call"), _errors()).otherwise(F.array().cast("array<string>"))) \
        .withColumn("status", F.when(F.col("is_call").isNull(), F.when(F.col("answered"), "repeated result").otherwise("no call"))
                    .when(F.col("late") & F.col("level").isNull(), "cycle")
                    .when(F.size("errors") > 0, "invalid")
                    .when(F.col("answered").isNull(), "unanswered").otherwise("ok")) \
        .withColumn("json", F.to_json(F.struct(F.try_parse_json("canonical").alias("arguments"), F.col("id"), F.col("name"),
                                               F.col("content").alias("result")))) \
        .select("conv", F.coalesce("conv_id", "r_conv_id").alias("conv_id"), F.col("id").alias("call_id"), "name", "status",
                "errors", "json", F.when(F.col("late"), F.col("level")).when(F.col("is_call"), 0).alias("level"),
                F.coalesce("turn", "r_turn").alias("turn"), F.coalesce("place", F.lit(-1)).alias("place"))
    order = [F.col("level").asc_nulls_last(), F.col("turn").asc_nulls_last(), F.col("place").asc(), F.col("call_id").asc(), F.col("json").asc()]
    return row_number_within(linked, ["conv"], order, "position") \
        .select("conv_id", "position", "call_id", "name", "status", "errors", "json")
