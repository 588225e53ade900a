"""Repair of conversations by weighted interval parsing.

A conversation is right if its roles are an optional system turn and then pairs of
user and assistant.  The grammar derives such a conversation from any other one:
a turn is kept, given another role or deleted, and turns are inserted, each at a
price.  It is in Chomsky normal form.  A symbol stands for a stretch of turns, by
the role before it and the last role after it; it is one edited turn, or two
symbols that meet in a role.  Symbols are closed under insertion on both sides.

CYK parsing fills a cell for each symbol and interval, from short intervals to
long ones, with the cheapest edits and, of equally cheap ones, the first in order.
Longer conversations are cut into intervals of ``WIDTH`` turns, which become the
turns of the next round.  So one of any length is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.operators.ranking import row_number_within
from pricetide.session import stored

WHITE = " \t\n\v\f\r"
WIDTH = 8
#: The roles that may follow each last role; "" is the start of a conversation.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Edits as they are noted: D deletes, K keeps; I and R insert or set a user, J and S an assistant.
INSERT, RENAME = {"u": "I", "a": "J"}, {"u": "R", "a": "S"}
PRICE = {"K": 0, "R": 1, "S": 1, "D": 2, "I": 5, "J": 5}
TRUNCATED = 5

Cells = dict[tuple[str, str], tuple[int, str]]


def _best(*options: Iterable) -> Cells:
    """The least (price, edits) of each symbol."""
    cells: Cells = {}
    for symbol, cell in (item for option in options for item in option):
        if symbol not in cells or cell < cells[symbol]:
            cells[symbol] = cell
    return cells


def _joined(left: Cells, right: Cells) -> Iterator:
    """All derivations of a symbol from one on the left and one on the right."""
    for (before, middle), (price, edits) in left.items():
        for after in NEXT:
            if found := right.get((middle, after)):
                yield (before, after), (price + found[0], edits + found[1])


def _turn(role: str, edit: str, price: int) -> Iterator:
    """One turn of ``role`` after an edit, wherever it may stand."""
    return (((before, role), (price, edit)) for before in NEXT if role in NEXT[before])


UNCHANGED: Cells = {(role, role): (0, "") for role in NEXT}
ONE_MORE = _best(UNCHANGED.items(), *[_turn(role, INSERT[role], PRICE["I"]) for role in "ua"])
INSERTED = _best(_joined(ONE_MORE, ONE_MORE))


@lru_cache(maxsize=None)
def turn_cells(code: str) -> Cells:
    """Cells of one turn, given as its role's initial; a capital means that its text is cut off, ``x`` that it must go."""
    extra = TRUNCATED if code.isupper() else 0
    edits = [(((role, role), (PRICE["D"], "D")) for role in NEXT)]
    if code != "x":
        edits += [_turn(role, RENAME[role], PRICE["R"] + extra) for role in "ua"] + [_turn(code.lower(), "K", extra)]
    return _best(_joined(_best(_joined(INSERTED, _best(*edits))), INSERTED))


def parsed(parts: list[Cells]) -> Cells:
    """Cells of the interval that ``parts`` make up, by way of all intervals within it."""
    chart = {(i, i + 1): cells for i, cells in enumerate(parts)}
    for length in range(2, len(parts) + 1):
        for start in range(len(parts) - length + 1):
            end = start + length
            chart[start, end] = _best(*[_joined(chart[start, cut], chart[cut, end]) for cut in range(start + 1, end)])
    return chart[0, len(parts)]


@lru_cache(maxsize=50_000)
def _parsed_turns(codes: str) -> str:
    return _written(parsed([turn_cells(code) for code in codes]))


def _written(cells: Cells) -> str:
    return " ".join(f"{before or '-'}{after or '-'}{price}{edits}" for (before, after), (price, edits) in cells.items())


def _read(text: str) -> Cells:
    """The cells that :func:`_written` gave: each two roles, a number, and edits."""
    cells = {}
    for item in text.split(" "):
        edits = item[2:].lstrip("0123456789")
        cells[item[0].strip("-"), item[1].strip("-")] = int(item[2:len(item) - len(edits)]), edits
    return cells


def parsed_turns(codes: Column) -> Column:
    """Cells of each interval, given as the codes of its turns."""
    return F.pandas_udf(lambda rows: rows.map(_parsed_turns), "string")(codes)


def parsed_parts(parts: Column) -> Column:
    """Cells of each interval, given as the cells of its parts in order."""
    return F.pandas_udf(lambda rows: rows.map(lambda row: _written(parsed([_read(part) for part in row]))), "string")(parts)


def judged(turns: DataFrame) -> DataFrame:
    """Every turn by number, role and the digest of its text, with what is wrong with it.

    Turns are in the order of ``turn``, NULL first, and of role and digest where it
    is equal.  A NULL role or text counts as a space.  Turns without a ``conv_id``
    belong to no conversation and are left out.
    """
    text = F.rtrim(F.coalesce("text", F.lit(" ")), F.lit(WHITE))
    facts = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), digest("text").alias("digest"),
        (text == "").alias("blank"), (~F.substring(text, -1, 1).isin(".", "!", "?")).alias("truncated"))
    numbered = row_number_within(facts, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("digest").asc()], "number", number_type="bigint")
    numbered = stored(numbered)
    first = numbered.groupBy("conv_id", "role", "digest").agg(F.min("number").alias("first"))
    before = numbered.select("conv_id", (F.col("number") + 1).alias("number"), F.substring("role", 1, 1).alias("before"))
    initial, fault = F.substring("role", 1, 1), F.when(F.col("blank"), "blank").when(F.col("number") > F.col("first"), "duplicate").when(F.col("truncated"), "truncated")
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return numbered.join(first, ["conv_id", "role", "digest"]).join(before, ["conv_id", "number"], "left") \
        .select("conv_id", "number", "turn", "role", "digest", fault.alias("fault"),
                (~F.concat("before", initial).isin("su", "ua", "au")).alias("illegal")) \
        .withColumn("code", F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))


def digest(text: str) -> Column:
    """What tells texts apart: SHA-256, so that turns can be compared without their texts."""
    return F.sha2(F.coalesce(text, F.lit(" ")), 256)


def cheapest_edits(judged: DataFrame) -> DataFrame:
    """``conv_id``, ``cost`` and ``edits`` of every conversation of :func:`judged`.

    Each round parses up to ``WIDTH`` neighbours into one interval.
    """
    part = lambda number: F.floor(F.col(number) / WIDTH).alias("number")
    spans = stored(judged.select("conv_id", (F.col("number") - 1).alias("at"), "code").groupBy("conv_id", part("at"))
                   .agg(F.array_sort(F.collect_list(F.struct("at", "code"))).alias("turns"))
                   .select("conv_id", "number", parsed_turns(F.array_join("turns.code", "")).alias("cells")))
    while not spans.where("number > 0").isEmpty():
        spans = stored(spans.groupBy("conv_id", part("number")).agg(F.array_sort(F.collect_list(F.struct(F.col("number").alias("at"), "cells"))).alias("parts"))
                       .select("conv_id", "number", parsed_parts(F.col("parts.cells")).alias("cells")))
    return spans.select("conv_id", F.explode(F.split("cells", " ")).alias("cell")).where("cell LIKE '--%' OR cell LIKE '-a%'") \
        .select("conv_id", F.regexp_extract("cell", r"(\d+)(.*)", 1).cast("bigint").alias("cost"), F.regexp_extract("cell", r"(\d+)(.*)", 2).alias("edits")) \
        .groupBy("conv_id").agg(F.min(F.struct("cost", "edits")).alias("best")).select("conv_id", "best.*")


def _hashed_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation's lines, which come in order and may span batches.

    A turn whose text was repeated comes once for each copy, and counts once.
    """
    current, last, sha = None, None, None
    for batch in batches:
        done = []
        for conv_id, number, lines in zip(batch["conv_id"], batch["number"], batch["lines"]):
            if (conv_id, number) == (current, last):
                continue
            last = number
            if conv_id != current:
                done += [] if sha is None else [(current, sha.hexdigest())]
                current, sha = conv_id, hashlib.sha256()
            else:
                sha.update(b"\n")
            sha.update(lines.encode())
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if sha is not None:
        yield pd.DataFrame([(current, sha.hexdigest())], columns=["conv_id", "repaired_sha256"])


def repaired_lines(turns: DataFrame, judged: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: ``lines`` of ``role:text`` by ``conv_id`` and ``number``.

    A row has the line of a turn that stays, after the lines of those inserted
    before it.  Texts join the edits by their digest, and only those that stay.
    """
    # Edits are cut behind each letter that belongs to a turn; what is left at the end are insertions.
    steps = edits.select("conv_id", F.posexplode(F.split("edits", "(?<=[DKRS])"))).where("col != '' AND col != 'D'") \
        .select("conv_id", (F.col("pos") + 1).cast("bigint").alias("number"), F.col("col").alias("step"))
    added = F.regexp_replace(F.regexp_replace(F.regexp_replace("step", "[DKRS]", ""), "I", "user:\n"), "J", "assistant:\n")
    plan = steps.join(judged.select("conv_id", "number", "role", "digest"), ["conv_id", "number"], "left") \
        .withColumn("edit", F.substring("step", -1, 1)).withColumn("added", added)
    stays = F.col("edit").isin("K", "R", "S")
    texts = turns.where("conv_id IS NOT NULL").select("conv_id", F.coalesce("role", F.lit(" ")).alias("role"), digest("text").alias("digest"), F.coalesce("text", F.lit(" ")).alias("text"))
    role = F.when(F.col("edit") == "R", "user").when(F.col("edit") == "S", "assistant").otherwise(F.col("role"))
    said = plan.where(stays).join(texts, ["conv_id", "role", "digest"]).select("conv_id", "number", F.concat("added", role, F.lit(":"), "text").alias("lines"))
    only_added = plan.where(~stays).select("conv_id", "number", F.expr("left(added, length(added) - 1)").alias("lines"))
    return said.unionByName(only_added)


def repaired(turns: DataFrame) -> DataFrame:
    """One row for each conversation with its faults, the cheapest repair and the hash of the result.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``gaps`` counts the
    numbers missing between the first and the last turn.
    """
    rows = stored(judged(turns))
    edits = stored(cheapest_edits(rows))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    summary = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"), F.count_if("illegal").alias("illegal"))
    lines = repaired_lines(turns, rows, edits)
    hashes = lines.repartition("conv_id").sortWithinPartitions("conv_id", "number").mapInPandas(_hashed_lines, "conv_id bigint, repaired_sha256 string")
    return summary.join(edits, "conv_id").join(hashes, "conv_id", "left") \
        .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.translate("edits", "JS", "IR").alias("audit"),
                F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
