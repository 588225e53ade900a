"""Repairs of conversations, which are made up for these tests, against edits applied turn by turn."""

import hashlib
import random

from pricetide.llm.conversation_repair import repaired

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def with_insertions(best):
    """``best`` maps the last role to (cost, edits, lines); each may be followed by empty turns."""
    for _ in range(3):
        for last, (cost, edits, lines) in list(best.items()):
            for role in FOLLOWS[last].replace("s", ""):
                option = cost + 5, edits + "I", [*lines, NAMES[role] + ":"]
                best[role] = min(best.get(role, option), option)
    return best


def model(rows):
    """The expected result for ``(turn, role, text)`` in order."""
    faults, seen, best = [], set(), with_insertions({"": (0, "", [])})
    for _, role, text in rows:
        fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else None if text.strip()[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        options = [(last, (cost + 2, edits + "D", lines)) for last, (cost, edits, lines) in best.items()]
        for last, (cost, edits, lines) in best.items() if fault in (None, "truncated") else []:
            cost += 5 if fault else 0
            options += [(role[0], (cost, edits + "K", [*lines, f"{role}:{text}"]))] if role[:1] and role[0] in FOLLOWS[last] else []
            options += [(new, (cost + 1, edits + "R", [*lines, f"{NAMES[new]}:{text}"])) for new in FOLLOWS[last].replace("s", "")]
        best = {}
        for last, option in options:
            best[last] = min(best.get(last, option), option)
        best = with_insertions(best)
    cost, edits, lines = min(best[last] for last in ("", "a") if last in best)
    numbers = [turn for turn, _, _ in rows if turn is not None]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_equal_edits_turn_by_turn(spark):
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "Why?", "No", " ", "", "Étrange !\n", "cut off mid"]
    lengths = [*[rng.randrange(1, 9) for _ in range(150)], 40, 64, 65, 600]
    made = {i: [(3 * k if k or i % 9 else None, rng.choice(roles), rng.choice(texts) + (f" {k}." if rng.random() < 0.6 else "")) for k in range(n)]
            for i, n in enumerate(lengths)}
    made[1000] = [(None, "user", "Long text. " * 20_000)]
    rows = [(i, *turn, "mine") for i, turns in made.items() for turn in turns]
    got = {r.conv_id: tuple(r)[1:] for r in repaired(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, number string")).collect()}
    assert got == {i: model(turns) for i, turns in made.items()}


def test_odd_rows_and_no_rows(spark):
    """NULLs count as a space, rows without a conversation go, and turns of one number are in the order of role and text."""
    table = spark.createDataFrame([(1, 2, None, "Hm."), (1, None, "user", None), (2, 0, "user", "Hi."), (2, 0, "assistant", "Oh."), (None, 0, "user", "Lost.")],
                                  "conv_id bigint, turn int, role string, text string")
    got = {r.conv_id: r for r in repaired(table).collect()}
    assert set(got) == {1, 2} and (got[1].blank, got[1].audit, got[1].cost) == (1, "DD", 4) and (got[2].illegal, got[2].audit, got[2].cost) == (0, "RR", 2)
    assert repaired(table.limit(0)).count() == 0
