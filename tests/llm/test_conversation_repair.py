"""Conversation repairs against a search over all edits."""

from __future__ import annotations

import random
import re
from functools import lru_cache

import pytest

from basketlab.llm.conversation_repair import MARKS, cheapest_edits, marked_turns, repair_plans, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def all_edits(marks):
    """The least ``(cost, edits)`` over every way to edit the turns into an optional s and pairs of u and a."""

    @lru_cache(maxsize=None)
    def best(i, written, inserted):
        ways = [(0, "")] if i == len(marks) and re.fullmatch("(s?(ua)+)?", written) else []

        def go(cost, edit, role, at, count=0):
            now = written + role
            if re.fullmatch("s?(ua)*u?", now):
                now = now if len(now) < 4 else now[:-2]  # a complete exchange more makes no difference
                rest = best(at, now, count)
                ways.append((cost + rest[0], edit + rest[1]))

        if inserted < 3:
            go(2, "I", "u", i, inserted + 1)
            go(2, "I", "a", i, inserted + 1)
        if i < len(marks):
            go(3, "D", "", i + 1)
            if marks[i] != "d":
                cut = marks[i].isupper()
                go(cut, "K", marks[i].lower(), i + 1)
                go(2 + cut, "R", "u", i + 1)
                go(2 + cut, "R", "a", i + 1)
        return min(ways, default=(10**6, ""))

    return best(0, "", 0)


def test_edits_equal_the_best_of_all(spark):
    rng = random.Random(2)
    cases = ["", *MARKS, *("".join(rng.choices(MARKS + "uaua", k=rng.randrange(2, 14))) for _ in range(1500))]
    for marks in cases:
        assert cheapest_edits(marks) == all_edits(marks), marks


def plain_report(rows):
    """Fault counts, cost, edits and repaired turns of one conversation, turn by turn."""
    rows = sorted(((t is not None, t or 0, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    seen, marks, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        written = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not written else "duplicate" if (role, text) in seen else "truncated" if written[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        marks += "d" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    known = [t for has, t, _, _ in rows if has]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = all_edits(marks)
    turns, left = [], list(rows)
    for edit in audit:
        row = left.pop(0) if edit != "I" else None
        if edit != "D":
            role = row[2] if edit == "K" else "user" if not turns or turns[-1][0][0] in "sa" else "assistant"
            turns.append((role, row[3] if row else ""))
    return (gaps, *faults.values(), illegal, cost, audit), turns


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats with missing values, repeated turns and blank or unfinished texts."""
    rng = random.Random(3)
    texts = ["Yes.", "No!", "And then", "", " \t", None, "Why?\n", "x" * 4000 + "."]
    rows = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 12)):
            role = rng.choice(["user", "assistant"] * 3 + ["system", None, "tool", ""])
            row = (conv, rng.choice([turn, turn, turn + 3, None]), role, rng.choice(texts) if rng.random() < 0.5 else f"{turn} fine.")
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def test_reports_and_repaired_turns(spark, conversations):
    table = spark.createDataFrame(conversations, SCHEMA).repartition(4)
    turns = marked_turns(table)
    plans = repair_plans(turns)
    repaired = {}
    for row in repaired_turns(table, turns, plans).orderBy("conv_id", "position").collect():
        repaired.setdefault(row.conv_id, []).append((row.role, row.text))
    found = {row.conv_id: tuple(row)[1:] for row in plans.collect()}
    for conv in range(150):
        report, texts = plain_report([row[1:] for row in conversations if row[0] == conv])
        assert (found[conv], repaired.get(conv, [])) == (report, texts)


def test_a_long_conversation_and_an_empty_table(spark):
    rows = [(1, i, "user" if i % 3 else "assistant", f"{i}.") for i in range(20_000)]
    turns = marked_turns(spark.createDataFrame(rows, SCHEMA))
    plan = repair_plans(turns).first()
    assert len(plan.audit) >= 20_000 and plan.gaps == 0 and plan.cost == 2 * sum(e in "IR" for e in plan.audit) + 3 * plan.audit.count("D")
    none = spark.createDataFrame([], SCHEMA)
    empty = marked_turns(none)
    assert repair_plans(empty).count() == 0 == repaired_turns(none, empty, repair_plans(empty)).count()
