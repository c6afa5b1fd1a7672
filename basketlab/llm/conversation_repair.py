"""Repair conversations whose turns are missing, blank, repeated or out of order.

A well-formed conversation is an optional system turn followed by one or more
exchanges of a user turn and an assistant turn.  Each conversation gets the
cheapest edits that make it so: turns are deleted, given another role, or
inserted without text.

How much the rest of a conversation costs depends on the role that came last,
so it is a short vector of costs.  After taking off their minimum, only a few
dozen such vectors exist.  A table therefore holds, for every block of four
turns and every vector behind it, the vector before it.  Conversations are
processed from the end, a block per lookup, and only the vectors between
blocks are kept.  Afterwards each block is expanded again, backward from the
vector behind it, and its edits are read off forward; among equally cheap
edits this finds the ones that come first in alphabetical order.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK = 4

# Marks of a turn: to be deleted, or the role that it has (x: another one), in upper case if the text is cut off.
MARKS = "dsuaxSUAX"
DELETE, REROLE, INSERT, CUT_OFF = 3, 2, 2, 1

# What came last: nothing, the system, the user or the assistant; what may follow it; and what a new turn must be.
_KEEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_NEXT = (2, 2, 3, 2)
_ROLES = {2: "user", 3: "assistant"}
_LAST = (0, 4, 2, 0)  # costs at the end of a conversation: an exchange that has begun must be completed


def _before(mark: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from this turn on, given the costs ``after`` it."""
    costs = []
    for last in range(4):
        options = [DELETE + after[last]]
        if mark != "d":
            cut = CUT_OFF * mark.isupper()
            options.append(REROLE + cut + after[_NEXT[last]])
            if mark.lower() in _KEEPS[last]:
                options.append(cut + after[_KEEPS[last][mark.lower()]])
        costs.append(min(options))
    for _ in range(3):  # up to three turns are worth inserting before this one
        costs = [min(cost, INSERT + costs[_NEXT[last]]) for last, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=1)
def _tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All cost vectors without their minimum, and the vector before each turn and each block, with what it adds."""
    vectors, known = [_LAST], {_LAST: 0}
    rows = []
    for vector in vectors:  # grows while new vectors are found
        row = []
        for mark in MARKS:
            costs = _before(mark, vector)
            rest = tuple(c - min(costs) for c in costs)
            if rest not in known:
                known[rest] = len(vectors)
                vectors.append(rest)
            row.append((known[rest], min(costs)))
        rows.append(row)
    one = np.array(rows, dtype=np.int32)
    to, added = one[:, :, 0], one[:, :, 1]
    block_to, block_added = to, added
    for _ in range(BLOCK - 1):  # one more turn in front of every block
        block_added = (block_added[:, None, :] + added[block_to].transpose(0, 2, 1)).reshape(len(vectors), -1)
        block_to = to[block_to].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, to, added, block_to, block_added


@lru_cache(maxsize=1 << 16)
def _block_edits(marks: tuple[int, ...], behind: int, last: int) -> tuple[str, int]:
    """The edits of a few turns and the role that comes last after them, given the vector behind them."""
    vectors, to, added, _, _ = _tables()
    states = [behind]
    for mark in reversed(marks):
        states.append(int(to[states[-1], mark]))
    states.reverse()
    edits = ""
    for i, code in enumerate(marks):
        here, after = vectors[states[i]], vectors[states[i + 1]]
        extra = int(added[states[i + 1], code])
        mark, cut = MARKS[code].lower(), CUT_OFF * MARKS[code].isupper()
        while True:
            left = here[last] + extra
            if left == DELETE + after[last]:
                edits += "D"
            elif here[last] == INSERT + here[_NEXT[last]]:
                edits, last = edits + "I", _NEXT[last]
                continue
            elif mark in _KEEPS[last] and left == cut + after[_KEEPS[last][mark]]:
                edits, last = edits + "K", _KEEPS[last][mark]
            else:
                edits, last = edits + "R", _NEXT[last]
            break
    return edits, last


def cheapest_edits(marks: str) -> tuple[int, str]:
    """The least cost of repairing a conversation, and its edits in order.

    ``marks`` has one of ``MARKS`` per turn.  Edits are D (delete), I (insert
    before this turn, or at the end), K (keep) and R (give another role); of
    equally cheap ones the first in alphabetical order.
    """
    _, to, added, block_to, block_added = _tables()
    codes = [MARKS.index(m) for m in marks]
    whole = len(codes) // BLOCK * BLOCK
    state, cost = 0, 0
    for code in reversed(codes[whole:]):
        state, cost = int(to[state, code]), cost + int(added[state, code])
    behind = []  # the vector behind each whole block, the last block first
    for at in range(whole - BLOCK, -1, -BLOCK):
        behind.append(state)
        number = 0
        for code in codes[at : at + BLOCK]:
            number = number * len(MARKS) + code
        state, cost = int(block_to[state, number]), cost + int(block_added[state, number])
    cost += _tables()[0][state][0]
    edits, last = [], 0
    for k, state in enumerate(reversed(behind)):
        part, last = _block_edits(tuple(codes[k * BLOCK : (k + 1) * BLOCK]), state, last)
        edits.append(part)
    part, last = _block_edits(tuple(codes[whole:]), 0, last)
    return cost, "".join(edits) + part + "I" * (_LAST[last] // INSERT)


def _plan(marks: pa.Array) -> pa.Array:
    costs, audits = zip(*(cheapest_edits(m.as_py()) for m in marks)) if len(marks) else ((), ())
    return pa.StructArray.from_arrays([pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["cost", "audit"])


def _turns(audits: pa.Array) -> pa.Array:
    """The turns that remain after the edits: each one's number before them (NULL if new) and its role if that changes."""
    rows = []
    for audit in audits:
        turns, number = [], 0
        first = None  # where the first user turn stands
        for edit in audit.as_py():
            number += edit != "I"
            if edit != "D":
                turns.append({"number": None if edit == "I" else number, "role": None if edit == "K" else edit})
        # roles alternate and the last one is the assistant's
        first = len(turns) % 2
        for i, turn in enumerate(turns):
            if turn["role"]:
                turn["role"] = _ROLES[2 + (i - first) % 2]
        rows.append(turns)
    return pa.array(rows, pa.list_(pa.struct([("number", pa.int32()), ("role", pa.string())])))


def _texts(conversations: DataFrame) -> DataFrame:
    """Turns with their ``role`` and ``text``, NULLs being one space, and a ``digest`` of both."""
    turns = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    both = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    return turns.withColumn("digest", F.unhex(F.md5(both.cast("binary"))))


def marked_turns(conversations: DataFrame) -> DataFrame:
    """Every turn, without its text, with its ``number`` in its conversation (from 1), its first ``fault`` and its mark.

    Turns are ordered by ``turn``, missing ones first, then by role and by the
    beginning of the text.  A NULL role or text counts as one space.  Faults
    are ``blank`` (nothing but white space), ``duplicate`` (role and text of an
    earlier turn) and ``truncated`` (no full stop, exclamation or question mark
    at the end).  Only digests of the texts are sorted and sent around.
    """
    written = F.rtrim("text", F.lit(WHITE_SPACE))
    end = F.when(written == "", "blank").when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated")
    turns = _texts(conversations).select("conv_id", "turn", "role", F.left("text", F.lit(16)).alias("begins"), "digest", end.alias("end"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "begins", "digest")
    alike = Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn"))
    fault = F.when(F.col("end") == "blank", "blank").when(F.row_number().over(alike) > 1, "duplicate").otherwise(F.col("end"))
    initial = F.substring("role", 1, 1)
    mark = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(mark)).otherwise(mark)
    return turns.withColumn("fault", fault).select(
        "conv_id", "turn", "role", "digest", "fault",
        mark.alias("mark"),
        F.row_number().over(in_order).alias("number"),
        F.concat(F.lag(initial).over(in_order), initial).alias("follows"),
        F.lag("turn").over(in_order).alias("turn_before"),
    )


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and its cost for each conversation of ``marked_turns``.

    Columns: ``conv_id``; ``gaps`` (turn numbers missing between the first and
    the last); ``blank``, ``duplicate`` and ``truncated`` turns; ``illegal``
    successions of roles; ``cost``; and ``audit``, one letter per edit as in
    ``cheapest_edits``.  A conversation takes one task, which holds one
    character for each of its turns.
    """
    new = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    counted = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("follows").isin("su", "ua", "au")).alias("illegal"),
        F.expr("listagg(mark, '') WITHIN GROUP (ORDER BY number)").alias("marks"),
    )
    plans = counted.withColumn("plan", F.arrow_udf(_plan, "cost long, audit string")("marks"))
    return plans.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.audit")


def repaired_turns(conversations: DataFrame, turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text)``: the conversations after the edits of ``repair_plans``.

    ``turns`` are the ``marked_turns`` that the plans were made for.  Turns keep
    their texts; inserted ones have none.  A conversation of which nothing
    remains has no rows.  Texts are joined with their edits turn by turn, so a
    long conversation is spread over many tasks.
    """
    remaining = F.arrow_udf(_turns, "array<struct<number: int, role: string>>")("audit")
    edited = plans.select("conv_id", F.posexplode(remaining).alias("position", "to"))
    edited = edited.select("conv_id", "position", F.col("to.number").alias("number"), F.col("to.role").alias("new_role"))
    edited = edited.join(turns.select("conv_id", "number", "role", "digest"), ["conv_id", "number"], "left")
    # of turns with equal role and text only one remains, so any of their texts will do
    texts = _texts(conversations).select("conv_id", "digest", "text").dropDuplicates(["conv_id", "digest"])
    joined = edited.join(texts, ["conv_id", "digest"], "left")
    return joined.select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
