"""Repairing the structure of conversations at least cost.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn; only the first letter of a role counts.
Turns are kept, given another role, deleted or inserted, each at a price, and
the cheapest way for the whole conversation is taken.

One shuffle brings a conversation's turns together.  They are then read twice
in sorted order: from the last turn to the first, to find the best edit of each
turn for every state it may be reached in, and from the first to the last, to
apply the edits.  Only four costs or one state pass from one batch to the next,
and the choices found on the way back are two bytes a turn that Spark sorts, and
spills, with the rows.  So a conversation of any length takes little memory.

Defined results for unusual rows: a null role or text counts as empty; a null
turn number comes first; turns that share a number are ordered by role and text,
so that copies stand side by side; rows without ``conv_id`` form one
conversation; an empty table gives an empty result.  Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
_SPACE = " \t\n\x0b\f\r"

# What has been written so far: nothing, a system turn, a user turn last, an assistant turn last.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEPT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
#: The state after a new user or assistant turn, whichever may follow.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
#: Costs of closing a conversation in each state: a missing answer, or a missing pair, is inserted.
_CLOSING = (0, 2 * INSERT, INSERT, 0)

TURNS = """conv_id string, starts boolean, position long, edit string, role string, text string, cost long,
           gap long, blank boolean, duplicate boolean, truncated boolean, illegal boolean"""
SUMMARY = "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@cache
def best_edits(after: tuple[int, ...], initial: str, faulty: bool, truncated: bool) -> tuple[tuple[int, ...], int, int]:
    """The cheapest edits of one turn for each state, given the costs ``after`` it.

    Returns the costs from this turn on, less their minimum, that minimum, and the edits in
    four bits a state: the number of turns to insert before, then 0 to delete, 1 to keep or 2 to
    change the role.  Of equally cheap edits, those are taken whose initials come first.
    """
    extra, here = TRUNCATED * truncated, []
    for state in range(4):
        ways = [("D", DELETE + after[state])]
        if not faulty:
            if (state, initial) in _KEPT:
                ways.append(("K", extra + after[_KEPT[state, initial]]))
            ways.append(("R", REROLE + extra + after[_NEXT[state]]))
        here.append(ways)
    costs = [min(cost for _, cost in ways) for ways in here]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    edits = 0
    for start in range(4):
        state, inserted = start, 0
        while True:
            best = min([letter for letter, cost in here[state] if cost == costs[state]] + ["I"] * (INSERT + costs[_NEXT[state]] == costs[state]))
            if best != "I":
                break
            state, inserted = _NEXT[state], inserted + 1
        edits |= (inserted | "DKR".index(best) << 2) << 4 * start
    least = min(costs)
    return tuple(c - least for c in costs), least, edits


def _plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the edits to turns that come last turn first."""
    after = _CLOSING
    for rows in batches:
        edits = []
        for last, initial, faulty, truncated in zip(rows["last"], rows["initial"], rows["blank"] | rows["duplicate"], rows["truncated"], strict=True):
            after, _, chosen = best_edits(_CLOSING if last else after, initial, faulty, truncated)
            edits.append(chosen - 32768)
        yield rows.drop(columns=["initial"]).assign(edits=edits)


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply the planned edits to turns that come in order."""
    state = _START
    for rows in batches:
        done = []
        for t in rows.itertuples(index=False):
            starts = t.position == 1
            if starts:
                state = _START
            chosen = (t.edits + 32768) >> 4 * state & 15
            for _ in range(chosen & 3):
                state = _NEXT[state]
                done.append((t.conv_id, starts, t.position, "I", _ROLE[state], "", INSERT, 0, False, False, False, False))
                starts = False
            edit, role, cost = "DKR"[chosen >> 2], t.role, TRUNCATED * t.truncated
            if edit == "D":
                cost = DELETE
            elif edit == "K":
                state = _KEPT[state, role[0]]
            else:
                state = _NEXT[state]
                role, cost = _ROLE[state], cost + REROLE
            done.append((t.conv_id, starts, t.position, edit, role, t.text, cost, t.gap, t.blank, t.duplicate, t.truncated, t.illegal))
            while t.last and _CLOSING[state]:
                state = _NEXT[state]
                done.append((t.conv_id, False, t.position, "I", _ROLE[state], "", INSERT, 0, False, False, False, False))
        yield pd.DataFrame(done, columns=[c.split()[0] for c in TURNS.split(",")])


def edited_turns(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and every inserted one, with its ``edit``.

    ``edit`` is K (kept), R (``role`` is new), D (deleted) or I (inserted, with an empty text), at ``cost``.
    Rows without the deleted ones are the repaired conversations, in the order of ``position``; an inserted
    turn has the position of the turn it was found at.  The first fault of a turn is marked: ``blank``, ``duplicate``
    (role and text came before) or ``truncated`` (no closing punctuation).  ``gap`` counts the turn numbers
    missing before a turn, and ``illegal`` marks a role that may not follow the one before.
    """
    # All that follows keeps to this one partitioning, by the very column that the windows name.
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.repartition("conv_id")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    end, initial = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1)), F.left("role", F.lit(1))
    rows = rows.select(
        "conv_id", "role", "text", initial.alias("initial"), end.alias("end"),
        F.row_number().over(order).cast("long").alias("position"),
        F.lead(F.lit(1)).over(order).isNull().alias("last"),
        F.coalesce(F.greatest(F.col("turn") - F.lag("turn").over(order) - 1, F.lit(0)), F.lit(0)).cast("long").alias("gap"),
        F.coalesce(~F.concat(F.lag(initial).over(order), initial).isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
    )
    blank, again = F.col("end") == "", F.row_number().over(copies) > 1
    rows = rows.select("*", blank.alias("blank"), (~blank & again).alias("duplicate"))
    rows = rows.withColumn("truncated", ~F.col("blank") & ~F.col("duplicate") & ~F.col("end").isin(*".!?")).drop("end")

    planned = rows.drop("initial").withColumn("edits", F.lit(0).cast("int")).schema
    rows = rows.sortWithinPartitions("conv_id", F.desc("position")).mapInPandas(_plan, planned)
    edited = rows.sortWithinPartitions("conv_id", "position").mapInPandas(_apply, TURNS)
    return edited.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names, counted = [c.split()[0] for c in SUMMARY.split(", ")], ["gap", "blank", "duplicate", "truncated", "illegal", "cost"]
    conversation, sums, audit, digest, joint = None, [], [], None, ""

    def finished() -> list[tuple]:
        return [(conversation, *sums, "".join(audit), digest.hexdigest())] if audit else []

    for rows in batches:
        done = []
        counts = zip(*(rows[c].astype(int) for c in counted), strict=True)
        for starts, conv_id, edit, role, text, more in zip(rows["starts"], rows["conv_id"], rows["edit"], rows["role"], rows["text"], counts, strict=True):
            if starts:
                done += finished()
                conversation, sums, audit, digest, joint = conv_id, [0] * len(counted), [], hashlib.sha256(), ""
            if any(more):
                sums = [a + b for a, b in zip(sums, more, strict=True)]
            audit.append(edit)
            if edit != "D":
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
        yield pd.DataFrame(done, columns=names)
    yield pd.DataFrame(finished(), columns=names)


def repair_summary(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its faults, the cost of its repair and what the repair gives.

    ``audit`` holds the initials of all edits in order, and ``repaired_sha256`` the hash of the
    repaired turns as ``role:text``, joined by newlines.
    """
    # The edited turns still stand together and in order, so they are read on as they come.
    edited = edited_turns(turns).withColumn("conv_id", F.col("conv_id").cast("string"))
    return edited.mapInPandas(_summarise, SUMMARY).withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
