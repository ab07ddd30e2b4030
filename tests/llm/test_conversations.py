"""Conversation repair against an exhaustive search; all turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from enrichkit.llm.conversations import edited_turns, repair_summary

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def exhaustive(turns: list[tuple[str, str]]) -> dict:
    """Try every edit of every turn, with up to three turns inserted at each place."""
    faults, seen = [], set()
    for role, text in turns:
        shown = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    inserts = [()] + [x for n in (1, 2) for x in itertools.product(("user", "assistant"), repeat=n)]
    edits = []
    for (role, text), fault in zip(turns, faults):
        late, ways = 5 * (fault == "truncated"), [("D", 2, [])]
        if fault in ("", "truncated"):
            ways += [("K", late, [(role, text)])] + [("R", 1 + late, [(r, text)]) for r in ("user", "assistant")]
        edits.append([("I" * len(i) + a, 5 * len(i) + c, [(r, "") for r in i] + t) for i in inserts for a, c, t in ways])
    edits.append([("I" * len(i), 5 * len(i), [(r, "") for r in i]) for i in inserts])
    best = None
    for chosen in itertools.product(*edits):
        cost, audit, kept = sum(c for _, c, _ in chosen), "".join(a for a, _, _ in chosen), sum((t for _, _, t in chosen), [])
        if (best is None or (cost, audit) < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in kept)):
            best = cost, audit, kept
    initials = [r[:1] for r, _ in turns]
    return {
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": best[0], "audit": best[1],
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in best[2]).encode()).hexdigest(),
    }


def test_equals_an_exhaustive_search(spark):
    draw = random.Random(5)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", ""], ["One.", "Two!", "Three?", "cut", " \n", "End. \x0b", "é…", "z."]
    talks = {c: [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.choice([1, 2, 3, 3]))] for c in range(150)}
    rows = [(c, 3 * i, role, text, "x") for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    draw.shuffle(rows)
    found = {r["conv_id"]: r.asDict() for r in repair_summary(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == talks.keys()
    for c, talk in talks.items():
        wanted = exhaustive(talk) | {"conv_id": c, "gaps": 2 * (len(talk) - 1)}
        assert found[c] == wanted, talk


def test_long_conversation_over_many_batches(spark):
    n = 25_000  # more than two batches
    talk = [("user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(n)]
    rows = [(1 << 60, i, *t, None) for i, t in enumerate(talk) if i != 12_345] + [(7, 0, "user", "Hi.", None)]
    found = {r["conv_id"]: r for r in repair_summary(spark.createDataFrame(rows, SCHEMA)).collect()}
    long = found[1 << 60]
    # Without an answer, the turn before the gap is dropped: cheaper than an inserted answer.
    assert (long["gaps"], long["illegal"], long["cost"], long["audit"]) == (1, 1, 2, "K" * 12_344 + "D" + "K" * (n - 12_346))
    kept = talk[:12_344] + talk[12_346:]
    assert long["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    assert (found[7]["audit"], found[7]["cost"]) == ("D", 2)


def test_conversations_stay_whole_over_many_partitions(spark):
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.", None) for c in range(200) for t in range(6)]
    turns = spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        summary = repair_summary(turns)
        assert {(r["audit"], r["cost"]) for r in summary.collect()} == {("K" * 6, 0)} and summary.count() == 200
        assert summary._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (None, 4, "user", "Same turn.", None), (None, 4, "assistant", "Same turn.", None), (None, 4, "user", "Same turn.", None)]
    [row] = repair_summary(spark.createDataFrame(rows, SCHEMA)).collect()
    # By number, role and text: the blank turn, the answer, then the question twice.
    assert row.asDict() | {"repaired_sha256": ""} == {
        "conv_id": None, "gaps": 0, "blank": 1, "duplicate": 1, "truncated": 0, "illegal": 2, "cost": 6, "audit": "DRRD", "repaired_sha256": "",
    }
    assert repair_summary(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("role", ["user", "assistant"])
def test_edited_turns_are_the_repaired_conversation(spark, role):
    rows = [(1, 0, "system", "Be kind.", None), (1, 1, role, "Why?", None), (1, 2, "assistant", "So.", None), (1, 3, "user", "", None)]
    turns = edited_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("position").collect()
    kept = [(t["role"], t["text"]) for t in turns if t["edit"] != "D"]
    assert kept == [("system", "Be kind."), ("user", "Why?"), ("assistant", "So.")]
    assert sum(t["cost"] for t in turns) == 2 + (role != "user")
