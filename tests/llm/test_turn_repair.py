"""Repairs of conversations against trying every way to edit them; all turns are made up for the test."""

import hashlib
import itertools
import random
import re

from outreach.llm import turn_repair
from outreach.llm.turn_repair import cheapest, plan_repairs, repair_digests, repaired_turns, span_cell

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def every_repair(kinds, state="", gaps=2):
    """(cost, edits) of every way to mend the turns, with at most two insertions in a row."""
    if not kinds and state in ("", "a"):
        yield 0, ""
    if gaps:
        for who in set(NEXT[state]) & {"u", "a"}:
            yield from ((cost + 2, "I" + rest) for cost, rest in every_repair(kinds, who, gaps - 1))
    if kinds:
        who, fault = "xsua"[kinds[0] % 4], kinds[0] // 4
        yield from ((cost + 3, "D" + rest) for cost, rest in every_repair(kinds[1:], state))
        for after in NEXT[state] if fault < 2 else "":
            for edit, price in [("K", 0)] * (after == who) + [("R", 2)] * (after != "s"):
                yield from ((cost + price + fault, edit + rest) for cost, rest in every_repair(kinds[1:], after))


def test_cheapest_repairs_against_all_repairs():
    patterns = [bytes(p) for n in (1, 2) for p in itertools.product(range(16), repeat=n)]
    pick = random.Random(1)
    patterns += [bytes(pick.choices(range(16), weights=[1, 2, 4, 4] * 2 + [1] * 8, k=k)) for k in (3, 4, 5) for _ in range(25)]
    assert all(cheapest(span_cell(p)) == min(every_repair(p)) for p in patterns)


def test_damaged_conversations(spark, monkeypatch):
    turns = spark.createDataFrame([
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "user", "And then"), (2, 4, "assistant", " \t"),
        (3, None, None, None), (3, None, "user", None), (4, 7, "tool", "x."), (None, 1, "user", "No id.")],
        "conv_id long, turn int, role string, text string").withColumn("cost", turn_repair.F.lit("clash"))
    plans = plan_repairs(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 9, "KDRD"), 3: (0, 2, 0, 0, 1, 6, "DD"),
                     4: (0, 0, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 2, "KI")}
    whole = {}
    for r in sorted(repaired_turns(turns, plans).collect(), key=lambda r: r["place"]):
        whole.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert whole == {1: ["system:Be kind.", "user:Hi!", "assistant:Hello."], 2: ["user:Why?", "assistant:And then"],
                     None: ["user:No id.", "assistant:"]}
    for r in repair_digests(turns, plans).collect():
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(whole.get(r["conv_id"], [])).encode()).hexdigest()
    assert plan_repairs(turns.limit(0)).count() == 0 == repaired_turns(turns.limit(0), plans.limit(0)).count()


def test_a_very_long_conversation(spark):
    pick = random.Random(2)
    rows = [(1, i, pick.choice(["user", "assistant"]), f"Turn {i}" + pick.choice(["", ".", "."])) for i in range(30_000)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    plan = plan_repairs(turns).first()
    kinds = bytes({"user": 2, "assistant": 3}[r] + 4 * (t[-1] != ".") for _, _, r, t in rows)
    assert (plan["cost"], plan["audit"]) == cheapest(span_cell(kinds))
    mended = "".join(r["role"][0] for r in repaired_turns(turns, plan_repairs(turns)).orderBy("place").collect())
    assert re.fullmatch("(ua)+", mended)
