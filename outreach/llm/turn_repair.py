"""Repairing the structure of conversations: who speaks when, and nothing twice or empty.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. A damaged one is repaired by the cheapest edits. They come from parsing the
conversation with a weighted repair grammar in Chomsky normal form: its symbols `(from, to)` stand for
a span that, once edited, takes a conversation from one state to another, and its only binary rule
joins `(from, via)` and `(via, to)`. Cells hold the cheapest edits of a span for each symbol and are
joined bottom-up, from single turns to ever longer spans. As the symbols name the states at both ends,
every split of a span gives the same cell, so one split is enough and the work grows with the turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Which speaker may follow in which state; a state is named after the last speaker.
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
STATES = ("", "s", "u", "a")
#: States in which a conversation may end.
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1

WHITE_SPACE = r"\x20\x09-\x0D"
#: Conversations up to this many turns are remembered by their pattern.
REMEMBERED_TURNS = 64
#: Turns of a longer conversation that are parsed together, then joined to the spans before.
SPAN_TURNS = 4096

#: The cheapest edits of a span by (from, to): their cost and their initials, in order.
Cell = dict[tuple[str, str], tuple[int, str]]


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans. Equal costs go by the ASCII order of the initials."""
    out: Cell = {}
    for (start, via), (cost, edits) in left.items():
        for end in STATES:
            if (via, end) in right:
                more, rest = right[via, end]
                found = (cost + more, edits + rest)
                if (start, end) not in out or found < out[start, end]:
                    out[start, end] = found
    return out


def _insertions() -> Cell:
    """The closure of inserting turns: the cheapest way from each state to each other without a turn."""
    cell: Cell = {(state, state): (0, "") for state in STATES}
    steps = cell | {(state, after): (INSERT, "I") for (state, who), after in FOLLOWS.items() if who in ROLES}
    while (longer := joined(cell, steps)) != cell:
        cell = longer
    return cell


INSERTIONS = _insertions()


@lru_cache(maxsize=None)
def turn_cell(kind: int) -> Cell:
    """The cell of one turn, with any insertions around it; `kind` is a code of `turn_kind`."""
    who, fault = "xsua"[kind % 4], kind // 4
    cell = {(state, state): (DELETE, "D") for state in STATES}
    if fault < 2:
        cell |= {(state, after): (REROLE + fault * CUT_SHORT, "R")
                 for (state, other), after in FOLLOWS.items() if other in ROLES}
        cell |= {(state, after): (fault * CUT_SHORT, "K") for (state, other), after in FOLLOWS.items() if other == who}
    return joined(joined(INSERTIONS, cell), INSERTIONS)


def span_cell(kinds: bytes) -> Cell:
    """The cell of a span of turns, from spans of one turn to those of two, four and so on."""
    cells = [turn_cell(kind) for kind in kinds]
    while len(cells) > 1:
        pairs = [joined(cells[i], cells[i + 1]) for i in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[len(cells) // 2 * 2:]
    return cells[0]


def cheapest(cell: Cell) -> tuple[int, str]:
    """The cost and initials of the cheapest edits that make a whole conversation sound."""
    return min(cell["", end] for end in COMPLETE if ("", end) in cell)


@lru_cache(maxsize=1 << 16)
def _remembered(kinds: bytes) -> tuple[int, str]:
    return cheapest(span_cell(kinds))


def turn_kind(role: Column, text: Column, repeated: Column) -> Column:
    """Speaker (0 other, 1 system, 2 user, 3 assistant), plus 4 for a text cut short, 8 for a blank
    turn and 12 for one that repeats an earlier one. The last two must go."""
    speaker = F.greatest(F.lit(0), F.instr(F.lit("sua"), F.substring(role, 1, 1)) * (F.length(role) > 0).cast("int"))
    fault = (F.when(~text.rlike(f"[^{WHITE_SPACE}]"), 8).when(repeated, 12)
             .when(~text.rlike(rf"[.!?][{WHITE_SPACE}]*\z"), 4).otherwise(0))
    return (speaker + fault).cast("byte")


PLAN = StructType([StructField(n, LongType()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                  + [StructField("audit", StringType())])


class _Conversation:
    """What is known of one conversation after the turns read so far."""

    def __init__(self, key):
        self.key = key
        self.counts = np.zeros(4, np.int64)
        self.illegal = self.turns = 0
        self.first = self.last = None
        self.kinds = b""
        self.before: Cell | None = None
        self.speaker = -1

    def read(self, turns: np.ndarray, kinds: np.ndarray) -> None:
        self.counts += np.bincount(kinds >> 2, minlength=4)
        speakers = kinds & 3
        pairs = (speakers[:-1] * 4 + speakers[1:]).tolist()
        if self.speaker >= 0:
            pairs.append(self.speaker * 4 + int(speakers[0]))
        # system-user, user-assistant and assistant-user
        self.illegal += sum(pair not in (6, 11, 14) for pair in pairs)
        self.speaker = int(speakers[-1])
        known = turns[~np.isnan(turns)] if turns.dtype.kind == "f" else turns
        if len(known):
            self.turns += int((known[1:] != known[:-1]).sum()) + int(self.last is None or known[0] != self.last)
            self.first = int(known[0]) if self.first is None else self.first
            self.last = int(known[-1])
        self.kinds += kinds.tobytes()
        while len(self.kinds) > SPAN_TURNS:
            span = span_cell(self.kinds[:SPAN_TURNS])
            self.before = span if self.before is None else joined(self.before, span)
            self.kinds = self.kinds[SPAN_TURNS:]

    def plan(self) -> tuple:
        if self.before is not None:
            cost, audit = cheapest(joined(self.before, span_cell(self.kinds)))
        elif len(self.kinds) <= REMEMBERED_TURNS:
            cost, audit = _remembered(self.kinds)
        else:
            cost, audit = cheapest(span_cell(self.kinds))
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        _, truncated, blank, duplicate = self.counts.tolist()
        return self.key, gaps, blank, duplicate, truncated, self.illegal, cost, audit


def _runs(keys: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of equal neighbours in a batch of keys."""
    codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
    borders = [0, *(np.flatnonzero(codes[1:] != codes[:-1]) + 1).tolist(), len(codes)]
    return zip(borders[:-1], borders[1:], strict=True) if len(codes) else iter(())


def _ordered(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns under fixed names, with NULL roles and texts as one space."""
    return turns.select(F.col(conversation).alias("key"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role), F.lit(" ")).alias("role"),
                        F.coalesce(F.col(text), F.lit(" ")).alias("text")).withColumn("content", F.xxhash64("role", "text"))


ORDER = ("turn", "role", "content")


def plan_repairs(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that mend it.

    `gaps` counts turn numbers that are missing between the first and the last, `blank`, `duplicate` and
    `truncated` the turns by their first fault, `illegal` neighbours who may not follow each other. `audit`
    has a letter for each edit, in order: Keep, Rerole, Delete or Insert. Turns are taken by their number,
    those without one first, equal numbers by role and content. NULL roles and texts count as one space;
    turns without a conversation form one together. Texts stay where they are; a few bytes for each turn
    are sorted by conversation, and read as a stream.
    """
    rows = _ordered(turns, conversation, turn, role, text)
    earlier = F.row_number().over(Window.partitionBy("key", "role", "content").orderBy("turn")) > 1
    lean = (rows.select("key", *ORDER, turn_kind(F.col("role"), F.col("text"), F.lit(False)).alias("kind"))
            .repartition("key").withColumn("again", earlier)
            .withColumn("kind", F.when(F.col("again") & (F.col("kind") < 8), F.col("kind") % 4 + 12)
                        .otherwise(F.col("kind")).cast("byte"))
            .sortWithinPartitions("key", *ORDER, "again").select("key", "turn", "kind"))
    schema = StructType([lean.schema["key"], *PLAN])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        types, current = to_arrow_schema(schema), None
        for batch in batches:
            done = []
            turns, kinds = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            for start, end in _runs(batch.column(0)):
                key = batch.column(0)[start].as_py()
                if current is None or current.key != key:
                    done += [current.plan()] if current else []
                    current = _Conversation(key)
                current.read(turns[start:end], kinds[start:end])
            yield _batch(done, types)
        yield _batch([current.plan()] if current else [], types)

    return lean.mapInArrow(run, schema).withColumnRenamed("key", conversation)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


class _Edits:
    """The edits of one conversation, applied to its turns as they come."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state = audit, 0, ""

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        while self.audit[self.at:self.at + 1] == "I":
            self.at += 1
            self.state = "a" if self.state == "u" else "u"
            yield "I", ROLES[self.state], ""

    def turn(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) of the turns that stand up to and with this one."""
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "R":
            role = ROLES["a" if self.state == "u" else "u"]
        if edit != "D":
            self.state = role[0]
            yield edit, role, text


def _with_plans(turns: DataFrame, plans: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Each conversation's plan followed by its turns, in order, within one partition."""
    rows = _ordered(turns, conversation, turn, role, text).withColumn("plan", F.lit(None).cast(PLAN))
    heads = plans.select(F.col(conversation).alias("key"), F.struct(*PLAN.names).alias("plan"))
    return (rows.unionByName(heads, allowMissingColumns=True).repartition("key")
            .sortWithinPartitions("key", F.col("plan").isNull(), *ORDER).select("key", "role", "text", "plan"))


def repaired_turns(turns: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """The turns of the repaired conversations: (`conversation`, place from 1, edit, role, text)."""
    source = _with_plans(turns, plans, conversation, turn, role, text)
    schema = StructType([source.schema["key"], StructField("place", LongType()),
                         *(StructField(n, StringType()) for n in ("edit", "role", "text"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        types, key, edits, place = to_arrow_schema(schema), None, _Edits(""), 0
        for batch in batches:
            out = []
            for name, role, text, plan in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                stands = edits.turn(role, text) if plan is None else edits.inserted()
                for place, turn in enumerate(stands, place + 1):
                    out.append((key, place, *turn))
                if plan is not None:
                    key, edits, place = name, _Edits(plan["audit"]), 0
            yield _batch(out, types)
        yield _batch([(key, place, *turn) for place, turn in enumerate(edits.inserted(), place + 1)], types)

    return source.mapInArrow(run, schema).withColumnRenamed("key", conversation)


def repair_digests(turns: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """The plans, each with the SHA-256 of its repaired conversation: `role:text` joined by newlines.

    Conversations are hashed as their turns stream by, so a very long one takes no more memory.
    """
    source = _with_plans(turns, plans, conversation, turn, role, text)
    schema = StructType([source.schema["key"], *PLAN, StructField("repaired_sha256", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        types, current, edits, digest = to_arrow_schema(schema), None, _Edits(""), hashlib.sha256()
        between = b""

        def take(stands):
            nonlocal between
            for _, role, text in stands:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"

        for batch in batches:
            done = []
            for name, role, text, plan in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if plan is None:
                    take(edits.turn(role, text))
                    continue
                take(edits.inserted())
                done += [(*current, digest.hexdigest())] if current else []
                current, edits, digest, between = (name, *plan.values()), _Edits(plan["audit"]), hashlib.sha256(), b""
            yield _batch(done, types)
        take(edits.inserted())
        yield _batch([(*current, digest.hexdigest())] if current else [], types)

    return source.mapInArrow(run, schema).withColumnRenamed("key", conversation)
