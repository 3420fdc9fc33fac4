"""Repair of conversations: the cheapest edits that make the turns alternate.

A good conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  Every row can be kept, given another role or deleted, and empty turns
can be inserted.  What the rest of a conversation costs depends only on the turn before
it, so four costs, one for each state below, say all about it.  Costs differ by a few
points between states; taken relative to their least, only a handful of cost vectors
exist, and tables hold what each of them becomes over every possible block of rows.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_FRESH, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
#: Cost of ending in each state: what is missing has to be inserted.
_END = (0, 2 * INSERT, INSERT, 0)

#: A row's symbol is twice its role's place here (or 6 for any other role), plus one if truncated; 8 must go.
_INITIALS = "sua"
_MUST_GO = 8
_SYMBOLS = 9
#: Rows in one table lookup.
BLOCK = 3

BLANK, DUPLICATE, CUT_SHORT = "blank", "duplicate", "truncated"

_ROWS_PER_BATCH = 2000


def _moves(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a row: letter, cost and the state after it, letters in order."""
    yield "D", DELETE, state
    if symbol == _MUST_GO:
        return
    role, truncated = divmod(symbol, 2)
    extra = TRUNCATED * truncated
    if role == 0 and state == _FRESH:
        yield "K", extra, _SYSTEM
    if role in (1, 2) and _NEXT[state] == role + 1:
        yield "K", extra, _NEXT[state]
    yield "R", REROLE + extra, _NEXT[state]


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from each state ahead of a row, given those behind it."""
    costs = [min(cost + after[to] for _, cost, to in _moves(symbol, state)) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def _choice(symbol: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The letters up to and including a row's own on the cheapest way, the least of equals, and the state then."""
    before, letters = _before(symbol, after), ""
    while True:
        ways = [(letter, to) for letter, cost, to in _moves(symbol, state) if cost + after[to] == before[state]]
        if INSERT + before[_NEXT[state]] == before[state]:
            ways.append(("I", _NEXT[state]))
        letter, state = min(ways)
        letters += letter
        if letter != "I":
            return letters, state


class Tables:
    """Relative cost vectors by number, and what they become over one row and over a block of rows."""

    def __init__(self) -> None:
        known, steps = {_END: 0}, []
        for vector in (todo := [_END]):
            row = []
            for symbol in range(_SYMBOLS):
                costs = _before(symbol, vector)
                relative = tuple(c - min(costs) for c in costs)
                if relative not in known:
                    known[relative] = len(known)
                    todo.append(relative)
                row.append(known[relative])
            steps.append(row)
        self.step = steps
        self.choice = [[[_choice(s, v, state) for state in range(4)] for s in range(_SYMBOLS)] for v in todo]
        blocks = np.arange(len(todo))[:, None]
        for _ in range(BLOCK):  # one more row in front of all blocks so far
            blocks = np.array(steps)[blocks].transpose(0, 2, 1).reshape(len(todo), -1)
        self.over_block = blocks.tolist()


tables = functools.cache(Tables)


def edits(symbols: bytes) -> Iterator[tuple[str, int]]:
    """For each row, the letters of the edits up to its own and the state after them.

    Whole blocks are looked up from the last row to the first, which leaves one vector
    number for every ``BLOCK`` rows.  Then each block is opened again from its end, and the
    way is followed through its rows.
    """
    t = tables()
    padded = symbols + bytes([_MUST_GO]) * (-len(symbols) % BLOCK)
    codes = np.frombuffer(padded, np.uint8).astype(np.int64).reshape(-1, BLOCK) @ _SYMBOLS ** np.arange(BLOCK)[::-1]
    behind = np.zeros(len(codes), np.uint16)
    vector = 0
    for i in range(len(codes) - 1, -1, -1):
        behind[i] = vector
        vector = t.over_block[vector][codes[i]]
    state = _FRESH
    for i, vector in enumerate(behind):
        block = padded[i * BLOCK : (i + 1) * BLOCK]
        inner = [int(vector)]
        for symbol in block[:0:-1]:
            inner.append(t.step[inner[-1]][symbol])
        for place, symbol in enumerate(block):
            if i * BLOCK + place == len(symbols):
                return
            letters, state = t.choice[inner[-1 - place]][symbol][state]
            yield letters, state


def _row_cost(letter: str, fault: str | None) -> int:
    return {"I": INSERT, "D": DELETE, "K": 0, "R": REROLE}[letter] + (TRUNCATED if fault == CUT_SHORT and letter in "KR" else 0)


def _symbol(fault: str | None, role: str) -> int:
    if fault in (BLANK, DUPLICATE):
        return _MUST_GO
    return 2 * (_INITIALS.find(role[0]) % 4 if role else 3) + (fault == CUT_SHORT)


_EDITED = {"conv_id": None, "turn": pa.int64(), "role": pa.string(), "text": pa.string(), "fault": pa.string(), "edit": pa.string(), "cost": pa.int64(), "old_role": pa.string()}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edited rows of one conversation after another.

    Each conversation comes twice: first without its texts, from which the edits are
    found, then with them.  So only one byte a row is held, not the texts.
    """
    for (conv_id, second), part in groupby(rows, itemgetter(0, 1)):
        if not second:
            found = edits(bytes(_symbol(fault, role) for *_, fault, role, _text in part))
            continue
        state = _FRESH
        for _, _, _, turn, fault, role, text in part:
            letters, after = next(found)
            for _ in letters[:-1]:
                state = _NEXT[state]
                yield conv_id, None, _ROLE[state], "", None, "I", INSERT, None
            letter, state = letters[-1], after
            yield conv_id, turn, _ROLE[state] if letter == "R" else role, text, fault, letter, _row_cost(letter, fault), role
        while _END[state]:
            state = _NEXT[state]
            yield conv_id, None, _ROLE[state], "", None, "I", INSERT, None


def _batched(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held), types)], names)

    for row in rows:
        held.append(row)
        if len(held) == _ROWS_PER_BATCH:
            yield batch()
            held = []
    if held:
        yield batch()


def _twice_in_order(turns: DataFrame) -> DataFrame:
    """All rows of a conversation in one task, in order, once without and once with their texts.

    One shuffle by conversation serves both windows and the last sort.  A digest over a
    whole conversation has to see its rows in order, so one task reads each conversation;
    it does so as a stream, and Spark's sorts spill, so its length is not bounded by memory.
    """
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(last == "", BLANK).when(F.col("repeats") > 1, DUPLICATE).when(~last.isin(".", "!", "?"), CUT_SHORT)
    )
    return (
        rows.withColumn("repeats", F.row_number().over(same))
        .withColumn("place", F.row_number().over(order))
        .withColumn("fault", fault)
        .withColumn("second", F.explode(F.array(F.lit(False), F.lit(True))))
        .select("conv_id", "second", "place", "turn", "fault", "role", F.when(F.col("second"), F.col("text")).alias("text"))
        .sortWithinPartitions("conv_id", "second", "place")
    )


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` with the edit it gets, and the rows to insert.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    returned.  Rows are taken by ``turn``, nulls first, then by role and text.  ``fault``
    is ``blank`` (no visible character), ``duplicate`` (role and text came earlier in the
    conversation), ``truncated`` (no full stop, exclamation or question mark at the end) or
    null.  ``edit`` is K (keep), R (another role, given in ``role``; ``old_role`` has the
    former one), D (delete) or I (an inserted empty turn).  The rows without D are the
    repaired conversation.  Of equally cheap edits, those whose letters come first in the
    alphabet are taken.  Null roles and texts count as empty; an empty role fits nowhere.
    """
    ordered = _twice_in_order(turns)
    kind = ordered.schema["conv_id"].dataType.simpleString()

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            types = [first.column(0).type, *list(_EDITED.values())[1:]]
            yield from _batched(_repaired(_chained(first, batches)), list(_EDITED), types)

    return ordered.mapInArrow(
        repaired, f"conv_id {kind}, turn long, role string, text string, fault string, edit string, cost long, old_role string"
    )


def _chained(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    yield from _rows(iter([first]))
    yield from _rows(rest)


_SUMMARY = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def _summarized(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, part in groupby(rows, itemgetter(0)):
        faults = {BLANK: 0, DUPLICATE: 0, CUT_SHORT: 0, None: 0}
        audit, digest, glue = bytearray(), hashlib.sha256(), b""
        lowest = latest = initial = None
        turns = illegal = cost = 0
        for _, turn, role, text, fault, letter, paid, old_role in part:
            audit += letter.encode()
            cost += paid
            if letter != "D":
                digest.update(glue + f"{role}:{text}".encode())
                glue = b"\n"
            if letter == "I":
                continue
            faults[fault] += 1
            illegal += initial is not None and initial + old_role[:1] not in ("su", "ua", "au")
            initial = old_role[:1]
            if turn is not None and turn != latest:
                lowest, latest, turns = turn if lowest is None else lowest, turn, turns + 1
        gaps = latest - lowest + 1 - turns if turns else 0
        yield conv_id, gaps, faults[BLANK], faults[DUPLICATE], faults[CUT_SHORT], illegal, cost, audit.decode(), digest.hexdigest()


def repair_summaries(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its faults, the edits of ``repair_turns`` and their cost.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal``
    the neighbours whose roles do not follow each other, ``audit`` holds the letters of
    the edits in order and ``repaired_sha256`` the digest of the repaired ``role:text`` lines.
    """
    repaired = repair_turns(turns)

    def summarized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            types = [first.column(0).type, *[pa.int64()] * 6, pa.string(), pa.string()]
            yield from _batched(_summarized(_chained(first, batches)), _SUMMARY, types)

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(
        summarized,
        f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
    )
