"""Repair the structure of conversations at the least cost.

A sound conversation is an optional system message and then pairs of user and assistant, or
nothing at all. Rows are **kept**, **deleted** or given another **role**, and empty messages
can be **inserted**. Blank and repeated rows must go, and keeping one that breaks off costs.

Each conversation is searched depth first with an explicit stack. Three things cut it short:

* the **incumbent**, the cheapest repair found so far, which first is a cost known to be within reach;
* **suffix bounds**, what the rows from a place on cost at least, whatever came before them;
* a **dominance table** with the least cost at which each place was reached in each state.

Edits are tried in the order of their letters, so of equally cheap ways to the same place the
first has the least audit, and a later one can be dropped. When the stack is empty, the
incumbent is proved to be the cheapest repair with the least audit.

A conversation becomes one row, so it must fit a task. Repeated rows count as duplicates, null
roles and texts as empty ones, and a null ``conv_id`` as an id of its own. Other columns are
ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5

#: What came last: nothing, a system message, a user or an assistant. The first and last state may end a conversation.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)

#: The state after a role's initial, where it is allowed.
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}

#: The role that a changed or inserted row takes in each state, and the state after it.
FITTING = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}


def steps(row: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of a row in a state as letter, cost and next state, in the order of their letters.

    ``row`` is the initial of its role (``x`` for an unknown one), upper-case if the text breaks
    off, or ``-`` if it must go.
    """
    yield "D", DELETE, state
    if row != "-":
        extra = BROKEN_OFF if row.isupper() else 0
        if state in AFTER.get(row.lower(), {}):
            yield "K", KEEP + extra, AFTER[row.lower()][state]
        yield "R", REROLE + extra, FITTING[state][1]


def suffix_bounds(rows: str) -> tuple[list[int], int]:
    """The least that the rows from each place on cost, over all states that may come before, and what all rows cost."""
    costs, bounds = {state: 0 if state in ENDS else inf for state in FITTING}, []
    for row in ["", *reversed(rows)]:
        if row:
            costs = {state: min(cost + costs[after] for _, cost, after in steps(row, state)) for state in FITTING}
        for state in (USER, START, SYSTEM, ASSISTANT):
            costs[state] = min(costs[state], INSERT + costs[FITTING[state][1]])
        bounds.append(min(costs.values()))
    return bounds[::-1], costs[START]


@lru_cache(1 << 14)
def cheapest_edits(rows: str) -> tuple[int, str]:
    """The least cost of a repair and its audit, the edits' letters in order."""
    bounds, within_reach = suffix_bounds(rows)
    reached = [[inf] * 4 for _ in range(len(rows) + 1)]
    best, audit, path = within_reach + 1, "", []
    stack = [(0, START, 0, 0, "")]
    while stack:
        place, state, cost, depth, edit = stack.pop()
        if cost + bounds[place] >= best or cost >= reached[place][state]:
            continue
        reached[place][state] = cost
        path[depth:] = [edit]
        if place == len(rows) and state in ENDS:
            best, audit = cost, "".join(path)
        edits = [(place, FITTING[state][1], cost + INSERT, depth + 1, "I")]
        if place < len(rows):
            edits += [(place + 1, after, cost + more, depth + 1, letter) for letter, more, after in steps(rows[place], state)]
        stack.extend(sorted(edits, key=lambda e: e[4], reverse=True))
    return best, audit


def faults(roles: Sequence[str], texts: Sequence[str]) -> list[str | None]:
    """The first fault of each row: ``blank``, ``duplicate`` of an earlier one, ``truncated``, or none."""
    seen, out = set(), []
    for row in zip(roles, texts):
        text = row[1].rstrip(SPACE)
        out.append("blank" if not text else "duplicate" if row in seen else None if text[-1] in ".!?" else "truncated")
        seen.add(row)
    return out


def apply_edits(audit: str, roles: Sequence[str], texts: Sequence[str]) -> list[dict[str, str]]:
    """The rows that an audit leaves, with their new roles."""
    rows, state, out = iter(zip(roles, texts)), START, []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        fitting, after = FITTING[state]
        state = AFTER[role[0]][state] if edit == "K" else after
        out.append({"role": role if edit == "K" else fitting, "text": text})
    return out


def repair_one(turns: Sequence[int | None], roles: Sequence[str], texts: Sequence[str]) -> tuple:
    """The report and the repaired rows of one conversation, in the order of ``REPORT``."""
    found = faults(roles, texts)
    initials = [role[:1] if role[:1] in AFTER else "x" for role in roles]
    rows = "".join(
        "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
        for fault, initial in zip(found, initials)
    )
    cost, audit = cheapest_edits(rows)
    known = {turn for turn in turns if turn is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    counts = [found.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, apply_edits(audit, roles, texts)


REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")
KINDS = {
    "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "illegal": pa.int64(),
    "cost": pa.int64(), "audit": pa.string(), "repaired": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])),
}


def repair(conversations: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, the cheapest repair and the ``repaired`` rows.

    Rows count in the order of ``turn``, nulls first, and then of role and text. ``gaps`` are turns
    missing between the first and the last, ``blank``, ``duplicate`` and ``truncated`` rows by their
    first fault, and ``illegal`` neighbours whose roles may not follow each other.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, rows = batch.column(1).offsets.to_pylist(), batch.column(1).values
            columns = [rows.field(name).to_pylist() for name in ("turn", "role", "text")]
            mended = [repair_one(*(column[a:b] for column in columns)) for a, b in zip(ends, ends[1:])]
            out = [pa.array(column, kind) for column, kind in zip(zip(*mended) if mended else [[]] * len(KINDS), KINDS.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *out], names=["conv_id", *KINDS])

    return grouped.mapInArrow(mend, f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, {REPORT}")
