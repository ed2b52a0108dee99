"""Repair of conversations with missing, empty, repeated, cut or mislabelled turns.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, ending with the assistant. Each turn can be kept
(K), given another role (R) or deleted (D), and empty turns can be inserted (I).
Of all edits that make a conversation sound the cheapest are chosen, and of
equally cheap ones those whose initials come first in ASCII order.

The search goes depth first over a stack of its own. Costs that the turns still
to come can't avoid bound every branch from below; branches that can't beat the
best repair so far, and those that reach a place no cheaper than an earlier one
did, are dropped. Branches are tried in ASCII order, so an earlier one also wins
a tie.

Planning needs no texts, only a few bytes for each turn. The texts are then
read once, as a stream in conversation order, with the plan at their head.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessel.llm.common import BLANKS, column

REROLE, DELETE, INSERT, CUT = 3, 4, 3, 3

#: Where a repair stands: at its start, or after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The place after an inserted turn, or one with a new role.
NEXT = (USER, USER, ASSISTANT, USER)
#: Places that a kept turn with this initial leads from and to.
KEEP = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ENDS = (START, ASSISTANT)

#: What a plan says about a conversation.
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_COUNTS = [f.split()[0] for f in PLAN.split(", ")]


def _edits(turn: str, place: int) -> list[tuple[str, int, int]]:
    """Edits that use up a turn: initial, cost and next place, in ASCII order.

    ``turn`` is the initial of its role, in capitals if its text is cut off, or
    ``-`` if it must go.
    """
    out = [("D", DELETE, place)]
    if turn != "-":
        extra = CUT if turn.isupper() else 0
        to = KEEP.get(turn.lower(), {}).get(place)
        if to is not None:
            out.append(("K", extra, to))
        out.append(("R", REROLE + extra, NEXT[place]))
    return out


#: The same for every kind of turn; ``x`` stands for all other roles.
EDITS = {turn: [_edits(turn, place) for place in range(4)] for turn in "suaxSUAX-"}


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):  # a third insert only leads back
        costs = [min(cost, INSERT + costs[NEXT[place]]) for place, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=20_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the best repair of ``turns``, one character each as
    in ``_edits``."""
    n = len(turns)
    bounds = [_with_inserts([0 if place in ENDS else INSERT * 2 * n + 9 for place in range(4)])]
    for turn in reversed(turns):
        after = bounds[-1]
        bounds.append(_with_inserts([min(cost + after[to] for _, cost, to in edits) for edits in EDITS[turn]]))
    bounds.reverse()

    best, found = bounds[0][START] + 1, ""  # no repair costs less than the first bound
    reached: dict[int, int] = {}  # the lowest cost so far of each turn and place
    audit: list[str] = []
    stack = [(0, START, 0, 0, "")]
    while stack:
        k, place, cost, size, edit = stack.pop()
        node = 4 * k + place
        if cost + bounds[k][place] >= best or reached.get(node, best) <= cost:
            continue
        reached[node] = cost
        audit[size:] = [edit]
        if k == n and place in ENDS:
            best, found = cost, "".join(audit)
            continue
        size += 1
        if k < n:
            delete, *others = EDITS[turns[k]][place]
            stack += [(k + 1, to, cost + more, size, name) for name, more, to in reversed(others)]
        stack.append((k, NEXT[place], cost + INSERT, size, "I"))
        if k < n:
            stack.append((k + 1, place, cost + DELETE, size, "D"))
    return best, found


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _plan(turns: Iterator[tuple]) -> tuple:
    """The counts of a conversation and its repair, from its turns in order:
    id, number, role's initial, digest, and whether blank or cut."""
    seen: set[bytes] = set()
    blank = duplicate = truncated = illegal = distinct = 0
    first = last = before = None
    marks = []
    for _, number, initial, digest, is_blank, is_cut in turns:
        if digest is None:  # only says that the conversation exists
            continue
        if number is not None and number != last:
            first, last, distinct = number if first is None else first, number, distinct + 1
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        mark = initial if initial in ("s", "u", "a") else "x"
        if is_blank:
            blank, mark = blank + 1, "-"
        elif digest in seen:
            duplicate, mark = duplicate + 1, "-"
        elif is_cut:
            truncated, mark = truncated + 1, mark.upper()
        seen.add(digest)
        marks.append(mark)
    gaps = 0 if first is None else last - first + 1 - distinct
    return gaps, blank, duplicate, truncated, illegal, *cheapest_edits("".join(marks))


def _ordered(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text``, and ``head`` and ``digest``,
    which order turns of the same number."""
    text = lambda name: F.coalesce(column(name).cast("string"), F.lit("")).alias(name)
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
    return rows.select("*", F.substring("text", 1, 24).alias("head"),
                       F.unhex(F.md5(F.concat_ws("\n", F.length("role"), "role", "text"))).alias("digest"))


ORDER = ["turn", "role", "head", "digest"]


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, its faults and its best repair.

    ``turns`` has conv_id, turn, role and text. Turns stand in order of
    ``turn``, nulls first; equal numbers by role, then text. Null roles and
    texts are empty, rows without a conversation are left out. Each turn counts
    for its first fault only: ``blank``, ``duplicate`` (role and text as in an
    earlier turn) or ``truncated`` (no full stop, question or exclamation mark
    at its end). ``gaps`` are missing turn numbers, ``illegal`` the neighbours
    whose roles can't follow each other, ``cost`` and ``audit`` the repair.
    Ids in ``conversations`` get a row even if they have no turn.
    """
    shown = F.rtrim(F.col("text"), F.lit(BLANKS))
    cut: Column = ~F.substring(shown, -1, 1).isin(".", "!", "?")
    light = _ordered(turns).select("conv_id", *ORDER, (shown == "").alias("is_blank"), cut.alias("is_cut"))
    if conversations is not None:
        light = light.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct(),
                                  allowMissingColumns=True)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = []
        for conv, rows in groupby(_rows(batches), itemgetter(0)):
            made.append((conv, *_plan(rows)))
            if len(made) == 10_000:
                yield _batch(made, ["conv_id", *_COUNTS])
                made = []
        if made:
            yield _batch(made, ["conv_id", *_COUNTS])

    return (light.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
            .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "digest", "is_blank", "is_cut")
            .mapInArrow(apply, f"conv_id long, {PLAN}"))


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def _repaired(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits ``audit``."""
    following = "user"
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        role = role if edit == "K" else following
        following = "assistant" if role[0] == "u" else "user"
        yield role, text


def _streamed(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Every conversation's plan and then its turns, in one task and in order."""
    return (_ordered(turns).unionByName(plans.select("conv_id", F.struct(*_COUNTS).alias("plan")), allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", F.col("plan").isNull(), *ORDER)
            .select("conv_id", "plan", "role", "text"))


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict, Iterator[tuple[str, str]]]]:
    """Id, plan and repaired turns of each conversation of ``_streamed``."""
    for conv, rows in groupby(_rows(batches), itemgetter(0)):
        plan = next(rows)[1]
        yield conv, plan, _repaired(plan["audit"], (row[2:] for row in rows))


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all conversations after the repairs in ``plans``, as
    ``conv_id, turn, role, text`` with turns numbered from 0."""
    names = ["conv_id", "turn", "role", "text"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, size = [], 0
        for conv, _, repaired in _planned(batches):
            for k, (role, text) in enumerate(repaired):
                made.append((conv, k, role, text))
                size += len(text) + 50
                if size > 1 << 22:
                    yield _batch(made, names)
                    made, size = [], 0
        if made:
            yield _batch(made, names)

    return _streamed(turns, plans).mapInArrow(apply, "conv_id long, turn long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The plan of every conversation (see ``plan_repairs``) and the SHA-256 of
    its repaired turns, each written ``role:text``, with line feeds between."""
    names = ["conv_id", *_COUNTS, "repaired_sha256"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = []
        for conv, plan, repaired in _planned(batches):
            digest = hashlib.sha256()
            for k, (role, text) in enumerate(repaired):
                digest.update(f"{chr(10) * (k > 0)}{role}:{text}".encode())
            made.append((conv, *plan.values(), digest.hexdigest()))
            if len(made) == 10_000:
                yield _batch(made, names)
                made = []
        if made:
            yield _batch(made, names)

    return _streamed(turns, plan_repairs(turns, conversations)).mapInArrow(
        apply, f"conv_id long, {PLAN}, repaired_sha256 string")
