"""Conversation repair against a search through all edits."""

import hashlib
import heapq
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from tessel.llm.repair import cheapest_edits, plan_repairs, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def plainly_cheapest(turns: str) -> tuple[int, str]:
    """All edit sequences by rising cost, then initials, until one fits."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, k, roles = heapq.heappop(heap)
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if len(roles) > 2 * len(turns) + 2:
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", k, roles + role))
        if k < len(turns):
            heapq.heappush(heap, (cost + 4, audit + "D", k + 1, roles))
            if turns[k] != "-":
                cut = 3 * turns[k].isupper()
                heapq.heappush(heap, (cost + cut, audit + "K", k + 1, roles + turns[k].lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + cut + 3, audit + "R", k + 1, roles + role))


@given(st.text("suaxSUA-", max_size=4))
@settings(deadline=None, max_examples=150)
def test_no_cheaper_or_earlier_repair_exists(turns):
    assert cheapest_edits(turns) == plainly_cheapest(turns)


def test_long_conversations_take_time_in_proportion():
    start = time.time()
    cost, audit = cheapest_edits("suaauUs-x" * 20_000)
    assert cost > 0 and len(audit) >= 180_000 and time.time() - start < 30


def test_repaired_turns_and_report(spark):
    # Made-up turns with one fault each; column audit only clashes with a result's name.
    said = [(1, 0, "user", "Hello."), (1, 1, "user", "Hello."), (1, 1, "assistant", "Hi."), (1, 4, "user", "Bye"),
            (2, None, None, None), (2, 0, "user", "\t\n"), (3, 5, "assistant", "So."), (None, 0, "user", "Lost."),
            (4, 0, "system", "Be kind."), (4, 1, "user", "Why?"), (4, 2, "tool", "Because.")]
    turns = spark.createDataFrame([(*s, "x") for s in said], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(9,), (1,), (9,), (None,)], "conv_id long")
    plans = plan_repairs(turns, ids)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    # The reply of conversation 1 sorts before the repeated greeting of the same turn.
    assert got == {1: (2, 0, 1, 1, 1, *plainly_cheapest("ua-U")), 2: (0, 2, 0, 0, 1, 8, "DD"),
                   3: (0, 0, 0, 0, 0, 3, "IK"), 4: (0, 0, 0, 0, 1, 3, "KKR"), 9: (0, 0, 0, 0, 0, 0, "")}
    repaired = sorted(tuple(r) for r in repair_conversations(turns, plans).where("conv_id > 1").collect())
    assert repaired == [(3, 0, "user", ""), (3, 1, "assistant", "So."),
                        (4, 0, "system", "Be kind."), (4, 1, "user", "Why?"), (4, 2, "assistant", "Because.")]
    report = {r.conv_id: r.repaired_sha256 for r in repair_report(turns, ids).collect()}
    assert report[9] == report[2] == hashlib.sha256(b"").hexdigest()
    assert report[3] == hashlib.sha256(b"user:\nassistant:So.").hexdigest()


def test_no_rows(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
