"""Chat windows: exact round trips, budgets and loss masks. All turns are made up for the tests."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from tessel.llm.chat import format_and_read, format_window, parse_window, unescape, windows
from tessel.llm.tokens import default_tokenizer
from tests.llm.samples import prose

MARKS = st.lists(st.sampled_from(
    ["#", "###", "\\", "</turn>", "\n", ": ", "/", "3", ".", "a", "</tu", "rn>"]), max_size=12).map("".join)


@given(st.lists(st.tuples(st.one_of(st.just("assistant"), MARKS), MARKS), max_size=5))
def test_any_text_round_trips(turns):
    text, loss = format_window(turns, 0)
    assert parse_window(text) == turns
    assert [unescape(text[s["start"]:s["end"]]) for s in loss] == [t for r, t in turns if r == "assistant"]


@given(st.lists(st.tuples(st.sampled_from(["system", "user", "assistant"]), st.integers(1, 60)), max_size=30))
def test_windows_hold_every_turn_once_within_the_budget(sizes):
    turns = [(role, str(k), n) for k, (role, n) in enumerate(sizes)]
    tokens = {str(k): n for k, (_, n) in enumerate(sizes)}
    new = []
    for part, repeated in windows(iter(turns), 100, 40):
        fresh = part[repeated:]
        assert fresh and (len(fresh) == 1 or sum(tokens[t] for _, t in part) <= 100)
        if new and sizes[0][0] == "system":
            assert part[0] == turns[0][:2]
        context = part[1 if new and sizes[0][0] == "system" else 0:repeated]
        assert context == new[len(new) - len(context):] and sum(tokens[t] for _, t in context) <= 40
        new += fresh
    assert new == [t[:2] for t in turns]


def test_conversations_read_back(spark):
    rows = [(c, t, role, f"{prose(c * 50 + t, 40)} ### {t}") for c in range(6) for t, role in enumerate(["system"] + ["user", "assistant"] * 8)]
    rows += [(8, 0, None, None), (8, 1, "assistant", None), (8, 1, "assistant", None), (8, None, "tool", "x"), (None, 1, "user", "lost"),
             (9, 0, "assistant", "go " * 5000)]
    table = spark.createDataFrame([(*r, "w") for r in rows], "conv_id long, turn long, role string, text string, window string")
    got = {r.conv_id: r for r in format_and_read(table, default_tokenizer(), budget=300, history=80).collect()}
    assert set(got) == {0, 1, 2, 3, 4, 5, 8, 9}
    for conv, r in got.items():
        mine = sorted(((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv))
        target = "".join(t for _, role, t in mine if role == "assistant")
        assert r.n_turns == len(mine) and r.loss_chars == len(target)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in mine).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(target.encode()).hexdigest()
    assert format_and_read(table.limit(0), default_tokenizer()).count() == 0
