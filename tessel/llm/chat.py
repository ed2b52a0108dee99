"""Chat formatting in windows of a token budget.

A conversation becomes one or more training samples. Sums of turn tokens decide
where a window ends, always between two turns. Each window begins with the
conversation's system turn, if it has one, and repeats a limited number of
tokens of the turns just before. Only assistant turns that are new in a window
are under its loss mask, so every target is learned once.

A turn is written as ``### role: text</turn>`` and a line feed. Backslashes,
``###``, ``</turn>`` and, in roles, colons are escaped in a way that can be
undone, so no text can pass for a turn mark.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.llm.common import column, stored
from tessel.llm.tokens import encoder

#: Tokens of a window, and of the earlier turns that it repeats.
BUDGET, HISTORY = 2048, 512

START, END = "### ", "</turn>\n"
#: Control strings and what stands for them inside a text.
ESCAPES = {"\\": "\\\\", "###": "\\3", "</turn>": "\\/", ":": "\\."}
_BACK = {after[1]: before for before, after in ESCAPES.items()}

WINDOW = "conv_id long, window long, text string, repeated int, loss array<struct<start: long, end: long>>"


def escape(text: str, role: bool = False) -> str:
    for before, after in ESCAPES.items():
        if role or before != ":":
            text = text.replace(before, after)
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: _BACK[m[1]], text)


def format_window(turns: list[tuple[str, str]], repeated: int) -> tuple[str, list[dict]]:
    """The text of a window and its loss mask; the first ``repeated`` turns are
    context only."""
    out, loss, size = [], [], 0
    for k, (role, text) in enumerate(turns):
        head, body = f"{START}{escape(role, True)}: ", escape(text)
        if role == "assistant" and k >= repeated:
            loss.append({"start": size + len(head), "end": size + len(head) + len(body)})
        out += head, body, END
        size += len(head) + len(body) + len(END)
    return "".join(out), loss


def parse_window(text: str) -> list[tuple[str, str]]:
    """The turns of a window as they were before formatting."""
    turns = []
    for turn in text.split(END)[:-1]:
        role, body = turn[len(START):].split(": ", 1)
        turns.append((unescape(role), unescape(body)))
    return turns


def windows(turns: Iterator[tuple[str, str, int]], budget: int, history: int) -> Iterator[tuple[list[tuple[str, str]], int]]:
    """Turns of each window and how many of them are repeated.

    ``turns`` yields role, text and tokens. A turn that doesn't fit beside the
    context gets a window of its own with less context, or none, and stays
    whole. Memory holds one window at most.
    """
    system: list[tuple[str, str, int]] = []
    context: list[tuple[str, str, int]] = []  # the repeated turns, then the new ones
    repeated = used = 0
    for k, turn in enumerate(turns):
        if len(context) > repeated and used + turn[2] > budget:
            yield [t[:2] for t in context], repeated
            room = min(history, budget - turn[2] - sum(t[2] for t in system))
            tail: list[tuple[str, str, int]] = []
            for old in reversed(context[len(system):]):
                room -= old[2]
                if room < 0:
                    break
                tail.append(old)
            context = system + tail[::-1]
            repeated, used = len(context), sum(t[2] for t in context)
        context.append(turn)
        used += turn[2]
        if k == 0 and turn[0] == "system":
            system = [turn]
    if len(context) > repeated:
        yield [t[:2] for t in context], repeated


def _rows(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for frame in frames:
        yield from frame.itertuples(index=False, name=None)


def _conversations(rows: Iterator[tuple]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Group rows that follow each other with the same first field."""
    ahead = next(rows, None)

    def one(conv: int) -> Iterator[tuple]:
        nonlocal ahead
        while ahead is not None and ahead[0] == conv:
            row, ahead = ahead, next(rows, None)
            yield row[1:]

    while ahead is not None:
        yield ahead[0], one(ahead[0])


def format_conversations(turns: DataFrame, tokenizer_file: str, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """The windows of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns stand in the order of ``turn``, then role and text; null roles and
    texts are empty; rows without a conversation are left out. A conversation
    is read as a stream, so its length takes time but no memory. Tokens are
    counted before its turns come together in one task.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()

    @F.pandas_udf("long")
    def tokens(roles: pd.Series, texts: pd.Series) -> pd.Series:
        encode = encoder(spec).encode
        return pd.Series([len(encode(text)) // 4 + len(encode(role)) // 4 + 8 for role, text in zip(roles, texts)], dtype="int64")

    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made, size = [], 0
        for conv, rows in _conversations(_rows(frames)):
            for k, (part, repeated) in enumerate(windows(rows, budget, history)):
                text, loss = format_window(part, repeated)
                made.append((conv, k, text, repeated, loss))
                size += len(text)
                if size > 1 << 22:
                    yield pd.DataFrame(made, columns=["conv_id", "window", "text", "repeated", "loss"])
                    made, size = [], 0
        yield pd.DataFrame(made, columns=["conv_id", "window", "text", "repeated", "loss"])

    text = lambda name: F.coalesce(column(name).cast("string"), F.lit("")).alias(name)
    return (turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", text("role"), text("text"))
            .withColumn("tokens", tokens("role", "text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text", "tokens").mapInPandas(apply, WINDOW))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What the windows of each conversation hold: number and SHA-256 of its
    turns, length and SHA-256 of all text under the loss mask, and characters
    formatted."""
    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = []
        for conv, rows in _conversations(_rows(frames)):
            n = chars = loss_chars = 0
            said, learned = hashlib.sha256(), hashlib.sha256()
            for text, repeated, loss in rows:
                chars += len(text)
                for role, body in parse_window(text)[repeated:]:
                    n += 1
                    said.update(f"{role}\n{body}\n".encode())
                for span in loss:
                    target = unescape(text[span["start"]:span["end"]])
                    loss_chars += len(target)
                    learned.update(target.encode())
            made.append((conv, n, said.hexdigest(), loss_chars, learned.hexdigest(), chars))
            if len(made) == 10_000:
                yield pd.DataFrame(made)
                made = []
        yield pd.DataFrame(made, columns=range(6))

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    named = [f.split()[0] for f in schema.split(", ")]
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .select("conv_id", "text", "repeated", "loss")
            .mapInPandas(lambda frames: (f.set_axis(named, axis=1) for f in apply(frames)), schema))


def format_and_read(turns: DataFrame, tokenizer_file: str, **budget) -> DataFrame:
    """Write the formatted conversations to the shared folder and return what
    ``read_conversations`` finds there."""
    return read_conversations(stored(format_conversations(turns, tokenizer_file, **budget), "chat"))
