"""Rendering conversations as training text that can be read back without loss.

Each turn is `<|im_start|>role`, a line feed, the text, `<|im_end|>` and a line
feed. Rendered turns are parsed again at once; where that does not give back
the source, because a text or role contains control strings, the turn is
escaped: a backslash goes behind the `<|` of each control string.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
CONTROL = re.compile(r"<\|(\\*)(im_start|im_end|line_feed)\|>")
ESCAPED = re.compile(r"<\|\\(\\*)(im_start|im_end|line_feed)\|>")


def escape(text: str) -> str:
    return CONTROL.sub(r"<|\\\1\2|>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<|\1\2|>", text)


def _render(role: str, text: str) -> str:
    return f"{START}{role}\n{text}{END}\n"


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """`(role, text, start, end)` of every turn; the text as written lies at formatted[start:end].

    Raises ValueError where the text does not follow the template.
    """
    turns, at = [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found or START in found[1] or END in found[1] or START in found[2] or END in found[2]:
            raise ValueError(f"no turn at character {at}")
        role = unescape(found[1].replace("<|line_feed|>", "\n"))
        turns.append((role, unescape(found[2]), found.start(2), found.end(2)))
        at = found.end()
    return turns


def _reads_back(rendered: str, role: str, text: str) -> bool:
    try:
        return [t[:2] for t in parse(rendered)] == [(role, text)]
    except ValueError:
        return False


def render(turns: list[tuple[str, str]]) -> str:
    """The turns of a conversation as one text, from which `parse` recovers them exactly."""
    out = []
    for role, text in turns:
        rendered = _render(role, text)
        if not _reads_back(rendered, role, text):
            rendered = _render(escape(role).replace("\n", "<|line_feed|>"), escape(text))
            if not _reads_back(rendered, role, text):
                raise ValueError("an escaped turn does not read back")
        out.append(rendered)
    return "".join(out)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """`conv_id, formatted, loss_spans` per conversation of `turns` (`conv_id, turn, role, text`).

    `loss_spans` are the `start, end` character offsets of the texts of
    `trained_role`, the part a model learns from. Turns are in order of `turn`,
    null first, ties by role and text; null roles and texts are empty ones.
    Repeated rows are turns of their own. Turns without a `conv_id` form one
    conversation with a null id.
    """

    @F.pandas_udf("formatted string, loss_spans array<struct<start: long, end: long>>")
    def run(conversations: pd.Series) -> pd.DataFrame:
        formatted = [render([(t["role"], t["text"]) for t in turns]) for turns in conversations]
        spans = [
            [{"start": a, "end": b} for role, _, a, b in parse(text) if role == trained_role] for text in formatted
        ]
        return pd.DataFrame({"formatted": formatted, "loss_spans": spans}, dtype=object)

    empty = F.lit("")
    row = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(row)).alias("turns"))
        .select("conv_id", run("turns").alias("found"))
        .select("conv_id", "found.*")
    )
