"""Format conversations with a template that is only ever rendered, never inspected.

Successive prefixes of the turns are rendered. As long as each output continues the one
before, the difference is the latest turn's span; a template that goes back and changes what
it wrote is detected and reported. Where a turn's text begins and ends inside its span is
found by rendering the turn with two other texts and comparing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Turn = tuple[str, str]  # role, text

_ESCAPED = re.compile(r"[\\#<:]")
_UNESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\<])*) </turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Mark every character that could begin a control string."""
    return _ESCAPED.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _UNESCAPED.sub(r"\1", text)


def render_turns(turns: list[Turn]) -> str:
    """The library's template: ``### role: text </turn>`` on its own line for each turn."""
    return "".join(f"### {escape(role)}: {escape(text)} </turn>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``render_turns`` wrote."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn begins at character {at}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


class Formatted(NamedTuple):
    text: str
    #: Start and end of each turn in ``text``; None if the template rewrites history.
    turns: list[tuple[int, int]] | None
    #: Start and end of each text that the loss covers.
    loss: list[tuple[int, int]] | None


def _shared(a: str, b: str) -> int:
    """Length of the common prefix, by comparing slices instead of single characters."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def format_turns(turns: list[Turn], render: Callable[[list[Turn]], str] = render_turns, learn: str = "assistant") -> Formatted:
    """Render the turns and locate each one, and the texts of the role to ``learn``.

    The template only ever gets turns from the first one on, since it may refuse or change
    a conversation that begins in the middle.
    """
    before, spans, loss = render([]), [], []
    for i, (role, _) in enumerate(turns):
        after = render(turns[: i + 1])
        if not after.startswith(before):
            return Formatted(render(turns), None, None)
        spans.append((len(before), len(after)))
        if role == learn:
            one, other = (render([*turns[:i], (role, probe)]) for probe in "ab")
            head, tail = _shared(one, other), _shared(one[::-1], other[::-1])
            loss.append((head, len(after) - tail))
        before = after
    return Formatted(before, spans, loss)


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
FORMATTED = T.StructType([T.StructField("formatted", T.StringType()), T.StructField("turn_spans", SPANS), T.StructField("loss_spans", SPANS)])


def format_conversations(turns: DataFrame, render: Callable[[list[Turn]], str] = render_turns, learn: str = "assistant") -> DataFrame:
    """``conv_id, formatted, turn_spans, loss_spans`` for every conversation.

    ``turns`` has the columns conv_id, turn, role and text. Rows follow ``turn`` (null
    first), equal turns their role and text. Null roles and texts count as empty; rows
    without a conv_id form one conversation. Spans are null where the template rewrites
    what it wrote for earlier turns.
    """
    @F.udf(FORMATTED)
    def formatted(rows):
        return format_turns([(r["role"], r["text"]) for r in rows], render, learn)

    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
            .select("conv_id", formatted("rows").alias("out")).select("conv_id", "out.*"))


def describe_formatted(formatted: str, loss_spans) -> tuple[int, str, int, str]:
    """Number and digest of the turns in a formatted text, length and digest of what the loss covers."""
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    turns = read_turns(formatted)
    learned = "".join(unescape(formatted[a:b]) for a, b in loss_spans)
    return len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), digest(learned)
