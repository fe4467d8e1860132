"""One chat format for conversations that come in different layouts.

The nested field paths of an input are hashed, and the hash selects a
declarative mapping that turns prompt, instruction, message or row layouts into
the same list of turns. The turns are written with one template. Its marks are
escaped inside roles and texts, so that no text can imitate a turn and every
turn can be read back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

ROLE_START, ROLE_END, TURN_END = "<|", "|>", "</s>"
# First character of each mark that a trainer may treat as control text:
# <| |> <s> </s> <<SYS>> <</SYS>> [INST] [/INST]. A backslash goes after it.
CONTROL = r"(<(?=\||/?s>|</?SYS>>)|\|(?=>)|\[(?=/?INST\]))"


class Layout(NamedTuple):
    paths: frozenset[str]
    turns: str  # SQL for array<struct<role,text>>; for rows, of one row's turn


def _layout(turns: str, *paths: str) -> Layout:
    return Layout(frozenset(paths), turns)


ROWS = _layout("struct(role, text)", "turn", "role", "text")
LAYOUTS = [
    _layout("transform(messages, m -> struct(m.role AS role, m.content AS text))", "messages[].role", "messages[].content"),
    _layout("transform(conversations, m -> struct(m.from AS role, m.value AS text))", "conversations[].from", "conversations[].value"),
    _layout(
        "array(struct('user' AS role, concat_ws('\\n\\n', instruction, nullif(input, '')) AS text), struct('assistant' AS role, output AS text))",
        "instruction", "input", "output",
    ),
    ROWS,
    _layout("array(struct('user' AS role, instruction AS text), struct('assistant' AS role, output AS text))", "instruction", "output"),
    _layout("array(struct('user' AS role, prompt AS text), struct('assistant' AS role, response AS text))", "prompt", "response"),
    _layout("array(struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))", "prompt", "completion"),
]


def fingerprint(paths: frozenset[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


MAPPINGS = {fingerprint(layout.paths): layout for layout in LAYOUTS}


def field_paths(kind: DataType, at: str = "") -> Iterator[str]:
    """Dotted paths of all leaf fields; [] marks the elements of an array."""
    if isinstance(kind, ArrayType):
        yield from field_paths(kind.elementType, f"{at}[]")
    elif isinstance(kind, StructType):
        for field in kind:
            yield from field_paths(field.dataType, f"{at}.{field.name}" if at else field.name)
    else:
        yield at


def choose_layout(schema: StructType, key: str = "conv_id") -> Layout:
    """The mapping for a schema: by the hash of its paths other than `key`, else by the hash of those that a mapping reads.

    Columns that no layout knows don't matter. If several layouts fit, the
    first in LAYOUTS is taken.
    """
    paths = frozenset(field_paths(schema)) - {key}
    if found := MAPPINGS.get(fingerprint(paths)):
        return found
    for key, layout in MAPPINGS.items():
        if fingerprint(paths & layout.paths) == key:
            return layout
    raise ValueError(f"no layout for the fields {sorted(paths)}")


def canonical_turns(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """`key` and turns (role, text) of each conversation, in order.

    Layouts with a row for each turn are grouped by `key`; equal turn numbers
    are ordered by role and text. Null roles and texts become empty, a null
    list of turns an empty one. Repeated rows of other layouts stay repeated.
    """
    layout = choose_layout(records.schema, key)
    if layout is ROWS:
        turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        grouped = records.groupBy(key).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        return grouped.select(key, F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))
    filled = lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    turns = F.coalesce(F.expr(layout.turns), F.expr("cast(array() AS array<struct<role:string,text:string>>)"))
    return records.select(key, F.transform(turns, filled).alias("turns"))


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame) -> DataFrame:
    """Add `segments` (text, loss) to conversations with `turns`.

    Joined, the segment texts are the formatted conversation. `loss` is true
    for the segments that a model learns to write: the assistant's texts,
    without role marks and turn ends.
    """
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    written = lambda t: F.array(
        segment(F.concat(F.lit(ROLE_START), escape(t["role"]), F.lit(ROLE_END)), F.lit(False)),
        segment(escape(t["text"]), t["role"] == "assistant"),
        segment(F.lit(TURN_END), F.lit(False)),
    )
    return turns.withColumn("segments", F.flatten(F.transform("turns", written)))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(formatted, TURN_END)
    mark = lambda p: F.instr(p, ROLE_END)
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda p: F.struct(
            unescape(F.substring(p, F.lit(len(ROLE_START) + 1), mark(p) - len(ROLE_START) - 1)).alias("role"),
            unescape(F.substring(p, mark(p) + len(ROLE_END), F.length(p))).alias("text"),
        ),
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Format conversations and report, from the formatted text alone, what can be read back."""
    chats = format_chats(canonical_turns(records)).select("conv_id", "segments", formatted_text().alias("formatted"))
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    back = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"), learnt.alias("learnt"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
