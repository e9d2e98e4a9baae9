"""Chat formatting: conversations become training text by a declarative template.

A state machine over roles checks the order of turns. Every piece of the output carries a
flag that says whether a model is trained on it. Control strings inside texts are escaped,
so a text can never open or close a turn, and parsing gives back the exact conversation.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``opening``, role, a line break, the text and ``closing``.

    ``follows`` is the state machine: for the start (an empty role) and each role, the
    roles that may come next. ``controls`` are all strings that must not appear in a text;
    each has at least two characters, and ``opening`` and ``closing`` start with one.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")


def _quoted(text: str) -> str:
    return re.sub(r"([^\w\s])", r"\\\1", text)


def _control_pattern(template: ChatTemplate, between: str) -> str:
    """Matches ``between`` after the first character of a control string whose rest
    follows, perhaps after backslashes."""
    rests: dict[str, list[str]] = {}
    for control in template.controls:
        rests.setdefault(control[0], []).append(_quoted(control[1:]))
    return "|".join(rf"(?<={_quoted(first)}){between}(?=\\*(?:{'|'.join(rest)}))" for first, rest in rests.items())


def escape(text: Column, template: ChatTemplate) -> Column:
    """Puts a backslash after the first character of each control string."""
    return F.regexp_replace(text, _control_pattern(template, ""), r"\\")


def unescape(text: Column, template: ChatTemplate) -> Column:
    """Undoes ``escape``."""
    return F.regexp_replace(text, _control_pattern(template, r"\\"), "")


def _role_out(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``valid`` (the state machine accepts the
    order of roles), ``segments`` (text and whether it is ``trained`` on) and ``formatted``,
    the segments joined.

    Takes one row per turn: ``conv_id``, ``turn``, ``role``, ``text``. Turns are ordered by
    ``turn``, ties by role and text; repeated rows are repeated turns. Null roles and texts
    count as empty. Rows without ``conv_id`` form one conversation. Texts are escaped before
    turns are brought together; a conversation is one value in the end, so its length is
    bounded by what a row can hold.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), text.alias("text"),
        F.concat(F.lit(template.opening), escape(_role_out(role), template), F.lit("\n")).alias("head"),
        escape(text, template).alias("body")).alias("row"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    steps = F.create_map(*(F.lit(x) for a, after in template.follows.items() for b in after for x in (f"{a}\n{b}", b)))
    state = F.aggregate("rows", F.lit(""), lambda at, row: F.try_element_at(steps, F.concat(at, F.lit("\n"), row["role"])))
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    segments = F.flatten(F.transform("rows", lambda r: F.array(
        piece(r["head"], F.lit(False)), piece(r["body"], r["role"].isin(*template.trained)), piece(F.lit(template.closing), F.lit(False)))))
    return (grouped.select("conv_id", state.isNotNull().alias("valid"), segments.alias("segments"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def parse_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Adds ``turns``, an array of role and text read back from ``formatted``."""
    parts = F.split("formatted", _quoted(template.closing))
    parts = F.slice(parts, F.lit(1), F.size(parts) - 1)
    turn = lambda part: F.struct(
        _role_in(unescape(F.substring_index(part, "\n", 1).substr(F.lit(len(template.opening) + 1), F.length(part)), template)).alias("role"),
        unescape(part.substr(F.instr(part, "\n") + 1, F.length(part)), template).alias("text"))
    return formatted.withColumn("turns", F.transform(parts, turn))


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Formats conversations and reads them back: per conversation the number of turns, the
    SHA-256 of its roles and texts, and of all text that a model is trained on."""
    parsed = parse_conversations(format_conversations(turns, template), template)
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"], template)), "")
    return parsed.withColumn("loss", loss).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
