"""Render conversations as text segments with loss masks using a declarative chat template. Runs entirely in the JVM."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    floor,
    lag,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
    zip_with,
)

ROLE, TEXT = "{role}", "{text}"


@dataclass(frozen=True)
class Segment:
    """A template segment (literal text, ``ROLE`` or ``TEXT``) and the roles for which it contributes to the loss."""

    source: str
    loss_roles: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn, plus a finite-state machine over roles that validates turn order.

    The state is the most recent role. ``opening`` lists the valid first roles, ``follows`` the transitions and
    ``closing`` the accepting states. Texts and roles are escaped by doubling backslashes and inserting one after the
    first character of any of the ``control_strings``. This prevents control string injection and is reversible.
    """

    segments: tuple[Segment, ...]
    control_strings: tuple[str, ...]
    opening: tuple[str, ...]
    follows: Mapping[str, tuple[str, ...]]
    closing: tuple[str, ...]

    def __post_init__(self):
        sources = [segment.source for segment in self.segments]
        if [source for source in sources if source in (ROLE, TEXT)] != [
            ROLE,
            TEXT,
        ] or sources[-1] == TEXT:
            raise ValueError("a turn needs its role, then its text, then a literal")
        if self.after(ROLE) in (TEXT, "") or not self.after(TEXT).startswith(
            self.control_strings
        ):
            raise ValueError(
                "a literal must follow the role, and a control string the text"
            )
        first_chars = {control[:1] for control in self.control_strings}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.control_strings
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and no way to overlap each other"
            )

    def after(self, source: str) -> str:
        sources = [segment.source for segment in self.segments]
        return sources[sources.index(source) + 1]


CHATML = ChatTemplate(
    segments=(
        Segment("<|im_start|>"),
        Segment(ROLE),
        Segment("\n"),
        Segment(TEXT, loss_roles=("assistant",)),
        Segment("<|im_end|>\n"),
    ),
    control_strings=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    opening=("system", "user"),
    follows={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    closing=("assistant",),
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = CHATML, block_turns: int = 1024
) -> DataFrame:
    """Return one row per turn: ``conv_id``, 0-based ``position``, ``problem`` and ``segments`` (``text``, ``loss``).

    ``problem`` is null or a validation error: ``unknown_role``, ``out_of_order``, or ``unfinished`` if the last turn
    is not an accepting state. Invalid turns are still formatted, so the caller decides what to filter out.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept. A null text or role is
    treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are dropped. Long
    conversations are partitioned into blocks of ``block_turns`` turn numbers, and only each block's row count and
    final state carry over to later blocks.
    """
    block_key = struct("conv_id", floor(col("turn") / block_turns).alias("number"))
    keyed_turns = turns.select(block_key.alias("block"), "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    block_stats = keyed_turns.groupBy("block").agg(
        count("*").alias("size"), F.max(struct("turn", "role")).alias("last")
    )
    conv_window = Window.partitionBy("block.conv_id").orderBy(
        asc_nulls_last("block.number")
    )
    block_context = block_stats.select(
        "block",
        (F.sum("size").over(conv_window) - col("size")).alias("earlier"),
        lag("last.role").over(conv_window).alias("entry_state"),
        F.sum("size").over(Window.partitionBy("block.conv_id")).alias("total"),
    )

    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    position = col("earlier") + row_number().over(block_window) - 1
    state = coalesce(lag("role").over(block_window), "entry_state")
    indexed_turns = keyed_turns.join(block_context, "block").withColumns(
        {"position": position, "state": state}
    )
    return indexed_turns.select(
        "block.conv_id",
        "position",
        _validate_turn(template).alias("problem"),
        _render_segments(template),
    )


def join_turns(formatted: DataFrame, max_turns: int = 1024) -> DataFrame:
    """Aggregate ``format_turns`` output by conversation: ``conv_id``, ``part``, ``segments``, distinct ``problems``.

    A conversation with more than ``max_turns`` turns is split into multiple rows, with ``part`` numbered from 0.
    """
    grouped = formatted.groupBy(
        "conv_id", floor(col("position") / max_turns).alias("part")
    )
    parts = grouped.agg(
        sort_array(collect_list(struct("position", "problem", "segments"))).alias(
            "turns"
        )
    )
    problems = array_distinct(array_compact("turns.problem"))
    return parts.select(
        "conv_id",
        "part",
        flatten("turns.segments").alias("segments"),
        problems.alias("problems"),
    )


def parse_turns(rendered: Column, template: ChatTemplate = CHATML) -> Column:
    """Parse concatenated segment text back into the ``role`` and ``text`` of each turn."""
    role_delimiter = re.escape(template.after(ROLE)[0])
    capture_groups = {ROLE: rf"((?:\\.|[^\\{role_delimiter}])*+)", TEXT: "(.*?)"}
    pattern = lit(
        "(?s)"
        + "".join(
            capture_groups.get(seg.source, re.escape(seg.source))
            for seg in template.segments
        )
    )
    roles, texts = (regexp_extract_all(rendered, pattern, group) for group in (1, 2))
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _escape_text(text: Column, template: ChatTemplate) -> Column:
    prefix_patterns = (
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in template.control_strings
    )
    return regexp_replace(text, "|".join([r"\\", *prefix_patterns]), r"$0\\")


def _render_segments(template: ChatTemplate) -> Column:
    escaped_role = regexp_replace(
        _escape_text(col("role"), template), re.escape(template.after(ROLE)[0]), r"\\$0"
    )
    substitutions = {ROLE: escaped_role, TEXT: _escape_text(col("text"), template)}

    def render_segment(segment: Segment) -> Column:
        text = substitutions.get(segment.source, lit(segment.source))
        return struct(
            text.alias("text"), col("role").isin(*segment.loss_roles).alias("loss")
        )

    return array(*map(render_segment, template.segments)).alias("segments")


def _validate_turn(template: ChatTemplate) -> Column:
    role = col("role")
    is_allowed = when(col("position") == 0, role.isin(*template.opening))
    for state, successors in template.follows.items():
        is_allowed = is_allowed.when(col("state") == state, role.isin(*successors))
    return (
        when(~role.isin(*template.follows), "unknown_role")
        .when(~is_allowed.otherwise(False), "out_of_order")
        .when(
            (col("position") == col("total") - 1) & ~role.isin(*template.closing),
            "unfinished",
        )
    )
