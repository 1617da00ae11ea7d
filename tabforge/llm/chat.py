"""Conversations as training text with a loss mask, in built-in expressions only.

A template declares how a turn is marked, which of its segments carry loss, and a finite-state
machine over the roles. The machine's state is the role that spoke last, so every turn is checked
and laid out from itself and its predecessor. No step gathers a conversation: a very long one is
ordered in slices and written in parts.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import any_of
from tabforge.operators.windows import OrderedGroups, apply_window

# The machine's state before the first turn.
START_STATE = None
# The segments of a turn, in order.
SEGMENTS = ("header", "text", "closing", "separator")
ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Writes a turn as ``opening``, its role, a line feed, its text, ``closing`` and ``separator``.

    ``transitions`` lists the roles that may follow each state, and a finished conversation ends in
    one of the ``accepting`` states. ``loss`` names, per role, the ``SEGMENTS`` that are trained on.

    Both markers and the ``reserved`` strings are control strings. Where a text spells one, a
    backslash follows its first character. Where it does so with backslashes in between already, it
    gets one more, which makes the escape reversible and leaves all other text alone. Roles are
    percent-encoded, so they can hold neither a line feed nor a control string.
    """

    opening: str
    closing: str
    transitions: Mapping[str | None, Collection[str]]
    accepting: Collection[str]
    loss: Mapping[str, Collection[str]]
    separator: str = "\n"
    reserved: Collection[str] = ()

    def __post_init__(self) -> None:
        for control in self.controls:
            if not re.fullmatch(r"[^\\\s]{2,}", control) or re.match(
                r"[\w%+.*-]", control, re.A
            ):
                raise ValueError(
                    f"{control!r} cannot be told from a role or an escaped text"
                )
        for first, second in product(self.controls, repeat=2):
            if any(first.endswith(second[:n]) for n in range(1, len(second))):
                raise ValueError(
                    f"the control strings {first!r} and {second!r} can overlap"
                )
        if (
            self.opening in self.closing
            or self.closing in self.opening
            or self.separator.strip()
        ):
            raise ValueError(
                "the markers must differ, and the separator be white space"
            )
        if unknown := set().union(*self.loss.values()) - set(SEGMENTS):
            raise ValueError(f"unknown segments: {', '.join(sorted(unknown))}")

    @property
    def controls(self) -> list[str]:
        """The strings that only the template may write."""
        return [self.opening, self.closing, *self.reserved]

    def allows(self, state: Column, role: Column) -> Column:
        """Whether the machine has a transition from the state for the role."""
        moves = self.transitions.items()
        return any_of(
            state.eqNullSafe(last) & role.isin(*following) for last, following in moves
        )

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        return F.regexp_replace(text, self._control_start, "$1" + 2 * ESCAPE)

    def unescape(self, text: Column) -> Column:
        """The text that :meth:`escape` was given."""
        return F.regexp_replace(text, self._control_start + _escape_regex(ESCAPE), "$1")

    def segments(self, role: Column, text: Column) -> Column:
        """A turn as a list of ``kind, text, loss``."""
        header = F.concat(F.lit(self.opening), F.url_encode(role), F.lit("\n"))
        texts = [header, self.escape(text), F.lit(self.closing), F.lit(self.separator)]

        def segment(kind: str, content: Column) -> Column:
            loss = any_of(
                role == name for name, kinds in self.loss.items() if kind in kinds
            )
            return F.struct(
                F.lit(kind).alias("kind"), content.alias("text"), loss.alias("loss")
            )

        return F.array(*map(segment, SEGMENTS, texts))

    def parse(self, formatted: Column) -> Column:
        """The list of ``role, text`` that a formatted text was made from."""

        def turn(marked: Column) -> Column:
            header = F.substring_index(marked, "\n", 1)
            role = F.url_decode(F.substr(header, F.lit(len(self.opening) + 1)))
            text = self.unescape(F.substr(marked, F.length(header) + 2))
            return F.struct(role.alias("role"), text.alias("text"))

        turns = F.split(formatted, _escape_regex(self.closing + self.separator))
        return F.transform(F.array_remove(turns, ""), turn)

    @property
    def _control_start(self) -> str:
        """A pattern for the first character of a control string, whatever escapes lie within."""
        gap = f"{_escape_regex(ESCAPE)}*+"
        starts = (
            f"{_escape_regex(first)}(?={gap}{gap.join(map(_escape_regex, rest))})"
            for first, *rest in self.controls
        )
        return f"({'|'.join(starts)})"


# The markers of the ChatML format, with an optional system turn and tool results.
CHATML = ChatTemplate(
    opening="<|im_start|>",
    closing="<|im_end|>",
    reserved=["<|endoftext|>"],
    transitions={
        START_STATE: ["system", "user"],
        "system": ["user"],
        "user": ["assistant"],
        "assistant": ["user", "tool"],
        "tool": ["assistant", "tool"],
    },
    accepting=["assistant"],
    loss={"assistant": ["text"]},
)


@dataclass(frozen=True)
class ChatFormatter:
    """Formats a table of ``conv_id, turn, role, text``; no other column is read.

    A conversation's rows are ordered by ``turn``, with null last and ties by role and then text.
    A null role or text is empty, rows with a null id are one conversation, and repeated rows are
    repeated turns. Texts of any length stay whole. A turn that the machine does not allow is
    reported and formatted all the same, and the machine goes on from its role. An empty table
    gives empty results.
    """

    template: ChatTemplate = CHATML
    turns_per_part: int = 512

    def segments(self, turns: DataFrame) -> DataFrame:
        """One row per segment, for a tokenizer to encode on its own.

        The columns are ``conv_id``, ``turn_no`` and ``segment_no`` (both from 0), ``is_allowed``
        (the machine's verdict on the turn), ``kind``, ``text`` and ``loss``.
        """
        each = F.posexplode("segments").alias("segment_no", "segment")
        numbered = self._laid_out(turns).select(
            "conv_id", "turn_no", "is_allowed", each
        )
        return numbered.select(
            "conv_id", "turn_no", "segment_no", "is_allowed", "segment.*"
        )

    def format(self, turns: DataFrame) -> DataFrame:
        """One row per ``conv_id`` and ``part_no``, each part of at most ``turns_per_part`` turns.

        A part has its ``text`` and its ``loss_spans``, a list of ``start, length`` in code points
        from 0. ``first_violation`` is the number of its first turn that the machine does not allow,
        and ``is_finished`` says whether the conversation ends here, in an accepting state.
        """
        part_no = F.expr(f"turn_no div {self.turns_per_part}").alias("part_no")
        in_order = F.sort_array(F.collect_list(F.struct("turn_no", "segments")))
        parts = (
            self._laid_out(turns)
            .groupBy("conv_id", part_no)
            .agg(
                F.flatten(in_order["segments"]).alias("segments"),
                F.min(F.when(~F.col("is_allowed"), F.col("turn_no"))).alias(
                    "first_violation"
                ),
                F.bool_or("is_finished").alias("is_finished"),
            )
        )
        return parts.select(
            "conv_id",
            "part_no",
            F.array_join("segments.text", "").alias("text"),
            _loss_spans(F.col("segments")).alias("loss_spans"),
            "first_violation",
            "is_finished",
        )

    def read_back(self, parts: DataFrame) -> DataFrame:
        """Add to the result of :meth:`format` its parsed ``turns`` and unescaped ``loss_text``."""

        def masked(span: Column) -> Column:
            return self.template.unescape(
                F.substr("text", span["start"] + 1, span["length"])
            )

        loss_text = F.array_join(F.transform("loss_spans", masked), "")
        turns = self.template.parse(F.col("text"))
        return parts.withColumns({"turns": turns, "loss_text": loss_text})

    def audit(self, parts: DataFrame) -> DataFrame:
        """Per conversation, counts and digests of what its formatted parts read back as.

        ``turns_sha256`` covers each turn's role and text, each followed by a line feed, and
        ``loss_sha256`` the text under the mask. A SHA-256 cannot be put together from pieces, so
        this check, unlike the formatting, holds each conversation's text in one row.
        """
        plain = F.transform(
            "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
        )
        part = F.struct("part_no", F.array_join(plain, "").alias("plain"), "loss_text")
        joined = (
            self.read_back(parts)
            .groupBy("conv_id")
            .agg(
                F.sort_array(F.collect_list(part)).alias("parts"),
                F.sum(F.size("turns")).alias("n_turns"),
                F.sum(F.length("loss_text")).alias("loss_chars"),
                F.sum(F.length("text")).alias("formatted_chars"),
                F.min("first_violation").alias("first_violation"),
                F.bool_or("is_finished").alias("is_finished"),
            )
        )
        return joined.select(
            "conv_id",
            "n_turns",
            F.sha2(F.array_join("parts.plain", ""), 256).alias("turns_sha256"),
            "loss_chars",
            F.sha2(F.array_join("parts.loss_text", ""), 256).alias("loss_sha256"),
            "formatted_chars",
            "first_violation",
            "is_finished",
        )

    def _laid_out(self, turns: DataFrame) -> DataFrame:
        """Each turn's number, the machine's verdicts on it, and its segments."""

        def in_sequence(groups: OrderedGroups) -> OrderedGroups:
            return groups.with_running_totals({"turns": F.lit(1)}).with_neighbours(
                ["role"]
            )

        filled = [
            F.ifnull(F.col(n).cast("string"), F.lit("")).alias(n)
            for n in ("role", "text")
        ]
        rows = turns.select("conv_id", "turn", *filled)
        role = F.col("role")
        order = [F.asc_nulls_last("turn"), "role", "text"]
        is_last = F.col("turns_so_far") == F.col("turns_total")
        return apply_window(rows, ["conv_id"], order, in_sequence).select(
            "conv_id",
            (F.col("turns_so_far") - 1).alias("turn_no"),
            self.template.allows(F.col("role_previous"), role).alias("is_allowed"),
            (is_last & role.isin(*self.template.accepting)).alias("is_finished"),
            self.template.segments(role, F.col("text")).alias("segments"),
        )


def _escape_regex(text: str) -> str:
    """A pattern that matches just this text."""
    return "".join(f"\\x{{{ord(character):X}}}" for character in text)


def _loss_spans(segments: Column) -> Column:
    def step(so_far: Column, segment: Column) -> Column:
        start = so_far["end"]
        spans = so_far["spans"]
        length = F.length(segment["text"])
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(
            segment["loss"] & (length > 0), F.array_append(spans, span)
        ).otherwise(spans)
        return F.struct((start + length).alias("end"), spans.alias("spans"))

    none = F.array().cast("array<struct<start: int, length: int>>")
    start = F.struct(F.lit(0).alias("end"), none.alias("spans"))
    return F.aggregate(segments, start, step)["spans"]
