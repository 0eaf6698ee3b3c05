"""Format conversations for training, using a finite-state machine over their roles.

A :class:`ChatTemplate` defines the allowed role transitions, the turn delimiters and the roles that
contribute to the loss. The state is the previous turn's role. Each turn is validated against the
transitions and rendered as text segments, each with a loss flag.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The state before the first turn.
START_STATE = None
#: Long conversations are split into chunks (the ``stretch`` key) of this many turn numbers, processed in parallel.
TURNS_PER_STRETCH = 1024


def _default_role_transitions() -> dict[str | None, tuple[str, ...]]:
    return {
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``divider``, text, ``closing``, with ``separator`` between turns.

    The three delimiters and any additional ``reserved`` strings are escaped in roles and text:
    a backslash is inserted after their first character, and literal backslashes are doubled.
    """

    opening: str = "### "
    divider: str = ":\n"
    closing: str = "</turn>"
    separator: str = "\n"
    reserved: Collection[str] = ()
    transitions: Mapping[str | None, Collection[str]] = field(
        default_factory=_default_role_transitions
    )
    final_roles: Collection[str] = ("assistant",)
    learned_roles: Collection[str] = ("assistant",)
    learn_closing: bool = False

    def __post_init__(self):
        if any(len(delim) < 2 or "\\" in delim for delim in self._marks):
            raise ValueError(
                "A mark needs two characters at least, and none may be a backslash."
            )
        if any(
            delim.startswith(delim[i:])
            for delim in (self.divider, self.closing)
            for i in range(1, len(delim))
        ):
            raise ValueError(
                "The divider and the closing must not end as they begin, or a text could run into them."
            )

    @property
    def _marks(self) -> tuple[str, ...]:
        return self.opening, self.divider, self.closing, *self.reserved

    def escape(self, text: Column | str) -> Column:
        first_char_patterns = [
            f"{re.escape(delim[0])}(?={re.escape(delim[1:])})" for delim in self._marks
        ]
        return F.regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescape(self, text: Column | str) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from ``state`` to ``role`` is allowed."""
        matches = [
            state.eqNullSafe(source) & role.isin(*targets)
            for source, targets in self.transitions.items()
        ]
        return F.array_contains(F.array(*matches), True)

    def emit(self, state: Column, role: Column, text: Column) -> Column:
        """Render one turn as an array of segment structs with ``text`` and ``loss`` fields."""
        is_loss_role = role.isin(*self.learned_roles)
        opening = F.when(state.isNull(), self.opening).otherwise(
            self.separator + self.opening
        )
        segments = [
            (F.concat(opening, self.escape(role), F.lit(self.divider)), F.lit(False)),
            (self.escape(text), is_loss_role),
            (F.lit(self.closing), is_loss_role & self.learn_closing),
        ]
        return F.array(
            *[
                F.struct(rendered.alias("text"), loss.alias("loss"))
                for rendered, loss in segments
            ]
        )

    def read_back(self, formatted: Column | str) -> Column:
        """Parse formatted text into an array of turn structs with ``role`` and ``text`` fields."""
        pattern = F.lit(
            f"(?s){re.escape(self.opening)}(.*?){re.escape(self.divider)}(.*?){re.escape(self.closing)}"
        )
        return F.zip_with(
            F.regexp_extract_all(formatted, pattern, 1),
            F.regexp_extract_all(formatted, pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_turns(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute ``position``, ``fault`` and ``segments`` for each row of ``conv_id``, ``turn``, ``role`` and ``text``.

    Concatenating a conversation's segments by zero-based ``position`` gives its formatted text.
    ``fault`` is null for a valid turn, ``unexpected role`` for a disallowed transition, or ``unfinished``
    for a last turn whose role is not in ``final_roles``. Invalid turns are still formatted.

    Null roles and texts become empty strings, null turn numbers sort last, and rows with a null ``conv_id``
    form one conversation. Rows with duplicate turn numbers are all kept, ordered by role and text.
    """
    rows = turns.selectExpr(
        f"struct(conv_id, floor(turn / {TURNS_PER_STRETCH}) AS number) AS stretch",
        "turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    chunk_window = Window.partitionBy("stretch").orderBy("turn", "role", "text")
    turns_with_state = rows.join(
        _compute_chunk_entry_states(rows), "stretch"
    ).withColumns(
        {
            "position": F.col("turns_before") + F.row_number().over(chunk_window) - 1,
            "state": F.coalesce(F.lag("role").over(chunk_window), "first_state"),
            "ends": F.lead("role").over(chunk_window).isNull() & F.col("is_last"),
        }
    )
    state, role = F.col("state"), F.col("role")
    fault = F.when(~template.allows(state, role), "unexpected role").when(
        F.col("ends") & ~role.isin(*template.final_roles), "unfinished"
    )
    segments = template.emit(state, role, F.col("text"))
    output_cols = fault.alias("fault"), segments.alias("segments")
    return turns_with_state.select(
        "stretch.conv_id", "position", "turn", "role", *output_cols
    )


def concat_segments(segments: Column | str) -> Column:
    """Concatenate the text of all segments."""
    return F.array_join(F.transform(segments, lambda segment: segment["text"]), "")


def concat_loss_segments(segments: Column | str) -> Column:
    """Concatenate the segments that contribute to the loss, without unescaping them."""
    return concat_segments(F.filter(segments, lambda segment: segment["loss"]))


def _compute_chunk_entry_states(rows: DataFrame) -> DataFrame:
    """Compute each chunk's entry state, turn offset and last-chunk flag without reading the text column."""
    summaries = rows.groupBy("stretch").agg(
        F.expr("count(*) AS turns"), F.expr("max(struct(turn, role)).role AS last")
    )
    conversation_window = Window.partitionBy("stretch.conv_id").orderBy(
        F.asc_nulls_last("stretch.number")
    )
    return summaries.select(
        "stretch",
        (F.sum("turns").over(conversation_window) - F.col("turns")).alias(
            "turns_before"
        ),
        F.lag("last").over(conversation_window).alias("first_state"),
        F.lead("turns").over(conversation_window).isNull().alias("is_last"),
    )
