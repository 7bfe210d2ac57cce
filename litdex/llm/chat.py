"""Format conversations for fine-tuning: check the order of their roles and mark the text to learn from.

A ``ChatTemplate`` declares the markers of each role and a finite-state machine whose state is the
role that spoke last. A turn therefore needs only the turn before it, and a conversation of any
length is formatted turn by turn, by as many tasks as it takes, with built-in functions alone.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    inline,
    length,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from litdex.operators.ranking import rank_with_previous

# The machine's state before the first turn.
START_STATE = None


@dataclass(frozen=True)
class TurnFormat:
    """What stands before and after a role's text, and whether the text and what follows it are learnt."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The layout of a conversation and the orders of roles that it allows.

    ``transitions`` maps ``START`` and each role to the roles that may follow, and a conversation may
    end after the ``final_roles``. A role without a format is written with the three markers of
    ``other_role`` before its name, between name and text, and after the text.

    Within texts a backslash is put after every backslash and after the first character of each of
    the ``control_strings``, so that no text can pass for a marker and every text can be restored.
    """

    begin: str
    formats: Mapping[str, TurnFormat]
    other_role: tuple[str, str, str]
    control_strings: Collection[str]
    transitions: Mapping[str | None, Collection[str]]
    final_roles: Collection[str]

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        markers = [
            *(own.opening for own in self.formats.values()),
            *self.other_role[:2],
        ]
        if not all(
            any(control in marker for control in self.control_strings)
            for marker in markers
        ):
            raise ValueError(
                "Every marker that opens a turn or its text must hold a control string."
            )

    def escape(self, text: Column) -> Column:
        """Break up the control strings in a text."""
        starts = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        return regexp_replace(text, "|".join([r"\\", *starts]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def allows(self, state: Column, role: Column) -> Column:
        """Tell whether the machine has a transition from ``state`` on ``role``."""
        moves = (
            state.eqNullSafe(source) & role.isin(*targets)
            for source, targets in self.transitions.items()
        )
        return reduce(or_, moves, lit(False))

    def segments(self, state: Column, role: Column, text: Column) -> Column:
        """Return what the machine emits for one turn: the non-empty segments, each a ``text`` and its ``loss``."""

        def segment(content: Column | str, loss: bool = False) -> Column:
            return struct(lit(content).alias("text"), lit(loss).alias("loss"))

        before, between, after = map(lit, self.other_role)
        body = self.escape(text)
        emitted = array(
            segment(concat(before, self.escape(role), between)),
            segment(body),
            segment(after),
        )
        for name, own in self.formats.items():
            parts = (
                segment(own.opening),
                segment(body, own.loss),
                segment(own.closing, own.closing_loss),
            )
            emitted = when(role == name, array(*parts)).otherwise(emitted)
        begin = segment(when(state.isNull(), self.begin).otherwise(""))
        return F.filter(array_prepend(emitted, begin), lambda part: part["text"] != "")

    def parse(self, formatted: Column) -> Column:
        """Return the ``role`` and ``text`` of one formatted turn, from its markers alone."""

        def between(*markers: str) -> str:
            return (
                rf"(?s)\A(?:{re.escape(self.begin)})?"
                + "(.*?)".join(map(re.escape, markers))
                + r"\z"
            )

        def turn(role: Column, pattern: str, group: int) -> Column:
            text = self.unescape(regexp_extract(formatted, pattern, group))
            return struct(role.alias("role"), text.alias("text"))

        other = between(*self.other_role)
        parsed = turn(self.unescape(regexp_extract(formatted, other, 1)), other, 2)
        for name, own in self.formats.items():
            is_own = formatted.startswith(own.opening) | formatted.startswith(
                self.begin + own.opening
            )
            parsed = when(
                is_own, turn(lit(name), between(own.opening, own.closing), 1)
            ).otherwise(parsed)
        return parsed


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    formats={
        "system": TurnFormat("[SYS]", "[/SYS]"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("[ANSWER]", "</s>", loss=True),
    },
    other_role=("[ROLE]", "[SAYS]", "[/ROLE]"),
    control_strings=(
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[ANSWER]",
        "[ROLE]",
        "[SAYS]",
        "[/ROLE]",
    ),
    transitions={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    },
    final_roles=("assistant",),
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Turn ``(conv_id, turn, role, text)`` rows into ``(conv_id, position, role, is_allowed, segments)``.

    The texts of a conversation's segments, in order of ``position`` from 1, are its training text.
    A turn that the machine does not allow is formatted all the same, and its role is the next state.
    A null role or text is empty. Null turns come last, ties go by role and text, and repeated rows
    are repeated turns. Rows without a ``conv_id`` form one conversation. Other columns are dropped.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    keyed = turns.select(struct("conv_id").alias("conversation"), "turn", role, text)
    longest = turns.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    order = [asc_nulls_last("turn"), "role", "text"]
    state = col("previous")
    role = col("role")
    text = col("text")
    return rank_with_previous(keyed, ["conversation"], order, role, longest).select(
        "conversation.conv_id",
        col("rank").alias("position"),
        role,
        template.allows(state, role).alias("is_allowed"),
        template.segments(state, role, text).alias("segments"),
    )


def validate_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Return each conversation's ``n_turns``, the position of its ``first_violation`` and whether it ``is_valid``.

    It is valid if the machine allows every turn and stops in a final state.
    """
    return formatted.groupBy("conv_id").agg(
        count("*").alias("n_turns"),
        F.min(when(~col("is_allowed"), col("position"))).alias("first_violation"),
        (
            bool_and("is_allowed")
            & max_by(col("role").isin(*template.final_roles), "position")
        ).alias("is_valid"),
    )


def parse_turns(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Read the segments back: each turn's ``role``, ``text``, the ``learnt`` text and its ``formatted_chars``."""
    whole = array_join("segments.text", "")
    learnt = array_join(F.filter("segments", lambda part: part["loss"])["text"], "")
    return formatted.select(
        "conv_id",
        "position",
        inline(array(template.parse(whole))),
        template.unescape(learnt).alias("learnt"),
        length(whole).alias("formatted_chars"),
    )
