"""Parse arbitrarily nested templates in linear time using a stack.

``{{`` opens a template and ``}}`` closes the innermost open one; an unclosed ``{{`` is plain text.
Spark's ``aggregate`` copies its accumulator at every step, so the stack is kept in Python. Only the
texts or tokens that need it are sent to the UDF, in Arrow batches.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from litdex.functions.text import SPACE_CHARACTERS, all_matches, first_match
from litdex.shipping import ship_package

# Name prefixes of citation and footnote templates, which annotate a value but are not part of it.
_NOTE_TEMPLATE_PREFIXES = ("cit", "efn", "refn", "sfn")

# Templates that display only one positional parameter, mapped to its 1-based index.
_DISPLAY_PARAM_BY_TEMPLATE = {"ill": 1, "lang": 2}

_BRACKET_PATTERN = r"\{\{[^|{}]*+|\}\}"
_PLAIN_LINK_PATTERN = r"\[\[[^\[\]{}]*+\]\]"
_LINK_PREFIX_PATTERN = r"\[\[[^\[\]{}|]*+\|(?=[^\[\]]*+\]\])"
_TOKEN_PATTERN = re.compile(
    rf"{_BRACKET_PATTERN}|{_PLAIN_LINK_PATTERN}|{_LINK_PREFIX_PATTERN}|[^{{}}\[|=]+|."
)


def list_templates(wikitext: Column) -> Column:
    """Return a ``struct<name, depth, encloses, is_first>`` for each template, in closing order.

    ``depth`` starts at 1, and ``is_first`` is true for exactly one template of each name.
    """
    result_type = (
        "array<struct<name: string, depth: int, encloses: boolean, is_first: boolean>>"
    )
    return _apply_arrow_udf(
        _list_templates, result_type, all_matches(wikitext, _BRACKET_PATTERN)
    )


def expand_templates(text: Column) -> Column:
    """Replace each template with its displayed positional parameters, joined by ``|``; drop note templates entirely."""
    return coalesce(
        _apply_arrow_udf(
            partial(_expand, ends=()), "string", when(text.contains("{{"), text)
        ),
        text,
    )


def extract_first_value(text: Column) -> Column:
    """Return the expanded text before the first ``|`` or ``}`` outside links and templates, or null if there is none."""
    plain = first_match(text, rf"\A((?:{_PLAIN_LINK_PATTERN}|[^|{{}}])*+)[|}}]", 1)
    expanded = _apply_arrow_udf(
        partial(_expand, ends=("|", "}", "}}")), "string", when(plain.isNull(), text)
    )
    return coalesce(plain, expanded)


def _apply_arrow_udf(function: Callable, result_type: str, values: Column) -> Column:
    ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def read_templates(batch: pa.Array) -> pa.Array:
        return pa.array(
            [None if value is None else function(value) for value in batch.to_pylist()],
            arrow_type,
        )

    return arrow_udf(read_templates, result_type)(values)


def _match_braces(tokens: Sequence[str]) -> list[bool]:
    """Return a mask of the tokens that belong to a matched ``{{`` and ``}}`` pair."""
    is_paired = [False] * len(tokens)
    open_indices = []
    for i, token in enumerate(tokens):
        if token.startswith("{{"):
            open_indices.append(i)
        elif token == "}}" and open_indices:
            is_paired[open_indices.pop()] = is_paired[i] = True
    return is_paired


def _list_templates(brackets: list[str]) -> list[tuple]:
    templates, stack, seen = [], [], set()
    for bracket in compress(brackets, _match_braces(brackets)):
        if bracket == "}}":
            name, n_templates_before = stack.pop()
            templates.append(
                (
                    name,
                    len(stack) + 1,
                    len(templates) > n_templates_before,
                    name not in seen,
                )
            )
            seen.add(name)
        else:
            stack.append((bracket[2:].strip(SPACE_CHARACTERS), len(templates)))
    return templates


@dataclass
class _TemplateFrame:
    """Stack frame of an open template. Frames share one output buffer and roll back parameters that are not displayed."""

    name: str
    start: int
    parameter_start: int
    is_unnamed: bool = False
    n_unnamed: int = 0

    def begin_parameter(self, buffer: list[str]) -> None:
        self.parameter_start, self.is_unnamed = len(buffer), True
        if len(buffer) > self.start:
            buffer.append("|")

    def end_parameter(self, buffer: list[str]) -> None:
        self.n_unnamed += self.is_unnamed
        is_displayed = (
            self.is_unnamed
            and _DISPLAY_PARAM_BY_TEMPLATE.get(self.name, self.n_unnamed)
            == self.n_unnamed
        )
        if not is_displayed or self.name.startswith(_NOTE_TEMPLATE_PREFIXES):
            del buffer[self.parameter_start :]


def _expand(text: str, ends: tuple[str, ...]) -> str | None:
    tokens = _TOKEN_PATTERN.findall(text)
    buffer = []
    stack = []
    for token, is_paired in zip(tokens, _match_braces(tokens), strict=True):
        if is_paired and token == "}}":
            stack.pop().end_parameter(buffer)
        elif is_paired:
            stack.append(
                _TemplateFrame(
                    token[2:].strip(SPACE_CHARACTERS).lower(), len(buffer), len(buffer)
                )
            )
        elif not stack:
            if token in ends:
                return "".join(buffer)
            buffer.append(token)
        elif token == "|":
            stack[-1].end_parameter(buffer)
            stack[-1].begin_parameter(buffer)
        elif token == "=":
            stack[-1].is_unnamed = False
        elif fragment := (
            token if len(buffer) > stack[-1].start else token.lstrip(" \t\r\n*")
        ):
            buffer.append(fragment)
    return None if ends else "".join(buffer)
