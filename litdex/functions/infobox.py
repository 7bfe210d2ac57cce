"""Extract infobox values with either a fast regex lookup by name or a full parser that handles nesting."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    get,
    left,
    length,
    lit,
    regexp_extract,
    split,
    struct,
    substr,
    transform,
    when,
)

from litdex.functions.arrays import bind_once, places
from litdex.functions.markup import resolve_links, strip_comments
from litdex.functions.templates import extract_first_value
from litdex.functions.text import (
    all_matches,
    delete_each,
    empty_to_null,
    first_match,
    first_year,
    trim,
)

BOOK_INFOBOX_PREFIX = "{{Infobox book"
WRITER_INFOBOX_PREFIX = "{{Infobox writer"

# Parameter names, each group in order of preference.
AUTHOR_PARAMS = ("author", "authors", "editor", "editors")
DATE_PARAMS = ("release_date", "published", "pub_date")
CATALOGUE_PARAMS = (*AUTHOR_PARAMS, "genre", *DATE_PARAMS, "pages", "birth_place")

_SINGLE_AUTHOR_PARAMS = ("author", "editor")

# A token extends to the next delimiter. Links and templates with no nested markup cannot change the
# depth, so they are consumed as part of the token.
_DELIMITER_PATTERN = r"(?:\{\{|\[\[|\}\}|\]\]|\|)"
_FLAT_MARKUP_PATTERN = r"\[\[[^{}\[\]]*+\]\]|\{\{[^{}\[\]]*+\}\}"
_TOKEN_PATTERN = rf"\G(?:[^{{}}\[\]|]+|{_FLAT_MARKUP_PATTERN}|(?!{_DELIMITER_PATTERN}).)*+{_DELIMITER_PATTERN}"


@dataclass(frozen=True)
class LookupOptions:
    """Options for the fast regex lookup of infobox values.

    By default, a name also matches as a suffix (``pages`` matches ``num_pages``) and the value ends at
    the first ``|`` or ``}``. ``anchored`` requires a full name match. ``link_aware`` reads past piped
    links and nested templates and resolves them; author and editor links resolve to the target page title.
    """

    anchored: bool = False
    link_aware: bool = False

    def value(self, infobox: Column, name: str) -> Column:
        """Return the untrimmed value of ``name``: null if the parameter is missing, empty if it has no value."""
        anchor = r"\|\s*" if self.anchored else ""
        if self.link_aware:
            remainder = first_match(infobox, f"{anchor}{name} *+=(.*)", 1)
            return resolve_links(
                extract_first_value(remainder), by_target=name in AUTHOR_PARAMS
            )
        # An unterminated value also ends the search; capturing the "=" distinguishes it from an empty value.
        value_with_equals = first_match(
            infobox, rf"{anchor}{name} *+(?:(=[^|}}]*+)(?=[|}}])|=)", 1
        )
        value = substr(empty_to_null(value_with_equals), lit(2))
        return (
            delete_each(value, "[[", "]]") if name in _SINGLE_AUTHOR_PARAMS else value
        )

    def author(self, infobox: Column) -> Column:
        """Return the first non-null author or editor value."""
        return coalesce(*(self.value(infobox, name) for name in AUTHOR_PARAMS))

    def year(self, infobox: Column) -> Column:
        """Return the first year found in the date parameters, falling back to the raw ``pub_date``."""
        dates = {name: self.value(infobox, name) for name in DATE_PARAMS}
        return coalesce(*map(first_year, dates.values()), dates["pub_date"])


def detect_infobox_type(text: Column) -> Column:
    """Return the infobox type, ``book`` or ``writer``, or null for neither; ``book`` takes precedence."""
    return when(text.contains(BOOK_INFOBOX_PREFIX), "book").when(
        text.contains(WRITER_INFOBOX_PREFIX), "writer"
    )


def may_hold_box(wikitext: Column) -> Column:
    """Return whether a page could contain a book or writer infobox after cleaning, as a single-scan prefilter.

    Cleaning only removes newlines, tags and templates, so the infobox name is either intact or split by one of them.
    """
    markers = [prefix[1:] for prefix in (BOOK_INFOBOX_PREFIX, WRITER_INFOBOX_PREFIX)]
    full_pattern = "|".join(map(re.escape, markers))
    partial_pattern = "|".join(
        sorted(
            {re.escape(marker[:n]) for marker in markers for n in range(len(marker))}
        )
    )
    return wikitext.rlike(
        rf"\{{(?:{full_pattern}|(?:{partial_pattern})(?:[\n<]|\{{[{{\n<]))"
    )


def parse_infobox(wikitext: Column) -> Column:
    """Parse the first infobox into ``struct<type, parameters: array<struct<name, value>>>``.

    Links and nested templates in values are preserved. The result is null if the infobox is missing or unclosed.
    """
    infobox_tail = regexp_extract(strip_comments(wikitext), r"(?s)\{\{Infobox(.*)", 1)
    pieces = bind_once(all_matches(infobox_tail, _TOKEN_PATTERN), _split_top_level)
    return bind_once(pieces, _build_infobox_struct)


def get_parameter_values(infobox: Column, *names: str) -> Column:
    """Return the values of all parameters of a parsed infobox whose name is in ``names``, in order."""
    return F.filter(
        infobox["parameters"], lambda parameter: parameter["name"].isin(*names)
    )["value"]


def get_parameter_value(infobox: Column, name: str) -> Column:
    """Return the first value of parameter ``name`` in a parsed infobox."""
    return get(get_parameter_values(infobox, name), 0)


def _split_top_level(tokens: Column) -> Column:
    """Join delimiter-terminated tokens into the pieces between the infobox's top-level pipes."""

    def consume_token(state: Column, i: Column) -> Column:
        token = tokens[i]
        depth = state["depth"]
        split_points = state["cuts"]
        is_opening = token.endswith("[") | token.endswith("{")
        depth_delta = when(token.endswith("|"), 0).when(is_opening, 1).otherwise(-1)
        split_points = when(
            (depth == 1) & ~is_opening, array_append(split_points, i + 1)
        ).otherwise(split_points)
        next_state = struct(
            (depth + depth_delta).alias("depth"), split_points.alias("cuts")
        )
        return when(depth == 0, state).otherwise(next_state)

    def build_pieces(state: Column) -> Column:
        def build_piece(end: Column, i: Column) -> Column:
            start = coalesce(get(state["cuts"], i - 1), lit(0))
            text = array_join(F.slice(tokens, start + 1, end - start), "")
            return left(
                text, length(text) - when(tokens[end - 1].endswith("|"), 1).otherwise(2)
            )

        return when(state["depth"] == 0, transform(state["cuts"], build_piece))

    initial_state = struct(
        lit(1).alias("depth"), array().cast("array<int>").alias("cuts")
    )
    return aggregate(places(tokens), initial_state, consume_token, build_pieces)


def _build_infobox_struct(pieces: Column) -> Column:
    def build_parameter(parts: Column) -> Column:
        return struct(trim(parts[0]).alias("name"), trim(parts[1]).alias("value"))

    assignments = F.filter(pieces, lambda piece, i: (i > 0) & piece.contains("="))
    parameters = transform(
        transform(assignments, lambda piece: split(piece, "=", 2)), build_parameter
    )
    return when(
        pieces.isNotNull(),
        struct(trim(pieces[0]).alias("type"), parameters.alias("parameters")),
    )
