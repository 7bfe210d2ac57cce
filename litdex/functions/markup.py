"""Strip or parse wiki markup: tags, templates, links and punctuation."""

from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_prepend,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from litdex.functions.arrays import bind_once, prefix_scan
from litdex.functions.templates import expand_templates
from litdex.functions.text import (
    all_matches,
    delete_characters,
    delete_each,
    delete_matches,
    delete_spans,
    first_match,
    replace_each,
    collapse_whitespace,
    trim,
)

# Name prefix patterns of citation and layout templates, in removal order.
LAYOUT_TEMPLATES = (
    "[cC]ite",
    "flatlist",
    "[uU][rR][lL]",
    "plainlist",
    "ill",
    "[uU][sS][eE]",
    "Italic",
    "Unbulleted list",
    "lang",
)

# Up to this nesting depth, one regex pass per level is the fastest way to remove templates.
_SHALLOW_NESTING_DEPTH = 4

# Brackets and punctuation that are never part of a word.
PUNCTUATION = '[]#,();.:"'

_TAG_END_PATTERN = "[^>]*+>"
_TEMPLATE_END_PATTERN = r".*?\}\}"
_INNERMOST_TEMPLATE_PATTERN = r"\{\{[^{}]*+\}\}"
_LONE_OPENING_BRACE_PATTERN = r"(?<!\{)\{(?:\{\{)*+(?!\{)"
_BETWEEN_LONE_BRACES_PATTERN = (
    rf"(?:[^{{}}]++|(?!{_LONE_OPENING_BRACE_PATTERN})\{{\{{|\}}\}})++"
)
_LINK_TARGET_PATTERN = r"\[\[([^\[\]|#]*+)[^\[\]]*+\]\]"
_LINK_LABEL_PATTERN = r"\[\[(?:[^\[\]|]*+\|)?([^\[\]]*+)\]\]"


def join_lines(wikitext: Column, separator: str = "") -> Column:
    """Replace newlines with ``separator`` and remove ``<br>`` tags."""
    return delete_each(replace_each(wikitext, "\n", by=separator), "<br>")


def strip_comments(wikitext: Column) -> Column:
    """Remove ``<!-- comments -->``."""
    return delete_spans(wikitext, "<!--", ".*?-->")


def strip_tags(wikitext: Column) -> Column:
    """Remove tags but keep their content."""
    return delete_spans(wikitext, "<", _TAG_END_PATTERN)


def strip_tag_pairs(wikitext: Column) -> Column:
    """Remove each pair of consecutive tags and the text between them, which strips footnotes."""
    return delete_spans(wikitext, "<", f"{_TAG_END_PATTERN}[^<]*+<{_TAG_END_PATTERN}")


def strip_templates(wikitext: Column) -> Column:
    """Remove everything from each ``{{`` to the next ``}}``; with nesting, the rest of the outer template remains."""
    return delete_spans(wikitext, r"\{\{", _TEMPLATE_END_PATTERN)


def strip_named_templates(
    wikitext: Column, names: tuple[str, ...] = LAYOUT_TEMPLATES
) -> Column:
    """Remove templates whose name starts with one of the patterns in ``names``."""
    stripped = wikitext
    for name in names:
        stripped = delete_spans(stripped, r"\{\{" + name, _TEMPLATE_END_PATTERN)
    return when(wikitext.rlike(r"\{\{(?:" + "|".join(names) + ")"), stripped).otherwise(
        wikitext
    )


def strip_nested_templates(wikitext: Column) -> Column:
    """Remove templates at any nesting depth, innermost first; unclosed templates are kept."""

    def build_state(text: Column) -> Column:
        return struct(
            text.alias("text"), text.rlike(_INNERMOST_TEMPLATE_PATTERN).alias("more")
        )

    def strip_level(text: Column, level: Column) -> Column:
        fully_stripped = array_join(
            transform(
                all_matches(text, f"{_BETWEEN_LONE_BRACES_PATTERN}|."),
                _remove_balanced_templates,
            ),
            "",
        )
        innermost_stripped = delete_matches(text, _INNERMOST_TEMPLATE_PATTERN)
        return bind_once(
            when(level <= _SHALLOW_NESTING_DEPTH, innermost_stripped).otherwise(
                fully_stripped
            ),
            build_state,
        )

    def strip_remaining_levels(initial_state: Column) -> Column:
        # Every pass removes opening braces, so their count is an upper bound on the number of passes.
        max_passes = when(
            initial_state["more"], regexp_count(initial_state["text"], lit(r"\{"))
        ).otherwise(0)
        return aggregate(
            sequence(lit(2), max_passes + 2),
            initial_state,
            lambda state, level: when(
                state["more"], strip_level(state["text"], level)
            ).otherwise(state),
        )

    return bind_once(
        bind_once(delete_matches(wikitext, _INNERMOST_TEMPLATE_PATTERN), build_state),
        strip_remaining_levels,
    )["text"]


def strip_punctuation(text: Column) -> Column:
    """Remove brackets, punctuation and emphasis markup; single apostrophes are kept."""
    return delete_each(delete_characters(text, PUNCTUATION), "''")


def plain_text(wikitext: Column) -> Column:
    """Render a page as plain text, without comments, footnotes, tags, templates, or link and heading markup."""
    text = regexp_replace(
        strip_comments(wikitext), "<ref(?:[^>]*+(?<=/)>|(?<=(<ref))([^>]*+))", "$1$2"
    )
    text = delete_spans(text, "<ref", f"{_TAG_END_PATTERN}.*?</ref>")
    text = strip_nested_templates(regexp_replace(text, "<[^<>]*+>", " "))
    text = regexp_replace(text, _LINK_LABEL_PATTERN, "$1")
    return collapse_whitespace(delete_matches(text, "''+", "==+"))


def to_plain_text(value: Column, *, by_target: bool = False) -> Column:
    """Convert an infobox value to plain text: links to their label or target, templates to their unnamed parameters.

    Citations and footnotes are removed, and list items are separated by commas.
    """
    return resolve_links(expand_templates(value), by_target=by_target)


def resolve_links(value: Column, *, by_target: bool = False) -> Column:
    """Like ``to_plain_text``, for a value whose templates have already been expanded."""
    value = regexp_replace(
        value, _LINK_TARGET_PATTERN if by_target else _LINK_LABEL_PATTERN, "$1"
    )
    value = delete_matches(value, r"\{\{[^|{}]*+\|?[\s*]*+", r"[{}]++|\[\[|\]\]")
    return regexp_replace(value, r" ?[|*][\s|*]*+", ", ")


def link_targets(wikitext: Column) -> Column:
    """Return the distinct titles that the text links to, without section anchors or labels."""
    return array_distinct(
        transform(
            all_matches(wikitext, _LINK_TARGET_PATTERN, 1), lambda title: trim(title)
        )
    )


def first_link_target(wikitext: Column) -> Column:
    """Return the target title of the first link, or null if there is no link."""
    return trim(first_match(wikitext, _LINK_TARGET_PATTERN, 1))


def _remove_balanced_templates(text: Column) -> Column:
    """Remove all closed templates, at any nesting depth, from a text that has no lone braces.

    A token belongs to a closed template if the nesting depth is lower somewhere both before and after it.
    """

    def drop_template_tokens(tokens: Column) -> Column:
        def filter_by_depth(depths: Column) -> Column:
            prefix_min = prefix_scan(depths, least)
            suffix_min = reverse(prefix_scan(reverse(depths), least))
            baselines = zip_with(
                prefix_min, suffix_min, lambda before, after: greatest(before, after)
            )
            relative_depths = zip_with(
                depths, baselines, lambda depth, baseline: depth - baseline
            )
            return bind_once(
                relative_depths,
                lambda arr: F.filter(tokens, lambda _, i: arr[i] + arr[i + 1] == 0),
            )

        depth_deltas = transform(
            tokens,
            lambda token: when(token == "{{", 1).when(token == "}}", -1).otherwise(0),
        )
        return bind_once(
            prefix_scan(array_prepend(depth_deltas, 0), add), filter_by_depth
        )

    return array_join(
        bind_once(all_matches(text, r"\{\{|\}\}|[^{}]++|."), drop_template_tokens), ""
    )
