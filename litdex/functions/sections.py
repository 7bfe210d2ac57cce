"""Extract the sections that describe a page's subject from its wikitext.

The patterns are anchored and use atomic groups, so a long page that lacks a section is rejected in
one scan instead of by backtracking over every bold span.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    concat,
    length,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from litdex.functions.arrays import bind_once, null_to_empty_array
from litdex.functions.markup import (
    PUNCTUATION,
    join_lines,
    plain_text,
    strip_named_templates,
    strip_punctuation,
    strip_tag_pairs,
    strip_tags,
    strip_templates,
)
from litdex.functions.text import (
    NOT_SPACE,
    skip_to_first_match,
    delete_characters,
    delete_matches,
    first_match,
    replace_each,
    split_words,
    trim,
)

_BOLD_NAME_PATTERN = "'{3,5}(?>.*?'{3,5})"
_HEADING_PATTERN = r"\A(={2,6})[^=]++\1\z"


def first_sentence(wikitext: Column) -> Column:
    """Return the lead sentence, from the first bold name to the next full stop, as a single line."""
    lines = regexp_extract(wikitext, r"'''(?=[^\n]*?''')[^.]*+(?:\.[^\n]*)?", 0)
    single_line = regexp_replace(lines, rf"\A([^\n]*{NOT_SPACE})[^\n]*|\n", "$1")
    return first_match(single_line, rf"\A{_BOLD_NAME_PATTERN}[^.]*+\.")


def infobox(wikitext: Column) -> Column:
    """Return the infobox that directly precedes the bold name, as a single line without footnotes.

    The result ends in `` }`` so that the last value is terminated like all the others.
    """
    infobox_text = first_match(
        join_lines(wikitext),
        skip_to_first_match(r"(?=\{\{Infobox)") + r"(.*?)\}\} *+'''",
        1,
    )
    return concat(strip_tag_pairs(infobox_text), lit(" }"))


def lead_section(wikitext: Column, line_separator: str = "") -> Column:
    """Return the text from the infobox (or page start) to the first heading, without tags or layout templates."""
    start_pattern = r"\A(?:(?>.*?(?=\{\{Infobox ))|(?!.*?\{\{Infobox))"
    through_heading_marker_pattern = "(?:[^=]+|=(?!=))*+={2,3}"
    section = first_match(
        join_lines(wikitext, line_separator),
        f"{start_pattern}({through_heading_marker_pattern})",
        1,
    )
    return strip_named_templates(strip_tags(section))


def abstract_section(wikitext: Column) -> Column:
    """Return the text between the first bold name and the next heading."""
    return first_match(
        wikitext, skip_to_first_match("(?=''')") + f"{_BOLD_NAME_PATTERN}(.*?)==", 1
    )


def abstract_words(wikitext: Column) -> Column:
    """Return the abstract's words without markup or punctuation; an empty array if there is no abstract."""
    text = strip_templates(strip_tag_pairs(abstract_section(wikitext)))
    return null_to_empty_array(
        split_words(strip_punctuation(replace_each(text, "|", by=" ")))
    )


def content_words(wikitext: Column) -> Column:
    """Return the lead section's words after the infobox, without punctuation; null if there is no such text."""
    content = first_match(
        lead_section(wikitext, " "), skip_to_first_match(r"\}\}") + "(.*?)==", 1
    )
    return split_words(delete_characters(content, PUNCTUATION + "'"))


def plot(wikitext: Column) -> Column:
    """Return the first "Plot" or "Plot ..." section as plain text, including subsections; null if there is none."""

    def extract_heading(line: Column) -> Column:
        return when(
            line.contains("=="), regexp_extract(trim(line), _HEADING_PATTERN, 0)
        ).otherwise("")

    def is_plot_heading(heading: Column) -> Column:
        return concat(lower(trim(heading, "=")), lit(" ")).startswith("plot ")

    def get_heading_level(heading: Column) -> Column:
        return length(heading) - length(ltrim(heading, lit("=")))

    def skip_to_plot_heading(lines: Column) -> Column:
        start = array_position(
            transform(lines, lambda line: is_plot_heading(extract_heading(line))), True
        )
        return bind_once(
            start,
            lambda line_no: when(line_no > 0, F.slice(lines, line_no, size(lines))),
        )

    def take_section_body(lines: Column) -> Column:
        def count_body_lines(levels: Column) -> Column:
            is_section_end = transform(
                levels, lambda level, i: (i > 0) & level.between(1, levels[0])
            )
            return array_position(array_append(is_section_end, True), True) - 2

        return F.slice(
            lines,
            2,
            bind_once(
                transform(transform(lines, extract_heading), get_heading_level),
                count_body_lines,
            ),
        )

    lines = when(wikitext.rlike("(?i)plot"), split(wikitext, "\n"))
    section = array_join(
        bind_once(bind_once(lines, skip_to_plot_heading), take_section_body), "\n"
    )
    return plain_text(delete_matches(section, r"\[\[Category:[^\[\]]*+\]\]"))
