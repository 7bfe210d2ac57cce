"""Plain-text helpers. "Whitespace" always means Unicode whitespace, including no-break spaces."""

import re
import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    floor,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
)

SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"

# The characters that SPACE matches.
SPACE_CHARACTERS = "\t\n\v\f\r\x85" + "".join(
    character
    for character in map(chr, range(0x3001))
    if unicodedata.category(character).startswith("Z")
)

# An index term: letters, digits and underscores, optionally joined by single apostrophes or full stops.
_TERM_PATTERN = r"[\p{L}\p{N}_]++(?:['.][\p{L}\p{N}_]++)*+"

# The index format's limit on the number of terms in one field of one document.
MAX_FIELD_TERMS = 1_048_576

# A tokeniser that splits text into lower-cased terms.
TermRule = Callable[[Column], Column]


def trim(text: Column, also: str = "") -> Column:
    """Strip whitespace and any characters in ``also`` from both ends."""
    return btrim(text, lit(SPACE_CHARACTERS + also))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space, and trim."""
    return F.trim(regexp_replace(text, rf"(?! {NOT_SPACE}){SPACE}+", " "))


def empty_to_null(text: Column) -> Column:
    """Convert the empty string to null."""
    return nullif(text, lit(""))


def replace_each(text: Column, *substrings: str, by: str) -> Column:
    """Replace all occurrences of each literal substring, in the order given."""
    replacement = lit(by)
    for substring in substrings:
        text = replace(text, lit(substring), replacement)
    return text


def delete_each(text: Column, *substrings: str) -> Column:
    """Delete all occurrences of each literal substring, in the order given."""
    return replace_each(text, *substrings, by="")


def delete_matches(text: Column, *patterns: str) -> Column:
    """Delete all matches of each pattern, in the order given; ``.`` also matches newlines."""
    empty = lit("")
    for pattern in patterns:
        text = regexp_replace(text, f"(?s){pattern}", empty)
    return text


def delete_spans(text: Column, opening: str, remainder: str) -> Column:
    """Delete each span that matches ``opening`` followed by ``remainder``.

    The search stops at the first unterminated opening, so a text with many of them is scanned only once.
    This requires that if ``remainder`` fails to match after one opening, it also fails after all later ones.
    """
    return regexp_replace(
        text, f"(?s){opening}(?:{remainder}|(?<=({opening}))(.*))", "$1$2"
    )


def delete_characters(text: Column, characters: str) -> Column:
    """Delete every character listed in ``characters``."""
    return delete_matches(text, f"[{re.escape(characters)}]+")


def all_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return ``group`` of every match from left to right; ``.`` also matches newlines."""
    return regexp_extract_all(text, lit(f"(?s){pattern}"), group)


def first_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Return ``group`` of the first match. Null means no match, so an empty group stays distinguishable."""
    # Consume the rest of the text to avoid scanning for further matches.
    return get(all_matches(text, f"({pattern}).*", group + 1), 0)


def skip_to_first_match(pattern: str) -> str:
    """Return an atomic pattern that commits to the first match of ``pattern`` and never backtracks to later ones."""
    return rf"\A(?>.*?{pattern})"


def split_words(text: Column) -> Column:
    """Split on whitespace, omitting empty tokens."""
    return all_matches(text, f"{NOT_SPACE}+")


def split_lowercase_words(text: Column) -> Column:
    """Lower-case and split on whitespace. This is the tokenisation used for ranking."""
    return split_words(lower(text))


def split_terms(text: Column) -> Column:
    """Lower-case and tokenise into index terms, preserving accents and splitting on punctuation."""
    return all_matches(lower(text), _TERM_PATTERN)


def field_terms(text: Column, term_rule: TermRule = split_terms) -> Column:
    """Return the index terms of one field, truncated to ``MAX_FIELD_TERMS``."""
    return F.slice(term_rule(text), 1, MAX_FIELD_TERMS)


def first_year(text: Column) -> Column:
    """Return the first four consecutive ASCII digits, as a string."""
    return first_match(text, "[0-9]{4}")


def year_number(text: Column) -> Column:
    """Return the text as an integer if it is exactly four ASCII digits, else null."""
    return first_match(text, r"\A[0-9]{4}\z").cast("int")


def floor_to_decade(year: Column) -> Column:
    """Round a year down to a multiple of ten."""
    return (floor(year / 10) * 10).cast("int")


def first_number(text: Column) -> Column:
    """Return the first integer in free text such as ``xii + 1,024 pp``, or null if it exceeds nine digits."""
    return first_match(
        delete_each(text, ","), r"\A[^0-9]*+([0-9]{1,9}+)(?![0-9])", 1
    ).cast("int")
