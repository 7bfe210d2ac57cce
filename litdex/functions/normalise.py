"""Normalise the raw values of a book record for indexing and display."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, substring_index, when

from litdex.functions.arrays import null_to_empty_array
from litdex.functions.markup import strip_templates
from litdex.functions.text import (
    NOT_SPACE,
    delete_characters,
    delete_each,
    first_match,
    replace_each,
    split_words,
    trim,
)

UNKNOWN = "unknown"

# Escape sequences that older record files use for apostrophes and newlines.
_ESCAPES = ("\\'", "\\n")


def strip_parenthetical(name: Column) -> Column:
    """Truncate a name at its first ``(``, which drops suffixes such as "(novelist)"."""
    return substring_index(name, "(", 1)


def null_to_unknown(value: Column) -> Column:
    """Replace null with ``unknown``."""
    return coalesce(value, lit(UNKNOWN))


def normalise_author(author: Column) -> Column:
    """Return the author names without parenthetical suffix, "and" or link brackets; ``unknown`` if blank."""
    names = replace_each(strip_parenthetical(author), " and ", by=" ")
    unlinked = when(
        names.contains("[["), replace_each(names, "[[", "]]", by=" ")
    ).otherwise(names)
    return when(author.rlike(NOT_SPACE), trim(unlinked)).otherwise(UNKNOWN)


def normalise_genre(genre: Column) -> Column:
    """Return the lower-cased genres separated by spaces; ``unknown`` if missing."""
    space_separated = replace_each(
        _normalise_value(genre), "]],", ", [[", ", ", "[[", "]]", by=" "
    )
    return null_to_unknown(delete_characters(space_separated, "()"))


def normalise_country(nationality: Column) -> Column:
    """Return the lower-cased country without brackets or full stops; ``unknown`` if missing."""
    return null_to_unknown(
        delete_characters(delete_each(_normalise_value(nationality), "[[", "]]"), "().")
    )


def keywords(abstract: Column) -> Column:
    """Tokenise the abstract into lower-cased words, in order, without templates or markup."""
    text = delete_each(strip_templates(lower(abstract)), *_ESCAPES)
    return null_to_empty_array(split_words(delete_characters(text, "[()|],.=")))


def _normalise_value(value: Column) -> Column:
    """Lower-case a value, remove escape sequences and trim it; return null if the result is empty or ``none``."""
    return first_match(trim(delete_each(lower(value), *_ESCAPES)), r"\A(?!none\z).+")
