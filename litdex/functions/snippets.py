"""Select the snippet of a text that best matches a search query."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_prepend,
    format_string,
    lower,
    size,
    struct,
    transform,
    when,
)

from litdex.functions.arrays import bind_once

SNIPPET_WORDS = 12


def best_snippet(
    words: Column, query_words: Column, width: int = SNIPPET_WORDS
) -> Column:
    """Return ``struct<start_word, n_marked, snippet>`` for the best ``width`` consecutive words.

    Windows are ranked by distinct query words, then total matches, then earliest position.
    ``query_words`` must be lower-cased; matches are highlighted with square brackets.
    """

    def select_snippet(inputs: Column) -> Column:
        def is_match(word: Column) -> Column:
            return array_contains(inputs["wanted"], lower(word))

        def slice_window(start: Column) -> Column:
            return F.slice(inputs["words"], start + 1, width)

        def score_window(start: Column) -> Column:
            return bind_once(
                transform(
                    F.filter(slice_window(start), is_match), lambda word: lower(word)
                ),
                lambda matches: struct(
                    size(array_distinct(matches)).alias("n_distinct"),
                    size(matches).alias("n_marked"),
                    (-start).alias("earliness"),
                ),
            )

        def format_snippet(best: Column) -> Column:
            start = -best["earliness"]
            highlighted = transform(
                slice_window(start),
                lambda word: when(
                    is_match(word), format_string("[%s]", word)
                ).otherwise(word),
            )
            return struct(
                start.alias("start_word"),
                best["n_marked"].alias("n_marked"),
                array_join(highlighted, " ").alias("snippet"),
            )

        # A window that ends in a non-matching word can shift left without losing a match, so the
        # only candidates are the first window and those that end in a match.
        later_starts = transform(
            inputs["words"],
            lambda word, i: when((i >= width) & is_match(word), i - width + 1),
        )
        starts = array_prepend(array_compact(later_starts), 0)
        return bind_once(array_max(transform(starts, score_window)), format_snippet)

    return bind_once(
        struct(words.alias("words"), query_words.alias("wanted")), select_snippet
    )
