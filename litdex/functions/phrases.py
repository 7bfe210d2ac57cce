"""Single-pass proximity matching for phrase queries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_repeat,
    coalesce,
    flatten,
    forall,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from litdex.functions.arrays import bind_once, places


def matches_within_slop(terms: Column, slop: Column) -> Column:
    """Return whether the terms occur at distinct positions, with no two shifted more than ``slop`` apart.

    ``terms`` is an array of ``struct<offset, positions>`` sorted by offset in the phrase, with ascending
    positions. Each occurrence implies a phrase start at ``position - offset``. The scan visits these
    starts in order and keeps a running occurrence count per term. The phrase matches as soon as the
    latest start of every term is within ``slop`` of the current start.
    """

    def get_phrase_start(term_idx: Column, count: Column) -> Column:
        return get(terms[term_idx]["positions"], count - 1) - terms[term_idx]["offset"]

    def build_occurrences(term: Column, term_idx: Column) -> Column:
        return transform(
            term["positions"],
            lambda position: struct(
                (position - term["offset"]).alias("start"), term_idx.alias("of")
            ),
        )

    def find_same_term_indices(term: Column, term_idx: Column) -> Column:
        first_position = term["positions"][0]
        return F.filter(
            places(terms),
            lambda i: (i >= term_idx) & (terms[i]["positions"][0] == first_position),
        )

    def scan_occurrences(same_term_indices: Column) -> Column:
        def is_match(counts: Column, start: Column) -> Column:
            def is_within_slop(indices: Column) -> Column:
                # Each later repetition of a term in the phrase needs its own, later occurrence in the text.
                latest_usable = array_min(
                    transform(
                        indices,
                        lambda term_idx, n_reserved: counts[term_idx] - n_reserved,
                    )
                )
                return coalesce(
                    start - get_phrase_start(indices[0], latest_usable) <= slop,
                    lit(False),
                )

            return forall(same_term_indices, is_within_slop)

        def update_counts(counts: Column, occurrence: Column) -> Column:
            next_counts = transform(
                counts,
                lambda count, term_idx: count
                + (term_idx == occurrence["of"]).cast("int"),
            )
            return when(
                counts.isNotNull(),
                bind_once(
                    next_counts,
                    lambda arr: when(~is_match(arr, occurrence["start"]), arr),
                ),
            )

        sorted_occurrences = sort_array(flatten(transform(terms, build_occurrences)))
        return aggregate(
            sorted_occurrences, array_repeat(lit(0), size(terms)), update_counts
        ).isNull()

    return bind_once(transform(terms, find_same_term_indices), scan_occurrences)
