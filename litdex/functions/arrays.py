"""Array helpers that count and locate elements within a row, so per-document statistics need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_remove,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, no matter how often ``body`` references it.

    A plain expression is re-evaluated at every reference, which inside a lambda means once per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty_array(items: Column) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())


def places(items: Column) -> Column:
    """Return the zero-based indices of an array."""
    return transform(items, lambda _, i: i)


def count_occurrences(items: Column, item: Column) -> Column:
    """Count the occurrences of ``item`` in an array."""
    return size(items) - size(array_remove(items, item))


def sum_by(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Sum ``value_fn(item)`` over an array, in order, as a double."""
    return aggregate(items, lit(0.0), lambda total, item: total + value_fn(item))


def prefix_scan(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling; a fold would copy its accumulator for every element."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        def combine_at_stride(item: Column, i: Column) -> Column:
            return coalesce(
                combine(
                    get(acc, i - call_function("shiftleft", lit(1), exponent)), item
                ),
                item,
            )

        return transform(acc, combine_at_stride)

    return bind_once(
        items,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def term_counts(terms: Column) -> Column:
    """Return ``array<struct<term, tf>>``: each distinct term with its term frequency."""

    def count_runs(sorted_terms: Column) -> Column:
        return _map_runs(
            sorted_terms,
            lambda start, n: struct(sorted_terms[start].alias("term"), n.alias("tf")),
        )

    return bind_once(sort_array(terms), count_runs)


def term_positions(terms: Column) -> Column:
    """Return ``array<struct<term, tf, positions>>``, with each term's zero-based positions in ascending order."""

    def collect_positions(sorted_terms: Column) -> Column:
        return _map_runs(
            sorted_terms["term"],
            lambda start, n: struct(
                sorted_terms[start]["term"].alias("term"),
                n.alias("tf"),
                F.slice(sorted_terms, start + 1, n)["place"].alias("positions"),
            ),
        )

    indexed_terms = transform(
        terms, lambda term, i: struct(term.alias("term"), i.alias("place"))
    )
    return bind_once(sort_array(indexed_terms), collect_positions)


def histogram(words: Column) -> Column:
    """Return a map from each distinct word to its number of occurrences."""
    return map_from_entries(term_counts(words))


def _map_runs(
    sorted_items: Column, run_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return ``run_fn(start, length)`` for each run of equal elements in a sorted array."""

    def find_run_ends(items: Column) -> Column:
        ends = transform(
            items, lambda item, i: when(item == get(items, i + 1), 0).otherwise(i + 1)
        )
        return array_remove(ends, 0)

    def apply_to_runs(ends: Column) -> Column:
        starts = F.slice(array_prepend(ends, 0), 1, size(ends))
        return zip_with(starts, ends, lambda start, end: run_fn(start, end - start))

    return bind_once(bind_once(sorted_items, find_run_ends), apply_to_runs)
