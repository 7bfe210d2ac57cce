"""Audit filter overlap by counting the rows removed at each step, for every ordering of the filters.

Only the set of filters a document fails is relevant, so the corpus is scanned once and aggregated
into one cell per partition and failure bitmask. Each cell is evaluated against all orderings, an array
literal that Spark broadcasts with the plan, and the cells of a partition are then summed element-wise.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    bit_count,
    bit_get,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    floor,
    from_json,
    length,
    lit,
    posexplode,
    regexp_count,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from litdex.functions.text import all_matches
from litdex.operators.barriers import block_pushdown
from litdex.operators.joins import skew_join
from litdex.sources.scratch import materialize

# Six filters give 64 cells of 4,320 steps per partition, which is the practical limit for a single row.
MAX_FILTERS = 6


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    partition_col: Column,
    loss_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``part`` is the value of ``partition_col``. ``fail_conditions`` maps each filter name to the
    condition under which a row fails it, and ``filter_order`` concatenates those names. The row counts
    are ``kept`` (remaining after the step), ``removed`` (at the step), ``redundant`` (failing its
    filter but removed earlier) and ``unique_fails`` (failing only its filter). Each entry in
    ``loss_conditions`` adds a count of the removed rows that match it. ``shapley`` is the number of
    rows removed by the step's ``filter``, summed over all orderings.

    Null conditions are treated as false, and a null partition value as the empty string. Duplicate
    rows are counted separately. An empty input gives an empty result.
    """
    if not 1 <= len(fail_conditions) <= MAX_FILTERS:
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters, not {len(fail_conditions)}."
        )
    loss_conditions = loss_conditions or {}
    orders = from_json(
        lit(json.dumps(list(permutations(range(len(fail_conditions)))))),
        "array<array<int>>",
    )
    mask = sum(
        when(fails, 1 << filter_idx).otherwise(0)
        for filter_idx, fails in enumerate(fail_conditions.values())
    )
    weights = array(count("*"), *map(count_if, loss_conditions.values()))
    cells = (
        df.groupBy(coalesce(partition_col.cast("string"), lit("")), mask)
        .agg(weights)
        .toDF("part", "mask", "weights")
    )

    count_names = ["kept", "removed", "redundant", "unique_fails", *loss_conditions]
    steps = flatten(
        transform(orders, lambda order: _apply_filter_order(order, count_names))
    )
    grouped = (
        cells.select("part", steps.alias("steps"))
        .groupBy("part")
        .agg(collect_list("steps").alias("cells"))
    )
    totals = block_pushdown(
        grouped.select("part", _sum_cells(col("cells"), count_names).alias("steps")),
        "steps",
    )
    shapley = array(
        *(
            _count_removed_by_filter(filter_idx)
            for filter_idx in range(len(fail_conditions))
        )
    )
    exploded = totals.withColumn("shapley", shapley).select(
        "part", "shapley", posexplode("steps").alias("place", "at")
    )

    filter_names = lit(list(fail_conditions))
    position = col("place")
    order = orders[floor(position / len(fail_conditions)).cast("int")]
    return exploded.select(
        "part",
        array_join(
            transform(order, lambda filter_idx: filter_names[filter_idx]), ""
        ).alias("filter_order"),
        (position % len(fail_conditions) + 1).alias("step"),
        *(col("at")[name].alias(name) for name in count_names),
        col("shapley")[col("at.filter")].alias("shapley"),
        filter_names[col("at.filter")].alias("filter"),
    )


def compute_document_stats(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the statistics used by common quality filters for each ``(doc_id, lang, text)`` row.

    These are ``n_words`` and ``n_distinct``, counting case-sensitive words split on ASCII whitespace;
    ``n_capitals`` (A to Z) and ``n_characters``; ``has_symbol``, for any of ``#$%&*|``; and ``is_copy``,
    true if a document with a smaller id has the same text SHA-256. ``is_good`` and ``is_toxic`` indicate
    whether any of the id's ``labels`` has ``quality`` or ``toxic`` equal to 1, and are null for unlabelled ids.

    Null text is treated as empty. Each text and its words must fit in the memory of one task. Rows
    with the same id are not duplicates of each other, and rows with a null id are excluded from
    duplicate detection. Other columns are ignored. The text is never shuffled.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    tokenized = documents.select(
        "doc_id", "lang", "text", all_matches(text, r"[^\x20\x09-\x0D]+").alias("words")
    )
    stats = materialize(
        tokenized.select(
            "doc_id",
            "lang",
            size("words").cast("bigint").alias("n_words"),
            size(array_distinct("words")).cast("bigint").alias("n_distinct"),
            regexp_count(text, lit("[A-Z]")).cast("bigint").alias("n_capitals"),
            length(text).cast("bigint").alias("n_characters"),
            text.rlike("[#$%&*|]").alias("has_symbol"),
            unhex(sha2(text, 256)).alias("digest"),
        )
    )
    id_ranges = stats.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    with_first_id = skew_join(
        stats, id_ranges.where("first_id < last_id").drop("last_id"), ["digest"], "left"
    )
    flagged = with_first_id.withColumn(
        "is_copy", expr("(doc_id > first_id) IS TRUE")
    ).drop("digest", "first_id")
    label_flags = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("is_good"),
        bool_or(col("toxic") == 1).alias("is_toxic"),
    )
    return skew_join(flagged, label_flags, ["doc_id"], "left")


def _apply_filter_order(order: Column, count_names: Sequence[str]) -> Column:
    """Apply the filters to a cell in the given order, returning one struct of weighted counts per step."""
    mask, n_rows = col("mask"), col("weights")[0]

    def apply_filter(state: Column, filter_idx: Column) -> Column:
        fails = bit_get(mask, filter_idx) == 1
        is_kept = state["is_alive"]
        is_removed = is_kept & fails
        is_only_failure = fails & (bit_count(mask) == 1)
        cases = [
            (condition, n_rows)
            for condition in (
                is_kept & ~fails,
                is_removed,
                ~is_kept & fails,
                is_only_failure,
            )
        ]
        cases += [
            (is_removed, col("weights")[1 + loss_idx])
            for loss_idx in range(len(count_names) - len(cases))
        ]
        values = (
            when(*case).otherwise(0).alias(name)
            for name, case in zip(count_names, cases, strict=True)
        )
        step = struct(filter_idx.alias("filter"), *values)
        return struct(
            (is_kept & ~fails).alias("is_alive"),
            array_append(state["steps"], step).alias("steps"),
        )

    empty_steps = array().cast(
        f"array<struct<filter: int, {', '.join(f'`{name}`: bigint' for name in count_names)}>>"
    )
    return aggregate(
        order,
        struct(lit(True).alias("is_alive"), empty_steps.alias("steps")),
        apply_filter,
    )["steps"]


def _sum_cells(cells: Column, count_names: Sequence[str]) -> Column:
    def add_counts(left: Column, right: Column) -> Column:
        return struct(
            left["filter"].alias("filter"),
            *((left[name] + right[name]).alias(name) for name in count_names),
        )

    return aggregate(
        F.slice(cells, 2, size(cells)),
        cells[0],
        lambda acc, cell: zip_with(acc, cell, add_counts),
    )


def _count_removed_by_filter(filter_idx: int) -> Column:
    filter_steps = F.filter("steps", lambda step: step["filter"] == filter_idx)
    return aggregate(
        filter_steps, lit(0).cast("bigint"), lambda acc, step: acc + step["removed"]
    )
