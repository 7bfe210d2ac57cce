"""Distributed prefix scan for any associative operation, processing each sequence in small blocks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    collect_list,
    element_at,
    inline,
    isnotnull,
    shiftright,
    sort_array,
    struct,
)

from litdex.sources.scratch import materialize

_RUN_BITS = 7


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    max_step: int,
    combine: Callable[[Column, Column], Column],
    identity: Column,
) -> DataFrame:
    """Add ``before``, the exclusive prefix scan of ``value`` over rows with the same ``keys``, ordered by ``step``.

    Steps must be distinct integers from 0 to ``max_step``, and keys must not be null. Blocks of 128
    steps are reduced independently, their totals are scanned recursively, and each result is the
    initial value for the scan within its block.
    """
    block_id = shiftright("step", _RUN_BITS).alias("step")
    row_struct = struct(
        "step", *(name for name in df.columns if name not in ("step", *keys))
    )
    blocks = df.select(*keys, block_id, row_struct.alias("row")).groupBy(*keys, "step")
    blocks = blocks.agg(sort_array(collect_list("row")).alias("rows"))
    if max_step >> _RUN_BITS:
        blocks = materialize(
            blocks.withColumn("value", aggregate("rows.value", identity, combine))
        )
        block_prefixes = prefix_scan(
            blocks.drop("rows"), keys, max_step >> _RUN_BITS, combine, identity
        )
        blocks = blocks.join(block_prefixes, [*keys, "step"])
    else:
        blocks = blocks.withColumn("before", identity)

    def append_running_total(acc: Column, value: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), value))

    scanned = blocks.withColumn(
        "before", aggregate("rows.value", array("before"), append_running_total)
    )
    exploded = scanned.select(*keys, inline(arrays_zip("rows", "before")))
    return exploded.where(isnotnull("rows")).select(*keys, "rows.*", "before")
