"""Remove boilerplate lines that a site repeats across many pages, such as menus, footers and banners.

Line frequency is computed per host, so a line that is boilerplate on one site is kept on another
where it appears once. Counting shuffles only line hashes, partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from litdex.functions.arrays import bind_once
from litdex.operators.barriers import block_pushdown
from litdex.operators.joins import skew_join

_OUTPUT_COLUMNS = ("host", "text", "n_lines", "n_dropped")


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info, port or trailing dot, or null if it has no host."""
    pattern = (
        r"\A\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)"
    )
    return nullif(rtrim(lower(regexp_extract(url, pattern, 1)), lit(".")), lit(""))


def drop_boilerplate(
    pages: DataFrame, max_ratio: float = 0.3, min_pages: int = 3
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the pages with the same ``url`` host.

    A line must also appear on at least ``min_pages`` pages; otherwise a single-page host would lose all
    its text. Lines are split on LF and compared after trimming ASCII whitespace; blank lines are always
    kept. A line counts at most once per page, and every row counts as a page, including empty and
    duplicate rows. Pages without a host keep all lines. Adds ``host``, ``n_lines`` (non-blank lines) and
    ``n_dropped``. Each page is held in memory by a single task, and each line costs one binary search.
    """
    if max_ratio <= 0:
        raise ValueError("max_ratio must be above 0.")
    keyed_df = pages.select(
        extract_host(col("url")).alias("host"),
        split(coalesce(col("text").cast("string"), lit("")), "\n").alias("lines"),
        struct("*").dropFields(*_OUTPUT_COLUMNS).alias("others"),
    )
    boilerplate_df = _boilerplate_by_host(
        keyed_df.dropna(subset="host"), max_ratio, min_pages
    )
    content_lines = F.filter(
        "lines", lambda line: ~bind_once(_hash_line(line), _is_boilerplate)
    )
    cleaned_df = block_pushdown(
        skew_join(keyed_df, boilerplate_df, ["host"], "left").withColumn(
            "kept", content_lines
        ),
        "kept",
    )
    return cleaned_df.select(
        "others.*",
        "host",
        array_join("kept", "\n").alias("text"),
        size(F.filter("lines", lambda line: _trim_line(line) != ""))
        .cast("bigint")
        .alias("n_lines"),
        (size("lines") - size("kept")).cast("bigint").alias("n_dropped"),
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\v\f\r"))


def _hash_line(line: Column) -> Column:
    return xxhash64(_trim_line(line))


def _boilerplate_by_host(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each host's sorted array of boilerplate line hashes and the ``strides`` for a binary search over it.

    Regardless of a host's page count, the array is shorter than its mean lines per page divided by ``max_ratio``.
    """
    line_hashes = array_remove(
        array_distinct(transform("lines", _hash_line)), _hash_line(lit(""))
    )
    grouped_lines = pages.select("host", explode(line_hashes).alias("line")).groupBy(
        "host", "line"
    )
    frequent_lines_df = grouped_lines.count().where(col("count") >= min_pages)
    page_counts_df = pages.groupBy("host").agg(count("*").alias("n_pages"))
    return (
        skew_join(frequent_lines_df, page_counts_df, ["host"])
        .where(col("count") / col("n_pages") > max_ratio)
        .groupBy("host")
        .agg(sort_array(collect_list("line")).alias("boilerplate"))
        .withColumn(
            "strides",
            expr(
                "transform(sequence(int(log2(size(boilerplate))), 0), n -> shiftleft(1, n))"
            ),
        )
    )


def _is_boilerplate(key: Column) -> Column:
    def binary_search_step(index: Column, stride: Column) -> Column:
        return when(
            get("boilerplate", index + stride) <= key, index + stride
        ).otherwise(index)

    return get(
        "boilerplate", aggregate("strides", lit(0), binary_search_step)
    ).eqNullSafe(key)
