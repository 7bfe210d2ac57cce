"""Save search results as a hits table, a human-readable ranked listing and per-query counts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from litdex.concurrency import run_concurrently
from litdex.sources.store import Store, Table

HITS_TABLE = Table("hits")
COUNTS_TABLE = Table("counts")
LISTING = "listing"


def book_block() -> Column:
    """Format a fielded search hit as a block of four labelled lines."""
    template = "TITLE = %s\nAUTHOR = %s\nGENRE = %s\nCOUNTRY = %s\n"
    return format_string(
        template, _format_nullable("title"), "author", "genre", "country"
    )


def score_line() -> Column:
    """Format a scored hit as ``title by author ---> score``."""
    return format_string(
        "%s by %s ---> %s",
        _format_nullable("title"),
        _format_nullable("author"),
        "score",
    )


def count_results(queries: DataFrame, hits: DataFrame) -> DataFrame:
    """Return ``(query_id, query_text, n_results, found)`` for every query, including those with no hits."""
    counts = hits.groupBy("query_id").count()
    return queries.join(counts, "query_id", "left").select(
        "query_id",
        "query_text",
        zeroifnull("count").alias("n_results"),
        isnotnull("count").alias("found"),
    )


def save_results(
    queries: DataFrame,
    hits: DataFrame,
    formatter: Callable[[], Column] | None,
    output_path: str,
) -> DataFrame:
    """Replace the results at ``output_path`` with ``hits`` and their counts, and return a scan of the saved hits.

    If ``formatter`` is given, also write a text listing. Read in name order, its files list each
    query's hits by rank under a heading.
    """
    with Store(hits.sparkSession, output_path).replace() as commit:
        saved_hits = commit.write(HITS_TABLE, hits)
        writes = [
            lambda: commit.write(COUNTS_TABLE, count_results(queries, saved_hits))
        ]
        if formatter:
            writes.append(
                lambda: _write_listing(
                    saved_hits, formatter(), commit.new_folder(LISTING)
                )
            )
        run_concurrently(commit.spark, *writes)
    return saved_hits


def _write_listing(hits: DataFrame, formatted_hit: Column, path: str) -> None:
    heading = when(col("rank") == 1, format_string("# query %d", "query_id"))
    hits.orderBy("query_id", "rank").select(
        concat_ws("\n", heading, formatted_hit)
    ).write.text(path)


def _format_nullable(name: str) -> Column:
    return coalesce(name, lit("none"))
