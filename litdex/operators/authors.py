"""Reports on authors and how well their names match writer pages, built from entities parsed from lead sections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    min_by,
    sort_array,
    struct,
    when,
)

from litdex.functions.arrays import null_to_empty_array
from litdex.functions.normalise import strip_parenthetical
from litdex.functions.text import trim, year_number
from litdex.operators.barriers import block_pushdown
from litdex.operators.catalogue import select_books, select_writers
from litdex.operators.joins import skew_join
from litdex.operators.near_words import match_within_one_edit
from litdex.operators.ranking import top_k
from litdex.sources.scratch import materialize

# Shorter names are too often within one edit of an unrelated name.
MIN_NAME_LENGTH = 6


def summarise_authors(entities: DataFrame, n_titles: int = 3) -> DataFrame:
    """Return each author's book count, publication year range, earliest titles and country."""
    books = (
        select_books(entities)
        .where(col("author") != "")
        .withColumn("year", year_number(col("pub_year")))
    )
    book_stats = books.groupBy("author").agg(
        count("*").alias("n_books"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    titles = (
        top_k(
            books.where(isnotnull("title")),
            ["author"],
            [asc_nulls_last("year"), "page_id"],
            n_titles,
        )
        .groupBy("author")
        .agg(
            sort_array(collect_list(struct("rank", "title")))["title"].alias(
                "first_titles"
            )
        )
    )
    countries = (
        select_writers(entities)
        .groupBy("author")
        .agg(min_by("country", "writer_page_id").alias("country"))
    )
    summary = book_stats.join(titles, "author", "left").join(
        countries, "author", "left"
    )
    return summary.withColumn("first_titles", null_to_empty_array(col("first_titles")))


def audit_author_links(entities: DataFrame) -> DataFrame:
    """Count books and writer pages per name, and report the match status and row count of joining them."""
    is_book = col("kind") == "book"
    name = trim(when(is_book, col("author")).otherwise(col("title")))
    counts = (
        block_pushdown(entities.withColumn("name", name), "name")
        .where(col("name") != "")
        .groupBy("name")
        .agg(count_if(is_book).alias("n_books"), count_if(~is_book).alias("n_writers"))
    )
    n_books = col("n_books")
    n_writers = col("n_writers")
    status = (
        when(n_writers == 0, "no_writer")
        .when(n_books == 0, "no_books")
        .when(n_writers > 1, "ambiguous")
    )
    return counts.withColumns(
        {
            "status": status.otherwise("linked"),
            "n_joined_rows": n_books * greatest(n_writers, lit(1)),
        }
    )


def suggest_writer_matches(entities: DataFrame) -> DataFrame:
    """Fuzzy-match unmatched authors to writers, ignoring case and parenthetical suffixes and allowing one edit."""
    authors = select_books(entities).groupBy("author").agg(count("*").alias("n_books"))
    writer_names = select_writers(entities).select("author").distinct()
    unmatched = materialize(
        _with_normalised_name(
            authors.join(writer_names, "author", "left_anti"), col("author")
        )
    )
    writers = _with_normalised_name(
        entities.where(col("kind") == "writer"), col("title")
    )
    best_matches = match_within_one_edit(
        unmatched, writers.select("word", struct("page_id", "title").alias("candidate"))
    )
    return skew_join(unmatched, best_matches, ["word"]).select(
        "author",
        col("candidate.page_id").alias("writer_page_id"),
        col("candidate.title").alias("writer_title"),
        "distance",
        "n_candidates",
        "n_books",
    )


def _with_normalised_name(df: DataFrame, name: Column) -> DataFrame:
    return df.withColumn("word", lower(trim(strip_parenthetical(name)))).where(
        length("word") >= MIN_NAME_LENGTH
    )
