"""Normalise parsed book records and deduplicate them by title and author."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    count,
    count_distinct,
    sort_array,
    struct,
)

from litdex.functions.normalise import (
    UNKNOWN,
    keywords,
    normalise_author,
    normalise_country,
    normalise_genre,
)
from litdex.functions.text import floor_to_decade, trim, year_number
from litdex.operators.joins import with_group_share
from litdex.operators.word_lists import WordList
from litdex.sources.record_files import parse_records
from litdex.sources.scratch import materialize

DISPLAY_COLUMNS = ("title", "author", "genre", "country")


def normalise(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``record_id``, the normalised ``DISPLAY_COLUMNS``, and ``extra_cols`` unchanged."""
    return parsed.select(
        "record_id",
        "title",
        normalise_author(col("author")).alias("author"),
        normalise_genre(col("genre")).alias("genre"),
        normalise_country(col("nationality")).alias("country"),
        *extra_cols,
    )


def build_stored_records(records: DataFrame, stop_words: WordList) -> DataFrame:
    """Convert ``(record_id, record_text)`` to the index's stored fields: ``DISPLAY_COLUMNS`` and ``keywords``."""
    normalised = normalise(parse_records(records), "abstract")
    with_keywords = normalised.withColumn("keywords", keywords(col("abstract"))).drop(
        "abstract"
    )
    return stop_words.remove_from(with_keywords, "keywords", "record_id")


def deduplicate_records(normalised: DataFrame) -> DataFrame:
    """Keep the lowest ``record_id`` per title and author, adding the group's ``n_records`` and known ``countries``."""
    value_cols = [
        name
        for name in normalised.columns
        if name not in ("record_id", "title", "author")
    ]
    books = normalised.groupBy("title", "author").agg(
        F.min(struct("record_id", *value_cols)).alias("lowest"),
        count("*").alias("n_records"),
        sort_array(array_remove(collect_set("country"), UNKNOWN)).alias("countries"),
    )
    return books.select("*", "lowest.*").select(
        *normalised.columns, "n_records", "countries"
    )


def count_by_country_and_decade(parsed: DataFrame) -> DataFrame:
    """Count distinct books and authors per country and decade, with each country's share of the decade's books."""
    books = deduplicate_records(normalise(parsed, "pub_year"))
    decade = floor_to_decade(year_number(trim(col("pub_year"))))
    counts = books.groupBy("country", decade.alias("decade")).agg(
        count("*").alias("n_books"), count_distinct("author").alias("n_authors")
    )
    return with_group_share(materialize(counts), "n_books", ["decade"], "share")
