"""Build the catalogue by parsing books from their lead sections and joining them to their authors' countries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from litdex.functions.facts import DEFAULT_RULES, extract_country
from litdex.functions.infobox import LookupOptions, detect_infobox_type, may_hold_box
from litdex.functions.sections import content_words, lead_section
from litdex.functions.text import trim
from litdex.operators.barriers import block_pushdown
from litdex.operators.joins import skew_join
from litdex.operators.word_lists import WordList

BOOK_COLUMNS = ("title", "author", "genre", "pub_year", "pages")
ENTITY_COLUMNS = ("page_id", "kind", *BOOK_COLUMNS, "country")
CATALOGUE_COLUMNS = ("book_page_id", "writer_page_id", *BOOK_COLUMNS, "country")


def parse_leads(
    pages: DataFrame, lookup: LookupOptions = DEFAULT_RULES.lookup
) -> DataFrame:
    """Add ``kind`` (book, writer or null), plus the ``lead`` and infobox fields of book and writer pages."""
    lead, text = col("lead"), col("wikitext")
    leads = pages.withColumn(
        "lead", lead_section(when(may_hold_box(text), text))
    ).withColumn("kind", detect_infobox_type(lead))
    is_book = col("kind") == "book"
    is_writer = col("kind") == "writer"
    return block_pushdown(leads, "kind", "lead").withColumns(
        {
            "author": when(is_book, lookup.author(lead)),
            "genre": when(is_book, lookup.value(lead, "genre")),
            "pub_year": when(is_book, lookup.year(lead)),
            "pages": when(is_book, lookup.value(lead, "pages")),
            "country": when(
                is_writer, extract_country(lookup.value(lead, "birth_place"))
            ),
        }
    )


def extract_entities(
    pages: DataFrame, *extra_columns: str, lookup: LookupOptions = DEFAULT_RULES.lookup
) -> DataFrame:
    """Return ``ENTITY_COLUMNS`` and ``extra_columns`` for pages with a book or writer infobox."""
    return (
        parse_leads(pages, lookup)
        .where(isnotnull("kind"))
        .select(*ENTITY_COLUMNS, *extra_columns)
    )


def select_books(entities: DataFrame) -> DataFrame:
    """Return the books, with ``author`` trimmed for use as a join key."""
    return (
        entities.where(col("kind") == "book")
        .withColumn("author", trim(col("author")))
        .drop("kind", "country")
    )


def select_writers(entities: DataFrame) -> DataFrame:
    """Return ``(author, writer_page_id, country)``, where ``author`` is the writer's trimmed page title."""
    writers = entities.where(col("kind") == "writer").select(
        trim(col("title")).alias("author"),
        col("page_id").alias("writer_page_id"),
        "country",
    )
    return writers.where(col("author") != "")


def add_countries(books: DataFrame, writers: DataFrame) -> DataFrame:
    """Left join books to writers on ``author``, giving one row per matching writer, or one with nulls if none match."""
    return skew_join(books, writers, ["author"], "left", right_repeats=True)


def enrich_books(entities: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``CATALOGUE_COLUMNS`` and ``extra_columns``. ``entities`` is scanned twice, so pass a materialized table."""
    enriched = add_countries(select_books(entities), select_writers(entities))
    return enriched.withColumnRenamed("page_id", "book_page_id").select(
        *CATALOGUE_COLUMNS, *extra_columns
    )


def to_records(enriched: DataFrame) -> DataFrame:
    """Convert enriched books with a ``lead`` column to the record file schema.

    ``nationality`` is the string ``"None"`` when no writer matched.
    """
    nationality = when(isnull("writer_page_id"), "None").otherwise(col("country"))
    return enriched.select(
        *BOOK_COLUMNS, col("lead").alias("abstract"), nationality.alias("nationality")
    )


def extract_content_words(pages: DataFrame, stop_words: WordList) -> DataFrame:
    """Return ``(page_id, words)`` for each book's lead text after the infobox, with stop words removed."""
    books = parse_leads(pages).where(col("kind") == "book")
    words = books.select("page_id", content_words(col("wikitext")).alias("words"))
    return stop_words.remove_from(words, "words", "page_id")
