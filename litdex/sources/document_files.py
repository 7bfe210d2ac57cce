"""Read, parse and format document files: a ``book`` or ``writer`` header, then ``<field> <value>`` lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    element_at,
    format_string,
    isnull,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)

from litdex.functions.arrays import term_positions
from litdex.functions.text import (
    NOT_SPACE,
    SPACE,
    empty_to_null,
    first_match,
    first_number,
    split_lowercase_words,
    replace_each,
    trim,
    year_number,
)

MISSING_VALUE = "none"
FOLDERS = ("books", "writers")


def read_document_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under ``path`` as ``(folder, file_name, file_text)``."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    path_segments = split(
        url_decode(replace_each(col("_metadata.file_path"), "+", by="%2B")), "/"
    )
    return files.select(
        element_at(path_segments, -2).alias("folder"),
        element_at(path_segments, -1).alias("file_name"),
        col("value").alias("file_text"),
    )


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse ``(file_id, file_name, file_text)`` into a single typed DataFrame of books and writers.

    Unrecognised files are kept with null ``kind`` and field values. A writer's name is stored in ``title``.
    """
    text = col("file_text")
    first_line = substring_index(text, "\n", 1)
    is_book = first_line == "book"
    is_writer = first_line == "writer"

    def parse_optional_field(condition: Column, name: str) -> Column:
        return nullif(
            when(condition, _extract_field_value(text, name)), lit(MISSING_VALUE)
        ).alias(name)

    documents = files.select(
        "file_id",
        "file_name",
        when(is_book | is_writer, first_line).alias("kind"),
        when(is_book, _extract_field_value(text, "title"))
        .when(is_writer, _extract_field_value(text, "name"))
        .alias("title"),
        *(
            parse_optional_field(is_book, name)
            for name in ("author", "genre", "publ_year", "num_pages")
        ),
        when(is_book, _extract_field_value(text, "abstract")).alias("abstract"),
        parse_optional_field(is_writer, "nationality"),
    )
    return documents.withColumns(
        {
            "year_number": year_number(col("publ_year")),
            "page_count": first_number(col("num_pages")),
        }
    )


def normalise_exported_documents(exported: DataFrame) -> DataFrame:
    """Normalise extracted documents to match ``parse_documents``: trim values and set missing ones to null."""
    text_columns = {
        name: empty_to_null(trim(col(name)))
        for name in ("title", "abstract", "author", "nationality")
    }
    optional_columns = {
        name: nullif(text_columns[name], lit(MISSING_VALUE))
        for name in ("author", "nationality")
    }
    return exported.select(
        "file_name",
        "kind",
        *(
            value.alias(name)
            for name, value in (text_columns | optional_columns).items()
        ),
    )


def unrecognised_files(documents: DataFrame) -> DataFrame:
    """Return ``(file_id, file_name)`` for parsed files that are neither a book nor a writer."""
    return documents.where(isnull("kind")).select("file_id", "file_name")


def format_documents(documents: DataFrame) -> DataFrame:
    """Serialise books and writers to ``(folder, file_name, file_text)`` in the format ``parse_documents`` reads."""
    title, *book_fields, nationality = (
        replace_each(col(name), "\n", by=" ")
        for name in (
            "title",
            "author",
            "genre",
            "publ_year",
            "num_pages",
            "nationality",
        )
    )
    book_text = format_string(
        "book\ntitle %s\nauthor %s\ngenre %s\npubl_year %s\nnum_pages %s\nabstract %s\nhistogram: %s\nplot:none\n",
        title,
        *book_fields,
        ltrim(concat("abstract", lit(" "))),
        _format_word_histogram(split_lowercase_words(col("abstract"))),
    )
    writer_text = format_string("writer\nname %s\nnationality %s\n", title, nationality)
    return documents.select(
        concat("kind", lit("s")).alias("folder"),
        "file_name",
        when(col("kind") == "book", book_text)
        .otherwise(writer_text)
        .alias("file_text"),
    )


def _format_word_histogram(words: Column) -> Column:
    """Format word counts in order of first occurrence, e.g. ``{'sea': 2, "o'er": 1}``."""

    def format_entry(term_stats: Column) -> Column:
        quote_char = when(term_stats["term"].contains("'"), '"').otherwise("'")
        entry_text = concat(
            quote_char,
            term_stats["term"],
            quote_char,
            lit(": "),
            term_stats["tf"].cast("string"),
        )
        return struct(
            term_stats["positions"][0].alias("first"), entry_text.alias("spelt")
        )

    entries = sort_array(transform(term_positions(words), format_entry))["spelt"]
    return concat(lit("{"), array_join(entries, ", "), lit("}"))


def _extract_field_value(text: Column, name: str) -> Column:
    """Return the trimmed value of the first occurrence of field ``name``, or null if it is missing or blank."""
    raw_value = regexp_extract(text, rf"\n{name} ([^\n]*)", 1)
    return first_match(raw_value, rf"\A{SPACE}*+(.*{NOT_SPACE})", 1)
