"""Read, parse and write record files: seven ``<field><TAB><value>`` lines per book, then a ``$`` line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    nvl2,
    regexp_count,
    regexp_replace,
    size,
    try_element_at,
    when,
)

from litdex.functions.text import all_matches, replace_each
from litdex.sources.store import find_export

# Record field names, in write order.
RECORD_FIELDS = (
    "title",
    "author",
    "genre",
    "pub_year",
    "pages",
    "abstract",
    "nationality",
)

# Name of the record export in a job's output store.
RECORD_FILE = "record_file"

_RECORD_DELIMITER = "\n$\n"


def write_records(books: DataFrame, path: str) -> None:
    """Write the ``RECORD_FIELDS`` columns as one record per row, with nulls written as ``none``."""
    lines = (
        concat(
            lit(f"{name}\t"),
            coalesce(replace_each(col(name), "\n", by=" "), lit("none")),
        )
        for name in RECORD_FIELDS
    )
    books.select(concat_ws("\n", *lines)).write.text(path, lineSep=_RECORD_DELIMITER)


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder into one ``record_text`` row per record, without the terminator line.

    If ``path`` is a job's export, only the records from the latest run are read.
    """
    export = find_export(spark, path, RECORD_FILE)
    chunks = spark.read.text(
        export.folder(RECORD_FILE) if export else path, lineSep=_RECORD_DELIMITER
    )
    # Splitting on lineSep misses the terminator of an empty record and a terminator at end of file.
    terminated_text = concat(
        regexp_replace("value", r"\n\$\z", ""), lit(_RECORD_DELIMITER)
    )
    return chunks.select(
        explode(all_matches(terminated_text, r"(?dm)\G(.*?)\n?^\$\n", 1)).alias(
            "record_text"
        )
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Replace ``record_text`` with the seven raw field columns and validate each record.

    Duplicate fields keep their last value. Missing fields are null and set ``complete`` to
    false. ``n_stray_lines`` counts non-empty lines that do not start with a known field name.
    """
    text = concat(lit("\n"), coalesce("record_text", lit("")))
    unknown_line_pattern = rf"\n(?!(?:{'|'.join(RECORD_FIELDS)})\t)[^\n]"
    parsed = records.select(
        *(name for name in records.columns if name != "record_text"),
        *(_extract_last_value(text, name).alias(name) for name in RECORD_FIELDS),
        regexp_count(text, lit(unknown_line_pattern)).alias("n_stray_lines"),
    )
    return parsed.withColumn("complete", size(_missing_fields()) == 0)


def incomplete_records(parsed: DataFrame) -> DataFrame:
    """Return ``(record_id, missing_fields, n_stray_lines)`` for parsed records with missing fields."""
    # Use explode instead of a filter, which would be pushed below the projection and repeat the parsing.
    missing_fields = explode(when(~col("complete"), array(_missing_fields())))
    return parsed.select(
        "record_id", missing_fields.alias("missing_fields"), "n_stray_lines"
    )


def _missing_fields() -> Column:
    return array_remove(
        array(*(nvl2(name, lit(""), lit(name)) for name in RECORD_FIELDS)), ""
    )


def _extract_last_value(text: Column, name: str) -> Column:
    return try_element_at(all_matches(text, rf"\n{name}\t([^\n]*)", 1), lit(-1))
