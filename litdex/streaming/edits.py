"""Streaming jobs that process page edits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from litdex.functions.infobox import detect_infobox_type
from litdex.operators.catalogue import add_countries, select_books, extract_entities
from litdex.operators.documents import (
    BOOK_FACT_COLUMNS,
    WRITER_FACT_COLUMNS,
    classify_pages,
    extract_facts,
)
from litdex.operators.joins import prefilter_for_join, select_affected_rows
from litdex.operators.revisions import is_deletion, get_latest_edits, clear_deleted_text
from litdex.operators.word_lists import WordList
from litdex.sources.store import Commit, Snapshot, Table
from litdex.streaming.runner import build_store_writer, deduplicate_batch

CURRENT_PAGES_TABLE = Table.keyed("pages", "page_id")
BOOK_REVISIONS_TABLE = Table("book_revisions")
EDIT_LOG_TABLE = Table("edit_log", sort_by=("hour",), bucket_by=("hour",))
HOURLY_ACTIVITY_TABLE = Table("hourly_activity", key=("hour_start",))

_HOUR_SECONDS = 3600
_LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


def keep_books_and_writers(
    edits: DataFrame, output: str, genres: WordList
) -> DataStreamWriter:
    """Upsert the facts from each page's latest revision. Read the result with ``read_current_catalogue``.

    A page that is deleted or is no longer a book or writer is kept as a tombstone of kind ``other``,
    so that a late-arriving older edit cannot restore it.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        existing_pages = (
            commit.read(CURRENT_PAGES_TABLE, batch)
            if commit.has(CURRENT_PAGES_TABLE)
            else None
        )
        facts = extract_facts(
            classify_pages(get_latest_edits(batch, existing_pages), genres)
        )
        columns = (
            "page_id",
            "revision_id",
            "kind",
            "title",
            *BOOK_FACT_COLUMNS,
            *WRITER_FACT_COLUMNS,
        )
        commit.write(CURRENT_PAGES_TABLE, facts.select(*columns))

    return build_store_writer(edits, output, process_batch)


def read_current_catalogue(output: Snapshot) -> DataFrame:
    """Return the current catalogue written by ``keep_books_and_writers``."""
    return output.read(CURRENT_PAGES_TABLE).where(col("kind") != "other")


def enrich_book_revisions(
    edits: DataFrame, output: str, writers: DataFrame
) -> DataStreamWriter:
    """Append each book revision to ``BOOK_REVISIONS_TABLE``, enriched with the author's country from ``writers``."""

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        books = select_books(extract_entities(clear_deleted_text(batch), "revision_id"))
        new_revisions = deduplicate_batch(
            books.select("revision_id", "page_id", "title", "author"),
            commit,
            BOOK_REVISIONS_TABLE,
            "revision_id",
        )
        enriched = add_countries(
            new_revisions, prefilter_for_join(writers, books, ["author"])
        )
        commit.write(
            BOOK_REVISIONS_TABLE,
            enriched.select(
                "revision_id", "writer_page_id", "page_id", "title", "author", "country"
            ),
        )

    return build_store_writer(edits, output, process_batch)


def count_hourly_activity(edits: DataFrame, output: str) -> DataStreamWriter:
    """Maintain ``HOURLY_ACTIVITY_TABLE``: counts of edits, distinct pages and late edits per UTC hour and page kind.

    Distinct counts are not additive, so the hours affected by a batch are recomputed from the edit log.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        kind = coalesce(
            when(is_deletion(), "deleted"),
            detect_infobox_type(col("wikitext")),
            lit("other"),
        )
        log_entries = batch.select(
            "revision_id",
            "page_id",
            floor(unix_seconds("revised_at") / _HOUR_SECONDS).alias("hour"),
            kind.alias("kind"),
            (col("published_at") > col("revised_at") + expr(_LATENESS_THRESHOLD)).alias(
                "is_late"
            ),
        )
        affected_hours = (
            commit.write(
                EDIT_LOG_TABLE,
                deduplicate_batch(log_entries, commit, EDIT_LOG_TABLE, "revision_id"),
            )
            .select("hour")
            .distinct()
        )
        affected_edits = select_affected_rows(
            commit.read(EDIT_LOG_TABLE, affected_hours), affected_hours, ["hour"]
        )
        counts = affected_edits.groupBy(
            timestamp_seconds(col("hour") * _HOUR_SECONDS).alias("hour_start"), "kind"
        ).agg(
            count("*").alias("n_edits"),
            count_distinct("page_id").alias("n_pages"),
            count_if("is_late").alias("n_late"),
        )
        commit.write(HOURLY_ACTIVITY_TABLE, counts)

    return build_store_writer(edits, output, process_batch)
