"""Queries that replay a table through a streaming job, restart it halfway and return the final state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from litdex.operators.catalogue import select_writers
from litdex.operators.record_index import TERM_KEY
from litdex.plans.indexing import TERMS
from litdex.queries.inputs import Inputs
from litdex.sources.scratch import materialize
from litdex.streaming import edits, records, searches
from litdex.streaming.runner import replay_as_stream


def stream_catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert books and writers into the catalogue table from the stream of page edits."""
    inputs = Inputs(spark, data_dir)
    job = partial(edits.keep_books_and_writers, genres=inputs.genres())
    return edits.read_current_catalogue(
        replay_as_stream(inputs.table("page_edits"), "published_at", job)
    )


def stream_books_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming book revision with its author's country, looked up from the writers in the dump."""
    inputs = Inputs(spark, data_dir)
    job = partial(
        edits.enrich_book_revisions,
        writers=materialize(select_writers(inputs.entities())),
    )
    return replay_as_stream(inputs.table("page_edits"), "published_at", job).read(
        edits.BOOK_REVISIONS_TABLE
    )


def stream_edit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-arriving edits per page kind and hourly event-time window."""
    page_edits = Inputs(spark, data_dir).table("page_edits")
    return replay_as_stream(
        page_edits, "published_at", edits.count_hourly_activity
    ).read(edits.HOURLY_ACTIVITY_TABLE)


def stream_record_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally index incoming book records and return the resulting term statistics."""
    inputs = Inputs(spark, data_dir)
    job = partial(records.index_records, stop_words=inputs.stop_words())
    term_stats = replay_as_stream(inputs.texts("book_records"), "record_id", job).read(
        TERMS
    )
    return term_stats.select(*TERM_KEY, "df", "total_tf", "last_record_id")


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever an incoming record matches a saved fielded search."""
    inputs = Inputs(spark, data_dir)
    job = partial(
        records.raise_alerts,
        stop_words=inputs.stop_words(),
        searches=inputs.searches("fielded"),
    )
    return replay_as_stream(inputs.texts("book_records"), "record_id", job).read(
        records.ALERTS_TABLE
    )


def stream_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the search stream by user, starting a new session after more than 30 minutes of inactivity."""
    search_log = Inputs(spark, data_dir).table("search_log")
    return searches.sessions(
        replay_as_stream(search_log, "logged_at", searches.keep_sessions)
    )


def stream_trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the ten keywords with the largest increase in search volume each day."""
    search_log = Inputs(spark, data_dir).table("search_log")
    return searches.get_trending_terms(
        replay_as_stream(search_log, "logged_at", searches.count_daily_terms)
    )
