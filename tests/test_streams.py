"""Tests that streaming jobs reach the same state despite out-of-order rows, duplicates and a replayed micro-batch."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from litdex.operators.catalogue import select_writers
from litdex.plans.indexing import POSTINGS, TERMS
from litdex.plans.searching import SEARCH_MODES
from litdex.queries.inputs import Inputs
from litdex.sources.store import Store
from litdex.streaming import edits, records, searches
from litdex.streaming.runner import run_available_now, read_parquet_stream
from tests.brute_force import streams as by_hand
from tests.brute_force.record_search import fielded_search
from tests.brute_force.records import record_index_build
from tests.support import assert_same_rows


@pytest.fixture
def inputs(spark, odd):
    return Inputs(spark, odd.folder)


@pytest.fixture
def run(spark, odd, inputs, tmp_path, monkeypatch):
    """Return a runner that streams a table's out-of-order rows in three micro-batches, crashing once after a commit."""
    original_publish = Store._publish
    source_path = str(tmp_path / "feed")
    output_path = str(tmp_path / "output")

    def publish_then_crash(store, commit):
        original_publish(store, commit)
        raise InterruptedError("made-up crash")

    def run_stream(table_name, job):
        rows = [vars(row) for row in getattr(odd, table_name)]
        schema = inputs.table(table_name).schema
        for batch_id in range(3):
            spark.createDataFrame(rows[batch_id::3], schema).coalesce(1).write.mode(
                "append"
            ).parquet(source_path)
            if batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(Store, "_publish", publish_then_crash)
                    run_available_now(
                        job(
                            read_parquet_stream(spark, source_path, schema), output_path
                        )
                    )
            run_available_now(
                job(read_parquet_stream(spark, source_path, schema), output_path)
            )
        snapshot = Store(spark, output_path).head()
        assert snapshot.version == 3
        return snapshot

    return run_stream


def test_catalogue_upsert(run, odd, inputs):
    snapshot = run(
        "page_edits", partial(edits.keep_books_and_writers, genres=inputs.genres())
    )
    assert_same_rows(
        edits.read_current_catalogue(snapshot), by_hand.stream_catalogue_upsert(odd)
    )


def test_enriched_revisions(run, odd, inputs):
    snapshot = run(
        "page_edits",
        partial(edits.enrich_book_revisions, writers=select_writers(inputs.entities())),
    )
    assert_same_rows(
        snapshot.read(edits.BOOK_REVISIONS_TABLE),
        by_hand.stream_books_with_country(odd),
    )


def test_hourly_activity(run, odd):
    snapshot = run("page_edits", edits.count_hourly_activity)
    assert_same_rows(
        snapshot.read(edits.HOURLY_ACTIVITY_TABLE), by_hand.stream_edit_activity(odd)
    )


def test_streaming_index_matches_batch_index_and_is_searchable(run, odd, inputs):
    snapshot = run(
        "book_records", partial(records.index_records, stop_words=inputs.stop_words())
    )
    assert_same_rows(
        snapshot.read(TERMS).drop("max_tf", "first_record_id"),
        by_hand.stream_record_index(odd),
    )
    assert_same_rows(
        snapshot.read(POSTINGS).select("field", "term", "record_id", "tf", "positions"),
        record_index_build(odd),
    )
    assert_same_rows(
        SEARCH_MODES["fielded"].answer(inputs.searches("fielded"), snapshot.path),
        fielded_search(odd),
    )


def test_alerts(run, odd, inputs):
    job = partial(
        records.raise_alerts,
        stop_words=inputs.stop_words(),
        searches=inputs.searches("fielded"),
    )
    assert_same_rows(
        run("book_records", job).read(records.ALERTS_TABLE),
        by_hand.stream_search_alerts(odd),
    )


def test_sessions(run, odd):
    assert_same_rows(
        searches.sessions(run("search_log", searches.keep_sessions)),
        by_hand.stream_search_sessions(odd),
    )


def test_trending_terms(run, odd):
    snapshot = run("search_log", searches.count_daily_terms)
    assert_same_rows(
        searches.get_trending_terms(snapshot), by_hand.stream_trending_terms(odd)
    )
