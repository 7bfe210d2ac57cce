"""End-to-end tests of job output after reruns, interruptions and incremental batches."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regexp_replace

from litdex.operators.fielded_search import rank_clauses
from litdex.plans import (
    catalogue,
    chains,
    extraction,
    indexing,
    loading,
    page_table,
    searching,
    validation,
    word_index,
)
from litdex.queries.inputs import Inputs
from litdex.settings import BUCKET_BYTES
from litdex.sources import results
from litdex.sources.record_files import read_record_files
from litdex.sources.store import OutputNotFoundError, Store, Table
from litdex.sources.tables import table_path
from litdex.sources.xml_dump import read_quarantine
from litdex.sources.xml_elements import write_dump
from tests.brute_force import (
    changes,
    document_search,
    dumps,
    pages,
    record_search,
    records,
)
from tests.support import (
    assert_same_rows,
    count_files_read,
    get_physical_plan,
    settings,
)


@pytest.fixture
def inputs(spark, odd):
    return Inputs(spark, odd.folder)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def indexes(spark, odd, tmp_path_factory):
    inputs = Inputs(spark, odd.folder)
    index_dir = tmp_path_factory.mktemp("indexes")
    indexing.build_record_index(
        inputs.table("book_records"),
        inputs.stop_words(),
        f"{index_dir}/records",
        trigrams=True,
    )
    indexing.build_document_index(inputs.documents(), f"{index_dir}/documents")
    return index_dir


def make_edit_batches(inputs):
    """Return three out-of-order batches: the newer edits, the older edits, and a replay of all edits."""
    edits = inputs.table("page_edits")
    return edits.where("revision_id >= 260"), edits.where("revision_id < 260"), edits


def listing(spark, output):
    listing_dir = Path(Store(spark, output).head().folder(results.LISTING))
    return "".join(
        part.read_bytes().decode() for part in sorted(listing_dir.glob("part-*"))
    )


def test_rerun_overwrites_documents(spark, odd, inputs, output, tmp_path):
    word_lists = inputs.genres(), inputs.stop_words()
    modified_df = inputs.table("dump_xml").withColumn(
        "page_xml", regexp_replace("page_xml", "Volume", "Tome")
    )
    extraction.write_documents(
        spark, write_dump(modified_df, str(tmp_path / "dump")), *word_lists, output
    )
    extraction.write_documents(spark, inputs.dump(), *word_lists, output)
    snapshot = Store(spark, output).head()
    expected = [
        (d.file_id, d.kind, d.page_id) for d in dumps.extract_dump_documents(odd)
    ]
    for path in (output, f"{output}/documents"):
        assert_same_rows(
            extraction.read_documents(spark, path).select(
                "file_name", "kind", "page_id"
            ),
            expected,
        )
    books = spark.read.parquet(snapshot.folder("documents") + "/kind=book")
    histograms = {
        d.file_id: pages.build_word_histogram(d)
        for d in dumps.extract_dump_documents(odd)
        if d.kind == "book"
    }
    assert dict(books.select("file_name", "histogram").collect()) == histograms


def test_rerun_overwrites_records(spark, odd, inputs, output):
    dump = inputs.dump()
    for _ in range(2):
        extraction.write_record_file(spark, dump, output)
    for path in (output, f"{output}/record_file/"):
        assert read_record_files(spark, path).count() == len(
            list(dumps.dump_to_record_file(odd))
        )


def test_load_resumes_after_crash_without_data_loss_or_duplicates(
    spark, odd, inputs, output, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    dump = inputs.dump()
    assert loading.load_dump(spark, dump, output, max_files=1) == 1
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "_publish", simulate_crash)
        loading.load_dump(spark, dump, output)
    assert [
        loading.load_dump(spark, dump, output, files_per_step=1) for _ in range(2)
    ] == [2, 0]
    assert_same_rows(
        loading.read_loaded_pages(spark, output), dumps.dump_load_restart(odd)
    )
    assert read_quarantine(Store(spark, output).head()).count() == len(
        odd.dump_xml
    ) - len(dumps.valid_pages(odd))


def test_search_only_run_requires_index_but_not_dump(spark, odd, inputs, output):
    paths = (
        table_path(odd.folder, "stop_words"),
        table_path(odd.folder, "search_queries"),
        output,
    )
    with pytest.raises(OutputNotFoundError, match="build it before searching"):
        chains.run_fielded_pipeline(spark, "absent", *paths, search_only=True)
    full_run_hits = chains.run_fielded_pipeline(spark, inputs.dump(), *paths)
    assert_same_rows(
        chains.run_fielded_pipeline(spark, "absent", *paths, search_only=True),
        full_run_hits,
    )
    assert Store(spark, f"{output}/index").head().version == 1


@pytest.mark.parametrize(
    ("mode", "index", "brute_force"),
    [
        ("syntax", "records", record_search.full_syntax_search),
        ("phrase", "records", record_search.phrase_search),
        ("boolean", "records", record_search.required_excluded_search),
        ("prefix", "records", record_search.prefix_search),
        ("fuzzy", "records", record_search.fuzzy_search),
        ("writer", "documents", document_search.writer_name_search),
    ],
)
def test_saved_index_supports_every_search_mode(
    odd, inputs, indexes, output, mode, index, brute_force
):
    hits = searching.run_searches(
        inputs.table("search_queries"), mode, f"{indexes}/{index}", output
    )
    assert_same_rows(hits, brute_force(odd))


def test_saved_index_ranks_by_bm25(spark, odd, inputs, indexes):
    index = indexing.open_record_index(spark, f"{indexes}/records")
    assert index.n_records == len(odd.book_records)
    assert_same_rows(
        rank_clauses(index, inputs.searches("fielded")),
        record_search.clause_search_bm25(odd),
    )


def test_postings_lookup_reads_only_requested_field_and_terms(spark, indexes):
    index = indexing.open_record_index(spark, f"{indexes}/records")
    pruned_df = index.postings_near(
        spark.createDataFrame([("g", "saga")], ["field", "term"])
    )
    assert (
        count_files_read(pruned_df, "postings")
        == len(list(indexes.glob("records/postings/*/field=g/*/*.parquet")))
        > 0
    )
    assert_same_rows(
        pruned_df, index.read_postings().where("field = 'g' AND term = 'saga'")
    )


def test_large_index_lookup_prunes_buckets_by_key(spark, sample, output):
    with settings(spark, {BUCKET_BYTES.key: "7000"}):
        index = indexing.build_document_index(
            Inputs(spark, sample.folder).documents(), output
        )
    readers = {
        index.read_postings: ("postings", "term"),
        index.read_terms: ("terms", "term"),
        index.read_frequencies: ("frequencies", "word"),
        index.read_documents: ("documents", "file_id"),
    }
    for read, (table, key) in readers.items():
        keys_df = spark.createDataFrame(
            read().select(key).distinct().orderBy(F.hash(key)).take(12)
        )
        for broadcast_threshold in ("10m", "-1"):
            with settings(
                spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
            ):
                pruned_df = read(keys_df)
            assert_same_rows(pruned_df.join(keys_df, key), read().join(keys_df, key))
            assert 0 < count_files_read(pruned_df, table) < len(read().inputFiles()) / 2
    assert index.n_documents == len(sample.doc_files)


def test_large_key_set_prunes_partitions_without_collecting_to_driver(
    spark, output, either_plan, monkeypatch
):
    table = Table("numbers", bucket_by=("id",))
    with settings(spark, {BUCKET_BYTES.key: "50000"}), Store(
        spark, output
    ).replace() as commit:
        commit.write(table, spark.range(100_000))
    keys_df = spark.range(100_000).where("pmod(xxhash64(id), 16) = 3")
    with monkeypatch.context() as patch:
        for action in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(keys_df), action, None)
        pruned_df = commit.read(table, keys_df)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "dynamicpruningexpression(bucket" in get_physical_plan(pruned_df)
    assert (
        count_files_read(pruned_df, "numbers")
        == len(commit.read(table).inputFiles()) / 16
    )
    assert keys_df.count() > 5_000
    assert_same_rows(pruned_df, keys_df)


def test_fielded_results_are_listed_in_rank_order_and_counted(
    spark, odd, inputs, indexes, output
):
    searching.run_searches(
        inputs.table("search_queries"), "fielded", f"{indexes}/records", output
    )
    hits = record_search.fielded_search(odd)
    assert listing(spark, output) == "".join(
        f"# query {query_id}\n" * (rank == 1)
        + f"TITLE = {'none' if title is None else title}\nAUTHOR = {author}\nGENRE = {genre}\nCOUNTRY = {country}\n\n"
        for query_id, _, rank, _, title, author, genre, country in hits
    )
    counts = Counter(hit[0] for hit in hits)
    expected = [
        (query.query_id, counts[query.query_id], query.query_id in counts)
        for query in odd.searches("fielded")
    ]
    assert_same_rows(
        Store(spark, output).head().read(results.COUNTS_TABLE).drop("query_text"),
        expected,
    )


def test_abstract_search_results_are_listed_with_scores(spark, inputs, indexes, output):
    hits = searching.run_searches(
        inputs.table("search_queries"), "abstract", f"{indexes}/documents", output
    )
    lines = [
        line.rsplit(" ---> ", 1)
        for line in listing(spark, output).split("\n")
        if " ---> " in line
    ]
    sorted_hits = hits.fillna("none").orderBy("query_id", "rank").collect()
    assert [(label, float(score)) for label, score in lines] == [
        (f"{h.title} by {h.author}", h.score) for h in sorted_hits
    ]


def test_incomplete_records_are_reported(spark, odd, inputs, output):
    validation.check_records(inputs.table("book_records"), output)
    report = Store(spark, output).head()
    expected = list(records.incomplete_record_report(odd))
    assert_same_rows(report.read(validation.INCOMPLETE_RECORDS), expected)
    assert report.note("n_findings") == len(expected)


def test_merge_edits_is_order_independent_and_idempotent(spark, odd, inputs, output):
    page_table.save_pages(inputs.table("dump_pages"), output)
    for edits in make_edit_batches(inputs):
        page_table.merge_edits(edits, output)
        Store(spark, output).compact()
    assert_same_rows(
        page_table.read_pages(spark, output), changes.merge_page_edits(odd)
    )


def test_incremental_catalogue_refresh_matches_full_rebuild(spark, odd, inputs, output):
    catalogue.save_catalogue(inputs.table("dump_pages"), output)
    n_changes = [
        catalogue.refresh_catalogue(edits, output).count()
        for edits in make_edit_batches(inputs)
    ]
    assert n_changes[0] > 0 and n_changes[-1] == 0
    assert_same_rows(
        catalogue.read_catalogue(spark, output), changes.refreshed_catalogue(odd)
    )


def test_word_index_upsert_keeps_statistics_consistent(odd, inputs, output):
    word_lists = inputs.genres(), inputs.stop_words()
    index = word_index.build_word_index(inputs.table("dump_pages"), *word_lists, output)
    for edits in make_edit_batches(inputs):
        index = word_index.update_word_index(edits, *word_lists, output)
    entries = index.read(word_index.ENTRIES)
    assert_same_rows(entries, changes.index_upsert(odd))
    assert_same_rows(
        index.read(word_index.FREQUENCIES),
        entries.groupBy("word").agg(F.sum("freq"), count("*")),
    )
    assert index.note("n_books") == sum(
        pages.parse_page(page, odd).kind == "book" for page in changes.merged(odd)
    )
