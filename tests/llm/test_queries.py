"""Tests for the built-in queries and the corpus pipeline, using sample tables and synthetic edge cases."""

import struct
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from litdex.llm import inputs, queries, queries_sql
from litdex.llm.token_files import read_manifest
from litdex.llm.web_text import add_visible_text
from litdex.sources.scratch import materialize
from litdex.sources.tables import table_path
from tests.brute_force.common import group
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, make_rng, add_conflicting_columns
from tests.llm.test_boilerplate import compute_expected_cleaned_pages
from tests.llm.test_simhash import fingerprint, brute_force_clusters
from tests.support import assert_same_rows

CORPUS_SCHEMA = "doc_id bigint, text string, source string"
TOKEN_COLUMNS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION_SQL),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES_SQL),
        (queries.exact_neighbours, queries_sql.EXACT_NEIGHBOURS_SQL),
        (queries.filter_interactions, queries_sql.FILTER_INTERACTIONS_SQL),
    ],
    ids=["contamination", "passages", "neighbours", "filters"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "embeddings", "labels"):
            conn.read_parquet(table_path(sample.folder, name)).create_view(name)
        relation = conn.sql(statement)
        columns = list(zip(relation.columns, relation.types))
        expected = relation.fetchall()
    result_df = query(spark, sample.folder)
    duckdb_to_spark_types = {"integer": "int", "varchar": "string"}
    assert result_df.dtypes == [
        (name, duckdb_to_spark_types.get(dtype.id, dtype.id)) for name, dtype in columns
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(result_df, expected)


def collect_query_rows(query, spark, data_dir, schema_prefix):
    """Run the query, assert that its schema starts with ``schema_prefix`` and collect its rows."""
    result_df = query(spark, data_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(schema_prefix)
    return result_df.collect()


def compute_expected_token_rows(documents):
    tokenizer = Tokenizer.from_file(inputs.get_tokenizer_path())
    offset = 0
    for doc_id, text in sorted(documents):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        yield doc_id, offset, len(token_ids), zlib.crc32(
            struct.pack(f"<{len(token_ids)}I", *token_ids)
        )
        offset += len(token_ids)


def test_token_files(spark, sample):
    rows = collect_query_rows(queries.token_files, spark, sample.folder, TOKEN_COLUMNS)
    assert_same_rows(
        rows,
        compute_expected_token_rows((doc.doc_id, doc.text) for doc in sample.documents),
    )


def test_near_duplicates(spark, sample):
    schema_prefix = "doc_id bigint, fingerprint string, component_id bigint"
    clusters = brute_force_clusters(
        [(doc.doc_id, fingerprint(doc.text)) for doc in sample.documents], 3
    )
    expected = [
        (doc_id, f"{simhash % 2**64:016x}", component_id)
        for doc_id, simhash, component_id in clusters
    ]
    assert_same_rows(
        collect_query_rows(
            queries.near_duplicates, spark, sample.folder, schema_prefix
        ),
        expected,
    )


def test_nearest_neighbours(spark, sample):
    schema_prefix = "query_id bigint, rank int, vec_id bigint, score double"
    rows_by_query = group(
        sorted(
            collect_query_rows(
                queries.nearest_neighbours, spark, sample.folder, schema_prefix
            )
        ),
        lambda row: row.query_id,
    )
    vectors = {row.vec_id: np.array(row.embedding) for row in sample.embeddings}
    n_hits = 0
    assert set(rows_by_query) == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    for query_id, rows in rows_by_query.items():
        scores = {
            vec_id: vectors[query_id] @ vector
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        assert [row.rank for row in rows] == list(range(1, 21))
        assert [row.score for row in rows] == pytest.approx(
            sorted((scores[row.vec_id] for row in rows), reverse=True)
        )
        n_hits += len(
            {row.vec_id for row in rows} & set(sorted(scores, key=scores.get)[-20:])
        )
    assert n_hits >= 0.9 * 20 * len(rows_by_query)


def test_source_mix_matches_per_source_bisection(spark, sample):
    schema_prefix = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    rows_by_source = group(
        collect_query_rows(queries.source_mix, spark, sample.folder, schema_prefix),
        lambda row: row.source,
    )
    assert sum(map(len, rows_by_source.values())) == len(sample.documents)
    assert sum(
        rows[0].target - rows[0].source_size for rows in rows_by_source.values()
    ) == pytest.approx(0, abs=1e-3)
    for rows in rows_by_source.values():
        sizes = np.array([row.size for row in rows])
        low = -9.0
        high = 9.0
        for _ in range(60):
            mid = (low + high) / 2
            rates = np.exp(np.minimum(mid * sizes, np.log(3)))
            low, high = (mid, high) if rates @ sizes < rows[0].target else (low, mid)
        assert [row.rate for row in rows] == pytest.approx(rates, abs=0.05)
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= sizes.max() / 2


def test_pages_without_boilerplate(spark, sample):
    schema_prefix = (
        "page_id bigint, host string, text string, n_lines bigint, n_dropped bigint"
    )
    rows = collect_query_rows(
        queries.pages_without_boilerplate, spark, sample.folder, schema_prefix
    )
    pages = (
        add_visible_text(inputs.read(spark, sample.folder, "pages"))
        .select("page_id", "url", "text")
        .collect()
    )
    assert_same_rows(rows, compute_expected_cleaned_pages(pages, 0.02, 3))
    assert any(row.n_dropped for row in rows)


@pytest.mark.parametrize(
    ("query", "label", "fold", "least_recall", "least_precision"),
    [
        (queries.quality_scores, "quality", (4, 2), 0.97, 0.97),
        (queries.toxicity_scores, "toxic", (5, 0), 0.6, 0.8),
    ],
    ids=["quality", "toxicity"],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample, tmp_path, query, label, fold, least_recall, least_precision
):
    rows = collect_query_rows(
        query,
        spark,
        sample.folder,
        "doc_id bigint, held_out boolean, score double, predicted int",
    )
    labels = {row.doc_id: getattr(row, label) for row in sample.labels}
    assert sorted(row.doc_id for row in rows) == sorted(
        doc.doc_id for doc in sample.documents
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % fold[0] == fold[1])
        for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1]
        >= least_recall * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[1, 1] >= least_precision * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )

    (tmp_path / "documents.parquet").symlink_to(table_path(sample.folder, "documents"))
    flip_expr = f"if(crc32(string(doc_id)) % {fold[0]} = {fold[1]}, 1 - {label}, {label}) AS {label}"
    flipped_labels_df = inputs.read(spark, sample.folder, "labels").selectExpr(
        "doc_id", flip_expr
    )
    flipped_labels_df.write.parquet(table_path(tmp_path, "labels"))
    assert_same_rows(query(spark, str(tmp_path)), rows)


def write_corpus(spark, data_dir, documents=(), labels=(), benchmark=()):
    conflicting_columns = (
        "score",
        "fingerprint",
        "contaminated",
        "size",
        "copies",
        "ids",
        "row",
        "document",
    )
    add_conflicting_columns(
        spark.createDataFrame(documents, CORPUS_SCHEMA), *conflicting_columns
    ).write.parquet(table_path(data_dir, "documents"))
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        table_path(data_dir, "labels")
    )
    spark.createDataFrame(benchmark, "item_id bigint, text string").write.parquet(
        table_path(data_dir, "benchmark")
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng, data_dir = make_rng(), str(tmp_path)
    texts = [prose(rng, 30) for _ in range(150)]
    benchmark_text = prose(rng, 4)
    texts[:30] = [text.replace(". ", ", you dimwit. ", 3) for text in texts[:30]]
    texts[40:43] = texts[39], texts[39].upper(), f"{prose(rng, 8_000)} {benchmark_text}"
    texts[45] = prose(rng, 8_000)
    rows = [
        (doc_id, text, ["a", "a", "b", None][doc_id % 4])
        for doc_id, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(0, 150, 2)]
    write_corpus(
        spark, data_dir, [*rows, rows[50]], labels, [(1, benchmark_text), (2, None)]
    )

    docs_df, removed_by_stage = (
        spark.read.parquet(table_path(data_dir, "documents")),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        removed_by_stage[name] = {
            row.doc_id
            for row in Counter(input_df.collect()) - Counter(docs_df.collect())
        }
    assert (
        removed_by_stage.pop("mixing") and docs_df.count() > docs_df.distinct().count()
    )
    assert removed_by_stage == {
        "toxicity": set(range(30)),
        "near_duplicates": {40, 41, 50, 151, 152},
        "decontamination": {42},
    }

    encoded_df = corpus_pipeline.encode(spark, docs_df, data_dir, f"{data_dir}/tokens")
    assert_same_rows(encoded_df.select("doc_id"), docs_df.select("doc_id"))


def test_pipeline_resumes_after_interruption(spark, sample, tmp_path, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    work_dir = str(tmp_path / "work")
    failing_stages = [(name, interrupt) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, sample.folder, work_dir=work_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    rows = corpus_pipeline.run(spark, sample.folder, work_dir=work_dir).collect()

    texts = {doc.doc_id: doc.text for doc in sample.documents}
    retained_ids = {row.doc_id for row in rows}
    assert_same_rows(
        rows,
        compute_expected_token_rows((row.doc_id, texts[row.doc_id]) for row in rows),
    )
    assert (
        len({texts[doc_id] for doc_id in retained_ids})
        == len(retained_ids)
        > len(texts) / 3
    )
    toxic_ids = {row.doc_id for row in sample.labels if row.toxic}
    contaminated_rows = (
        queries.benchmark_contamination(spark, sample.folder)
        .where("contaminated")
        .collect()
    )
    assert len(toxic_ids & retained_ids) < len(toxic_ids) / 5 and not retained_ids & {
        row.doc_id for row in contaminated_rows
    }


def test_empty_corpus_produces_empty_token_files(spark, tmp_path):
    write_corpus(spark, str(tmp_path))
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/tokens").count() == 0
    assert read_manifest(spark, f"{tmp_path}/tokens").count() == 0
