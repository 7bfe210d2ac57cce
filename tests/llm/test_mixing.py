import math
from collections import defaultdict

import pytest

from litdex.llm import inputs
from litdex.llm.mixing import Mixture, allocate_targets, repeat_rows
from litdex.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_rng,
    add_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, get_physical_plan, settings

SIZED_DOCUMENTS_SCHEMA = "doc_id bigint, source string, size bigint"
TARGETS_SCHEMA = "source string, target double"


def make_skewed_rows():
    rng = make_rng()
    sources = ["hot"] * 900 + ["B"] * 200 + ["a"] * 150 + ["é"] * 8 + [None] * 300
    return [
        (doc_id, source, int(rng.lognormvariate(4, 1)))
        for doc_id, source in enumerate(sources)
    ]


def group_by_source(mixed_df):
    rows_by_source = defaultdict(list)
    for row in mixed_df.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_redistributes_excess_until_all_targets_are_within_caps(spark):
    rows = [
        ("a", 10, 3),
        ("b", 90, 2),
        ("c", 900, 1),
        ("d", 0, 3),
        ("e", 0, None),
        (None, 200, 1),
    ]
    targets_df = allocate_targets(
        spark.createDataFrame(rows, "source string, source_size bigint, weight int")
    )
    expected = [
        ("a", 30.0),
        ("b", 270.0),
        ("c", 450.0),
        ("d", 0.0),
        ("e", 0.0),
        (None, 450.0),
    ]
    assert_same_rows(targets_df.select("source", "target"), expected)


def test_length_tilted_sampling_meets_targets_regardless_of_query_plan(spark):
    sized_df = materialize(
        spark.createDataFrame(make_skewed_rows(), SIZED_DOCUMENTS_SCHEMA)
    )
    mixed_df = inputs.fit_cyclic_mixture(sized_df).apply(sized_df)
    rows_by_source = group_by_source(mixed_df)

    base_target = rows_by_source["B"][0].target
    assert [
        rows_by_source[source][0].target / base_target for source in ("a", "hot", None)
    ] == pytest.approx([2, 3, 2])
    assert rows_by_source["é"][0].target == 3 * rows_by_source["é"][0].source_size
    for rows in rows_by_source.values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=2e-3
        )
        assert (
            abs(sum(row.copies * row.size for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        multipliers = [
            math.log(row.rate) / row.size for row in rows if row.size and row.rate < 3
        ]
        assert multipliers == pytest.approx(multipliers[:1] * len(multipliers))
    assert not any(
        operator in get_physical_plan(mixed_df)
        for operator in ("Python", "Arrow", "Pandas")
    )

    with settings(spark, LARGE_DATA_CONF):
        repartitioned_df = materialize(sized_df.repartition(3))
        assert_same_rows(
            inputs.fit_cyclic_mixture(repartitioned_df).apply(repartitioned_df),
            mixed_df,
        )


def test_handles_edge_case_rows_and_targets_without_length_tilt(spark):
    rows = [(doc_id, "half", 10 + doc_id) for doc_id in range(50)]
    rows += [
        (60, "big", 5),
        (60, "big", 5),
        (None, "big", 5),
        (61, "big", None),
        (62, "unlisted", 9),
        (63, "void", 0),
    ]
    sized_df = materialize(
        add_conflicting_columns(
            spark.createDataFrame(rows, SIZED_DOCUMENTS_SCHEMA),
            "group",
            "row",
            "copies",
            "multiplier",
        )
    )
    targets_df = spark.createDataFrame(
        [("half", 862.5), ("big", 1e9), ("void", 5.0), ("absent", 5.0)], TARGETS_SCHEMA
    )
    mixed_df = Mixture.fit(sized_df, targets_df, max_copies=2, length_tilt=0.0).apply(
        sized_df
    )
    rows_by_source = group_by_source(mixed_df)
    assert [row.rate for row in rows_by_source["half"]] == pytest.approx(
        [0.5] * 50, rel=2e-3
    )
    assert sorted(row.copies for row in rows_by_source["big"]) == [1, 2, 2, 2]
    assert (
        rows_by_source["unlisted"][0].copies,
        rows_by_source["void"][0].copies,
        rows_by_source["void"][0].multiplier,
    ) == (0, 1, "mine")
    assert repeat_rows(mixed_df).where("source != 'half'").count() == 8


def test_document_size_counts_words_split_on_ascii_whitespace(spark):
    sized_df = inputs.add_document_size(
        documents(spark, [*EDGE_CASE_TEXTS, "word " * 200_000])
    ).orderBy("doc_id")
    assert [row.size for row in sized_df.collect()] == [0, 0, 0, 1, 2, 6, 6, 3, 200_000]


def test_zero_size_documents_are_sampled_once(spark):
    sized_df = materialize(
        spark.createDataFrame([(1, "a", 0), (2, None, 0)], SIZED_DOCUMENTS_SCHEMA)
    )
    assert (
        inputs.fit_cyclic_mixture(sized_df)
        .apply(sized_df)
        .select("target", "copies")
        .collect()
        == [(0.0, 1)] * 2
    )


def test_handles_empty_input(spark):
    sized_df = materialize(spark.createDataFrame([], SIZED_DOCUMENTS_SCHEMA))
    assert inputs.fit_cyclic_mixture(sized_df).apply(sized_df).count() == 0
