import re

import numpy as np
import pytest

from litdex.llm.batches import map_batches
from litdex.llm.exchange import PACK_SCHEMA, Exchange
from litdex.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_rng,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, get_physical_plan, settings

# Use one document per Arrow batch so that duplicates across documents cannot be resolved within a batch.
SINGLE_ROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_remove_repeats(texts, window):
    seen = set()
    for doc_id, doc_words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for start in range(len(doc_words) - window + 1):
            if (ngram := tuple(doc_words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, len(doc_words), len(removed_positions), [
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        ]


def assert_matches_brute_force(spark, texts, window):
    rows = remove_duplicate_substrings(documents(spark, texts), window).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text)) for row in rows
    ]
    assert_same_rows(actual, brute_force_remove_repeats(texts, window))


@pytest.mark.parametrize("window", [1, 4, 7])
def test_dense_repeats_match_brute_force(spark, window):
    rng = make_rng(window)
    texts = [" ".join(rng.choices("abcé", k=rng.randint(0, 30))) for _ in range(60)]
    with settings(spark, SINGLE_ROW_BATCH_CONF):
        assert_matches_brute_force(spark, [*EDGE_CASE_TEXTS, *texts], window)


@pytest.mark.parametrize("overrides", [{}, SINGLE_ROW_BATCH_CONF])
def test_finds_passages_at_any_offset_unless_shorter_than_window(spark, overrides):
    rng = make_rng()
    passages = [words(rng, length) for length in (19, 20, 21, 60) for _ in range(10)]
    original_docs = [
        [*words(rng, i % 10), *passage] for i, passage in enumerate(passages)
    ]
    duplicate_docs = [
        [*words(rng, rng.randint(0, 25)), "|", *passage, "|"] for passage in passages
    ]
    long_doc = words(rng, 30_000)
    with settings(spark, overrides):
        assert_matches_brute_force(
            spark,
            list(
                map(
                    " ".join,
                    [
                        *original_docs,
                        *duplicate_docs,
                        long_doc + long_doc[77:5_000],
                        ["echo"] * 300,
                    ],
                )
            ),
            20,
        )


def test_handles_whitespace_null_and_duplicate_ids_and_extra_columns(
    spark, either_plan
):
    rows = [
        (2, "  x\ta b c\n\ny z"),
        (1, "a b  c"),
        (1, "a b  c"),
        (None, "y z w"),
        (3, "y z w"),
        (4, None),
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "places", "version", "n_words"
    )
    deduplicated_df = remove_duplicate_substrings(docs_df, 3)
    assert deduplicated_df.columns == [
        "doc_id",
        "places",
        "version",
        "odd.name",
        "text",
        "n_words",
        "n_removed",
        "repeats",
    ]
    unchanged_rows = [(doc_id, text or "", []) for doc_id, text in rows[1:]]
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.repeats)))
        for row in deduplicated_df.collect()
    ]
    assert_same_rows(actual, [(2, "  x\ty z", [(1, 4)]), *unchanged_rows])


def test_keeps_exactly_one_occurrence_when_different_texts_share_an_id(spark):
    docs_df = spark.createDataFrame(
        [(1, "a b c d"), (1, "x y a b c")], DOCUMENTS_SCHEMA
    )
    assert sorted(
        row.n_removed for row in remove_duplicate_substrings(docs_df, 3).collect()
    ) == [0, 3]


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_multi_stage_shuffle_routes_records_to_buckets(spark):
    exchange = Exchange(
        np.dtype([("key", "<u8"), ("id", "<i8")]), bucket_bits=5, key_bits=0, hop_bits=2
    )

    def pack_batch(batch):
        ids = batch["id"].to_numpy()
        yield exchange.pack(key=ids.astype(np.uint64) << np.uint64(59), id=ids)

    def collect_sorted_ids(records):
        return {"ids": [np.sort(records["id"])]}

    buckets_df = exchange.deliver(
        map_batches(spark.range(640), PACK_SCHEMA, pack_batch),
        "ids array<bigint>",
        collect_sorted_ids,
    )
    assert_same_rows(
        buckets_df, [(list(range(bucket, 640, 32)),) for bucket in range(32)]
    )
    assert get_physical_plan(buckets_df.select("*")).count("Exchange") == 3
