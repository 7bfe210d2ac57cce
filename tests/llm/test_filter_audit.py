import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit

from litdex.llm.filter_audit import audit_filters
from litdex.llm.queries import filter_interactions
from litdex.sources.tables import table_path
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, make_rng, add_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan


def get_failed_filters(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failed_by_filter = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": set(text) & set("#$%&*|"),
        "E": any(
            None not in (other_id, doc_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, _, other_text in rows
        ),
    }
    return {filter_id for filter_id, failed in failed_by_filter.items() if failed}


def compute_expected_audit(rows, labels):
    """Yield the expected audit rows by applying the filters sequentially in every possible order."""
    for partition in {lang or "" for _, lang, _ in rows}:
        docs = [
            (doc_id, get_failed_filters(doc_id, text or "", rows))
            for doc_id, lang, text in rows
            if (lang or "") == partition
        ]
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining_docs = docs
            for step, filter_id in enumerate(order, 1):
                removed_labels = [
                    labels.get(doc_id, (0, 0))
                    for doc_id, failed in remaining_docs
                    if filter_id in failed
                ]
                remaining_docs = [
                    doc for doc in remaining_docs if filter_id not in doc[1]
                ]
                failure_sets = [failed for _, failed in docs if filter_id in failed]
                counts = (
                    len(remaining_docs),
                    len(removed_labels),
                    len(failure_sets) - len(removed_labels),
                    failure_sets.count({filter_id}),
                )
                removed_label_counts = (
                    sum(doc_labels[column] == 1 for doc_labels in removed_labels)
                    for column in (0, 1)
                )
                steps.append(
                    (
                        filter_id,
                        (
                            partition,
                            "".join(order),
                            step,
                            *counts,
                            *removed_label_counts,
                        ),
                    )
                )
                shapley[filter_id] += len(removed_labels)
        yield from ((*row, shapley[filter_id], filter_id) for filter_id, row in steps)


def test_audit_matches_brute_force_over_all_filter_orders(spark, tmp_path, either_plan):
    rng = make_rng()
    # Synthetic text corruptions that trigger the filters (str is a no-op).
    corruptions = [str, str, str.upper, lambda text: text * 3, lambda text: text + " |"]
    texts = [
        rng.choice(corruptions)(
            rng.choice(corruptions)(prose(rng, rng.choice([3, 40])))
        )
        for _ in range(60)
    ]
    texts += (
        [texts[5]] * 35
        + EDGE_CASE_TEXTS
        + [prose(rng, 5_000), "a b a b", "ABC" + "😀" * 97, "ABC" + "😀" * 96]
    )
    rows = [
        (doc_id, rng.choice(["en", "en", "de", "", None]), text)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[5], (None, "en", texts[7]), (-1, "fr", texts[9])]
    labels = {
        doc_id: (rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for doc_id in range(0, 200, 2)
    }

    documents_df = spark.createDataFrame(
        rows, "doc_id bigint, lang string, text string"
    )
    add_conflicting_columns(
        documents_df, "part", "mask", "words", "quality"
    ).write.parquet(table_path(tmp_path, "documents"))
    label_rows = [
        (doc_id, *doc_labels) for doc_id, doc_labels in labels.items()
    ] * 2 + [(None, 1, 1)]
    spark.createDataFrame(
        label_rows, "doc_id bigint, quality int, toxic int"
    ).write.parquet(table_path(tmp_path, "labels"))
    result_df = filter_interactions(spark, str(tmp_path))
    assert_same_rows(result_df, compute_expected_audit(rows, labels))
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_handles_single_filter_with_null_condition(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "mask boolean")
    assert audit_filters(df, {"X": col("mask")}, lit(7)).collect() == [
        ("7", "X", 1, 2, 1, 0, 1, 1, "X")
    ]
    assert audit_filters(df.limit(0), {"X": col("mask")}, lit(7)).isEmpty()


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="1 to 6"):
        audit_filters(spark.range(1), dict.fromkeys("ABCDEFG", lit(True)), col("id"))
