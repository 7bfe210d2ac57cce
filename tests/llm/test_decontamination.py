import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from litdex.llm.automaton import TEXT_SEPARATOR, WindowAutomaton
from litdex.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_rng,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def compute_expected_contamination(text, items, window):
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        width = min(window, len(item_words))
        ngrams = [
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
        ]
        for start in range(len(words)):
            if width and words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(matched_id) for matched_id in item_ids - {None}),
        bool(matched_positions),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=12) | st.text("abc")),
    st.text("abcd", max_size=90),
    st.integers(1, 6),
)
def test_automaton_finds_all_matching_ngrams_and_source_items(items, text, window):
    token_ids = {
        char: token_id for token_id, char in enumerate(dict.fromkeys("".join(items)))
    }

    def encode(*texts):
        return np.int32(
            [
                token_ids.get(char, TEXT_SEPARATOR)
                for string in texts
                for char in string + "."
            ]
        )

    automaton, text = (
        WindowAutomaton(encode(*items), window),
        text + "".join(items)[::-1],
    )
    expected = {
        (start, start + width, item_index)
        for item_index, item in enumerate(items)
        if (width := min(len(item), window))
        for start in range(len(text) - width + 1)
        if text[start : start + width] in item
    }
    matches = zip(*automaton.find(encode(text)))
    assert {
        (start, end, item_index)
        for start, end, pattern in matches
        for item_index in automaton.owners([pattern])
    } == expected


@pytest.mark.parametrize("window", [4, 7])
def test_contamination_matches_brute_force_search(spark, window):
    rng = make_rng()

    def generate_text(n_words):
        words = rng.choices(["a", "A", "ab", "é", "É", "7"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(i * 3, generate_text(rng.randint(3, 9))) for i in range(14)]
    items += [
        items[0],
        (3, "two words"),
        (None, "one"),
        (50, None),
        (51, "?!"),
        (52, "漢字"),
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(5_000),
                *(generate_text(rng.randint(0, 40)) for _ in range(80)),
            ]
        ),
        (None, "ONE"),
    ]
    rows.append(rows[12])
    documents_df = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "n_hit", "spans", "item_ids"
    )
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    result_df = find_contamination(documents_df, benchmark_df, window)
    expected = [
        (doc_id, *compute_expected_contamination(text, items, window))
        for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    text = "😀 Déjà vu:  WHO wrote -- it?\nNobody. Ann Véll!"
    benchmark_df = spark.createDataFrame(
        [("q1", "Who wrote it?", "ann véll")], ["item_id", "question", "answer"]
    )
    result_df = find_contamination(
        documents(spark, [text]), benchmark_df, item_texts=["question", "answer"]
    )
    (row,) = result_df.collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHO wrote -- it",
        "Ann Véll",
    ]
    assert [span[:2] for span in row.spans] == [(3, 6), (7, 9)] and row.item_ids == [
        "q1"
    ]
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "n_items", [5_000, pytest.param(100_000, marks=pytest.mark.exhaustive)]
)
def test_large_benchmark_uses_single_scan_without_materializing(spark, n_items):
    words_expr = "array_join(transform(sequence(1, 100), place -> hex(pmod(xxhash64(id, place), 60000) + 4096)), ' ')"
    benchmark_df = spark.range(n_items).selectExpr(
        "id AS item_id", f"{words_expr} AS text"
    )
    documents_df = benchmark_df.where("item_id % 1000 = 999").selectExpr(
        "item_id", "'x ' || substr(text, 51, 60) || 'y' AS text"
    )
    result_df = find_contamination(documents_df, benchmark_df)
    assert (
        get_physical_plan(result_df).count("ArrowEvalPython") == 1
        and not result_df.inputFiles()
    )
    expected = [(item_id, 12, [str(item_id)]) for item_id in range(999, n_items, 1000)]
    assert_same_rows(result_df.select("item_id", "n_hit", "item_ids"), expected)
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        find_contamination(documents_df, benchmark_df, max_benchmark_bytes=1 << 20)


def test_drops_only_contaminated_documents(spark):
    documents_df = add_conflicting_columns(
        documents(spark, ["the Secret answer", "the secretary answers", None]),
        "contaminated",
    )
    clean_df = drop_contaminated(
        documents_df, spark.createDataFrame([(1, "secret answer")], BENCHMARK_SCHEMA)
    )
    assert_same_rows(clean_df, documents_df.where("doc_id > 0"))


def test_handles_empty_input(spark):
    empty_benchmark_df = spark.createDataFrame([], BENCHMARK_SCHEMA)
    assert (
        find_contamination(documents(spark, ["some text"]), empty_benchmark_df)
        .first()
        .n_hit
        == 0
    )
    assert (
        find_contamination(
            documents(spark, []), spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
