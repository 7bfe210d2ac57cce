"""Tests for deeply nested templates and phrase matching on high-frequency terms. All texts are synthetic."""

import random
import time
from itertools import product

import pytest
from pyspark.sql.functions import array_max, col

from litdex.functions.facts import STRICT_RULES
from litdex.functions.markup import strip_nested_templates
from litdex.functions.phrases import matches_within_slop
from litdex.functions.templates import list_templates
from litdex.operators.syntax_search import search_records
from litdex.operators.word_lists import WordList
from litdex.plans.indexing import build_record_index
from tests.brute_force.common import remove_patterns
from tests.brute_force.pages import extract_templates
from tests.support import evaluate_column_function

NESTING_DEPTH = 50_000


def make_random_brace_texts(n_texts):
    rng = random.Random(1)

    def make_fragment(weights):
        return "".join(
            rng.choices(
                ["{{", "}}", "{", "}", " a", "|"], weights, k=rng.randint(0, 24)
            )
        )

    return [
        make_fragment([12, 2, 0.4, 0.2, 4, 1]) + make_fragment([2, 12, 0.2, 0.4, 4, 1])
        for _ in range(n_texts)
    ]


def test_list_templates_matches_brute_force(spark):
    texts = make_random_brace_texts(1_000)
    actual = evaluate_column_function(spark, list_templates, texts)
    assert [[template[:3] for template in templates] for templates in actual] == [
        list(extract_templates(text)) for text in texts
    ]
    assert all(
        sorted(template.name for template in templates if template.is_first)
        == sorted({template.name for template in templates})
        for templates in actual
    )


def test_strip_nested_templates_matches_level_by_level_removal(spark):
    def strip_recursively(text):
        return (
            text
            if (stripped := remove_patterns(text, r"\{\{[^{}]*\}\}")) == text
            else strip_recursively(stripped)
        )

    texts = make_random_brace_texts(3_000)
    assert evaluate_column_function(spark, strip_nested_templates, texts) == list(
        map(strip_recursively, texts)
    )


@pytest.mark.parametrize(
    ("function", "text", "expected"),
    [
        (
            strip_nested_templates,
            "a{{" + "{{b|" * NESTING_DEPTH + "}}" * NESTING_DEPTH + "c",
            "a{{c",
        ),
        (
            STRICT_RULES.lookup.author,
            "|author=[[Ann]]"
            + "{{efn|note " * NESTING_DEPTH
            + "}}" * NESTING_DEPTH
            + "|x=1}",
            "Ann",
        ),
        (
            STRICT_RULES.lookup.author,
            "|author=" + "{{nowrap|a" * NESTING_DEPTH + "}}" * NESTING_DEPTH + "}",
            "a" * NESTING_DEPTH,
        ),
        (
            lambda text: array_max(list_templates(text)["depth"]),
            "{{a|" * 2 * NESTING_DEPTH + "}}" * NESTING_DEPTH,
            NESTING_DEPTH,
        ),
    ],
    ids=["stripped", "notes", "wrappers", "listed"],
)
def test_deeply_nested_templates_are_not_rescanned_per_level(
    spark, function, text, expected
):
    start_time = time.monotonic()
    assert evaluate_column_function(spark, function, [text]) == [expected]
    assert time.monotonic() - start_time < 30


def test_phrase_slop_matching_agrees_with_brute_force(spark):
    def matches_by_brute_force(terms, slop):
        for combination in product(*(positions for _, positions in terms)):
            starts = [position - offset for offset, position in enumerate(combination)]
            if (
                len(set(combination)) == len(combination)
                and max(starts) - min(starts) <= slop
            ):
                return True
        return False

    rng, cases = random.Random(2), []
    for _ in range(3_000):
        text = rng.choices("abcd", k=rng.randint(1, 12))
        phrase = rng.choices(text, k=rng.randint(1, 4))
        terms = list(
            enumerate(
                [position for position, word in enumerate(text) if word == term]
                for term in phrase
            )
        )
        cases.append(
            (
                terms,
                slop := rng.choice([0, 0, 1, 2, 3, 999_999_999]),
                matches_by_brute_force(terms, slop),
            )
        )
    schema = "terms array<struct<offset: int, positions: array<int>>>, reach int, expected boolean"
    result_df = spark.createDataFrame(cases, schema).withColumn(
        "found", matches_within_slop(col("terms"), col("reach"))
    )
    assert 500 < sum(case[-1] for case in cases) < 2_500
    assert result_df.where("found IS DISTINCT FROM expected").take(1) == []


def test_phrase_search_is_fast_on_record_with_high_term_frequencies(spark, tmp_path):
    text = "title\tLong\nabstract\t" + "sea x storm x " * 100_000
    records = spark.createDataFrame([(1, text)], "record_id bigint, record_text string")
    index = build_record_index(
        records, WordList(spark.createDataFrame([("the",)])), str(tmp_path)
    )
    phrases = [
        (1, "kw", '"sea storm"'),
        (2, "kw", '"sea storm"~1'),
        (3, "kw", '"sea sea"~2'),
    ]
    start_time = time.monotonic()
    hits = search_records(
        index,
        spark.createDataFrame(phrases, ["query_id", "search_field", "query_text"]),
    )
    assert [row.query_id for row in hits.collect()] == [2]
    assert time.monotonic() - start_time < 90
