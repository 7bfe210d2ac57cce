"""Tests that prefix and fuzzy joins match a brute-force comparison of all pairs."""

import random

import pytest

from litdex.operators.near_words import (
    match_within_one_edit,
    join_by_prefix,
    join_within_two_edits,
)
from tests.brute_force.common import levenshtein, is_within_one_edit
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("either_plan")


def words(seed, n):
    """Generate words as fixed stems with affixes from a three-letter alphabet, so near matches are common at every length."""
    rng = random.Random(seed)

    def make_affix():
        return "".join(rng.choices("aé𝒳", k=rng.randint(0, 3)))

    return [
        make_affix() + rng.choice(["a", "abcde", "abcdefg", "q" * 61]) + make_affix()
        for _ in range(n)
    ]


def table(spark, column, values):
    return spark.createDataFrame(
        [("kw", value) for value in set(values)], ["field", column]
    )


def test_prefix_join_matches_brute_force(spark):
    terms = words(1, 300)
    prefixes = ["", *words(2, 60)]
    actual_df = join_by_prefix(
        table(spark, "term", terms), table(spark, "typed", prefixes), "typed"
    )
    assert_same_rows(
        actual_df,
        {
            ("kw", term, prefix)
            for term in terms
            for prefix in prefixes
            if term.startswith(prefix)
        },
    )


def test_join_within_two_edits_matches_brute_force(spark):
    terms, query_words = words(3, 200), words(4, 40)
    actual_df = join_within_two_edits(
        table(spark, "term", terms), table(spark, "word", query_words)
    )
    distances = {
        ("kw", term, word, levenshtein(term, word))
        for term in terms
        for word in query_words
    }
    assert_same_rows(actual_df, [pair for pair in distances if pair[3] <= 2])


def test_match_within_one_edit_handles_duplicates_on_both_sides(spark):
    candidates = list(enumerate(words(5, 400)))
    query_words = set(words(6, 200))
    expected = []
    for word in query_words:
        exact_ids = [
            candidate_id for candidate_id, candidate in candidates if candidate == word
        ]
        if matched_ids := exact_ids or [
            candidate_id
            for candidate_id, candidate in candidates
            if is_within_one_edit(word, candidate)
        ]:
            expected.append(
                (word, int(not exact_ids), matched_ids[0], len(matched_ids))
            )
    query_df = table(spark, "word", query_words)
    actual_df = match_within_one_edit(
        query_df.union(query_df),
        spark.createDataFrame(candidates, ["candidate", "word"]),
    )
    assert_same_rows(actual_df, expected)
