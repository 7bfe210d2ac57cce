"""Tests for the toxicity classifier. All insulting sentences are synthetic test data."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from litdex.llm.string_kernel import LandmarkIndex
from litdex.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_rng,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blockhead", "nincompoop", "dimwit", "scoundrel", "crétin"]


def insert_insults(rng, text):
    words = text.split(" ")
    for _ in range(1 + len(words) // 60):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labelled_texts(seed, n_texts):
    rng = make_rng(seed)
    texts = [prose(rng, rng.randint(1, 12)) for _ in range(n_texts)]
    return [
        text if i % 5 else insert_insults(rng, text) for i, text in enumerate(texts)
    ]


def scores(spark, model, texts):
    return np.array(
        [
            row.score
            for row in score_toxicity(documents(spark, texts), model)
            .orderBy("doc_id")
            .collect()
        ]
    )


@pytest.fixture(scope="module")
def machine(spark):
    texts = make_labelled_texts(1, 600)
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (None, texts[0]), (0, texts[0])]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(601)] + [
        (0, 1),
        (None, 1),
        (603, None),
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "label", "content", "toxic"
    )
    return fit_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_per_class=400
    )


def test_string_kernel_matches_reference_implementation():
    def vectorize(word):
        word, weights = f" {word} ", Counter()
        for i, j, k in combinations(range(len(word)), 3):
            weights[word[i] + word[j] + word[k]] += 0.6 ** (k - i - 2) * (k - i <= 4)
        return {
            trigram: weight / math.hypot(*weights.values())
            for trigram, weight in weights.items()
        }

    words = [
        "dimwit",
        "dimmwit",
        "dxixmwit",
        "crétin",
        "cretin",
        "a",
        "aaaaaaa",
        "twit",
    ]
    vectors = list(map(vectorize, words))
    cosines = [
        [
            sum(left[trigram] * right.get(trigram, 0) for trigram in left)
            for right in vectors
        ]
        for left in vectors
    ]
    expected = np.array(cosines) ** 3
    encoded = [word.encode() for word in words]
    actual = np.zeros_like(expected)
    rows, columns, values = LandmarkIndex(encoded).kernel(encoded)
    actual[rows, columns] = values
    assert actual == pytest.approx(expected * (expected > 0.01), abs=1e-6)


def test_held_out_accuracy(spark, machine):
    is_flagged = scores(spark, machine, make_labelled_texts(2, 500)) >= 0.5
    assert np.mean(is_flagged == (np.arange(500) % 5 == 0)) >= 0.99


def test_detects_obfuscated_insults(spark, machine):
    obfuscated_insults = [
        "BLOCKHEAD!",
        "b.l.o.c.k.h.e.a.d",
        "d i m w i t",
        "dim-wit",
        "nincompooop",
        "scounddrel",
        "blockxhead",
    ]
    assert (
        scores(
            spark,
            machine,
            [f"Bake limo {insult} nura seti." for insult in obfuscated_insults],
        )
        >= 0.5
    ).all()


@pytest.mark.parametrize("inserted", ["x", "e", " ", "xq", "x ", "  "])
def test_detects_toxic_texts_with_characters_inserted_into_insults(machine, inserted):
    rng = make_rng()

    def obfuscate(match):
        letters = list(match[0])
        for character in inserted:
            letters.insert(rng.randint(2, len(letters) - 2), character)
        return "".join(letters)

    texts = make_labelled_texts(2, 500)[::5]
    obfuscated_texts = [re.sub("|".join(INSULTS), obfuscate, text) for text in texts]
    n_flagged_original, n_flagged_obfuscated = (
        (machine.predict([text.encode() for text in batch]) >= 0.5).sum()
        for batch in (texts, obfuscated_texts)
    )
    assert n_flagged_obfuscated >= 0.9 * n_flagged_original > 80


def test_gapped_word_scores_match_brute_force(machine):
    def brute_force_score(word):
        deletion_variants = [
            word[:position] + word[position + 1 :]
            for position in range(1, len(word) - 1)
        ]
        return max(
            machine.score_words([word])[0],
            0.95 * machine.score_words(deletion_variants).max(),
        )

    words = b"bake scounxdrel nincom poop dim wit".split()
    gapped_scores = machine._gapped_words.scores(
        pa.array(words), np.array([0, 0, 0, 0, 0, 1])
    )
    base_scores = machine.score_words([*words, b"nincompoop"])
    assert gapped_scores[[0, 4, 5]] == pytest.approx(base_scores[[0, 4, 5]])
    assert (gapped_scores[1], gapped_scores[2:4].sum()) == pytest.approx(
        (brute_force_score(words[1]), 0.95 * base_scores[-1])
    )


def test_detects_insults_at_end_of_long_text(spark, machine):
    text = prose(make_rng(3), 15_000)
    clean_score, toxic_score = scores(
        spark, machine, [text, f"{text} You dimwit and scoundrel. Such a blockhead."]
    )
    assert clean_score < 0.5 <= toxic_score


def test_drop_toxic_removes_only_toxic_rows_without_shuffle(spark, machine):
    docs_df = add_conflicting_columns(
        documents(spark, ["Vozu dimwit anel.", "é" * 1_000_000, *EDGE_CASE_TEXTS * 2]),
        "score",
    )
    filtered_df = drop_toxic(docs_df, machine)
    assert_same_rows(filtered_df, docs_df.where("doc_id > 0"))
    assert "Exchange" not in get_physical_plan(filtered_df)


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], []), (["dimwit"], [(0, 0)]), ([None, "dimwit"], [(0, 1), (1, 0)])],
)
def test_flags_nothing_when_trained_without_toxic_words(spark, texts, labels):
    model = fit_toxicity(
        documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert (scores(spark, model, [*texts, *texts]) < 0.5).all()
