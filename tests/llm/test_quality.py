import numpy as np

from litdex.llm.additive_model import AdditiveModel
from litdex.llm.quality import add_quality_features, fit_quality_model, score_quality
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_rng,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"

# Synthetic corruptions used to generate low-quality texts.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: (text[:9] + " ") * 40,
]


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(1).uniform(-1, 1, (6_000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def fit_and_evaluate(n_pairs):
        model = AdditiveModel.fit(features[:4_000], labels[:4_000], n_pairs)
        return model, np.mean((model.predict(features[4_000:]) > 0.5) == labels[4_000:])

    model, accuracy = fit_and_evaluate(1)
    assert (1, 3) in model.tables and accuracy > 0.95 and fit_and_evaluate(0)[1] < 0.6


def test_score_is_sigmoid_of_summed_table_lookups():
    features = np.random.default_rng(2).normal(size=(600, 3))
    model = AdditiveModel.fit(
        features, (features[:, 0] + features[:, 1] * features[:, 2] > 0).astype(int), 2
    )
    for row, score in zip(features[:40], model.predict(features)):
        bins = [
            sum(edge < value for edge in edges)
            for edges, value in zip(model.edges, row)
        ]
        contributions = (
            table[tuple(bins[feature] * len(table) // 256 for feature in term)]
            for term, table in model.tables.items()
        )
        assert np.isclose(
            score, 1 / (1 + np.exp(-model.intercept - sum(contributions)))
        )


def test_held_out_accuracy_with_edge_case_rows(spark):
    rng = make_rng()
    texts = [prose(rng, rng.randint(2, 30)) for _ in range(500)]
    texts = [
        text if doc_id % 4 else rng.choice(TEXT_CORRUPTIONS)(text)
        for doc_id, text in enumerate(texts)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, prose(rng, 10_000)]),
        (None, texts[1]),
        (1, texts[1]),
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(350)] + [
        (1, 1),
        (None, 0),
        (400, None),
        (401, 7),
    ]
    features_df = add_quality_features(
        add_conflicting_columns(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "features", "score", "label"
        )
    )
    scored_rows = score_quality(
        features_df,
        fit_quality_model(
            features_df, spark.createDataFrame(labels, LABELS_SCHEMA), 300
        ),
    ).collect()

    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[None] == scores[1] and {
        (row.label, row["odd.name"]) for row in scored_rows
    } == {("mine", "mine")}
    assert (
        np.mean(
            [(scores[doc_id] >= 0.7) == (doc_id % 4 > 0) for doc_id in range(350, 500)]
        )
        > 0.97
    )


def test_falls_back_to_smoothed_prior_with_too_few_labels(spark):
    features_df = add_quality_features(documents(spark, ["a text", None]))
    features_df = features_df.selectExpr(
        "doc_id", "if(text IS NULL, NULL, features) AS features"
    )
    for labels, expected in [([], 0.5), ([(0, 1), (1, 1)], 0.75)]:
        model = fit_quality_model(
            features_df, spark.createDataFrame(labels, LABELS_SCHEMA)
        )
        assert np.allclose(
            [row.score for row in score_quality(features_df, model).collect()], expected
        )
    assert score_quality(add_quality_features(documents(spark, [])), model).count() == 0
