"""Small synthetic integer vector datasets and a brute-force reference ranking for tests."""

import numpy as np

LABELLED_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>, label string"


def make_clustered_vectors(n_rows, dimensions=12, seed=1):
    """Return vectors in twenty tight clusters."""
    rng = np.random.default_rng(seed)
    centres = 300 * rng.normal(size=(20, dimensions))
    return np.floor(
        centres[rng.integers(20, size=n_rows)]
        + 15 * rng.normal(size=(n_rows, dimensions))
    )


def make_edge_case_rows(n_rows):
    """Return ``(vec_id, embedding, label)`` rows with many duplicates and ties, plus short, zero and large-magnitude vectors."""
    rng = np.random.default_rng(2)
    matrix = make_clustered_vectors(n_rows).astype(int)
    matrix[::3] = matrix[0]
    matrix[1::5] = rng.integers(-1, 2, matrix[1::5].shape)
    vectors = [[], [0, 0], [7], [2**31 - 1, 3], [2**31 - 3, -5], *matrix.tolist()]
    return [
        (i - 2, vector, "aabc"[rng.integers(4)]) for i, vector in enumerate(vectors)
    ]


def rank_by_similarity(query_vector, rows):
    """Return ``(score, vec_id, label)`` for each row, sorted by descending dot product with ties broken by smallest id."""
    scored_rows = [
        (sum(x * y for x, y in zip(query_vector, embedding)), vec_id, label)
        for vec_id, embedding, label in rows
    ]
    return sorted(scored_rows, key=lambda row: (-row[0], row[1]))
