"""Expected output schema (column names and types) that each query's consumers rely on, loaded from ``columns.txt``."""

from pathlib import Path

EXPECTED_COLUMNS = dict(
    line.split(": ", 1)
    for line in Path(__file__).with_suffix(".txt").read_text().splitlines()
)


def assert_query_columns(query, df):
    """Assert that ``df`` matches the query's expected schema, then return it."""
    assert ", ".join(map(" ".join, df.dtypes)) == EXPECTED_COLUMNS[query.__name__]
    return df
