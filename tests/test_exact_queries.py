"""Test every exact query against its brute-force reference on edge-case, sample and empty tables."""

import inspect
from importlib import import_module

import pytest

from tests.support import LARGE_DATA_CONF, assert_same_rows

QUERY_MODULES = "dumps pages catalogue records record_search documents document_search changes streams links".split()

# End-to-end jobs and the most common extractions. Their large-data plans are tested even in non-exhaustive runs.
CORE_QUERY_NAMES = """
page_classify book_fields book_word_histogram writer_nationality books_with_country collection_frequency
dump_to_documents dump_to_record_file record_index_build doc_index_build fielded_search abstract_search_tfidf
document_field_search coauthor_groups stream_catalogue_upsert
""".split()


def discover_exact_queries():
    for module_name in QUERY_MODULES:
        module = import_module(f"litdex.queries.{module_name}")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and not name.startswith(
                ("_", "approx_", "similar_", "careful_")
            ):
                yield name, query, getattr(
                    import_module(f"tests.brute_force.{module_name}"), name
                )


def parametrize_queries(others=()):
    cases = [
        pytest.param(*pair, id=name, marks=() if name in CORE_QUERY_NAMES else others)
        for name, *pair in discover_exact_queries()
    ]
    return pytest.mark.parametrize(("query", "brute_force"), cases)


@parametrize_queries()
def test_edge_case_rows(answer, odd, query, brute_force):
    expected = list(brute_force(odd))
    assert expected
    assert_same_rows(answer(query, odd), expected)


@parametrize_queries(others=pytest.mark.exhaustive)
def test_edge_case_rows_with_large_data_plans(answer, odd, query, brute_force):
    assert_same_rows(answer(query, odd, LARGE_DATA_CONF), brute_force(odd))


@pytest.mark.exhaustive
@parametrize_queries()
def test_sample_tables(answer, sample, query, brute_force):
    assert_same_rows(answer(query, sample), brute_force(sample))


@pytest.mark.exhaustive
@parametrize_queries()
def test_empty_tables(answer, empty, query, brute_force):
    assert_same_rows(answer(query, empty), brute_force(empty))
