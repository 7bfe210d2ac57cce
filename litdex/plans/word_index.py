"""Build an inverted index of book abstracts and update it incrementally from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from litdex.concurrency import run_concurrently
from litdex.operators.documents import classify_pages, count_words, with_abstract_words
from litdex.operators.joins import select_affected_rows
from litdex.operators.revisions import get_latest_edits
from litdex.operators.word_lists import WordList
from litdex.sources.scratch import materialize
from litdex.sources.store import Commit, Snapshot, Store, Table

# Current revision and words of every page, including deleted pages.
INDEXED_PAGES = Table.keyed("pages", "page_id")
ENTRIES = Table("entries", key=("page_id",), sort_by=("word",))
FREQUENCIES = Table.keyed("frequencies", "word")


def build_word_index(
    pages: DataFrame, genres: WordList, stop_words: WordList, path: str
) -> Snapshot:
    """Index a dump's pages at ``path``, writing ``ENTRIES``, ``FREQUENCIES`` and the ``n_books`` commit metadata."""
    with Store(pages.sparkSession, path).replace() as commit:
        indexed_pages = commit.write(
            INDEXED_PAGES, _extract_page_words(pages, genres, stop_words)
        )
        entries = commit.write(ENTRIES, _build_index_entries(indexed_pages))
        commit.write(
            FREQUENCIES, _sum_frequencies(_compute_frequency_deltas(entries, 1))
        )
        commit.notes["n_books"] = _count_books(indexed_pages)
    return commit


def update_word_index(
    edits: DataFrame, genres: WordList, stop_words: WordList, path: str
) -> Snapshot:
    """Replace the index entries of edited pages, and apply the resulting deltas to the statistics."""
    with Store(edits.sparkSession, path).update() as commit:
        existing_pages = commit.read(INDEXED_PAGES, edits)
        edited_pages = commit.write(
            INDEXED_PAGES,
            _extract_page_words(
                get_latest_edits(edits, existing_pages), genres, stop_words
            ),
        )
        replaced_pages = select_affected_rows(existing_pages, edited_pages, ["page_id"])
        run_concurrently(
            commit.spark,
            lambda: commit.write(
                ENTRIES, _build_index_entries(edited_pages), clear=edited_pages
            ),
            lambda: _adjust_frequencies(commit, edited_pages, replaced_pages),
            lambda: _adjust_book_count(commit, edited_pages, replaced_pages),
        )
    return commit


def _adjust_frequencies(commit: Commit, added: DataFrame, removed: DataFrame) -> None:
    increments = _compute_frequency_deltas(_build_index_entries(added), 1)
    decrements = _compute_frequency_deltas(_build_index_entries(removed), -1)
    deltas = materialize(
        _sum_frequencies(increments.unionByName(decrements)).where(
            "cf != 0 OR n_books != 0"
        )
    )
    updated_frequencies = _sum_frequencies(
        deltas.unionByName(
            select_affected_rows(commit.read(FREQUENCIES, deltas), deltas, ["word"])
        )
    )
    commit.write(FREQUENCIES, updated_frequencies.where(col("cf") > 0), clear=deltas)


def _adjust_book_count(commit: Commit, added: DataFrame, removed: DataFrame) -> None:
    commit.notes["n_books"] += _count_books(added) - _count_books(removed)


def _extract_page_words(
    pages: DataFrame, genres: WordList, stop_words: WordList
) -> DataFrame:
    tokenised_pages = with_abstract_words(classify_pages(pages, genres), stop_words)
    return tokenised_pages.select("page_id", "revision_id", "kind", "words")


def _build_index_entries(indexed_pages: DataFrame) -> DataFrame:
    return count_words(indexed_pages, "page_id", "revision_id").select(
        "word", "page_id", "freq", "revision_id"
    )


def _compute_frequency_deltas(entries: DataFrame, sign: int) -> DataFrame:
    return entries.select(
        "word", (sign * col("freq")).alias("cf"), lit(sign).alias("n_books")
    )


def _sum_frequencies(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("word").agg(
        F.sum("cf").alias("cf"), F.sum("n_books").alias("n_books")
    )


def _count_books(indexed_pages: DataFrame) -> int:
    return indexed_pages.where(col("kind") == "book").count()
