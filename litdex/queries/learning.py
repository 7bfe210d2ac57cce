"""Queries that train, save and apply a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from litdex.learning.book_genre import train_genre_classifier
from litdex.learning.page_kind import train_page_classifier
from litdex.learning.search_ranking import train_ranking_model
from litdex.learning.topics import assign_topics
from litdex.learning.word_vectors import train_word_vectors, find_nearest_words
from litdex.operators.barriers import block_pushdown
from litdex.operators.genres import with_genre_family
from litdex.operators.search_quality import score_graded_pairs
from litdex.queries.inputs import Inputs
from litdex.sources.scratch import scratch_path


def learn_page_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the manual labels and predict each page's kind, to find books and writers that the rules miss."""
    inputs = Inputs(spark, data_dir)
    return train_page_classifier(
        inputs.texts("dump_pages"),
        inputs.table("page_labels"),
        scratch_path(spark, "model"),
    )


def learn_book_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each book's genre family from its abstract."""
    return train_genre_classifier(
        _get_labelled_abstracts(Inputs(spark, data_dir)), scratch_path(spark, "model")
    )


def learn_search_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ranking model on the training relevance judgments and rank each query's held-out books."""
    inputs = Inputs(spark, data_dir)
    pairs = score_graded_pairs(
        inputs.document_index(),
        inputs.searches("abstract"),
        inputs.table("search_judgments"),
    )
    return train_ranking_model(pairs, scratch_path(spark, "model"))


def learn_book_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each book to one of twelve topics; its genre ``family`` is included only for comparison."""
    topics_df = assign_topics(
        _get_labelled_abstracts(Inputs(spark, data_dir)), scratch_path(spark, "topics")
    )
    return topics_df.select("file_id", "topic", "top_words", "family")


def learn_related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each frequent word in the abstracts, for query expansion."""
    return find_nearest_words(
        train_word_vectors(
            Inputs(spark, data_dir).books(), scratch_path(spark, "vectors")
        )
    )


def _get_labelled_abstracts(inputs: Inputs) -> DataFrame:
    books = block_pushdown(inputs.books(), "abstract").where(isnotnull("abstract"))
    return with_genre_family(books, inputs.genres()).select(
        "file_id", "abstract", "family"
    )
