"""Match free text against the genre list and suggest genres missing from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    exists,
    get,
    inline,
    lower,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
)

from litdex.functions.text import all_matches, split_lowercase_words, split_words
from litdex.operators.barriers import block_pushdown
from litdex.operators.joins import skew_join
from litdex.operators.word_lists import WordList

_PLAIN_GENRE_PATTERN = r"\A[\p{L}-]+(?: [\p{L}-]+){0,2}\z"


def tag_genres(documents: DataFrame, genres: WordList) -> DataFrame:
    """Return ``(file_id, phrase, first_word)`` for each listed genre found in a book's ``genre`` column.

    Phrases match on whole words. A phrase that only occurs inside a longer listed phrase is excluded.
    """
    phrases = genres.entries.distinct().select(
        col("entry").alias("phrase"), _words(col("entry")).alias("wanted")
    )
    tokenized = block_pushdown(
        documents.select("file_id", _words(col("genre")).alias("words")), "words"
    )
    word_positions = tokenized.select(
        "file_id", "words", posexplode("words").alias("start", "word")
    )
    start, length = col("start"), size("wanted")
    matches = (
        skew_join(
            word_positions,
            phrases.withColumn("word", get("wanted", 0)),
            ["word"],
            right_repeats=True,
        )
        .where(F.slice("words", start + 1, length) == col("wanted"))
        .groupBy("file_id")
        .agg(
            collect_list(struct("phrase", start, (start + length).alias("end"))).alias(
                "spans"
            )
        )
    )

    def is_maximal(span: Column) -> Column:
        def contains_span(other: Column) -> Column:
            is_longer = other["end"] - other["start"] > span["end"] - span["start"]
            return (
                is_longer
                & (other["start"] <= span["start"])
                & (span["end"] <= other["end"])
            )

        return ~exists("spans", contains_span)

    maximal_spans = matches.select("file_id", inline(F.filter("spans", is_maximal)))
    return maximal_spans.groupBy("file_id", "phrase").agg(
        F.min("start").alias("first_word")
    )


def suggest_genres(classified: DataFrame, min_known_books: int = 2) -> DataFrame:
    """Return unlisted genre phrases that describe known books, with the number of new books each would add."""
    phrase = col("genre_phrase")
    is_book = col("kind") == "book"
    return (
        classified.where(
            ~col("in_list")
            & phrase.rlike(_PLAIN_GENRE_PATTERN)
            & ~array_contains(split(phrase, " "), "by")
        )
        .groupBy(phrase)
        .agg(
            count("*").alias("n_pages"),
            count_if(is_book).alias("n_known_books"),
            count_if(~is_book).alias("n_new_books"),
            F.min("page_id").alias("example_page_id"),
        )
        .where(col("n_known_books") >= min_known_books)
    )


def with_genre_family(books: DataFrame, genres: WordList) -> DataFrame:
    """Add ``family``: the first word of ``genre`` if a listed multi-word genre starts with it."""
    words = split_words(col("entry"))
    families = WordList(genres.entries.where(size(words) > 1).select(words[0]))
    with_first_word = books.withColumn(
        "family", get(split_lowercase_words(col("genre")), 0)
    )
    flagged = families.flag_listed(with_first_word, "family", "is_family")
    return flagged.withColumn("family", when(col("is_family"), col("family"))).drop(
        "is_family"
    )


def _words(text: Column) -> Column:
    return transform(all_matches(text, r"[\p{L}\p{N}]+"), lambda word: lower(word))
