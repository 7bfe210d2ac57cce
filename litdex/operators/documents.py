"""Classify pages by infobox or first sentence and build one document per book and writer.

Every step before deduplicating pages by name is a projection, with no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    inline,
    isnotnull,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    when,
)

from litdex.functions import sections
from litdex.functions.arrays import histogram, term_counts
from litdex.functions.facts import (
    DEFAULT_RULES,
    ExtractionRules,
    describes_writer,
    document_name,
    sentence_genre,
)
from litdex.functions.infobox import (
    BOOK_INFOBOX_PREFIX,
    CATALOGUE_PARAMS,
    WRITER_INFOBOX_PREFIX,
    LookupOptions,
)
from litdex.operators.barriers import block_pushdown
from litdex.operators.joins import skew_join
from litdex.operators.ranking import first_per_key
from litdex.operators.word_lists import WordList
from litdex.sources.document_files import MISSING_VALUE

BOOK_FACT_COLUMNS = ("author", "genre", "publ_year", "num_pages")
WRITER_FACT_COLUMNS = ("nationality",)


def extract_infobox_fields(
    pages: DataFrame, lookup: LookupOptions = DEFAULT_RULES.lookup
) -> DataFrame:
    """Return ``(page_id, name, value)`` for each catalogue field present in a page's infobox."""
    infoboxes = block_pushdown(
        pages.select("page_id", sections.infobox(col("wikitext")).alias("infobox")),
        "infobox",
    )
    infobox = col("infobox")
    fields = (
        struct(lit(name).alias("name"), lookup.value(infobox, name).alias("value"))
        for name in CATALOGUE_PARAMS
    )
    return (
        infoboxes.where(infobox.isNotNull())
        .select("page_id", inline(array(*fields)))
        .where(isnotnull("value"))
    )


def check_sentence_genres(pages: DataFrame, genres: WordList) -> DataFrame:
    """Add ``first_sentence``, its ``genre_phrase``, and flags for partial and exact matches in the genre list."""
    with_phrase = pages.withColumn(
        "first_sentence", sections.first_sentence(col("wikitext"))
    )
    with_phrase = block_pushdown(
        with_phrase.withColumn("genre_phrase", sentence_genre(col("first_sentence"))),
        "genre_phrase",
    )
    with_partial_match = genres.flag_part_of_entry(
        with_phrase, "genre_phrase", "in_list"
    )
    return genres.flag_listed(with_partial_match, "genre_phrase", "listed_exactly")


def classify_pages(
    pages: DataFrame, genres: WordList, rules: ExtractionRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``kind`` (book, writer or other), its ``evidence``, and the parsed sections.

    Book rules take precedence over writer rules. Within each kind, the infobox is checked before the first sentence.
    """
    parsed = check_sentence_genres(pages, genres).withColumn(
        "infobox", sections.infobox(col("wikitext"))
    )
    infobox = col("infobox")

    def make_label(kind: str, evidence: str | None) -> Column:
        return struct(
            lit(kind).alias("kind"), lit(evidence).cast("string").alias("evidence")
        )

    label = (
        when(infobox.contains(BOOK_INFOBOX_PREFIX), make_label("book", "infobox"))
        .when(
            col("listed_exactly" if rules.exact_genres else "in_list"),
            make_label("book", "sentence"),
        )
        .when(infobox.contains(WRITER_INFOBOX_PREFIX), make_label("writer", "infobox"))
        .when(describes_writer(col("first_sentence")), make_label("writer", "sentence"))
        .otherwise(make_label("other", None))
    )
    return parsed.select("*", inline(array(label)))


def extract_facts(
    classified: DataFrame, rules: ExtractionRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``BOOK_FACT_COLUMNS`` for books and ``WRITER_FACT_COLUMNS`` for writers; they are null for all other pages."""
    infobox = col("infobox")
    sentence = col("first_sentence")
    is_book = col("kind") == "book"
    is_writer = col("kind") == "writer"
    return classified.withColumns(
        {
            "author": when(is_book, rules.author(infobox, sentence)),
            "genre": when(is_book, rules.genre(infobox, sentence)),
            "publ_year": when(is_book, rules.year(infobox, sentence)),
            "num_pages": when(is_book, rules.lookup.value(infobox, "pages")),
            "nationality": when(is_writer, rules.nationality(infobox, sentence)),
        }
    )


def with_abstract_words(classified: DataFrame, stop_words: WordList) -> DataFrame:
    """Add ``words``: the tokenized abstract without markup or stop words, populated for books only."""
    text = when(col("kind") == "book", col("wikitext"))
    return stop_words.remove_from(
        classified.withColumn("words", sections.abstract_words(text)),
        "words",
        "page_id",
    )


def count_words(books: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode ``words`` into one row per lower-cased ``word`` with its ``freq``, retaining ``keep_columns``."""
    return books.select(
        *keep_columns,
        inline(term_counts(_lowercase_words("words"))).alias("word", "freq"),
    )


def build_documents(
    pages: DataFrame,
    genres: WordList,
    stop_words: WordList,
    rules: ExtractionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one document per ``(kind, file_name)``, deduplicated by highest page ID and then revision ID.

    Missing facts that apply to the document's kind are filled with ``none``.
    """
    entries = _select_entries_with_file_name(
        classify_pages(_flag_duplicate_revisions(pages), genres, rules)
    )
    is_book = col("kind") == "book"
    extracted = with_abstract_words(extract_facts(entries, rules), stop_words).select(
        "kind",
        "file_name",
        "page_id",
        "title",
        *(
            when(is_book, coalesce(name, lit(MISSING_VALUE))).alias(name)
            for name in BOOK_FACT_COLUMNS
        ),
        when(is_book, array_join("words", " ")).alias("abstract"),
        when(is_book, histogram(_lowercase_words("words"))).alias("histogram"),
        *(
            when(~is_book, coalesce(name, lit(MISSING_VALUE))).alias(name)
            for name in WRITER_FACT_COLUMNS
        ),
        "revision_id",
        when(col("is_contested"), col("wikitext")).alias("wikitext"),
    )
    latest_first = [
        desc("page_id"),
        desc("revision_id"),
        desc("wikitext"),
        desc("title"),
    ]
    return first_per_key(extracted, ["kind", "file_name"], latest_first).drop(
        "revision_id", "wikitext"
    )


def find_name_collisions(classified: DataFrame) -> DataFrame:
    """Return the document names shared by several pages of the same kind, with the kept and dropped page IDs."""
    pages_per_name = (
        _select_entries_with_file_name(classified)
        .groupBy("kind", "file_name")
        .agg(
            count("*").alias("n_pages"),
            F.max("page_id").alias("kept_page_id"),
            collect_list("page_id").alias("page_ids"),
            count_distinct("title").alias("n_titles"),
        )
    )
    dropped_ids = sort_array(array_remove("page_ids", col("kept_page_id")))
    return pages_per_name.where(col("n_pages") > 1).select(
        "kind",
        "file_name",
        "n_pages",
        "kept_page_id",
        dropped_ids.alias("lost_page_ids"),
        "n_titles",
    )


def _flag_duplicate_revisions(pages: DataFrame) -> DataFrame:
    """Flag revisions that occur more than once. Only these may need their text as a deduplication tie-breaker."""
    keyed = pages.withColumn("revision", struct("page_id", "revision_id"))
    revisions = keyed.groupBy("revision").agg((count("*") > 1).alias("is_contested"))
    return skew_join(keyed, revisions.where("is_contested"), ["revision"], "left")


def _select_entries_with_file_name(classified: DataFrame) -> DataFrame:
    entries = classified.where((col("kind") != "other") & isnotnull("title"))
    return entries.withColumn("file_name", document_name(col("title")))


def _lowercase_words(column: str) -> Column:
    return transform(column, lambda word: lower(word))
