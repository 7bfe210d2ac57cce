"""Queries that parse, classify and extract fields from the pages in ``dump_pages``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_count,
)

from litdex.functions import markup, sections
from litdex.functions.facts import STRICT_RULES
from litdex.operators import catalogue, documents, extraction_quality, genres, links
from litdex.queries.inputs import Inputs
from litdex.sources.document_files import format_documents


def page_first_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's first sentence, from the bold name to the next full stop."""
    pages = Inputs(spark, data_dir).texts("dump_pages")
    return pages.select(
        "page_id", sections.first_sentence(col("wikitext")).alias("first_sentence")
    )


def page_infobox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the infobox preceding each page's bold name, with footnotes removed."""
    pages = Inputs(spark, data_dir).texts("dump_pages")
    return pages.select("page_id", sections.infobox(col("wikitext")).alias("infobox"))


def page_lead_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's text up to the first heading, with tags, citations and layout templates removed."""
    pages = Inputs(spark, data_dir).texts("dump_pages")
    return pages.select("page_id", sections.lead_section(col("wikitext")).alias("lead"))


def page_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each non-redirect page to plain text and add its character count."""
    articles = Inputs(spark, data_dir).texts("dump_pages").where(isnull("redirect_to"))
    plain_text_df = articles.select(
        "page_id", markup.plain_text(col("wikitext")).alias("plain_text")
    )
    return plain_text_df.withColumn("n_chars", length("plain_text"))


def infobox_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per catalogue field in each infobox; empty fields are kept and missing fields are omitted."""
    return documents.extract_infobox_fields(Inputs(spark, data_dir).texts("dump_pages"))


def infobox_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all parameters of each page's first infobox, leaving links and nested templates intact."""
    return links.explode_infobox_parameters(Inputs(spark, data_dir).texts("dump_pages"))


def template_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count templates at any depth, showing which are missing from the cleanup list and which contain others."""
    return extraction_quality.count_templates(
        Inputs(spark, data_dir).texts("dump_pages")
    )


def sentence_genre_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that start with "X is a GENRE by" and validate the genre against the genre list."""
    inputs = Inputs(spark, data_dir)
    checks_df = documents.check_sentence_genres(
        inputs.texts("dump_pages"), inputs.genres()
    )
    return checks_df.where(isnotnull("genre_phrase")).select(
        "page_id", "genre_phrase", "in_list", "listed_exactly"
    )


def page_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as book, writer or other, and report whether the infobox or first sentence matched."""
    return (
        Inputs(spark, data_dir).classified_pages().select("page_id", "kind", "evidence")
    )


def book_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each book's raw author, genre, publication year and page count."""
    return documents.extract_facts(_get_book_pages(Inputs(spark, data_dir))).select(
        "page_id", "title", *documents.BOOK_FACT_COLUMNS
    )


def careful_book_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``book_fields``, but require full matches for names and genres, and parse values across links."""
    inputs = Inputs(spark, data_dir)
    classified_df = documents.classify_pages(
        inputs.texts("dump_pages"), inputs.genres(), STRICT_RULES
    )
    facts = documents.extract_facts(
        classified_df.where(col("kind") == "book"), STRICT_RULES
    )
    return facts.select("page_id", "title", *documents.BOOK_FACT_COLUMNS)


def writer_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each writer's nationality from the birthplace, falling back to the first sentence."""
    writers = Inputs(spark, data_dir).classified_pages().where(col("kind") == "writer")
    return documents.extract_facts(writers).select(
        "page_id", col("title").alias("name"), "nationality"
    )


def book_abstract_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each book's abstract, removing markup, punctuation and stop words."""
    inputs = Inputs(spark, data_dir)
    tokenized_df = documents.with_abstract_words(
        _get_book_pages(inputs), inputs.stop_words()
    )
    return tokenized_df.select("page_id", "words", array_size("words").alias("n_words"))


def book_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each book's plot section as plain text and add its word count."""
    plots = _get_book_pages(Inputs(spark, data_dir)).select(
        "page_id", "title", sections.plot(col("wikitext")).alias("plot")
    )
    return plots.withColumn("n_words", regexp_count("plot", lit("[^ ]+")))


def book_word_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lowercase word frequencies for each book's abstract."""
    return documents.count_words(book_abstract_words(spark, data_dir), "page_id")


def book_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each book's lead section after the infobox, removing punctuation and stop words."""
    inputs = Inputs(spark, data_dir)
    tokenized_df = catalogue.extract_content_words(
        inputs.texts("dump_pages"), inputs.stop_words()
    )
    return tokenized_df.withColumn("n_words", array_size("words"))


def document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each book and writer to the document file format, for export or manual inspection."""
    inputs = Inputs(spark, data_dir)
    return format_documents(
        documents.build_documents(
            inputs.texts("dump_pages"), inputs.genres(), inputs.stop_words()
        )
    )


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books and writers that overwrite each other because their titles map to the same document name."""
    return documents.find_name_collisions(Inputs(spark, data_dir).classified_pages())


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each extracted field is missing, is blank, still contains markup or is usable."""
    return extraction_quality.measure_coverage(
        documents.extract_facts(Inputs(spark, data_dir).classified_pages())
    )


def extractor_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields for which the document and catalogue extractors return different values for a page."""
    return extraction_quality.compare_extractors(
        documents.extract_facts(Inputs(spark, data_dir).classified_pages())
    )


def genre_list_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest phrases for the genre list, with the number of pages that each would reclassify as books."""
    return genres.suggest_genres(Inputs(spark, data_dir).classified_pages())


def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the rule-based page classifier against the manual labels."""
    inputs = Inputs(spark, data_dir)
    return extraction_quality.confusion_matrix(
        inputs.classified_pages(), inputs.table("page_labels")
    )


def _get_book_pages(inputs: Inputs) -> DataFrame:
    return inputs.classified_pages().where(col("kind") == "book")
