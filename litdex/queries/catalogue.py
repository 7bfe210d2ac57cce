"""Queries on the books and writers extracted from page lead sections."""

from pyspark.sql import DataFrame, SparkSession

from litdex.operators import authors
from litdex.plans.catalogue import save_catalogue
from litdex.queries.inputs import Inputs
from litdex.sources.scratch import materialize, scratch_path


def lead_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that have a book or writer infobox, with the extracted infobox fields."""
    return Inputs(spark, data_dir).entities()


def books_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the catalogue: books left-joined to writer pages on author name to add the writer's country."""
    return save_catalogue(
        Inputs(spark, data_dir).texts("dump_pages"), scratch_path(spark, "catalogue")
    )


def author_bibliography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate books by author: book count, publication year range and earliest titles."""
    return authors.summarise_authors(
        materialize(Inputs(spark, data_dir).entities().drop("genre", "pages"))
    )


def author_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors without a writer page, writers without a book, and names that several writers share."""
    return authors.audit_author_links(Inputs(spark, data_dir).entities())


def author_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unmatched author names to writer pages, allowing for case, bracketed suffixes and typos."""
    return authors.suggest_writer_matches(
        materialize(
            Inputs(spark, data_dir).entities().drop("genre", "pub_year", "pages")
        )
    )
