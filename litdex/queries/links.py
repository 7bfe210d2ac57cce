"""Queries over the page link graph."""

from pyspark.sql import DataFrame, SparkSession

from litdex.operators import coauthors, links
from litdex.queries.inputs import Inputs
from litdex.queries.pages import writer_nationality


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final target page, so that pen names and old titles can be matched."""
    return links.follow_redirects(Inputs(spark, data_dir).table("dump_pages"))


def book_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each book to all its authors and editors, resolving piped links and redirects."""
    return links.link_contributors(
        Inputs(spark, data_dir).texts("dump_pages"), writer_nationality(spark, data_dir)
    )


def birthplace_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each writer's birthplace to a country by traversing the hierarchy of place pages."""
    return links.find_birth_countries(Inputs(spark, data_dir).texts("dump_pages"))


def book_series_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group books into series and derive their reading order from ``preceded_by`` links."""
    return links.order_series(Inputs(spark, data_dir).texts("dump_pages"))


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-authorship graph."""
    return coauthors.find_coauthor_groups(
        links.extract_credits(Inputs(spark, data_dir).texts("dump_pages"))
    )


def page_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's PageRank, for use as a search ranking prior."""
    return links.rank_articles(Inputs(spark, data_dir).texts("dump_pages"))
