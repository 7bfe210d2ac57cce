"""Maintain the page table by merging the change feed into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from litdex.operators.revisions import is_deletion, get_latest_edits
from litdex.sources.store import Store, Table

PAGES = Table.keyed("pages", "page_id")

_REVISION_COLUMNS = ("page_id", "revision_id", "revised_at", "title", "wikitext")


def save_pages(pages: DataFrame, path: str) -> None:
    """Initialise the table at ``path`` from a dump's pages, overwriting any existing data."""
    with Store(pages.sparkSession, path).replace() as commit:
        commit.write(
            PAGES,
            pages.select(
                *_REVISION_COLUMNS,
                lit("kept").alias("origin"),
                lit(False).alias("deleted")
            ),
        )


def merge_edits(edits: DataFrame, path: str) -> None:
    """Upsert edits that are newer than the stored rows; batches may be replayed or arrive out of order.

    Only changed pages are written. Deletes leave a tombstone so that late-arriving older edits are ignored.
    """
    with Store(edits.sparkSession, path).update() as commit:
        latest_edits = get_latest_edits(edits, commit.read(PAGES, edits), "origin")
        origin = when(col("origin").isin("kept", "updated"), "updated").otherwise(
            "inserted"
        )
        commit.write(
            PAGES,
            latest_edits.select(
                *_REVISION_COLUMNS,
                origin.alias("origin"),
                is_deletion().alias("deleted")
            ),
        )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return non-deleted pages; ``origin`` is ``kept`` (unchanged from the dump), ``updated`` or ``inserted``."""
    return Store(spark, path).head().read(PAGES).where(~col("deleted")).drop("deleted")
