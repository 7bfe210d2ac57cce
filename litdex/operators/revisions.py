"""Process a change feed of page edits into latest revisions, catalogue diffs and book histories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    equal_null,
    isnotnull,
    isnull,
    struct,
    when,
)

from litdex.operators.catalogue import BOOK_COLUMNS, CATALOGUE_COLUMNS, parse_leads
from litdex.operators.joins import prefilter_for_join, skew_join
from litdex.operators.ranking import first_per_key, rank_with_previous
from litdex.sources.scratch import materialize


def is_deletion() -> Column:
    """Return a condition that is true for edits that delete their page."""
    return col("edit_type") == "delete"


def clear_deleted_text(edits: DataFrame) -> DataFrame:
    """Set ``wikitext`` to null for deletions so that nothing is extracted from them."""
    return edits.withColumn("wikitext", when(~is_deletion(), col("wikitext")))


def get_latest_edits(
    edits: DataFrame, current_pages: DataFrame | None, *extra_cols: str
) -> DataFrame:
    """Return each page's latest edit if it is newer than the page's row in ``current_pages``.

    ``current_pages`` has ``page_id``, ``revision_id`` and ``extra_cols``, which are passed through. It
    must retain tombstones for deleted pages, or a late-arriving older edit would restore them.
    """
    latest_edits = clear_deleted_text(
        first_per_key(edits, ["page_id"], [desc("revision_id")])
    )
    if current_pages is None:
        return latest_edits
    current_revisions = current_pages.select(
        "page_id", col("revision_id").alias("standing_id"), *extra_cols
    )
    return _filter_newer_edits(
        latest_edits.join(
            prefilter_for_join(current_revisions, edits, ["page_id"]), "page_id", "left"
        )
    )


def diff_catalogues(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the catalogue rows that were ``added``, ``removed`` or ``changed``, with their latest values."""
    key_cols = CATALOGUE_COLUMNS[:2]
    value_cols = CATALOGUE_COLUMNS[2:]

    def to_key_value(df: DataFrame, value_alias: str) -> DataFrame:
        return df.select(
            struct(*key_cols).alias("identity"), struct(*value_cols).alias(value_alias)
        )

    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return (
        to_key_value(old, "old")
        .join(to_key_value(new, "new"), "identity", "full")
        .where(~equal_null("old", "new"))
        .select(
            "identity.*",
            change_type.alias("change"),
            coalesce("new", "old").alias("latest"),
        )
        .select(*key_cols, "change", "latest.*")
    )


def build_book_history(pages: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive revisions with the same book attributes."""
    snapshot_revisions = pages.select(
        "page_id", col("revision_id").alias("standing_id")
    )
    newer_versions = _filter_newer_edits(
        skew_join(
            _extract_book_states(clear_deleted_text(edits)),
            snapshot_revisions,
            ["page_id"],
            "left",
        )
    )
    versions = materialize(
        _extract_book_states(pages).unionByName(newer_versions.distinct())
    )
    version_counts = versions.groupBy("page_id").agg(count("*").alias("n_versions"))
    max_versions = version_counts.agg(F.max("n_versions")).first()[0] or 0

    ranked = rank_with_previous(
        versions, ["page_id"], ["revision_id"], col("state"), max_versions
    )
    interval_starts = (
        ranked.where(~equal_null("state", "previous"))
        .withColumnRenamed("rank", "place")
        .drop("previous")
    )
    # In descending order, ``previous`` is the start of the next interval, which closes the current one.
    intervals = rank_with_previous(
        interval_starts,
        ["page_id"],
        [desc("place")],
        struct("place", "revised_at"),
        max_versions,
    )
    end_position = coalesce("previous.place", col("n_versions") + 1)
    return skew_join(
        intervals.where(isnotnull("state")), version_counts, ["page_id"]
    ).select(
        "page_id",
        col("revision_id").alias("from_revision_id"),
        col("revised_at").alias("valid_from"),
        col("previous.revised_at").alias("valid_to"),
        (end_position - col("place")).alias("n_revisions"),
        "state.*",
    )


def _filter_newer_edits(edits: DataFrame) -> DataFrame:
    is_newer = isnull("standing_id") | (col("revision_id") > col("standing_id"))
    return edits.where(is_newer).drop("standing_id")


def _extract_book_states(revisions: DataFrame) -> DataFrame:
    state = when(col("kind") == "book", struct(*BOOK_COLUMNS))
    return parse_leads(revisions).select(
        "page_id", "revision_id", "revised_at", state.alias("state")
    )
