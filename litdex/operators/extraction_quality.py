"""Quality metrics for page classification and fact extraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    equal_null,
    inline,
    inline_outer,
    isnotnull,
    lit,
    struct,
    when,
)

from litdex.functions.markup import LAYOUT_TEMPLATES, strip_comments
from litdex.functions.templates import list_templates
from litdex.functions.text import NOT_SPACE, delete_characters, empty_to_null, trim
from litdex.operators.catalogue import parse_leads
from litdex.operators.documents import BOOK_FACT_COLUMNS, WRITER_FACT_COLUMNS
from litdex.operators.joins import with_group_share
from litdex.sources.scratch import materialize

_COVERAGE_STATES = ("missing", "blank", "markup", "clean")

# Facts produced by both extractors, as (report field, document column, catalogue column).
_COMPARED_FIELDS = (
    ("kind", "kind", "kind"),
    ("author", "author", "author"),
    ("genre", "genre", "genre"),
    ("year", "publ_year", "pub_year"),
    ("pages", "num_pages", "pages"),
)
_COMPARISON_SCHEMA = (
    "struct<field: string, document_value: string, record_value: string>"
)


def count_templates(pages: DataFrame) -> DataFrame:
    """Count closed templates outside comments by ``name``, at any depth; ``listed`` flags those that cleaning removes.

    The first use of a name on each page is flagged, so page counts are aggregated map-side like the other metrics.
    """
    usages = pages.select(
        inline_outer(list_templates(strip_comments(col("wikitext"))))
    ).where(isnotnull("name"))
    template_stats = usages.groupBy("name").agg(
        count("*").alias("n_uses"),
        count_if("is_first").alias("n_pages"),
        count_if(col("depth") > 1).alias("n_nested"),
        count_if("encloses").alias("n_enclosing"),
        F.max("depth").alias("max_depth"),
    )
    return template_stats.withColumn(
        "listed", col("name").rlike(rf"\A(?:{'|'.join(LAYOUT_TEMPLATES)})")
    )


def measure_coverage(facts: DataFrame) -> DataFrame:
    """Count missing, blank, marked-up and clean values per kind, evidence and field."""
    value = col("value")
    state = (
        when(value.isNull(), "missing")
        .when(~value.rlike(NOT_SPACE), "blank")
        .when(value.rlike(r"[{}\[\]<>]"), "markup")
        .otherwise("clean")
    )
    values = facts.unpivot(
        ["kind", "evidence"],
        [*BOOK_FACT_COLUMNS, *WRITER_FACT_COLUMNS],
        "field",
        "value",
    )
    field_kind = when(col("field").isin(*BOOK_FACT_COLUMNS), "book").otherwise("writer")
    return (
        values.where(col("kind") == field_kind)
        .withColumn("state", state)
        .groupBy("kind", "evidence", "field")
        .agg(
            count("*").alias("n_pages"),
            *(
                count_if(col("state") == name).alias(f"n_{name}")
                for name in _COVERAGE_STATES
            ),
        )
    )


def compare_extractors(facts: DataFrame) -> DataFrame:
    """Return the facts for which the catalogue extractor parses a different value from the same ``wikitext``."""
    document = struct(
        *(col(document_col).alias(field) for field, document_col, _ in _COMPARED_FIELDS)
    )
    combined = parse_leads(
        facts.select("page_id", "wikitext", document.alias("document"))
    )
    comparisons = array(
        *(
            struct(lit(field), f"document.{field}", record_col).cast(_COMPARISON_SCHEMA)
            for field, _, record_col in _COMPARED_FIELDS
        )
    )
    are_books = (col("document.kind") == "book") & (col("kind") == "book")
    differs = ~equal_null("document_value", "record_value")
    return (
        combined.fillna("other", "kind")
        .select("page_id", are_books.alias("are_books"), inline(comparisons))
        .where((col("are_books") | (col("field") == "kind")) & differs)
        .select(
            "page_id",
            "field",
            _normalise_for_comparison("document_value"),
            _normalise_for_comparison("record_value"),
        )
        .where(differs)
    )


def confusion_matrix(classified: DataFrame, labels: DataFrame) -> DataFrame:
    """Count labelled pages per label and prediction; on the diagonal the shares are recall and precision."""
    counts = (
        classified.join(labels.where(isnotnull("page_kind")), "page_id")
        .groupBy(col("page_kind").alias("labelled"), col("kind").alias("predicted"))
        .agg(count("*").alias("n_pages"))
    )
    with_label_share = with_group_share(
        materialize(counts), "n_pages", ["labelled"], "share_of_labelled"
    )
    return with_group_share(
        with_label_share, "n_pages", ["predicted"], "share_of_predicted"
    )


def _normalise_for_comparison(column: str) -> Column:
    return empty_to_null(trim(delete_characters(col(column), "()[]"))).alias(column)
