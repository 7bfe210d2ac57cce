"""Schemas and readers for the input tables, each stored as one Parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession

from litdex.sources.files import FileSystemPath

_SEARCH_QUERY_SCHEMA = (
    "query_id bigint, query_mode string, search_field string, query_text string"
)

SCHEMAS = {
    "dump_pages": (
        "page_id bigint, ns int, title string, redirect_to string, revision_id bigint, "
        "revised_at timestamp, contributor_id bigint, wikitext string"
    ),
    "dump_xml": "element_id bigint, dump_file string, page_xml string",
    "page_edits": (
        "revision_id bigint, page_id bigint, edit_type string, title string, revised_at timestamp, "
        "published_at timestamp, contributor_id bigint, wikitext string"
    ),
    "book_records": "record_id bigint, record_text string",
    "doc_files": "file_id bigint, folder string, file_name string, file_text string",
    "search_queries": _SEARCH_QUERY_SCHEMA,
    "search_log": (
        "search_id bigint, user_id bigint, searched_at timestamp, logged_at timestamp, query_text string"
    ),
    "page_labels": "page_id bigint, page_kind string, fold string",
    "search_judgments": "judgment_id bigint, query_id bigint, file_id bigint, grade int, fold string",
    "stop_words": "word string",
    "genre_list": "phrase string",
    "operator_queries": _SEARCH_QUERY_SCHEMA,
}

# Below this size a table may have too few row groups to keep every core busy.
_REPARTITION_THRESHOLD_BYTES = 256 << 20
_MIN_BYTES_PER_TASK = 128 << 10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for text parsing, repartitioning small inputs to increase parallelism."""
    return repartition_if_small(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` by its first (ID) column if its input at ``path`` is only a few small files.

    Parsing costs far more than scanning. A large table already has enough splits and is not shuffled.
    """
    spark = df.sparkSession
    n_bytes = FileSystemPath(spark, path).total_bytes()
    n_partitions = min(
        spark.sparkContext.defaultParallelism, n_bytes // _MIN_BYTES_PER_TASK
    )
    needs_repartition = (
        n_bytes < _REPARTITION_THRESHOLD_BYTES and len(df.inputFiles()) < n_partitions
    )
    return df.repartition(n_partitions, df.columns[0]) if needs_repartition else df


def read_queries(spark: SparkSession, path: str) -> DataFrame:
    """Read a batch of search queries from JSON Lines (``.json``, ``.jsonl``), or from Parquet for any other path."""
    reader = spark.read.schema(SCHEMAS["search_queries"])
    return (
        reader.json(path, mode="FAILFAST")
        if path.endswith((".json", ".jsonl"))
        else reader.parquet(path)
    )
