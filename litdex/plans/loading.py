"""Load a multi-file dump into a single page table in resumable batches."""

import logging
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from litdex.operators.joins import select_affected_rows
from litdex.sources.files import FileSystemPath
from litdex.sources.scratch import scratch_block
from litdex.sources.store import Commit, Store, Table
from litdex.sources.xml_dump import ingest_pages

LOADED_PAGES = Table.keyed("pages", "page_id")
LOADED_FILES = Table("loaded_files")
_LOADED_SCHEMA = "page_id bigint, revision_id bigint, title string, wikitext string, n_elements bigint"

log = logging.getLogger(__name__)


def list_pending_files(
    spark: SparkSession, dump_path: str, output: str
) -> dict[str, str]:
    """Return a name-to-path mapping of the dump files not yet loaded into ``output``."""
    files = FileSystemPath(spark, dump_path).children()
    snapshot = Store(spark, output).head()
    if not snapshot.has(LOADED_FILES):
        return files
    pending = _create_file_names_df(spark, files).join(
        snapshot.read(LOADED_FILES), "name", "left_anti"
    )
    return {name: files[name] for (name,) in sorted(pending.collect())}


def load_dump(
    spark: SparkSession,
    dump_path: str,
    output: str,
    *,
    max_files: int | None = None,
    files_per_step: int = 256
) -> int:
    """Upsert the pages of up to ``max_files`` pending files, and return the number of files loaded.

    Each batch commits its pages, quarantined elements and file names atomically, so an interrupted
    load can resume without skipping or reprocessing a file.
    """
    pending = list(list_pending_files(spark, dump_path, output).items())[:max_files]
    for start in range(0, len(pending), files_per_step):
        batch_files = dict(pending[start : start + files_per_step])
        with scratch_block(spark), Store(spark, output).update() as commit:
            _upsert_pages(commit, ingest_pages(commit, list(batch_files.values())))
            commit.write_counting(
                LOADED_FILES,
                _create_file_names_df(spark, batch_files).coalesce(1),
                "n_loaded_files",
            )
        log.info(
            "Loaded %d of %d pending dump files into %s",
            start + len(batch_files),
            len(pending),
            output,
        )
    return len(pending)


def read_loaded_pages(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per loaded page, with the number of XML elements seen for that page."""
    snapshot = Store(spark, output).head()
    return (
        snapshot.read(LOADED_PAGES)
        if snapshot.has(LOADED_PAGES)
        else spark.createDataFrame([], _LOADED_SCHEMA)
    )


def _create_file_names_df(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"name": pa.array(list(names), pa.string())}))


def _upsert_pages(commit: Commit, pages: DataFrame) -> None:
    """Upsert each page's highest revision and accumulate its XML element count."""
    versions = pages.drop("revised_at").withColumn("n_elements", lit(1))
    if commit.has(LOADED_PAGES):
        versions = versions.unionByName(
            select_affected_rows(commit.read(LOADED_PAGES, pages), pages, ["page_id"])
        )
    latest_versions = versions.groupBy("page_id").agg(
        F.max(struct("revision_id", "wikitext", "title")).alias("winner"),
        F.sum("n_elements").alias("n_elements"),
    )
    commit.write(
        LOADED_PAGES,
        latest_versions.select(
            "page_id",
            "winner.revision_id",
            "winner.title",
            "winner.wikitext",
            "n_elements",
        ),
    )
