"""Store intermediate tables in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from litdex.sources.files import TemporaryFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_block_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_folder", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_block`` exits or otherwise on application exit."""
    folder = _block_folder.get() or get_application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit so that long-running jobs do not accumulate them."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet files and return a scan of them.

    This truncates the lineage, avoids recomputation across consumers and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and compute the integer aggregate ``metric`` in the same pass, returning 0 for null."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"] or 0


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each job in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def get_application_folder(spark: SparkSession) -> TemporaryFolder:
    """Get or create this application's temporary folder under the shared scratch root."""
    scratch_root = _get_scratch_root(spark)
    key = spark.sparkContext.applicationId, scratch_root
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(spark, scratch_root)
    return _application_folders[key]


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can read and write."
    )
