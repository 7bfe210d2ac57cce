"""Write a stream to a store with exactly-once semantics.

Rows can arrive days late and must not be dropped, so a watermark could never expire executor state.
Instead, the jobs keep their state in the output tables and read only the data affected by each batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from litdex.operators.joins import fits_broadcast, prefilter_for_join
from litdex.sources.scratch import scratch_block, scratch_path
from litdex.sources.store import Commit, Snapshot, Store, Table


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = 256 << 30,
) -> DataFrame:
    """Stream Parquet files from a directory in micro-batches of about ``batch_bytes``."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def build_store_writer(
    stream: DataFrame, output: str, process_batch: Callable[[DataFrame, Commit], None]
) -> DataStreamWriter:
    """Return an unstarted writer that runs ``process_batch`` in one commit per micro-batch.

    The batch ID is committed together with the data, so a batch replayed after a crash is skipped.
    The checkpoint is stored under ``output``.
    """
    store = Store(stream.sparkSession, output)

    def process_batch_idempotently(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.head().notes.get("batch_id", -1):
            with scratch_block(store.spark), store.update() as commit:
                process_batch(batch, commit)
                commit.notes["batch_id"] = batch_id

    return stream.writeStream.foreachBatch(process_batch_idempotently).option(
        "checkpointLocation", f"{output}/_progress"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def deduplicate_batch(
    batch: DataFrame, commit: Commit, log_table: Table, id_column: str
) -> DataFrame:
    """Deduplicate the batch and drop IDs already in ``log_table``. Rows that share an ID must be identical."""
    distinct_rows = batch.distinct()
    if not commit.has(log_table):
        return distinct_rows
    seen_ids = commit.read(log_table).select(id_column)
    if not fits_broadcast(seen_ids):
        # IDs increase over time, so filtering on the batch's ID range prunes most files of a large log.
        seen_ids = seen_ids.where(
            col(id_column).between(
                *batch.agg(F.min(id_column), F.max(id_column)).first()
            )
        )
    return distinct_rows.join(
        prefilter_for_join(seen_ids, batch, [id_column]), id_column, "left_anti"
    )


def replay_as_stream(
    df: DataFrame,
    arrival_column: str,
    job: Callable[[DataFrame, str], DataStreamWriter],
) -> Snapshot:
    """Replay ``df`` through ``job(stream, output)`` in ``arrival_column`` order and return the output snapshot.

    The earlier half is written and fully processed first, so the later half is handled by a restarted job.
    """
    spark = df.sparkSession
    input_path = scratch_path(spark, "feed")
    output_path = scratch_path(spark, "stream")
    arrival_time = col(arrival_column).cast("bigint")
    median_time = df.agg(percentile_approx(arrival_time, 0.5, 100)).first()[0]
    for condition in (arrival_time <= median_time, arrival_time > median_time):
        df.where(condition).write.mode("append").parquet(input_path)
        run_available_now(
            job(read_parquet_stream(spark, input_path, df.schema), output_path)
        )
    return Store(spark, output_path).head()
