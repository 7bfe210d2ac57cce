"""Store a tokenised corpus as ORC files that support sequential streaming and random access by document.

``<path>/shards`` has one row per document, sorted by ascending ``doc_id`` across files. ORC stores
the token ids with integer run-length encoding, in stripes that Spark reads in parallel. Stripe
statistics, row indexes and a Bloom filter on ``doc_id`` let a lookup skip all but a few row groups.
``<path>/manifest`` has one row per shard and is written last, so its presence marks a complete corpus.
"""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64

from litdex.llm.batches import iter_chunks, utf8
from litdex.llm.tokenizer import Encoder
from litdex.operators.joins import skew_join
from litdex.shipping import ship_package
from litdex.sources.files import FileSystemPath

_SHARD_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_MANIFEST_SCHEMA = "shard int, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint, start bigint"

# Large enough that most words repeat within a chunk.
_BATCH_BYTES = 4 << 20


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    stripe_bytes: int = 16 << 20,
    rows_per_index: int = 1_000,
) -> None:
    """Tokenise each ``(doc_id, text)`` row, append ``end_id`` and write the corpus to the new directory ``path``.

    ``tokenizer_file`` is a local path or a URI. A null or empty text is encoded as just ``end_id``.
    Rows with the same id, such as duplicates created by mixing, are all written consecutively; rows
    with a null id come first. Other columns are not stored. Run time is linear in text length, and
    each text must fit in one worker's memory along with its words and token ids.
    """
    spark = documents.sparkSession
    # The last two keys break ties within an id and spread a heavily skewed id across partitions.
    keyed = documents.select(
        col("doc_id").cast("bigint"),
        utf8("text").alias("content"),
        xxhash64(utf8("text")).alias("version"),
        spark_partition_id().alias("origin"),
    )
    sorted_df = keyed.repartitionByRange(
        "doc_id", "version", "origin"
    ).sortWithinPartitions("doc_id", "version")
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1_000,
        "orc.row.index.stride": rows_per_index,
        "orc.bloom.filter.columns": "doc_id",
    }
    encoded = _encode_shards(
        sorted_df.select("doc_id", "content"),
        _load_encoder(spark, tokenizer_file),
        end_id,
    )
    encoded.write.options(**orc_options).orc(f"{path}/shards")

    shard_stats = (
        _read_shards(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats.withColumn("start", start_offset).write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return each shard's id range, document and token counts, and starting token offset."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)``, where ``start`` is the document's token offset in the corpus.

    Filters on ``doc_id`` are pushed down to the ORC reader, and ``ids`` is decoded only if it is selected.
    """
    joined = skew_join(
        _read_shards(spark, path),
        read_manifest(spark, path).select("shard", "start"),
        ["shard"],
    )
    return joined.select(
        "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards")


def _load_encoder(spark: SparkSession, path: str) -> Encoder:
    return Encoder(
        FileSystemPath(spark, path).read_text()
        if "://" in path
        else Path(path).read_text("utf-8")
    )


def _encode_shards(texts: DataFrame, encoder: Encoder, end_id: int) -> DataFrame:
    """Encode each partition as one shard, recording each document's token offset within it."""
    ship_package(texts.sparkSession)
    broadcast_encoder = texts.sparkSession.sparkContext.broadcast(encoder)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = pa.scalar(TaskContext.get().partitionId(), pa.int32())
        n_written = 0
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunks(batch["content"], _BATCH_BYTES)
        ):
            token_ids = broadcast_encoder.value.encode(rows["content"], end_id)
            offsets = n_written + token_ids.offsets.to_numpy().astype("int64")
            n_written = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "shard": pa.repeat(shard_id, len(rows)),
                    "offset": offsets[:-1],
                    "n_tokens": offsets[1:] - offsets[:-1],
                    "ids": token_ids,
                }
            )

    return texts.mapInArrow(encode_shard, _SHARD_SCHEMA)
