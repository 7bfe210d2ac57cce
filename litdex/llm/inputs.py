"""Corpus table readers and settings shared by the predefined queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, lit

from litdex.llm.mixing import (
    Mixture,
    allocate_targets,
    compute_source_sizes,
    word_count,
)
from litdex.operators.ranking import rank_within
from litdex.sources.scratch import materialize, materialize_with_metric
from litdex.sources.tables import repartition_if_small, table_path

EOS_TOKEN_ID = 0
MAX_COPIES = 3


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table: ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the given id and data columns, repartitioning a small table so that all cores are used."""
    return repartition_if_small(
        read(spark, data_dir, table_name).select(*columns),
        table_path(data_dir, table_name),
    )


def get_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def add_document_size(documents: DataFrame) -> DataFrame:
    """Add a ``size`` column with each document's word count."""
    return documents.withColumn("size", word_count(col("text")))


def fit_cyclic_mixture(document_sizes: DataFrame, length_tilt: float = 1.0) -> Mixture:
    """Fit a corpus-sized mixture with source weights cycling 1, 2, 3, 1, ... in name order, nulls last."""
    sources, n_sources = materialize_with_metric(
        compute_source_sizes(document_sizes).withColumn("corpus", lit(0)), count("*")
    )
    ranked = rank_within(sources, ["corpus"], [asc_nulls_last("source")], n_sources)
    weighted = ranked.withColumn("weight", (col("rank") - 1) % 3 + 1)
    return Mixture.fit(
        document_sizes,
        allocate_targets(weighted, max_copies=MAX_COPIES),
        MAX_COPIES,
        length_tilt,
    )


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of ``(doc_id, source, size)``."""
    return materialize(add_document_size(documents).select("doc_id", "source", "size"))
