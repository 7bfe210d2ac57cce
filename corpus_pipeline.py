"""Turn raw documents into token files for training: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, data_dir)``, processes the full output of the previous stage, and is written
as Parquet before the next starts. ``data_dir`` contains ``documents``, ``labels`` and ``benchmark``.
Every stage except the last preserves the schema of ``docs``, including any extra columns, regardless of
their names. Texts are never truncated, and an empty input produces an empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data_dir> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from litdex.llm import inputs
from litdex.llm.decontamination import drop_contaminated
from litdex.llm.mixing import repeat_rows
from litdex.llm.queries import token_report
from litdex.llm.simhash import drop_near_duplicates
from litdex.llm.toxicity import drop_toxic, fit_toxicity
from litdex.sources.scratch import materialize, scratch_path
from litdex.sources.store import Store


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``data_dir`` and drop the rows it flags.

    Rows are classified by text only, so duplicate rows get the same result and null ids have no effect.
    Null and empty texts are kept. A long text is dropped if it is toxic overall or in any one passage.
    """
    model = fit_toxicity(
        inputs.read(spark, data_dir, "documents"),
        inputs.read(spark, data_dir, "labels"),
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per cluster of SimHash fingerprints connected by a Hamming distance of at most three.

    The row with the smallest id is kept exactly once, even if duplicated, and rows with a null id are
    dropped. Null, empty and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item.

    Rows are matched by text only, so duplicate rows get the same result and null ids have no effect.
    Null and empty texts are kept.
    """
    return drop_contaminated(docs, inputs.read(spark, data_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the words; copies keep their id.

    All documents of a source use the same sampling rate, since weighting by length would remove nearly all
    long documents from a downsampled source. Null and empty texts are kept once, and a null source is treated
    like any other. Duplicate rows each count towards the totals and are sampled the same number of times.
    """
    mixture = inputs.fit_cyclic_mixture(
        inputs.compute_document_sizes(docs), length_tilt=0.0
    )
    sized_docs = inputs.add_document_size(
        docs.selectExpr("doc_id", "source", "text", "struct(*) AS document")
    ).drop("text")
    return repeat_rows(mixture.apply(sized_docs)).select("document.*")


def encode(
    spark: SparkSession, docs: DataFrame, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files to ``output`` (default: a scratch directory) and return a report of their contents.

    A null or empty text is encoded as just the end-of-text token. Rows with duplicate ids are all written, and
    rows with a null id come first.
    """
    return token_report(docs, output or scratch_path(spark, "tokens"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_files", encode),
]


def run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents`` and return one row per document in the token files.

    If ``work_dir`` is set, intermediate tables are persisted there and an interrupted run resumes after the
    last completed stage. Use a different ``work_dir`` for different inputs.
    """
    *selection_stages, (_, final_stage) = STAGES
    stage_store = Store(spark, work_dir or scratch_path(spark, "stages"))
    docs = inputs.read_texts(spark, data_dir, "documents", "*")
    for name, stage in selection_stages:
        if name not in stage_store.head().parts:
            with stage_store.update() as commit:
                stage(spark, docs, data_dir).write.parquet(commit.new_folder(name))
        docs = spark.read.schema(docs.schema).parquet(stage_store.head().folder(name))
    return materialize(final_stage(spark, docs, data_dir, output))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files for training."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument(
        "--work-dir",
        help="keep the stages' tables here, so that a stopped run can go on",
    )
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    report = run(spark, args.data_dir, args.output, args.work_dir)
    report.selectExpr("count(*) AS n_documents", "sum(n_tokens) AS n_tokens").show()


if __name__ == "__main__":
    main()
