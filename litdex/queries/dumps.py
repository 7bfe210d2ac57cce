"""Queries that read the raw XML dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, map_keys

from litdex.plans.chains import run_abstract_pipeline, run_fielded_pipeline
from litdex.plans.extraction import write_documents, write_record_file, write_text_files
from litdex.plans.indexing import index_saved_documents
from litdex.plans.loading import load_dump, list_pending_files, read_loaded_pages
from litdex.queries.inputs import Inputs
from litdex.sources.record_files import RECORD_FIELDS, parse_records
from litdex.sources.scratch import scratch_path
from litdex.sources.store import Store
from litdex.sources.tables import table_path
from litdex.sources.xml_dump import ingest_pages, read_quarantine


def read_pages_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump files into one row per valid page element, and quarantine malformed elements."""
    with Store(spark, scratch_path(spark, "pages")).replace() as commit:
        return ingest_pages(commit, Inputs(spark, data_dir).dump())


def dump_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dump's quarantined elements by error type, with one example of each."""
    with Store(spark, scratch_path(spark, "pages")).replace() as commit:
        ingest_pages(commit, Inputs(spark, data_dir).dump())
    by_problem = read_quarantine(commit).groupBy("problem")
    return by_problem.agg(
        count("*").alias("n_elements"), F.min("raw_xml").alias("example")
    )


def dump_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump into one row per page over three runs: half of the files, the remainder, then a no-op rerun."""
    dump_path = Inputs(spark, data_dir).dump()
    output = scratch_path(spark, "pages")
    for max_files in (
        len(list_pending_files(spark, dump_path, output)) // 2,
        None,
        None,
    ):
        load_dump(spark, dump_path, output, max_files=max_files)
    return read_loaded_pages(spark, output)


def dump_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one document per book and writer in the dump, and return the documents with their histogram sizes."""
    inputs = Inputs(spark, data_dir)
    output = scratch_path(spark, "documents")
    documents = write_documents(
        spark, inputs.dump(), inputs.genres(), inputs.stop_words(), output
    )
    with_histogram_size = documents.withColumn(
        "histogram", array_size(map_keys("histogram"))
    )
    return with_histogram_size.withColumnRenamed("histogram", "histogram_size")


def dump_to_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each book and writer in the dump to a text file named after its title, and return the files and contents."""
    inputs = Inputs(spark, data_dir)
    output = scratch_path(spark, "files")
    return write_text_files(
        spark, inputs.dump(), inputs.genres(), inputs.stop_words(), output
    )


def dump_to_doc_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dump's documents, index the export in a separate run, and return the postings with document titles."""
    inputs = Inputs(spark, data_dir)
    export_path = scratch_path(spark, "export")
    write_documents(
        spark, inputs.dump(), inputs.genres(), inputs.stop_words(), export_path
    )
    index = index_saved_documents(spark, export_path, scratch_path(spark, "index"))
    return (
        index.read_postings()
        .join(index.documents, "file_id")
        .select("field", "term", "kind", "file_name", "title")
    )


def dump_to_record_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dump's books and their authors' countries to a record file, and return the parsed records."""
    raw_records = write_record_file(
        spark, Inputs(spark, data_dir).dump(), scratch_path(spark, "records")
    )
    return parse_records(raw_records).select(*RECORD_FIELDS)


def dump_to_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fielded search pipeline end to end: extract records from the dump, index them and run the queries."""
    return run_fielded_pipeline(
        spark,
        Inputs(spark, data_dir).dump(),
        stop_words=table_path(data_dir, "stop_words"),
        queries=table_path(data_dir, "search_queries"),
        output=scratch_path(spark, "chain"),
    )


def dump_to_abstract_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the abstract search pipeline end to end: extract documents from the dump, index them and rank hits by TF-IDF."""
    return run_abstract_pipeline(
        spark,
        Inputs(spark, data_dir).dump(),
        genres=table_path(data_dir, "genre_list"),
        stop_words=table_path(data_dir, "stop_words"),
        queries=table_path(data_dir, "search_queries"),
        output=scratch_path(spark, "chain"),
    )
