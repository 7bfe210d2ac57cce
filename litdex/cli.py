"""Command-line interface for the batch jobs. Cluster settings come from ``spark-submit`` or its defaults."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from litdex.functions.clauses import FIELDS
from litdex.functions.facts import STRICT_RULES, DEFAULT_RULES
from litdex.operators.ranking import assign_ordered_ids
from litdex.operators.word_lists import WordList
from litdex.plans import chains, extraction, indexing, loading, searching, validation
from litdex.sources.files import FileSystemPath
from litdex.sources.record_files import read_record_files
from litdex.sources.store import Store
from litdex.sources.tables import SCHEMAS, read_queries

_LOCATION_HELP = {
    "dump": "an XML dump file, or a folder of them",
    "records": "the output of extract-records, a record file, or a folder of them",
    "documents": "the output of extract-documents or extract-files, or any folder of such text files",
    "genres": "the genre list: a text file with one phrase per line, or a .parquet table",
    "stop-words": "the stop words: a text file with one word per line, or a .parquet table",
    "queries": "a batch of searches, as JSON lines (.jsonl) or Parquet",
    "index": "the folder of the index",
    "output": "the job's output folder",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("litdex").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("litdex").getOrCreate()
    try:
        _validate_inputs(spark, args)
        args.run(spark, args)
    except FileNotFoundError as error:
        print(f"litdex: {error}", file=sys.stderr)
        return 1
    return 0


def _validate_inputs(spark: SparkSession, args: Namespace) -> None:
    """Fail fast, before any stage runs, if a required input path is missing."""
    options = vars(args) | (
        {"dump": None} if getattr(args, "search_only", False) else {}
    )
    for name in ("dump", "records", "documents", "genres", "stop_words", "queries"):
        if options.get(name) and not FileSystemPath(spark, options[name]).has_matches():
            raise FileNotFoundError(f"There is nothing at {options[name]}.")


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a dump's pending files into one page table."""
    loading.load_dump(spark, args.dump, args.output, max_files=args.max_files)


def _extract_documents(spark: SparkSession, args: Namespace) -> None:
    """Write one document per book and writer in a dump."""
    genres = WordList.read(spark, args.genres)
    stop_words = WordList.read(spark, args.stop_words)
    extraction.write_documents(
        spark, args.dump, genres, stop_words, args.output, args.rules
    )


def _extract_files(spark: SparkSession, args: Namespace) -> None:
    """Write one text file per book and writer in a dump, named after the page title."""
    genres = WordList.read(spark, args.genres)
    stop_words = WordList.read(spark, args.stop_words)
    extraction.write_text_files(
        spark, args.dump, genres, stop_words, args.output, args.rules
    )


def _extract_records(spark: SparkSession, args: Namespace) -> None:
    """Write a dump's books, with their authors' countries, as a record file."""
    extraction.write_record_file(spark, args.dump, args.output, args.rules)


def _index_records(spark: SparkSession, args: Namespace) -> None:
    """Build the fielded index from record files."""
    records = assign_ordered_ids(
        read_record_files(spark, args.records), ["record_text"], "record_id"
    )
    validation.check_records(records, f"{args.index}/_report")
    indexing.build_record_index(
        records,
        WordList.read(spark, args.stop_words),
        args.index,
        trigrams=args.trigrams,
    )


def _index_documents(spark: SparkSession, args: Namespace) -> None:
    """Build the abstract and writer index from exported documents or from document files."""
    indexing.index_saved_documents(
        spark, args.documents, args.index, term_rule=args.terms, trigrams=args.trigrams
    )


def _search(spark: SparkSession, args: Namespace) -> None:
    """Run a batch's queries for one search mode against a saved index and write the results."""
    searching.run_searches(
        read_queries(spark, args.queries), args.mode, args.index, args.output
    )


def _search_single_query(spark: SparkSession, args: Namespace) -> None:
    """Run a single query against a saved index and print the top results."""
    query = spark.createDataFrame(
        [(1, args.mode, args.field, args.text)], SCHEMAS["search_queries"]
    )
    hits = searching.SEARCH_MODES[args.mode].answer(query, args.index).drop("query_id")
    hits.orderBy("rank" if "rank" in hits.columns else hits.columns[0]).show(
        args.limit, truncate=False
    )


def _run_fielded_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Extract records from a dump, index them and run the fielded queries."""
    paths = args.stop_words, args.queries, args.output
    chains.run_fielded_pipeline(spark, args.dump, *paths, search_only=args.search_only)


def _run_abstract_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Extract documents from a dump, index them and run the plain queries."""
    chains.run_abstract_pipeline(
        spark, args.dump, args.genres, args.stop_words, args.queries, args.output
    )


def _status(spark: SparkSession, args: Namespace) -> None:
    """Print an output's metrics, current directories and expirable directories as JSON."""
    print(json.dumps(Store(spark, args.output).status(), indent=2))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the directories that incremental updates have added to an output."""
    Store(spark, args.output).compact()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="litdex",
        description="Extract, index and search the books of an encyclopedia dump.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *path_options: str,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}",
                required=True,
                metavar="PATH",
                help=_LOCATION_HELP[option],
            )
        return subparser

    add_command("load", _load, "dump", "output").add_argument(
        "--max-files", type=int, help="stop after so many files"
    )
    for extract_parser in (
        add_command(
            "extract-documents",
            _extract_documents,
            "dump",
            "genres",
            "stop-words",
            "output",
        ),
        add_command(
            "extract-files", _extract_files, "dump", "genres", "stop-words", "output"
        ),
        add_command("extract-records", _extract_records, "dump", "output"),
    ):
        extract_parser.add_argument(
            "--careful",
            dest="rules",
            action="store_const",
            const=STRICT_RULES,
            default=DEFAULT_RULES,
            help="match infobox names and genres whole, and read values across links and templates",
        )
    records_parser = add_command(
        "index-records", _index_records, "records", "stop-words", "index"
    )
    documents_parser = add_command(
        "index-documents", _index_documents, "documents", "index"
    )
    for index_parser in (records_parser, documents_parser):
        index_parser.add_argument(
            "--trigrams",
            action="store_true",
            help="also save what speeds up wildcard searches",
        )
    documents_parser.add_argument(
        "--terms",
        choices=indexing.TERM_RULES,
        default="plain",
        help="how texts are cut into terms; default: plain",
    )

    search_parser = add_command("search", _search, "index", "queries", "output")
    ask_parser = add_command("ask", _search_single_query, "index")
    for query_parser in (search_parser, ask_parser):
        query_parser.add_argument(
            "--mode",
            choices=searching.SEARCH_MODES,
            default="fielded",
            help="default: fielded",
        )
    ask_parser.add_argument(
        "--field",
        choices=FIELDS,
        default="kw",
        help="the field of a one-field search; default: kw",
    )
    ask_parser.add_argument(
        "--limit", type=int, default=20, help="how many results to print; default: 20"
    )
    ask_parser.add_argument("text", help="the search as typed")

    fielded_parser = add_command(
        "fielded-chain",
        _run_fielded_pipeline,
        "dump",
        "stop-words",
        "queries",
        "output",
    )
    fielded_parser.add_argument(
        "--search-only", action="store_true", help="search the index of an earlier run"
    )
    add_command(
        "abstract-chain",
        _run_abstract_pipeline,
        "dump",
        "genres",
        "stop-words",
        "queries",
        "output",
    )
    add_command("status", _status, "output")
    add_command("compact", _compact, "output")
    return parser
