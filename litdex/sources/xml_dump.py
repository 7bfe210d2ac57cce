"""Parse each ``<page>`` element of an XML dump independently, so a malformed element does not affect the others."""

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    from_xml,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from litdex.functions.text import delete_matches, empty_to_null, first_match
from litdex.operators.joins import skew_join
from litdex.operators.sieves import split_by_keys
from litdex.shipping import ship_package
from litdex.sources.scratch import materialize, materialize_with_metric
from litdex.sources.store import Commit, Snapshot, Table
from litdex.sources.xml_elements import (
    CHUNK_KEY,
    DOCTYPE_PATTERN,
    ENTITY_OPENER,
    XML_MISC_PATTERN,
    PROLOG_PATTERN,
    PAGE_START_TAG,
    XML_WHITESPACE,
    is_possible_false_split,
    read_chunks,
    split_elements,
)
from litdex.sources.xml_stretches import find_stretches

PAGE_SCHEMA = "struct<title: string, id: string, revision: struct<id: string, timestamp: string, text: string>>"
PAGE_COLUMNS = ("page_id", "title", "revision_id", "revised_at", "wikitext")
QUARANTINE_TABLE = Table("quarantine")

_MALFORMED_PROBLEM = "not well-formed"
_PARSER_OPTIONS = {
    "columnNameOfCorruptRecord": "damaged",
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
}


def read_dump(spark: SparkSession, dump: str | list[str]) -> DataFrame:
    """Return every element in the dump, parsed by ``parse_elements``, with its ``source_file``.

    A published dump is scanned once. A file is read again only if its invalid elements require it,
    and only the affected elements are replaced.
    """
    maybe_false_split = is_possible_false_split(col("raw_xml"))
    declares_entities = isnotnull("doctype") | col("raw_xml").contains(ENTITY_OPENER)
    parsed = parse_elements(split_elements(read_chunks(spark, dump)))
    elements, n_repair_candidates = materialize_with_metric(
        parsed, count_if(maybe_false_split | declares_entities)
    )
    if n_repair_candidates:
        # Safe to collect: these are a subset of the paths Spark already listed to plan the scan.
        if files := [
            file
            for (file,) in elements.where(maybe_false_split)
            .select("source_file")
            .distinct()
            .collect()
        ]:
            elements = _repair_false_splits(
                elements, read_chunks(spark, dump).where(col("source_file").isin(files))
            )
        if not elements.where(declares_entities).isEmpty():
            elements = _expand_entities(elements)
    return elements.drop("digest", "doctype")


def parse_elements(elements: DataFrame, xml_column: str = "raw_xml") -> DataFrame:
    """Add the page columns and a ``problem`` column. Valid elements have null ``problem`` and ``raw_xml``."""
    raw_xml = col(xml_column)
    parsed = elements.withColumn(
        "parsed",
        from_xml(
            _prepare_for_parser(raw_xml),
            f"page array<{PAGE_SCHEMA}>, damaged string",
            _PARSER_OPTIONS,
        ),
    )
    is_malformed = (
        isnotnull("parsed.damaged")
        | raw_xml.contains(chr(0xFFFE))
        | raw_xml.contains(chr(0xFFFF))
    )
    page = get("parsed.page", 0)
    page_id = _parse_integer(page["id"])
    revision = page["revision"]
    is_single_page = (
        array_size("parsed.page").eqNullSafe(1)
        & raw_xml.rlike(rf"(?s)\A{PROLOG_PATTERN}<page[\s>]")
        & raw_xml.rlike(rf"(?s)</page\s*>{XML_MISC_PATTERN}\z")
    )
    validated = parsed.select(
        *elements.columns,
        when(is_malformed, _MALFORMED_PROBLEM)
        .when(~is_single_page, "not a page element")
        .when(page_id.isNull(), "bad or missing id")
        .when(revision.isNull(), "no revision")
        .alias("problem"),
        page_id.alias("page_id"),
        _parse_text(page["title"]).alias("title"),
        _parse_integer(revision["id"]).alias("revision_id"),
        _parse_timestamp(revision["timestamp"]).alias("revised_at"),
        _parse_text(revision["text"]).alias("wikitext"),
    )
    return validated.withColumn("raw_xml", when(isnotnull("problem"), col("raw_xml")))


def ingest_pages(commit: Commit, dump: str | list[str]) -> DataFrame:
    """Parse the dump, quarantine invalid elements in ``commit``, and return the valid pages."""
    elements = read_dump(commit.spark, dump)
    commit.write(
        QUARANTINE_TABLE,
        elements.where(isnotnull("problem")).select(
            "source_file", "problem", "raw_xml"
        ),
    )
    return elements.where(isnull("problem")).select(*PAGE_COLUMNS)


def read_quarantine(output: Snapshot) -> DataFrame:
    """Return ``(source_file, problem, raw_xml)`` for the elements that a job quarantined."""
    return output.read(QUARANTINE_TABLE)


def _repair_false_splits(elements: DataFrame, chunks: DataFrame) -> DataFrame:
    """Parse each stretch joined. It stays cut if that is not well-formed and would cost a valid page."""
    stretch_chunks = find_stretches(chunks)
    stretch_key = ("source_file", "owner")
    sorted_chunks = sort_array(collect_list(struct("position", "chunk")))
    merged = stretch_chunks.groupBy(*stretch_key).agg(
        array_join(sorted_chunks["chunk"], PAGE_START_TAG).alias("chunk")
    )
    candidates = parse_elements(
        split_elements(stretch_chunks.unionByName(merged, allowMissingColumns=True))
    )

    def any_in_stretch(condition: Column) -> Column:
        return count_if(condition).over(Window.partitionBy(*stretch_key)) > 0

    is_merged = isnull("position")
    problem = col("problem")
    is_valid_inner_page = (col("position") > col("owner")) & problem.isNull()
    keep_split = any_in_stretch(
        is_merged & (problem == _MALFORMED_PROBLEM)
    ) & any_in_stretch(is_valid_inner_page)
    replacements = candidates.withColumn("stays_cut", keep_split).where(
        is_merged != col("stays_cut")
    )
    _, unaffected = split_by_keys(
        elements, stretch_chunks.select(*CHUNK_KEY).distinct()
    )
    return unaffected.unionByName(materialize(replacements.select(*elements.columns)))


def _expand_entities(elements: DataFrame) -> DataFrame:
    """Reparse invalid elements after using Expat to expand the entities declared in the element or its file.

    Expat never fetches external entities and aborts on excessive entity expansion. A file that
    redeclares entities between pages is ambiguous, so all of its file-level declarations are ignored.
    """

    def expand_document(document: str) -> str | None:
        try:
            return (
                ElementTree.canonicalize(document)
                if ENTITY_OPENER in document
                else None
            )
        except ElementTree.ParseError:
            return None

    @arrow_udf("string")
    def expand_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(expand_document, batch.to_pylist()), pa.string())

    ship_package(elements.sparkSession)
    doctypes = (
        elements.where(isnotnull("doctype"))
        .groupBy("source_file")
        .agg(F.min("doctype").alias("doctype"))
    )
    invalid_elements = elements.where(isnotnull("raw_xml")).select(
        *CHUNK_KEY, "raw_xml"
    )
    expanded = skew_join(
        invalid_elements, doctypes, ["source_file"], "left"
    ).withColumn(
        "expanded",
        coalesce(expand_batch(concat_ws("", "doctype", "raw_xml")), "raw_xml"),
    )
    reparsed = materialize(
        parse_elements(expanded, "expanded").drop("expanded", "doctype")
    )
    return elements.where(isnull("problem")).drop("doctype").unionByName(reparsed)


def _prepare_for_parser(raw_xml: Column) -> Column:
    """Rewrite an element to work around two lenient behaviours of Spark's XML parser.

    The parser stops at the end of the root element, so an outer root is added to make it read the
    whole input. It also treats ``<ID>`` as ``<id>``, so tag names that differ only in case are
    doubled (``<IDID>``), except inside CDATA. Any DOCTYPE is stripped, so no entity is ever fetched.
    """
    tag_pattern = r"(?:page|title|id|revision|timestamp|text)(?=[\s/>])"
    body = regexp_replace(
        raw_xml,
        rf"(?s)(<!\[CDATA\[.*?(?:\]\]>|\z))|(</?)(?!{tag_pattern})((?i){tag_pattern})",
        "$1$2$3$3",
    )
    body = when(raw_xml.rlike("<[a-z]*+[A-Z]"), body).otherwise(raw_xml)
    stripped = regexp_replace(
        delete_matches(body, r"\A<\?xml\s.*?\?>"),
        rf"(?s)\A({XML_MISC_PATTERN}){DOCTYPE_PATTERN}",
        "$1",
    )
    return concat(
        lit("<dump>"),
        when(raw_xml.startswith("<page"), body).otherwise(stripped),
        lit("</dump>"),
    )


def _strip_xml_whitespace(value: Column) -> Column:
    return btrim(value, lit(XML_WHITESPACE))


def _parse_text(value: Column) -> Column:
    return empty_to_null(_strip_xml_whitespace(value))


def _parse_integer(value: Column) -> Column:
    return first_match(_strip_xml_whitespace(value), r"\A[+-]?[0-9]+\z").try_cast(
        "bigint"
    )


def _parse_timestamp(value: Column) -> Column:
    """Parse ISO 8601. Values without an offset or a time are read as UTC, regardless of the session time zone."""
    iso_string = first_match(
        _strip_xml_whitespace(value),
        r"\A\d{4}-\d\d-\d\d(?:[T ][\d:.]+(?:Z|[+-][\d:]+)?)?\z",
    )
    with_time = regexp_replace(iso_string, r"\A[\d-]+\z", "$0T00:00")
    return regexp_replace(with_time, r"[T ][\d:.]+\z", "$0Z").try_cast("timestamp")
