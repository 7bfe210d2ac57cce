"""Split XML dump files into ``<page>`` elements, and write elements as dump files.

The splittable text source splits a file at every ``<page``, so many tasks can read one file in parallel.
In a published dump, markup inside text is escaped, so each chunk holds exactly one element.
A false split is one inside a longer tag name, a comment, a CDATA section or a processing
instruction. It always produces a malformed element, which ``is_possible_false_split`` detects.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    base64,
    coalesce,
    col,
    concat,
    left,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    rtrim,
    split,
    substr,
    try_element_at,
    try_to_binary,
    when,
    xxhash64,
)

from litdex.functions.text import all_matches

XML_WHITESPACE = " \t\r\n"
XML_MISC_PATTERN = rf"(?:[{XML_WHITESPACE}]++|<!--.*?-->|<\?.*?\?>)*+"
DOCTYPE_PATTERN = r"<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*+)?>"
PROLOG_PATTERN = rf"{XML_MISC_PATTERN}(?:{DOCTYPE_PATTERN}{XML_MISC_PATTERN})?"

PAGE_START_TAG = "<page"
ENTITY_OPENER = "<!ENTITY"
CDATA_OPENER = "<![CDATA["
SECTION_DELIMITERS = {CDATA_OPENER: "]]>", "<!--": "-->", "<?": "?>"}
CHUNK_KEY = ("source_file", "digest")

_SECTION_PATTERN = "|".join(
    rf"{re.escape(opener)}.*?(?:{re.escape(closer)}|\z)"
    for opener, closer in SECTION_DELIMITERS.items()
)
_THROUGH_END_TAG_PATTERN = (
    rf"\A(?:[^<]++|{_SECTION_PATTERN}|<(?!/page\s*+>))*+(?:</page\s*+>)?"
)
_DUMP_WRAPPER_PATTERN = (
    rf"(?s)\A\ufeff?{PROLOG_PATTERN}(?:<mediawiki\b[^>]*+>{XML_MISC_PATTERN}(?:<siteinfo>.*</siteinfo>{XML_MISC_PATTERN})?)?"
    rf"(?:</mediawiki\s*+>{XML_MISC_PATTERN})?\z"
)
_BASE64_ENVELOPE_PREFIX = '<page litdex-base64="'


def write_dump(elements: DataFrame, path: str) -> str:
    """Write ``(dump_file, page_xml)`` rows to ``path`` as text partitioned by ``dump_file``, and return the path.

    Elements are written consecutively, as in a regular dump. An element that is not clearly delimited
    by its own tags is wrapped in a Base64 envelope, so that it round-trips as a single element.
    """
    xml = col("page_xml")
    is_self_delimiting = xml.rlike(
        r"\A<page[\s>](?:[^<]++|<(?![!?]|/?page))++(?:</page>|(?<=>))\z"
    )
    encoded = concat(lit(_BASE64_ENVELOPE_PREFIX), base64(xml), lit('"/>'))
    elements.select(
        "dump_file", when(is_self_delimiting, xml).otherwise(encoded)
    ).write.partitionBy("dump_file").text(path)
    return path


def read_chunks(spark: SparkSession, dump: str | list[str]) -> DataFrame:
    """Read plain or compressed files or directories into ``(source_file, digest, block, chunk)`` rows."""
    return spark.read.text(
        dump, lineSep=PAGE_START_TAG, recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("source_file"),
        xxhash64("value").alias("digest"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("chunk"),
    )


def split_elements(chunks: DataFrame) -> DataFrame:
    """Explode each ``chunk`` into one ``raw_xml`` row per element.

    Any content between two pages, other than the dump wrapper, also counts as an element. A start
    tag always begins a new element, so a truncated page does not absorb the next one.

    A wrapper that declares entities produces a row with a ``doctype`` and a null ``raw_xml``. The
    ``doctype`` holds the declaration if it is at the start of the file, and is empty if it appears
    between pages, where XML does not allow one.
    """
    chunk, raw_xml = col("chunk"), col("raw_xml")
    fragments = all_matches(
        concat(lit(PAGE_START_TAG), rtrim(chunk, lit(XML_WHITESPACE))),
        f"{_THROUGH_END_TAG_PATTERN}|.+",
    )
    fragments = when(chunk.rlike(_DUMP_WRAPPER_PATTERN), array(chunk)).otherwise(
        fragments
    )
    elements = chunks.select("*", posexplode(fragments).alias("place", "raw_xml"))

    is_wrapper = raw_xml.rlike(_DUMP_WRAPPER_PATTERN)
    doctype = when(
        col("place") == 0,
        regexp_extract(
            raw_xml, rf"(?s)\A\ufeff?{XML_MISC_PATTERN}({DOCTYPE_PATTERN})", 1
        ),
    ).otherwise("")
    decoded = when(
        raw_xml.startswith(_BASE64_ENVELOPE_PREFIX),
        try_to_binary(split(raw_xml, '"')[1], lit("base64")),
    ).cast("string")
    output_columns = {
        "doctype": when(is_wrapper, doctype),
        "raw_xml": when(~is_wrapper, coalesce(decoded, raw_xml)),
    }
    return (
        elements.where(~is_wrapper | raw_xml.contains(ENTITY_OPENER))
        .withColumns(output_columns)
        .drop("chunk", "block", "place")
    )


def is_possible_false_split(raw_xml: Column) -> Column:
    """Return whether an element ends inside an unclosed section or starts with a longer tag name."""
    return find_unclosed_section(raw_xml).isNotNull() | (
        raw_xml.startswith(PAGE_START_TAG)
        & is_longer_name(substr(raw_xml, lit(len(PAGE_START_TAG) + 1)))
    )


def is_longer_name(chunk: Column) -> Column:
    """Return whether the split before ``chunk`` falls inside a longer tag name, such as ``<pages>``."""
    return ~left(chunk, lit(1)).isin(*XML_WHITESPACE, ">", "/")


def find_unclosed_section(text: Column) -> Column:
    """Return the opening delimiter of the section that is still open at the end of ``text``, or null."""
    last_section = try_element_at(
        all_matches(concat(text, lit(" ")), _SECTION_PATTERN), lit(-1)
    )
    opener = regexp_extract(
        last_section, rf"(?s)\A({'|'.join(map(re.escape, SECTION_DELIMITERS))}).* \z", 1
    )
    return when(text.contains("<!") | text.contains("<?"), nullif(opener, lit("")))
