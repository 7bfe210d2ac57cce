"""Tests for reading and writing dumps, record files and document files. All data, valid or malformed, is synthetic."""

import bz2

import pytest
from pyspark.sql.functions import spark_partition_id

from litdex.operators.documents import build_documents
from litdex.operators.ranking import assign_ordered_ids
from litdex.operators.word_lists import WordList
from litdex.queries.inputs import Inputs
from litdex.sources.document_files import (
    format_documents,
    parse_documents,
    read_document_folder,
)
from litdex.sources.record_files import (
    RECORD_FIELDS,
    parse_records,
    read_record_files,
    write_records,
)
from litdex.sources.store import Store
from litdex.sources.xml_dump import ingest_pages, read_quarantine
from litdex.sources.xml_elements import read_chunks, split_elements
from tests.brute_force import dumps as by_hand
from tests.support import assert_same_rows, get_physical_plan, settings

DUMP_HEADER = '<?xml version="1.0"?>\n<mediawiki version="0.11">\n  <siteinfo>\n<name>Test</name>\n</siteinfo>\n  '
DUMP_FOOTER = "\n</mediawiki>\n"
SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "20011"}


def page(page_id):
    return f"<page><id>{page_id}</id><revision><text>x</text></revision></page>"


def ingest_dump(spark, dump_path, output_path):
    with Store(spark, str(output_path)).replace() as commit:
        pages_df = ingest_pages(commit, dump_path)
    return pages_df, read_quarantine(commit)


def test_dump_ingestion_is_independent_of_input_splits(spark, sample, tmp_path):
    elements = [element.page_xml for element in sample.dump_xml]
    (tmp_path / "dump.xml").write_bytes(
        (DUMP_HEADER + "\n  ".join(elements) + DUMP_FOOTER).encode()
    )
    with settings(spark, SMALL_SPLIT_CONF):
        pages_df, quarantine_df = ingest_dump(
            spark, str(tmp_path / "dump.xml"), tmp_path / "out"
        )
    assert_same_rows(pages_df, by_hand.read_pages_xml(sample))
    assert sorted(row.raw_xml for row in quarantine_df.collect()) == sorted(
        e for e in elements if not by_hand.parse(e)
    )


def test_malformed_elements_do_not_affect_adjacent_pages(spark, tmp_path):
    elements = [
        page(1),
        "<page><id>2</id><revis",
        page(3),
        "stray text",
        page(4),
        page("x"),
        "<page><id>5</id></page>",
    ]
    (tmp_path / "dump.xml.bz2").write_bytes(
        bz2.compress((DUMP_HEADER + "\n".join([*elements, "<page><id>"])).encode())
    )
    pages_df, quarantine_df = ingest_dump(
        spark, str(tmp_path / "dump.xml.bz2"), tmp_path / "out"
    )
    assert_same_rows(pages_df.select("page_id"), [(1,), (3,), (4,)])
    expected_counts = {
        "not well-formed": 2,
        "not a page element": 1,
        "bad or missing id": 1,
        "no revision": 1,
    }
    assert_same_rows(quarantine_df.groupBy("problem").count(), expected_counts.items())


@pytest.mark.parametrize("split_bytes", ["128m", "97"])
def test_splitting_ignores_page_tags_in_comments_cdata_and_processing_instructions(
    spark, tmp_path, split_bytes
):
    cdata_text = f"<!-- {page(90)}{page(91)} --> <page>"
    elements = [
        page(1).replace("<page>", '<page a="1">'),
        "<page><id>2</id><revis",
        page(3).replace("<page>", '<page\na="1">'),
        page(4).replace(">x<", f"><![CDATA[{cdata_text}]]><"),
        page(5).replace("<id>", "<!-- </page> <page> --><pages/><?note <page ?><id>"),
        page(6).replace(">x<", "><!-- never closed<"),
        page(7),
        "<!DOCTYPE page>" + page(8).replace("<id>", "<!-- closed --><id>"),
        f"<!-- {page(92)}\n{page(93)} -->",
        page(9).replace(">x<", "><![CDATA[never closed<"),
        page(10),
    ]
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump/odd.xml").write_text(
        DUMP_HEADER + "\n".join(elements) + DUMP_FOOTER
    )
    (tmp_path / "dump/plain.xml").write_text(page(11) + page(12))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        pages_df, quarantine_df = ingest_dump(
            spark, str(tmp_path / "dump"), tmp_path / "out"
        )
    expected = [
        (page_id, cdata_text if page_id == 4 else "x")
        for page_id in (1, 3, 4, 5, 7, 8, 10, 11, 12)
    ]
    assert_same_rows(pages_df.select("page_id", "wikitext"), expected)
    assert_same_rows(
        quarantine_df.select("raw_xml"), zip([elements[1], elements[5], elements[9]])
    )


def test_pages_with_attributes_are_read_in_parallel_without_shuffle(spark, tmp_path):
    (tmp_path / "dump.xml").write_text(
        "".join(page(n).replace("<page>", '<page a="1">') for n in range(2_000))
    )
    with settings(spark, SMALL_SPLIT_CONF):
        elements_df = split_elements(read_chunks(spark, str(tmp_path / "dump.xml")))
        partition_sizes = [
            row["count"]
            for row in elements_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 2_000
        and max(partition_sizes) < 400
        and "Exchange" not in get_physical_plan(elements_df)
    )


def test_page_with_many_xml_entities_is_not_truncated(spark, tmp_path):
    (tmp_path / "dump.xml").write_text(
        page(1).replace(">x<", f">{'&lt;b&gt; ' * 100_000}end<")
    )
    pages_df, _ = ingest_dump(spark, str(tmp_path / "dump.xml"), tmp_path / "out")
    assert pages_df.first().wikitext == "<b> " * 100_000 + "end"


def test_every_element_is_parsed_or_quarantined_with_raw_xml(spark, odd, tmp_path):
    pages_df, quarantine_df = ingest_dump(
        spark, Inputs(spark, odd.folder).dump(), tmp_path
    )
    malformed_rows = [
        (element.page_xml,)
        for element in odd.dump_xml
        if not by_hand.parse(element.page_xml)
    ]
    assert_same_rows(quarantine_df.select("raw_xml"), malformed_rows)
    assert pages_df.count() + len(malformed_rows) == len(odd.dump_xml)


def test_records_write_read_round_trip(spark, tmp_path):
    books = [(f"$ {n}", "a\rb", "", " é\t海", "$", "x" * n, "None") for n in range(400)]
    write_records(
        spark.createDataFrame(
            [*books, ("two\nlines", *[None] * 6)], RECORD_FIELDS
        ).coalesce(1),
        str(tmp_path / "r"),
    )
    with settings(spark, SMALL_SPLIT_CONF):
        records_df = parse_records(read_record_files(spark, str(tmp_path / "r")))
        assert_same_rows(
            records_df.select(*RECORD_FIELDS), [*books, ("two lines", *["none"] * 6)]
        )


def test_reads_empty_records_and_unterminated_last_line(spark, tmp_path):
    (tmp_path / "records.txt").write_text(
        "$\ntitle\tA\n$\n$\n$\ntitle\tB\nauthor\t$\n$"
    )
    expected_texts = ["", "title\tA", "", "", "title\tB\nauthor\t$"]
    assert_same_rows(read_record_files(spark, str(tmp_path)), zip(expected_texts))


def test_read_document_folder_returns_one_row_per_file(spark, tmp_path):
    files = [
        ("books", "A + B 100%.txt", "book\ntitle A + B\n"),
        ("writers", "Bo.txt", "writer\nname Bo\n"),
    ]
    for folder, name, content in files:
        (tmp_path / folder).mkdir()
        (tmp_path / folder / name).write_text(content)
    assert_same_rows(read_document_folder(spark, str(tmp_path)), files)


def test_documents_format_parse_round_trip(spark):
    pages = [
        (
            1,
            1,
            "Sea/Salt",
            "{{Infobox book|author=[[Bo]]|pages=12}}'''S''' is the sea, the Sea.\n== Plot ==",
        ),
        (2, 1, "Bo", "'''Bo''' was a Norlandic poet."),
    ]
    stop_words = WordList(spark.createDataFrame([("the",), ("is",)]))
    documents_df = build_documents(
        spark.createDataFrame(pages, ["page_id", "revision_id", "title", "wikitext"]),
        stop_words,
        stop_words,
    )
    files_df = assign_ordered_ids(
        format_documents(documents_df), ["file_name"], "file_id"
    )
    assert_same_rows(
        parse_documents(files_df).select(
            "file_name",
            "kind",
            "title",
            "author",
            "page_count",
            "abstract",
            "nationality",
        ),
        [
            ("SeaSalt.txt", "book", "Sea/Salt", "Bo", 12, "sea Sea", None),
            ("Bo.txt", "writer", "Bo", None, None, None, "Norlandic"),
        ],
    )
