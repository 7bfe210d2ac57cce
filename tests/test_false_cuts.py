"""Test XML comments, CDATA sections and processing instructions that span page tags. All data is synthetic."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import concat, lit, regexp_extract

from litdex.operators.scans import prefix_scan
from litdex.sources import xml_dump, xml_stretches
from litdex.sources.xml_elements import write_dump
from tests.brute_force.dumps import parse
from tests.support import assert_same_rows, measure_shuffle_rows, settings

# Maps each opening delimiter to text that contains its closing delimiter and is valid on its own.
XML_SECTIONS_BY_OPENER = {
    "<!--": "a --> b",
    "<?": "a ?> b",
    "<![CDATA[": "<![CDATA[a]]>",
}


def page(page_id, text="x"):
    return f"<page><id>{page_id}</id><revision><text>{text}</text></revision></page>"


def assert_elements_parsed_independently(spark, dump_dir, elements_by_file):
    """Assert that each element is accepted or quarantined exactly as it would be if parsed in isolation."""
    for name, elements in elements_by_file.items():
        (dump_dir / f"{name}.xml").write_text(
            "<mediawiki>\n" + "\n".join(elements) + "\n</mediawiki>\n"
        )
    name = regexp_extract("source_file", r"(\w+)\.xml", 1)
    actual_df = xml_dump.read_dump(spark, str(dump_dir)).select(
        name, "page_id", "wikitext", "raw_xml"
    )
    expected = [
        (
            (name, parsed.page_id, parsed.wikitext, None)
            if (parsed := parse(element))
            else (name, None, None, element)
        )
        for name, elements in elements_by_file.items()
        for element in elements
    ]
    rows = [
        row if row.raw_xml is None else (row[0], None, None, row.raw_xml)
        for row in actual_df.collect()
    ]
    assert_same_rows(rows, expected)


def test_unclosed_section_does_not_affect_adjacent_pages(spark, tmp_path):
    files = {}
    for i, (opener, closing_text) in enumerate(XML_SECTIONS_BY_OPENER.items()):
        unclosed = page(1, f"a {opener} b")
        truncated = f"<page><id>1</id><revision><text>{opener} b"
        files[f"whole{i}"] = [
            unclosed,
            page(2),
            page(3),
            page(4, closing_text),
            page(5),
        ]
        files[f"next{i}"] = [unclosed, page(2, closing_text), page(3)]
        files[f"cut{i}"] = [truncated, page(2), page(3, closing_text)]
        files[f"bare{i}"] = [truncated, page(2), page(3, "--> ?> ]]>"), page(4)]
        files[f"both{i}"] = [
            truncated,
            page(2),
            "<page><id>3</id><revision><text>--> ?> ]]>",
            page(4),
        ]
        files[f"early{i}"] = [
            f"<page><id>1</id>{opener} b",
            page(2, closing_text),
            page(3),
        ]
    files["quoted"] = [
        page(1).replace("<revision>", "<!-- <page><title>old</title> --><revision>"),
        page(2),
    ]
    files["between"] = [
        page(1, "<!--"),
        page(2, f"<![CDATA[{page(9)}]]>"),
        page(3, "-->"),
    ]
    files["injected"] = [
        page(
            1, "<![CDATA[</text></revision></page><page><id>9</id><revision><text>]]>"
        ),
        page(2),
    ]
    assert_elements_parsed_independently(spark, tmp_path, files)


def test_sections_are_tracked_across_input_splits(spark, tmp_path, either_plan):
    rng = random.Random(1)
    texts = [
        "x",
        "x",
        "<!--",
        "<?",
        "<![CDATA[",
        *XML_SECTIONS_BY_OPENER.values(),
        "<![CDATA[<page>]]>",
    ]
    texts += [
        "<?x <page ?>a<!-- <page> -->",
        f"<![CDATA[{page(7)}\n{page(7)}\n]]>",
        f"<!-- {page(8)} -->",
    ]
    elements = [page(rng.randint(1, 9), rng.choice(texts)) for _ in range(400)]
    elements += [page(10, "<![CDATA[" + page(11) * 300 + "]]>"), page(12)]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "9001",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert_elements_parsed_independently(
            spark, tmp_path, {"mixed": elements, "plain": [page(7), page(7)]}
        )


def test_oversized_span_stays_split_without_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(xml_stretches, "MAX_STRETCH_BYTES", 200)
    elements = [
        "<page><id>1</id><!--",
        *map(page, range(2, 9)),
        "<page>--></page>",
        page(9),
    ]
    assert_elements_parsed_independently(spark, tmp_path, {"long": elements})


def test_typical_dump_is_read_in_one_pass_without_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(xml_dump, "find_stretches", None)
    (tmp_path / "dump.xml").write_text(
        page(1, "&lt;!-- <!-- fine -->") + page(2, "a & b") + "<page><id>3"
    )
    elements, n_shuffled = measure_shuffle_rows(
        spark, lambda: xml_dump.read_dump(spark, str(tmp_path)).collect()
    )
    assert (len(elements), n_shuffled) == (3, 0)


def test_expands_internal_entities_but_quarantines_external_entities_and_xml_bombs(
    spark, tmp_path
):
    (tmp_path / "outside.txt").write_text("not to be read")
    entity_bomb = "".join(f'<!ENTITY e{n + 1} "&e{n};&e{n};">' for n in range(40))
    elements = [
        '<!DOCTYPE page [<!ENTITY a "Ann &b;"><!ENTITY b "&amp;amp; Bo">]>'
        + page(1, "&a;<![CDATA[&a;]]>"),
        f'<!DOCTYPE page [<!ENTITY a SYSTEM "{tmp_path}/outside.txt">]>'
        + page(2, "&a;"),
        f'<!DOCTYPE page [<!ENTITY e0 "{"x" * 1000}">{entity_bomb}]>'
        + page(3, "&e40;"),
    ]
    input_df = spark.createDataFrame(
        [("f", element) for element in elements], ["dump_file", "page_xml"]
    )
    actual_df = xml_dump.read_dump(
        spark, write_dump(input_df, str(tmp_path / "dump"))
    ).select("wikitext", "raw_xml")
    assert_same_rows(
        actual_df, [("Ann &amp; Bo&a;", None), (None, elements[1]), (None, elements[2])]
    )


def test_prolog_entities_apply_to_all_pages_of_their_file_only(
    spark, tmp_path, either_plan
):
    def build_doctype(value):
        return f'<!DOCTYPE mediawiki [<!ENTITY a "{value}"><!ENTITY far SYSTEM "{tmp_path}/bare.xml">]>'

    pages = [page(page_id, "&a; &amp;a;") for page_id in range(200)]
    malformed = [page(900, "&unknown;"), page(901, "&far;"), page(902, "&a; & b")]
    files = {
        "long": f'<?xml version="1.0"?>\n{build_doctype("Ann")}\n<mediawiki>{"".join(malformed + pages)}</mediawiki>',
        "single": build_doctype("Bo") + page(300, "&a;"),
        "bare": page(400, "&a;") + page(401),
        "ambiguous": build_doctype("Cy")
        + page(500, "&a;")
        + build_doctype("Di")
        + page(501, "&a;")
        + page(502),
    }
    for name, text in files.items():
        (tmp_path / f"{name}.xml").write_text(text)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4001",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        rows = (
            xml_dump.read_dump(spark, str(tmp_path))
            .select("page_id", "wikitext", "raw_xml")
            .collect()
        )
    expected_valid = [
        *((page_id, "Ann &a;") for page_id in range(200)),
        (300, "Bo"),
        (401, "x"),
        (502, "x"),
    ]
    assert_same_rows([row[:2] for row in rows if row.raw_xml is None], expected_valid)
    assert sorted(row.raw_xml for row in rows if row.raw_xml) == [
        *(page(n, "&a;") for n in (400, 500, 501)),
        *malformed,
    ]


@pytest.mark.parametrize("last_step", [100, 40_000])
def test_prefix_scan_preserves_value_order(spark, last_step):
    rng = random.Random(last_step)
    rows = []
    expected = []
    for key in "ab":
        steps = sorted(
            {0, last_step, *rng.choices(range(last_step), k=300), *range(90)}
        )
        values = rng.choices("xyz", k=len(steps))
        rows += [(key, step, value) for step, value in zip(steps, values)]
        expected += [
            (key, step, prefix)
            for step, prefix in zip(steps, accumulate(values, initial=""))
        ]
    input_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), ["key", "step", "value"]
    )
    actual_df = prefix_scan(
        input_df, ["key"], last_step, lambda left, right: concat(left, right), lit("")
    )
    assert_same_rows(actual_df.drop("value"), expected)
