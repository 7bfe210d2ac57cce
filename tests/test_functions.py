"""Tests for column expressions, using explicit examples and synthetic malformed markup."""

import time

import pytest
from pyspark.sql.functions import array, concat_ws, lit, struct

from litdex.functions import arrays, markup, normalise, sections, text
from litdex.functions.facts import (
    STRICT_RULES,
    DEFAULT_RULES,
    describes_writer,
    sentence_genre,
)
from litdex.functions.infobox import LookupOptions, may_hold_box, parse_infobox
from litdex.queries.pages import careful_book_fields
from tests.brute_force import pages as by_hand
from tests.columns import assert_query_columns
from tests.odd_tables import NO_BREAK, EdgeCaseRowGenerator
from tests.support import evaluate_column_function


def make_value_lookup(name, **options):
    return lambda infobox: LookupOptions(**options).value(infobox, name)


@pytest.mark.parametrize(
    ("function", "examples"),
    [
        (
            text.split_terms,
            {
                "O'er salt-mill, v3.14. CAFÉ": [
                    "o'er",
                    "salt",
                    "mill",
                    "v3.14",
                    "café",
                ],
                None: None,
            },
        ),
        (text.split_words, {f" a{NO_BREAK}b\r\n": ["a", "b"], "": []}),
        (text.first_number, {"xii + 1,024 pp": 1024, "1234567890": None, "none": None}),
        (text.year_number, {"1921": 1921, "1921\n": None, "19211": None}),
        (markup.strip_templates, {"a{{b{{c}}d}}e": "ad}}e"}),
        (
            markup.strip_nested_templates,
            {"a{{b{{c}}d}}e{{f": "ae{{f", "{" + "{{" * 40 + "}}" * 40 + "{x}}!": "!"},
        ),
        (
            markup.strip_named_templates,
            {"{{Cite web}}a{{illustration}}{{date}}": "a{{date}}"},
        ),
        (markup.strip_tag_pairs, {"a<ref>b</ref>c<br>": "ac<br>"}),
        (markup.link_targets, {"[[A#x|b]] [[ A ]] [[C]]": ["A", "C"]}),
        (
            sections.first_sentence,
            {"x\n'''A''' is \nby J. Doe.": "'''A''' isby J.", "'''A''' goes on": None},
        ),
        (
            sections.infobox,
            {
                "{{Infobox x\n|a=1}}\n'''A'''": "{{Infobox x|a=1 }",
                "{{Infobox}}<!---->'''": None,
            },
        ),
        (
            sections.lead_section,
            {"x{{Infobox a}}<b>y</b>\n== H ==": "{{Infobox a}}y==", "no heading": None},
        ),
        (
            sentence_genre,
            {
                "'''A''' is a novel by Ka Lo issued by Mu.": "novel by ka lo issued",
                "'''A''' is an x by": None,
            },
        ),
        (describes_writer, {"is a writer": False, "was a noted poetry critic": True}),
        (
            make_value_lookup("genre"),
            {"|genre=|": "", "|genre = |": " ", "|subgenre=x}": "x", "|name=x}": None},
        ),
        (make_value_lookup("pages", anchored=True), {"|num_pages=1| pages=2}": "2"}),
        (make_value_lookup("author"), {"|author=[[A|B]]}": "A"}),
        (
            make_value_lookup("author", link_aware=True),
            {"|author=[[A|B]] and [[C]]}": "A and C"},
        ),
        (DEFAULT_RULES.lookup.year, {"|pub_date={{date|1999}}}": "{{date"}),
        (
            STRICT_RULES.lookup.author,
            {
                "|authors={{Unbulleted list|[[A (poet)|A]]|[[B#Life]]}}|x=1}": "A (poet), B",
                "|editors={{plainlist|* [[A]]* B}} }": "A, B ",
                "|author={{ill|A|de}}{{efn|or {{lang|fr|B}}}}}": "A",
                "|author={{nowrap|{{lang|fr|A}}|style=x}}}": "A",
                "|author=[[A}": "A",
                "|author=[[Ann]]{{refn|note one{{efn|two{{sfn|Li|1999}}}}}}|x=1}": "Ann",
                "|author=[[Ann]]{{efn|a pen name of {{nowrap|Bo Li}}}} }": "Ann ",
                "|author={{ubl|style={{a|b=c|d}}|[[A|a=b]]|B{{sfn|p=1}}}}}": "A, B",
                "|author=[[A|a{{efn|b|c}}]]|x=1}": "A",
                "|author=A{{never closed|B|x={{y}} }": "A",
            },
        ),
        (
            lambda infobox: STRICT_RULES.genre(
                infobox, lit("'''X''' is a [[saga (genre)|saga]] by Y.")
            ),
            {
                "|genre=[[Tale (genre)|tale]], [[fable]]{{citation needed}}}": "tale, fable",
                "|a=1}": "saga ",
            },
        ),
        (STRICT_RULES.lookup.year, {"|pub_date={{date|1999}}}": "1999"}),
        (
            normalise.normalise_author,
            {" [[Bo Rask]] (poet) and X": "Bo Rask", " ": "unknown", "none": "none"},
        ),
        (
            normalise.normalise_genre,
            {"[[Saga]], [[tale]]\\n": " saga   tale ", "None": "unknown"},
        ),
        (normalise.normalise_country, {" [[St. Ives]]": "st ives", None: "unknown"}),
    ],
)
def test_column_function_returns_expected_values(spark, function, examples):
    assert evaluate_column_function(spark, function, examples) == list(
        examples.values()
    )


def test_term_positions_returns_counts_and_positions(spark):
    def get_term_positions(value):
        return arrays.term_positions(text.split_words(value))

    assert evaluate_column_function(spark, get_term_positions, ["b a b", "", None]) == [
        [("a", 1, [1]), ("b", 2, [0, 2])],
        [],
        None,
    ]


def test_trim_removes_exactly_the_whitespace_class(spark):
    characters = [chr(code) for code in range(0x3100)]
    matches = evaluate_column_function(
        spark,
        lambda value: (text.trim(value) == "") == value.rlike(text.SPACE),
        characters,
    )
    assert all(matches)


def parsed_by_hand(wikitext):
    kind, pairs = by_hand.parse_infobox_parameters(wikitext)
    return None if kind is None else (kind, pairs)


@pytest.mark.parametrize(
    ("function", "rule", "start", "pieces"),
    [
        (
            sections.first_sentence,
            by_hand.sentence_of,
            "",
            ["'", "'''", "'''", ".", "\n", " ", "a", NO_BREAK],
        ),
        (
            sections.infobox,
            by_hand.infobox_of,
            "{{Infobox",
            ["}}", "}}'''", "<", ">", "<br>", "\n", " ", "a"],
        ),
        (
            sections.lead_section,
            by_hand.lead_of,
            "",
            ["{{Infobox", " ", "=", "=", "{{", "ill", "{{lang", "}}", "<", ">"],
        ),
        (
            sections.abstract_words,
            by_hand.abstract_words_of,
            "",
            ["'", "'''", "'''", "==", "<", ">", "a", " "],
        ),
        (
            markup.plain_text,
            by_hand.plain_text_of,
            "",
            ["{", "{{", "}", "}}", "[[", "]]", "|", "<ref", "/", ">", "a"],
        ),
        (
            parse_infobox,
            parsed_by_hand,
            "{{Infobox",
            ["{", "{{", "}", "}}", "[", "[[", "]]", "|", "|", "=", "a"],
        ),
        (
            sentence_genre,
            by_hand.genre_phrase_of,
            "'''A'''",
            [" is a ", " is a ", " (", ")", " ", " by", "]]", "[[", "by", "'''"],
        ),
    ],
)
def test_optimised_patterns_match_reference_on_malformed_markup(
    spark, function, rule, start, pieces
):
    rng = EdgeCaseRowGenerator(1)
    texts = [
        start + "".join(rng.choices(pieces, k=rng.randint(0, 14))) + rng.noise(4)
        for _ in range(4000)
    ]
    assert evaluate_column_function(spark, function, texts) == [
        rule(value) for value in texts
    ]


@pytest.mark.parametrize(
    ("function", "value"),
    [
        (sections.abstract_section, "'''a''' " * 20_000),
        (sentence_genre, "'''A''' is a " + "word " * 50_000),
        (parse_infobox, "{{Infobox book|a=" + "word " * 50_000),
        (make_value_lookup("genre"), "genre=" * 200_000),
    ],
    ids=["no heading", "no author", "unclosed box", "unclosed value"],
)
def test_long_non_matching_text_is_rejected_without_backtracking(
    spark, function, value
):
    start_time = time.monotonic()
    assert evaluate_column_function(spark, function, [value]) == [None]
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize(
    "piece",
    [
        "{{",
        "{{lang",
        "<!--",
        "<ref>",
        "<ref ",
        "<",
        "{{Infobox",
        "is a ",
        "by [[",
        "''' is a ",
        "''' (",
        "}}",
    ],
)
def test_large_unclosed_markup_is_parsed_in_linear_time(spark, piece):
    def apply_all_functions(value):
        null_infobox = lit(None).cast("string")
        strip_functions = (
            markup.strip_templates,
            markup.strip_named_templates,
            markup.strip_comments,
            markup.strip_tags,
        )
        extractors = (
            *(
                markup.strip_tag_pairs,
                markup.plain_text,
                sentence_genre,
                describes_writer,
                normalise.normalise_author,
            ),
            *(
                sections.first_sentence,
                sections.infobox,
                sections.lead_section,
                sections.content_words,
            ),
        )
        fields = [
            extract(null_infobox, value)
            for rules in (DEFAULT_RULES, STRICT_RULES)
            for extract in (rules.author, rules.genre)
        ]
        return struct(
            array(*(strip(value) for strip in strip_functions)),
            *(extract(value) for extract in extractors),
            *fields,
        )

    value = "'''A''' by " + piece * (1_000_000 // len(piece))
    start_time = time.monotonic()
    ((stripped, *_),) = evaluate_column_function(spark, apply_all_functions, [value])
    assert stripped == [value, value, value, value.replace("<ref>", "")]
    assert time.monotonic() - start_time < 30


def test_strict_book_fields_contain_no_markup(spark, sample):
    fields_df = assert_query_columns(
        careful_book_fields, careful_book_fields(spark, sample.folder)
    )
    assert fields_df.where("author IS NOT NULL").count() > 0.9 * fields_df.count()
    assert fields_df.where(
        concat_ws(" ", "author", "genre").rlike(r"[{}|]|\[\[|\]\]")
    ).isEmpty()


def test_infobox_prefilter_has_no_false_negatives(spark):
    insertions = ["\n", "<br>", "<b>", "{{lang}}", "{\n{ill}}", "{<b>{ill}}"]
    opening = "{{Infobox writer"
    texts = [
        f"{opening[:n]}{insertion}{opening[n:]} =="
        for n in range(1, len(opening))
        for insertion in insertions
    ]
    assert all(evaluate_column_function(spark, may_hold_box, texts))
    assert not any(
        evaluate_column_function(
            spark, may_hold_box, ["{{Infobox film\n|a={{b}}}}", "Infobox book"]
        )
    )


def test_very_long_term_does_not_cause_stack_overflow(spark):
    assert evaluate_column_function(spark, text.split_terms, ["a." * 100_000]) == [
        ["a." * 99_999 + "a"]
    ]
