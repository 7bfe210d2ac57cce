"""Segment text at the default word boundaries of Unicode Standard Annex 29 (UAX #29).

The rules are combined into one regular expression, so segmentation runs in the JVM. Java does not
support the Word_Break property, and its Unicode version varies, so explicit character classes are
generated from the tables of the ``regex`` package.
"""

import sys
from functools import cache

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, transform

from litdex.functions.text import all_matches

_RANGES_PER_LEAF = 12


def split_word_segments(text: Column) -> Column:
    """Split at word boundaries, keeping spaces and punctuation so the segments concatenate to the original text."""
    return all_matches(text, _build_segment_pattern())


def unicode_terms(text: Column) -> Column:
    """Return the lower-cased segments that contain a letter or number.

    Combining marks stay with their letters and each ideograph is a term. Text is not normalised.
    """
    words = F.filter(
        split_word_segments(text),
        lambda segment: segment.rlike(_build_character_class("L", "N")),
    )
    return transform(words, lambda word: lower(word))


@cache
def _build_segment_pattern() -> str:
    """Build the regex that matches one segment. The WB numbers in the comments refer to UAX #29 rules."""

    def wb_class(*values: str) -> str:
        return _build_character_class(*(f"Word_Break={value}" for value in values))

    letter = wb_class("ALetter", "Hebrew_Letter")
    hebrew = wb_class("Hebrew_Letter")
    digit = wb_class("Numeric")
    katakana = wb_class("Katakana")
    connector = wb_class("ExtendNumLet")
    regional = wb_class("Regional_Indicator")
    # WB4: these attach to the preceding character and are ignored by the other rules.
    marks = wb_class("Extend", "Format", "ZWJ") + "*+"
    # WB3c: a pictograph after a zero-width joiner continues the segment, and is matched as if it started one.
    start = rf"(?:\G|(?<=‍)(?={_build_character_class('Extended_Pictographic')}))"

    # WB5 to WB12: each unit also consumes any mid-word punctuation that joins it to the next.
    after_letter = (
        f"(?:{wb_class('MidLetter', 'MidNumLet', 'Single_Quote')}{marks}(?={letter}))?+"
    )
    after_digit = (
        f"(?:{wb_class('MidNum', 'MidNumLet', 'Single_Quote')}{marks}(?={digit}))?+"
    )
    quoted_hebrew = f'{hebrew}{marks}"{marks}(?={hebrew})'
    final_hebrew = f"{hebrew}{marks}'{marks}(?!{letter})"
    unit = f"(?!{final_hebrew})(?:{quoted_hebrew}|{letter}{marks}{after_letter}|{digit}{marks}{after_digit})"
    # WB13 to WB13b: katakana joins other scripts only through connectors such as "_".
    kana = f"(?:{katakana}{marks})++"
    connector_unit = connector + marks
    middle = f"(?:{unit}|{connector_unit}(?:{kana}(?={connector})|(?!{katakana})))*+"
    word_start = wb_class(
        "ALetter", "Hebrew_Letter", "Numeric", "Katakana", "ExtendNumLet"
    )
    word = f"(?={word_start})(?:{kana}(?!{connector})|(?:{kana})?+{middle}(?:{final_hebrew}|{connector_unit}{kana})?+)"

    # WB3 to WB3b, then WB15 and WB16, WB3d and WB999.
    line_break = r"\r\n|" + wb_class("CR", "LF", "Newline")
    return f"{line_break}|(?:{start}(?:{word}|(?:{regional}{marks}{regional}|{wb_class('WSegSpace')}++|.){marks}))++"


@cache
def _build_character_class(*properties: str) -> str:
    """Return a Java character class matching code points that have any of the given Unicode properties."""
    pattern = "[" + "".join(rf"\p{{{name}}}" for name in properties) + "]+"
    ranges = [
        (match.start(), match.end() - 1)
        for match in regex.finditer(pattern, _all_characters())
    ]
    n_ascii = sum(first < 0x80 for first, _ in ranges)
    return (
        "["
        + "".join(
            _build_range_tree(part)
            for part in (ranges[:n_ascii], ranges[n_ascii:])
            if part
        )
        + "]"
    )


@cache
def _all_characters() -> str:
    return "".join(map(chr, range(sys.maxunicode + 1)))


def _build_range_tree(ranges: list[tuple[int, int]]) -> str:
    """Nest the ranges as a binary tree with a bounds check per node, since Java scans a flat list linearly."""
    if len(ranges) > _RANGES_PER_LEAF:
        children = _build_range_tree(ranges[: len(ranges) // 2]) + _build_range_tree(
            ranges[len(ranges) // 2 :]
        )
    else:
        children = "".join(_format_range(*bounds) for bounds in ranges)
    return f"[{_format_range(ranges[0][0], ranges[-1][1])}&&[{children}]]"


def _format_range(first: int, last: int) -> str:
    return "-".join(
        rf"\x{code:02x}" if code < 0x100 else chr(code)
        for code in sorted({first, last})
    )
