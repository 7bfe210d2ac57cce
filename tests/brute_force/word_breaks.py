"""Reference Unicode word segmentation (UAX #29) that applies the boundary rules to each adjacent character pair."""

from functools import cache
from itertools import pairwise, takewhile

import regex

WORD_BREAK_PROPERTIES = """CR LF Newline Extend Format ZWJ Regional_Indicator Katakana Hebrew_Letter ALetter Single_Quote Double_Quote
MidNumLet MidLetter MidNum Numeric ExtendNumLet WSegSpace""".split()
LINE_ENDS = {"CR", "LF", "Newline"}
SKIPPED = {"Extend", "Format", "ZWJ"}
LETTERS = {"ALetter", "Hebrew_Letter"}
ALPHANUMERIC = LETTERS | {"Numeric"}
CONNECTABLE = LETTERS | {"Numeric", "Katakana", "ExtendNumLet"}

# Each rule is (properties required on both sides, properties allowed between them without a word break).
MID_WORD_RULES = [
    (LETTERS, {"MidLetter", "MidNumLet", "Single_Quote"}),
    ({"Numeric"}, {"MidNum", "MidNumLet", "Single_Quote"}),
    ({"Hebrew_Letter"}, {"Double_Quote"}),
]


@cache
def kind_of(character):
    return next(
        (
            prop
            for prop in WORD_BREAK_PROPERTIES
            if regex.match(rf"\p{{Word_Break={prop}}}", character)
        ),
        "Other",
    )


def is_boundary(text, properties, offset):
    left, right = properties[offset - 1 : offset + 1]
    if {left, right} & LINE_ENDS:
        return (left, right) != ("CR", "LF")
    is_joined_pictograph = left == "ZWJ" and regex.match(
        r"\p{Extended_Pictographic}", text[offset]
    )
    if is_joined_pictograph or left == right == "WSegSpace" or right in SKIPPED:
        return False

    lookbehind = (
        properties[i] for i in reversed(range(offset)) if properties[i] not in SKIPPED
    )
    lookahead = (
        properties[i]
        for i in range(offset + 1, len(text))
        if properties[i] not in SKIPPED
    )
    if right == "Regional_Indicator":
        return len(list(takewhile(right.__eq__, lookbehind))) % 2 == 0
    left, before_left, after_right = (
        next(lookbehind, None),
        next(lookbehind, None),
        next(lookahead, None),
    )
    return not (
        {left, right} <= ALPHANUMERIC
        or left == right == "Katakana"
        or ("ExtendNumLet" in (left, right) and {left, right} <= CONNECTABLE)
        or (left, right) == ("Hebrew_Letter", "Single_Quote")
        or any(
            {left, after_right} <= outer and right in middle
            for outer, middle in MID_WORD_RULES
        )
        or any(
            {before_left, right} <= outer and left in middle
            for outer, middle in MID_WORD_RULES
        )
    )


def split_segments(text):
    properties = list(map(kind_of, text))
    boundaries = {
        0,
        len(text),
        *(
            offset
            for offset in range(1, len(text))
            if is_boundary(text, properties, offset)
        ),
    }
    return [text[start:end] for start, end in pairwise(sorted(boundaries))]


def extract_unicode_terms(text):
    return [
        segment.lower()
        for segment in split_segments(text)
        if regex.search(r"[\p{L}\p{N}]", segment)
    ]
