"""Helpers that build small test DataFrames for the corpus operators. All text is synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "no\u00a0break and\u2028separator \x1c control \x00 nul",
    "Éclair ÉCLAIR straße 漢字 😀 İstanbul",
    "  padded\r\n\r\nlines\x0b\x0cend  ",
]

_SYLLABLES = "ba ke li mo nu ra se ti vo zu an el in or us".split()


def word(rng):
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))


def words(rng, n):
    return [word(rng) for _ in range(n)]


def prose(rng, n_sentences):
    sentences = (
        " ".join(words(rng, rng.randint(4, 14))).capitalize() + "."
        for _ in range(n_sentences)
    )
    return "".join(sentence + rng.choice("    \n") for sentence in sentences).strip()


def make_rng(seed=1):
    return random.Random(seed)


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)


def add_conflicting_columns(df, *column_names):
    """Add constant string columns with the given names, plus one whose name requires quoting."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*column_names, "odd.name"))
    )
