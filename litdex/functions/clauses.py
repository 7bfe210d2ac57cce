"""Parse a fielded query string, such as ``g: saga;kw: sea storm``, into clauses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, lower, split, struct, transform

from litdex.functions.arrays import bind_once
from litdex.functions.text import SPACE, split_terms, trim

# Query field prefixes for title, author, genre, country and keywords.
FIELDS = ("t", "a", "g", "c", "kw")
KEYWORD_FIELD = "kw"

_FIELD_PREFIX_PATTERN = f"(?:{'|'.join(FIELDS)}):"


def split_clauses(query_text: Column) -> Column:
    """Return ``array<struct<clause_no, field, clause_text, terms>>`` in query order.

    A field prefix is recognised at the start of the text and after ``;`` or whitespace. The keyword
    field may have several clauses; for any other field only the first is kept.
    """

    def deduplicate_fields(clauses: Column) -> Column:
        fields = transform(clauses, lambda parts: parts[0])
        return F.filter(
            clauses,
            lambda parts, i: (parts[0] == KEYWORD_FIELD)
            | (array_position(fields, parts[0]) == i + 1),
        )

    def build_clause(parts: Column, i: Column) -> Column:
        return struct(
            (i + 1).alias("clause_no"),
            parts[0].alias("field"),
            trim(parts[1], also=";").alias("clause_text"),
            split_terms(parts[1]).alias("terms"),
        )

    segments = split(lower(query_text), f"(?<=[;{SPACE}])(?={_FIELD_PREFIX_PATTERN})")
    raw_clauses = F.filter(
        segments, lambda segment: segment.rlike(rf"\A{_FIELD_PREFIX_PATTERN}")
    )
    return transform(
        bind_once(
            transform(raw_clauses, lambda clause: split(clause, ":", 2)),
            deduplicate_fields,
        ),
        build_clause,
    )


def keyword_clauses(query_text: Column) -> Column:
    """Return only the keyword clauses from ``split_clauses``."""
    return F.filter(
        split_clauses(query_text), lambda clause: clause["field"] == KEYWORD_FIELD
    )
