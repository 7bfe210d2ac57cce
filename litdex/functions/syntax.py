"""Parse a search query with operators into a flat list of clauses that can be joined to an index.

A clause is a word, a ``wild*ca?d``, a ``fuzzy~`` or ``fuzzy~1`` word, a ``"phrase"`` or ``"sloppy
phrase"~3``, or a ``(group of clauses)``. It may start with ``+`` (required) or ``-`` (excluded) and
``field:``, and may end with a boost such as ``^2.5``. Parsing never fails: open quotes and groups
are closed at the end, an unmatched ``)`` is ignored, and fuzzy edit distance is capped at two.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    element_at,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    size,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from litdex.functions.arrays import bind_once
from litdex.functions.text import SPACE, TermRule, all_matches, split_terms

ROOT_GROUP = 0
MAX_EDIT_DISTANCE = 2

_TOKEN_PATTERN = (
    rf"([+-]?)(?:([a-z_]++):{SPACE}*+)?"
    rf'([()]|"[^"]*+"?|[^()"^~{SPACE}]++)'
    r"(~[0-9]{0,9})?(?:\^([0-9]{1,9}(?:\.[0-9]+)?))?"
)


def parse_query(
    query_text: Column, default_field: Column, term_rule: TermRule = split_terms
) -> Column:
    """Return one struct per query clause, numbered from 1 by ``part_no``.

    ``parent_no`` identifies the enclosing group, which is ``ROOT_GROUP`` at ``depth`` 1. ``role`` is
    required, excluded or optional, and ``kind`` is group, phrase, wildcard, fuzzy or word. ``terms``
    holds the index terms of a word or phrase and otherwise the untokenised text. ``slack`` is the
    number after ``~``. ``is_unwanted`` is true if the clause or any enclosing group is excluded.
    """
    tokens = transform(
        all_matches(lower(query_text), _TOKEN_PATTERN),
        lambda token: _parse_token(token, term_rule),
    )
    return bind_once(_assign_parent_groups(tokens, default_field), _finalise_groups)


def _parse_token(token: Column, term_rule: TermRule) -> Column:
    sign, field, body, tilde, boost = (
        regexp_extract(token, _TOKEN_PATTERN, group) for group in range(1, 6)
    )
    distance = substr(tilde, lit(2)).try_cast("int")

    def make_clause(kind: str, terms: Column, slack: Column | None = None) -> Column:
        return struct(
            lit(kind).alias("kind"),
            terms.alias("terms"),
            lit(slack).cast("int").alias("slack"),
        )

    no_terms = array().cast("array<string>")
    clause = (
        when(body == "(", make_clause("group", no_terms))
        .when(body == ")", make_clause("end", no_terms))
        .when(
            body.startswith('"'),
            make_clause("phrase", term_rule(body), zeroifnull(distance)),
        )
        .when(body.rlike("[*?]"), make_clause("wildcard", array(body)))
        .when(
            tilde != "",
            make_clause("fuzzy", array(body), least(distance, lit(MAX_EDIT_DISTANCE))),
        )
        .otherwise(make_clause("word", term_rule(body)))
    )
    return struct(
        clause.alias("meant"),
        when(sign == "+", "required")
        .when(sign == "-", "excluded")
        .otherwise("optional")
        .alias("role"),
        when(field != "", field).alias("field"),
        coalesce(boost.try_cast("double"), lit(1.0)).alias("boost"),
    )


def _assign_parent_groups(tokens: Column, default_field: Column) -> Column:
    """Number each token and assign it to the innermost open group."""

    def make_context(number: Column, field: Column, is_excluded: Column) -> Column:
        return struct(
            number.alias("number"),
            field.alias("field"),
            is_excluded.alias("is_unwanted"),
        )

    def make_state(n_clauses: Column, groups: Column) -> Column:
        return struct(n_clauses.alias("n_parts"), groups.alias("groups"))

    def resolve_context(token: Column, state: Column) -> Column:
        parent = element_at(state["groups"], -1)
        is_excluded = parent["is_unwanted"] | (token["role"] == "excluded")
        return make_context(
            state["n_parts"] + 1, coalesce(token["field"], parent["field"]), is_excluded
        )

    def advance(states: Column, token: Column) -> Column:
        state = element_at(states, -1)
        kind = token["meant"]["kind"]
        n_clauses = state["n_parts"]
        groups = state["groups"]
        popped_state = make_state(
            n_clauses, F.slice(groups, 1, greatest(size(groups) - 1, lit(1)))
        )
        open_groups = when(
            kind == "group", array_append(groups, resolve_context(token, state))
        ).otherwise(groups)
        return array_append(
            states,
            when(kind == "end", popped_state).otherwise(
                make_state(n_clauses + 1, open_groups)
            ),
        )

    def annotate(token: Column, state: Column) -> Column:
        context = resolve_context(token, state)
        return struct(
            context["number"].alias("part_no"),
            element_at(state["groups"], -1)["number"].alias("parent_no"),
            token["role"].alias("role"),
            context["field"].alias("field"),
            *(token["meant"][name].alias(name) for name in ("kind", "terms", "slack")),
            token["boost"].alias("boost"),
            size(state["groups"]).alias("depth"),
            context["is_unwanted"].alias("is_unwanted"),
        )

    initial = array(
        make_state(
            lit(0), array(make_context(lit(ROOT_GROUP), default_field, lit(False)))
        )
    )
    return bind_once(
        tokens,
        lambda xs: zip_with(
            xs, F.slice(aggregate(xs, initial, advance), 1, size(xs)), annotate
        ),
    )


def _finalise_groups(tokens: Column) -> Column:
    """Copy the boost of each closing parenthesis to its group, and drop the closing tokens."""

    def apply_group_boost(clause: Column) -> Column:
        end_tokens = F.filter(
            tokens,
            lambda token: (token["kind"] == "end")
            & (token["parent_no"] == clause["part_no"]),
        )
        boost = when(
            clause["kind"] == "group", coalesce(get(end_tokens, 0)["boost"], lit(1.0))
        )
        return clause.withField("boost", boost.otherwise(clause["boost"]))

    return transform(
        F.filter(tokens, lambda token: token["kind"] != "end"), apply_group_boost
    )
