"""Prefix and fuzzy word matching using equi-joins on derived keys instead of a cross join."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    left,
    levenshtein,
    lit,
    overlay,
    reverse,
    sequence,
    sha2,
    startswith,
    struct,
    substr,
    when,
)

from litdex.functions.syntax import MAX_EDIT_DISTANCE
from litdex.operators.barriers import repartition_for_explode
from litdex.operators.joins import skew_join, select_affected_rows
from litdex.sources.scratch import materialize

# Terms are indexed by their prefixes of 0, 1, 2, 4 and 8 characters.
_PREFIX_LENGTHS = (0, 1, 2, 4, 8)

_EDIT_KEY_LENGTH = 8


def join_by_prefix(terms: DataFrame, patterns: DataFrame, prefix_col: str) -> DataFrame:
    """Join each pattern to the rows of ``terms`` in its ``field`` whose ``term`` starts with its ``prefix_col`` value."""
    prefix_lengths = lit(list(_PREFIX_LENGTHS))
    key_length = array_max(
        F.filter(prefix_lengths, lambda n: n <= F.length(prefix_col))
    )
    keyed_terms = (
        terms.withColumn("stem_length", explode(prefix_lengths))
        .where(col("stem_length") <= F.length("term"))
        .select(*terms.columns, left("term", "stem_length").alias("stem"))
    )
    keyed_patterns = patterns.withColumn("stem", left(prefix_col, key_length))
    joined = skew_join(
        keyed_terms, keyed_patterns, ["field", "stem"], right_repeats=True
    )
    return joined.where(startswith("term", prefix_col)).drop("stem")


def join_within_two_edits(terms: DataFrame, words: DataFrame) -> DataFrame:
    """Join each ``word`` to the distinct ``term`` values of its ``field`` at Levenshtein ``distance`` 0 to 2.

    Uses symmetric deletion: two such words become equal after deleting up to two characters from
    each, and so do their eight-character prefixes. This gives every word a fixed number of join keys
    with no false negatives. The distance itself is computed on the full words.
    """
    keyed_terms = _with_deletion_keys(repartition_for_explode(terms, "term"), "term")
    keyed_words = _with_deletion_keys(words, "word")
    candidate_pairs = skew_join(
        keyed_terms, keyed_words, ["field", "key"], right_repeats=True
    )
    with_distance = (
        candidate_pairs.drop("key")
        .distinct()
        .withColumn("distance", levenshtein("word", "term", MAX_EDIT_DISTANCE))
    )
    return with_distance.where(col("distance") >= 0)


def match_within_one_edit(
    words: DataFrame, dictionary: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Match words to dictionary entries within one insertion, deletion, substitution or transposition.

    Both inputs have ``word`` and ``scope_cols`` and are read twice; ``dictionary`` also has a sortable
    ``candidate``. For each scope and matched word, the result has the minimum ``distance``, the minimum
    ``candidate`` at that distance and ``n_candidates``, the number of dictionary rows at that distance.

    Each dictionary word is indexed both unchanged and with a wildcard at each position. A shared key
    guarantees a match, so the dictionary is pre-aggregated to one row per key before the join.
    """
    join_keys = [*scope_cols, "key"]
    distinct_words = repartition_for_explode(
        words.select(*scope_cols, "word").distinct(), "word"
    )
    probes = materialize(
        _build_probe_keys(_filter_by_similar_length(distinct_words, dictionary))
    )
    candidates_by_key = (
        select_affected_rows(
            _build_index_keys(_filter_by_similar_length(dictionary, words)),
            probes,
            join_keys,
        )
        .groupBy(*join_keys)
        .agg(
            F.min("candidate").alias("candidate"),
            count("*").alias("n_rows"),
            count_if("starts_run").alias("n_run_starts"),
        )
    )
    # Inserting a letter anywhere in a run of the same letter gives the same word, so count only the run's start.
    n_rows = when(col("edit") == "insert", col("n_run_starts")).otherwise(col("n_rows"))
    return (
        probes.join(candidates_by_key, join_keys)
        .groupBy(
            *scope_cols, "word", (col("edit") != "none").cast("int").alias("distance")
        )
        .agg(F.min("candidate").alias("candidate"), F.sum(n_rows).alias("n_candidates"))
        .groupBy(*scope_cols, "word")
        .agg(F.min(struct("distance", "candidate", "n_candidates")).alias("best"))
        .select(*scope_cols, "word", "best.*")
    )


def _with_deletion_keys(df: DataFrame, word_col: str) -> DataFrame:
    """Explode each row into one ``key`` per pair of deleted positions; a position past the end deletes nothing."""
    past_end = _EDIT_KEY_LENGTH + 1
    position_pairs = [*combinations(range(1, past_end + 1), 2), (past_end, past_end)]
    first_positions, second_positions = (
        lit(list(positions)) for positions in zip(*position_pairs, strict=True)
    )
    key = left(word_col, lit(_EDIT_KEY_LENGTH))
    for position_col in ("second_cut", "first_cut"):
        key = overlay(key, lit(""), position_col, 1)
    exploded = df.select(
        "*",
        inline(arrays_zip(first_positions, second_positions)).alias(
            "first_cut", "second_cut"
        ),
    )
    return exploded.select(*df.columns, key.alias("key"))


def _build_index_keys(dictionary: DataFrame) -> DataFrame:
    """Build one wildcard key per character of each word, plus an exact-match key at the position past its end."""
    wildcard_position = when(col("place") <= F.length("word"), col("place")).otherwise(
        0
    )
    return _explode_positions(dictionary).select(
        *dictionary.columns,
        "starts_run",
        _edit_key(wildcard_position, col("without")).alias("key")
    )


def _build_probe_keys(words: DataFrame) -> DataFrame:
    """Build the index lookup keys for each word itself and for each distinct result of one ``edit``."""
    word = col("word")
    position = col("place")
    without_char = col("without")
    no_wildcard = lit(0)
    in_word = position <= F.length(word)
    transposed = overlay(word, reverse(substr(word, position, lit(2))), position, 2)
    keys_by_edit = {
        "none": when(~in_word, _edit_key(no_wildcard, word)),
        "replace": when(in_word, _edit_key(position, without_char)),
        "insert": _edit_key(position, word),
        "delete": when(
            in_word & col("starts_run"), _edit_key(no_wildcard, without_char)
        ),
        "swap": when(transposed != word, _edit_key(no_wildcard, transposed)),
    }
    probes = (
        _explode_positions(words)
        .withColumns(keys_by_edit)
        .unpivot(words.columns, list(keys_by_edit), "edit", "key")
    )
    return probes.where(isnotnull("key"))


def _explode_positions(words: DataFrame) -> DataFrame:
    """Explode each word by ``place``, from 1 to its length + 1; ``without`` is the word with that character removed."""
    word = col("word")
    position = col("place")
    one = lit(1)
    return words.withColumn(
        "place", explode(sequence(one, F.length(word) + 1))
    ).withColumns(
        {
            "without": overlay(word, lit(""), position, 1),
            "starts_run": (position == 1)
            | (substr(word, position - 1, one) != substr(word, position, one)),
        }
    )


def _edit_key(wildcard_position: Column, remaining_chars: Column) -> Column:
    """Build the join key for a word with a wildcard position (0 for none); long words are hashed to keep keys short."""
    key = concat_ws(":", wildcard_position, remaining_chars)
    return when(F.length(remaining_chars) > 64, sha2(key, 256)).otherwise(key)


def _filter_by_similar_length(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Drop words too long or short to match any in ``other_df``, as key generation is quadratic in word length."""
    length = F.length("word")
    allowed_lengths = other_df.select(
        explode(sequence(length - 1, length + 1)).alias("length")
    ).distinct()
    return skew_join(
        df.withColumn("length", length), allowed_lengths, ["length"], "left_semi"
    ).drop("length")
