"""Vocabulary analysis for the record index: field statistics, autocomplete, spelling suggestions and collocations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    inline,
    least,
    left,
    length,
    lit,
    log2,
    posexplode_outer,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    zeroifnull,
)

from litdex.functions.arrays import term_counts
from litdex.functions.clauses import FIELDS, split_clauses
from litdex.functions.text import field_terms
from litdex.operators.joins import skew_join
from litdex.operators.near_words import match_within_one_edit
from litdex.operators.ranking import top_k
from litdex.operators.record_index import TERM_KEY, keyword_text
from litdex.sources.scratch import materialize, materialize_with_metric


def summarise_fields(vectors: DataFrame) -> DataFrame:
    """Return one row per index field with its record, term, posting and token counts."""
    entries = vectors.select(
        "field", "length", posexplode_outer("vector").alias("place", "entry")
    )
    term_stats = entries.groupBy("field", col("entry.term")).agg(
        count_if(zeroifnull("place") == 0).alias("n_records"),
        count_if(col("place") == 0).alias("n_with_terms"),
        count("place").alias("n_postings"),
        F.sum("entry.tf").alias("n_tokens"),
        F.max("length").alias("max_length"),
    )
    all_fields = vectors.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(FIELDS))).alias("field")
    )

    def sum_or_zero(name: str) -> Column:
        return zeroifnull(F.sum(name)).alias(name)

    return (
        term_stats.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            sum_or_zero("n_records"),
            sum_or_zero("n_with_terms"),
            count("term").alias("n_terms"),
            sum_or_zero("n_postings"),
            sum_or_zero("n_tokens"),
            zeroifnull(F.max("max_length")).cast("bigint").alias("max_length"),
        )
        .withColumn("avg_length", try_divide("n_tokens", "n_with_terms"))
    )


def build_autocomplete_table(
    terms: DataFrame, k: int = 5, max_prefix_length: int = 4
) -> DataFrame:
    """Return the top ``k`` terms by document frequency per field and prefix of 1 to ``max_prefix_length`` characters."""
    prefix_length = explode(
        sequence(lit(1), least(length("term"), lit(max_prefix_length)))
    )
    completions = terms.select(
        *TERM_KEY, "df", prefix_length.alias("typed")
    ).withColumn("prefix", left("term", "typed"))
    key = ["field", "prefix"]
    completion_counts = completions.groupBy(*key).agg(count("*").alias("n_terms"))
    top_completions = top_k(completions, key, [desc("df"), "term"], k)
    return top_completions.join(completion_counts, key).select(
        *key, "rank", "term", "df", "n_terms"
    )


def suggest_spellings(terms: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each field's out-of-vocabulary search terms, each with the most frequent known term at edit distance 1."""
    search_terms = (
        searches.select("search_id", inline(split_clauses(col("query_text"))))
        .select("search_id", "field", explode("terms").alias("word"))
        .groupBy("field", "word")
        .agg(count_distinct("search_id").alias("n_searches"))
    )
    frequency_sort_key = struct((-col("df")).alias("minus_df"), "term")
    known = terms.select(
        "field", col("term").alias("word"), frequency_sort_key.alias("candidate")
    )
    unknown = materialize(search_terms.join(known, ["field", "word"], "left_anti"))
    return unknown.join(
        match_within_one_edit(unknown, known, ["field"]), ["field", "word"], "left"
    ).select(
        "field",
        col("word").alias("term"),
        "n_searches",
        col("candidate.term").alias("suggestion"),
        (-col("candidate.minus_df")).alias("suggestion_df"),
    )


def find_collocations(
    records: DataFrame, min_records: int = 5, min_lift: int = 8
) -> DataFrame:
    """Find keyword bigrams that occur in at least ``min_records`` records with a lift of at least ``min_lift``."""
    terms = col("terms")
    # The last term is emitted as a unigram, so that summing counts by first term gives each term's total frequency.
    bigrams = transform(terms, lambda term, i: concat_ws(" ", term, get(terms, i + 1)))
    bigram_counts, n_tokens = materialize_with_metric(
        records.select(explode(array(field_terms(keyword_text()))).alias("terms"))
        .select(inline(term_counts(bigrams)))
        .groupBy("term")
        .agg(F.sum("tf").alias("n_occurrences"), count("*").alias("n_records"))
        .withColumns(
            {
                "first_term": substring_index("term", " ", 1),
                "second_term": get(split("term", " "), 1),
            }
        )
        .drop("term"),
        F.sum("n_occurrences"),
    )
    frequent_bigrams = bigram_counts.where(col("n_records") >= min_records)
    unigram_counts = bigram_counts.groupBy("first_term").agg(F.sum("n_occurrences"))
    for side in ("first", "second"):
        frequent_bigrams = skew_join(
            frequent_bigrams,
            unigram_counts.toDF(f"{side}_term", f"{side}_total"),
            [f"{side}_term"],
        )
    observed = col("n_occurrences").cast("decimal(19,0)") * n_tokens
    expected = col("first_total").cast("decimal(19,0)") * col("second_total")
    pmi = log2(observed.cast("double") / expected.cast("double"))
    return frequent_bigrams.where(observed >= expected * min_lift).select(
        "first_term", "second_term", "n_occurrences", "n_records", pmi.alias("pmi")
    )
