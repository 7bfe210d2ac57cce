"""Recommend books with similar abstracts. The neighbour search is approximate; the similarities are exact.

Books with the same bag of words are duplicates: they recommend each other and share one vector.
Locality-sensitive hashing (LSH) assigns the vectors to buckets, all pairs within a bucket are compared,
and the top candidates are rescored exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    inline,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    sha2,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from litdex.functions.arrays import null_to_empty_array, sum_by, term_counts
from litdex.functions.scoring import log_tf, idf
from litdex.functions.text import split_lowercase_words
from litdex.operators.barriers import block_pushdown
from litdex.operators.buckets import top_k_in_buckets
from litdex.operators.joins import skew_join
from litdex.operators.min_hash import choose_bands, assign_lsh_buckets, packed_cosines
from litdex.operators.ranking import top_k
from litdex.operators.sieves import apply_bloom_filter
from litdex.sources.scratch import materialize, materialize_with_metric

# Upper bound on the rounding error of a single-precision cosine similarity.
_ROUNDING_TOLERANCE = 1e-4


def recommend_similar_documents(
    documents: DataFrame, k: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """Return up to ``k`` ``(file_id, similar_file_id, similarity)`` rows per document, based on its ``abstract``."""
    sorted_words = array_join(sort_array(split_lowercase_words(col("abstract"))), " ")
    texts = block_pushdown(
        documents.select("file_id", sorted_words.alias("text")), "text"
    ).where(col("text") != "")
    books, n_books = materialize_with_metric(
        texts.withColumn("text_id", sha2("text", 256)), count("*")
    )
    vectors = materialize(_build_distinct_vectors(books, n_books, k))
    neighbours = _find_nearest_neighbours(vectors, n_books, k, min_similarity)
    neighbour_candidates = (
        skew_join(
            neighbours, vectors.select(col("id").alias("other"), "copies"), ["other"]
        )
        .groupBy("id")
        .agg(
            flatten(
                collect_list(_build_recommendation_candidates(col("similarity")))
            ).alias("others")
        )
    )
    sorted_candidates = sort_array(
        concat(
            _build_recommendation_candidates(lit(1.0)),
            null_to_empty_array(col("others")),
        ),
        asc=False,
    )
    top_candidates = vectors.join(neighbour_candidates, "id", "left").select(
        "text_id", F.slice(sorted_candidates, 1, k + 1).alias("offers")
    )
    without_self = F.filter(
        "offers", lambda candidate: candidate["similar_file_id"] != col("file_id")
    )
    return (
        skew_join(books.select("file_id", "text_id"), top_candidates, ["text_id"])
        .select("file_id", inline(F.slice(without_self, 1, k)))
        .select("file_id", "similar_file_id", "similarity")
    )


def _build_distinct_vectors(books: DataFrame, n_books: int, k: int) -> DataFrame:
    """Return each distinct non-zero TF-IDF vector, L2-normalised, with up to ``k + 1`` file ids in ``copies``."""
    distinct_texts = (
        top_k(books.select("text_id", "file_id"), ["text_id"], ["file_id"], k + 1)
        .groupBy("text_id")
        .agg(
            F.min("file_id").alias("id"),
            sort_array(collect_list("file_id")).alias("copies"),
        )
    )
    word_hashes = transform(split("text", " "), lambda word: xxhash64(word))
    term_freqs = books.select(
        col("file_id").alias("id"), inline(term_counts(word_hashes)).alias("code", "tf")
    )
    doc_freqs = (
        books.select(explode(array_distinct(word_hashes)).alias("code"))
        .groupBy("code")
        .count()
    )
    weight = (log_tf(col("tf")) * idf(n_books, col("count"))).alias("weight")
    vectors = (
        skew_join(term_freqs, doc_freqs.where(col("count") < n_books), ["code"])
        .select("id", struct("code", weight).alias("entry"))
        .groupBy("id")
        .agg(
            collect_list("entry").alias("entries"),
            sqrt(F.sum(col("entry.weight") ** 2)).alias("norm"),
        )
        .selectExpr(
            "id",
            "entries.code AS codes",
            "transform(entries.weight, weight -> weight / norm) AS weights",
        )
    )
    return vectors.join(distinct_texts, "id")


def _find_nearest_neighbours(
    vectors: DataFrame, n_books: int, k: int, min_similarity: float
) -> DataFrame:
    """Return a materialized table of ``(id, other, similarity)`` for each vector's ``k`` nearest neighbours."""
    bands = choose_bands(n_books)
    bucketed = assign_lsh_buckets(vectors, bands)
    top_pairs = top_k_in_buckets(
        bucketed,
        packed_cosines,
        k,
        min_similarity - _ROUNDING_TOLERANCE,
        n_books * len(bands),
    )
    candidate_pairs = materialize(top_pairs.select("id", "other"))
    candidate_vectors = apply_bloom_filter(
        vectors,
        candidate_pairs.select(explode(array("id", "other")).alias("id")).distinct(),
    )
    entries = candidate_vectors.select("id", arrays_zip("codes", "weights"))
    pairs = skew_join(candidate_pairs, entries.toDF("other", "theirs"), ["other"])
    products = map_zip_with(
        map_from_entries("own"), map_from_entries("theirs"), lambda _, x, y: x * y
    )
    cosine = F.round(sum_by(map_values(products), zeroifnull), 12)
    scored_pairs = pairs.join(entries.toDF("id", "own"), "id").select(
        "id", "other", cosine.alias("similarity")
    )
    return materialize(scored_pairs).where(col("similarity") >= min_similarity)


def _build_recommendation_candidates(similarity: Column) -> Column:
    return transform(
        "copies",
        lambda file_id: struct(
            similarity.alias("similarity"), file_id.alias("similar_file_id")
        ),
    )
