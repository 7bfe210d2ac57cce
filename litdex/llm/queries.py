"""Queries that run each operator on a full table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from litdex.llm import inputs
from litdex.llm.boilerplate import drop_boilerplate
from litdex.llm.chat import format_turns, parse_turns, validate_conversations
from litdex.llm.decontamination import find_contamination
from litdex.llm.digests import add_token_checksums, digest_conversations
from litdex.llm.exact_search import exact_top_k
from litdex.llm.filter_audit import audit_filters, compute_document_stats
from litdex.llm.hard_negatives import mine_hard_negatives
from litdex.llm.integer_vectors import quantise
from litdex.llm.neighbours import VectorIndex
from litdex.llm.quality import add_quality_features, fit_quality_model, score_quality
from litdex.llm.simhash import find_near_duplicate_groups
from litdex.llm.substrings import remove_duplicate_substrings
from litdex.llm.token_files import read_tokens, write_tokens
from litdex.llm.toxicity import fit_toxicity, score_toxicity
from litdex.llm.web_text import add_visible_text
from litdex.sources.scratch import materialize, scratch_path


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files and return a per-document summary of their contents."""
    return token_report(
        inputs.read(spark, data_dir, "documents"), scratch_path(spark, "tokens")
    )


def token_report(documents: DataFrame, path: str) -> DataFrame:
    """Write token files to ``path`` and read back each document's ``start``, ``n_tokens`` and ``ids_crc32``."""
    write_tokens(documents, path, inputs.get_tokenizer_path(), inputs.EOS_TOKEN_ID)
    return add_token_checksums(read_tokens(documents.sparkSession, path)).drop("ids")


def chat_report(turns: DataFrame) -> DataFrame:
    """Format and materialize conversations, then compute digests and validation results from the stored segments."""
    formatted = materialize(format_turns(turns))
    digests = digest_conversations(parse_turns(formatted))
    validation_results = validate_conversations(formatted).select(
        col("conv_id").alias("judged"), "is_valid", "first_violation"
    )
    return digests.join(
        validation_results, col("conv_id").eqNullSafe(col("judged"))
    ).drop("judged")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by 10-grams shared with benchmark items, and the items matched."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        inputs.read(spark, data_dir, "benchmark"),
        window=10,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product, among all embeddings, for each id divisible by 20."""
    vectors = inputs.read(spark, data_dir, "embeddings")
    index = VectorIndex.build(vectors)
    queries = vectors.where("vec_id % 20 = 0")
    return index.search(queries, k=20, n_probes=index.choose_probes(queries, k=20))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans, keeping the first occurrence, and hash each document's remaining words."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir), window=20
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a mixture with source weights cycling 1, 2, 3."""
    document_sizes = inputs.compute_document_sizes(
        inputs.read_texts(spark, data_dir, "documents", "doc_id", "source", "text")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    mixed = inputs.fit_cyclic_mixture(document_sizes).apply(document_sizes)
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a quarter of the labels from training."""
    held_out = _assign_fold(4) == 2
    features_df = materialize(
        add_quality_features(_read_documents(spark, data_dir)).drop("text")
    )
    model = fit_quality_model(
        features_df, inputs.read(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(
        score_quality(features_df, model), held_out, threshold=0.7
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible text, dropping lines found on over 2% (and at least three) of its host's pages."""
    pages = inputs.read_texts(spark, data_dir, "pages", "page_id", "url", "html")
    return drop_boilerplate(
        materialize(add_visible_text(pages).drop("html")), max_ratio=0.02
    ).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a fifth of the labels from training."""
    held_out = _assign_fold(5) == 0
    labels = inputs.read(spark, data_dir, "labels").where(~held_out)
    model = fit_toxicity(inputs.read(spark, data_dir, "documents"), labels)
    return _select_predictions(
        score_toxicity(_read_documents(spark, data_dir), model), held_out, threshold=0.5
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 by inner product for each id divisible by 100, with embeddings quantised to 1/1024."""
    vectors = quantise(inputs.read(spark, data_dir, "embeddings"), scale=1024)
    return exact_top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit, per language, every ordering of five filters: length, repetition, uppercase, symbols and duplicates."""
    documents = inputs.read_texts(
        spark, data_dir, "documents", "doc_id", "lang", "text"
    )
    failure_conditions = {
        "A": col("n_words") < 200,
        "B": 100 * col("n_distinct") < 50 * col("n_words"),
        "C": 100 * col("n_capitals") > 3 * col("n_characters"),
        "D": col("has_symbol"),
        "E": col("is_copy"),
    }
    loss_conditions = {"good_lost": col("is_good"), "toxic_lost": col("is_toxic")}
    document_stats = compute_document_stats(
        documents, inputs.read(spark, data_dir, "labels")
    )
    return audit_filters(
        document_stats, failure_conditions, col("lang"), loss_conditions
    )


def hard_negative_report(embeddings: DataFrame) -> DataFrame:
    """For each id divisible by 50, mine 5 positives, each with 3 hard negatives at 50-95% of the positive's score."""
    vectors = quantise(embeddings, scale=256)
    anchors = vectors.where("vec_id % 50 = 0")
    return mine_hard_negatives(
        anchors, vectors, n_positives=5, n_negatives=3, percent_range=(50, 95)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_texts(spark, data_dir, "documents", "doc_id", "text")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
