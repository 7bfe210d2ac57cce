"""Streaming jobs that process user searches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    desc,
    explode,
    expr,
    flatten,
    floor,
    isnotnull,
    struct,
    unix_micros,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from litdex.functions.clauses import keyword_clauses
from litdex.operators.joins import prefilter_for_join
from litdex.operators.ranking import top_k
from litdex.sources.store import Commit, Snapshot, Table
from litdex.streaming.runner import build_store_writer, deduplicate_batch

SEARCH_LOG_TABLE = Table("search_log")
SESSIONS_TABLE = Table.keyed("sessions", "user_id", "session_start")
DAILY_TERMS_TABLE = Table.keyed("daily_terms", "day", "term")

SESSION_GAP_SECONDS = 30 * 60
_DAY_SECONDS = 24 * 3600


def keep_sessions(
    searches: DataFrame, output: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataStreamWriter:
    """Sessionize each user's searches. Read the result with ``sessions``.

    A session ends after more than ``gap_seconds`` of inactivity. Each batch recomputes only the stored
    sessions adjacent to its searches, and a late-arriving search may merge two of them.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        user_searches = batch.where(isnotnull("user_id")).select(
            "search_id", "user_id", "searched_at", "query_text"
        )
        new_searches = commit.write(
            SEARCH_LOG_TABLE,
            deduplicate_batch(user_searches, commit, SEARCH_LOG_TABLE, "search_id"),
        )
        partial_sessions = _build_partial_sessions(new_searches, gap_seconds)
        adjacent_sessions = None
        if commit.has(SESSIONS_TABLE):
            adjacent_sessions = _find_adjacent_sessions(
                commit.read(SESSIONS_TABLE, new_searches), new_searches, gap_seconds
            )
            partial_sessions = partial_sessions.unionByName(
                adjacent_sessions.drop("session_start")
            )
        commit.write(
            SESSIONS_TABLE,
            _merge_sessions(partial_sessions, gap_seconds),
            clear=adjacent_sessions,
        )

    return build_store_writer(searches, output, process_batch)


def sessions(output: Snapshot) -> DataFrame:
    """Return the sessions written by ``keep_sessions``, including those still open."""
    return output.read(SESSIONS_TABLE).select(
        "user_id",
        "session_start",
        col("last.searched_at").alias("session_end"),
        "n_searches",
        col("first.query_text").alias("first_query"),
        col("last.query_text").alias("last_query"),
    )


def count_daily_terms(searches: DataFrame, output: str) -> DataStreamWriter:
    """Maintain ``DAILY_TERMS_TABLE``: the number of searches containing each keyword per UTC day."""

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        log_entries = batch.select(
            "search_id",
            date_from_unix_date(
                floor(unix_seconds("searched_at") / _DAY_SECONDS)
            ).alias("day"),
            array_distinct(flatten(keyword_clauses(col("query_text"))["terms"])).alias(
                "terms"
            ),
        )
        new_searches = commit.write(
            SEARCH_LOG_TABLE,
            deduplicate_batch(log_entries, commit, SEARCH_LOG_TABLE, "search_id"),
        )
        key_columns = list(DAILY_TERMS_TABLE.key)
        counts = (
            new_searches.withColumn("term", explode("terms"))
            .groupBy(*key_columns)
            .agg(count("*").alias("n_searches"))
        )
        if commit.has(DAILY_TERMS_TABLE):
            existing_counts = prefilter_for_join(
                commit.read(DAILY_TERMS_TABLE, new_searches), counts, key_columns
            ).withColumnRenamed("n_searches", "before")
            joined = counts.join(existing_counts, key_columns, "left")
            counts = joined.select(
                *key_columns,
                (col("n_searches") + zeroifnull("before")).alias("n_searches"),
            )
        commit.write(DAILY_TERMS_TABLE, counts)

    return build_store_writer(searches, output, process_batch)


def get_trending_terms(output: Snapshot, k: int = 10) -> DataFrame:
    """Return the top ``k`` keywords per day by day-over-day increase in search count."""
    counts = output.read(DAILY_TERMS_TABLE)
    previous_day_counts = counts.select(
        date_add("day", 1).alias("day"), "term", col("n_searches").alias("n_day_before")
    )
    joined = counts.join(previous_day_counts, ["day", "term"], "left").fillna(
        0, "n_day_before"
    )
    rising_terms = joined.withColumn(
        "rise", col("n_searches") - col("n_day_before")
    ).where(col("rise") > 0)
    top_terms = top_k(rising_terms, ["day"], [desc("rise"), "term"], k)
    return top_terms.select("day", "rank", "term", "n_searches", "n_day_before", "rise")


def _build_partial_sessions(searches: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate each user's searches into time buckets of ``gap_seconds``, which cannot span two sessions.

    This limits skew: even a high-volume crawler contributes only one row per bucket to the window in ``_merge_sessions``.
    """
    search = struct("searched_at", "search_id", "query_text")
    time_bucket = floor(unix_seconds("searched_at") / gap_seconds).alias("slot")
    aggregated = searches.groupBy("user_id", time_bucket).agg(
        F.min(search).alias("first"),
        F.max(search).alias("last"),
        count("*").alias("n_searches"),
    )
    return aggregated.drop("slot")


def _find_adjacent_sessions(
    stored_sessions: DataFrame, searches: DataFrame, gap_seconds: int
) -> DataFrame:
    gap = expr(f"INTERVAL {gap_seconds} SECONDS")
    time_ranges = searches.groupBy("user_id").agg(
        (F.min("searched_at") - gap).alias("since"),
        (F.max("searched_at") + gap).alias("until"),
    )
    overlaps_range = (col("last.searched_at") >= col("since")) & (
        col("session_start") <= col("until")
    )
    return (
        stored_sessions.join(time_ranges, "user_id")
        .where(overlaps_range)
        .select(*stored_sessions.columns)
    )


def _merge_sessions(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most ``gap_seconds`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("first")
    previous_end = F.max(unix_micros("last.searched_at")).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "opens",
            unix_micros("first.searched_at") - previous_end > gap_seconds * 1_000_000,
        )
        .withColumn("session_no", count_if("opens").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_searches").alias("n_searches"),
        )
        .select(
            "user_id",
            col("first.searched_at").alias("session_start"),
            "first",
            "last",
            "n_searches",
        )
    )
