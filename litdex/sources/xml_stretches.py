"""Find stretches: runs of consecutive chunks spanned by a comment, CDATA section or processing instruction.

Whether a split falls inside such a section depends on all preceding text. Each chunk is therefore
reduced to a small summary, including its exit state for every possible entry state, and a parallel
prefix scan composes these state transitions. A reverse scan first finds the candidate closer for
each opener, so that an unmatched opener in corrupt input does not change the state or affect later pages.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_repeat,
    coalesce,
    col,
    count,
    get,
    instr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_substr,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from litdex.operators.joins import skew_join, select_affected_rows
from litdex.operators.ranking import rank_within
from litdex.operators.scans import prefix_scan
from litdex.operators.sieves import apply_bloom_filter
from litdex.sources.scratch import materialize, materialize_with_metric
from litdex.sources.xml_elements import (
    CDATA_OPENER,
    CHUNK_KEY,
    SECTION_DELIMITERS,
    is_longer_name,
    find_unclosed_section,
)

# Row size is limited, so a larger stretch stays split and its chunks are validated individually.
MAX_STRETCH_BYTES = 64 << 20

_FILE_KEY = ["source_file"]
_REVISION_TAG_PATTERN = r"<revision[\s/>]"
_STATE_OUTSIDE = 0
_MARKER_SCHEMA = "struct<position: bigint, closes: boolean, in_page: boolean>"


def find_stretches(chunks: DataFrame) -> DataFrame:
    """Return the chunks to reparse, with their ``position`` and that of their stretch's first chunk (``owner``).

    Chunks are keyed by content hash, so duplicates elsewhere in the file are also returned, each as
    its own owner. No other chunk text is shuffled or written.
    """
    summaries, n_chunks = materialize_with_metric(_summarise_chunks(chunks), count("*"))
    ordered = rank_within(summaries, _FILE_KEY, ["block", "serial"]).withColumnRenamed(
        "rank", "position"
    )
    with_owners = materialize(
        _assign_chunk_owners(_drop_unmatched_openers(ordered, n_chunks), n_chunks)
    )

    stretches = with_owners.groupBy(*_FILE_KEY, "owner").agg(
        count("*").alias("n_chunks"), F.sum("size").alias("size")
    )
    stretches = stretches.where(
        (col("n_chunks") > 1) & (col("size") <= MAX_STRETCH_BYTES)
    ).drop("size")
    with_stretches = skew_join(with_owners, stretches, [*_FILE_KEY, "owner"], "left")
    chunk_keys = materialize(
        with_stretches.where(isnotnull("n_chunks")).select(*CHUNK_KEY).distinct()
    )
    chunk_texts = select_affected_rows(
        apply_bloom_filter(chunks.select(*CHUNK_KEY, "chunk"), chunk_keys),
        chunk_keys,
        CHUNK_KEY,
    ).distinct()
    owner = when(isnull("n_chunks"), col("position")).otherwise(col("owner"))
    return skew_join(with_stretches, chunk_texts, CHUNK_KEY).select(
        *CHUNK_KEY, "position", owner.alias("owner"), "chunk"
    )


def _summarise_chunks(chunks: DataFrame) -> DataFrame:
    """Summarise each chunk and drop its text. States are ``_STATE_OUTSIDE`` and the section types, numbered from 1."""
    chunk = col("chunk")
    is_complete_page = chunk.rlike(
        rf"(?s)\A(?>.*?{_REVISION_TAG_PATTERN}).*?</page\s*+>"
    )

    def find_first_marker(opener: str, closer: str) -> Column:
        is_closer = (
            regexp_substr(chunk, lit(f"{re.escape(opener)}|{re.escape(closer)}"))
            == closer
        )
        is_in_page = is_complete_page & (instr(chunk, closer) < instr(chunk, "</page"))
        return when(
            is_closer.isNotNull(),
            struct(is_closer.alias("closes"), is_in_page.alias("in_page")),
        )

    def get_exit_state(text: Column) -> Column:
        return zeroifnull(
            array_position(lit(list(SECTION_DELIMITERS)), find_unclosed_section(text))
        ).cast("int")

    suffixes = (
        get(split(chunk, re.escape(closer), 2), 1)
        for closer in SECTION_DELIMITERS.values()
    )
    return chunks.select(
        *CHUNK_KEY,
        "block",
        monotonically_increasing_id().alias("serial"),
        octet_length(chunk).alias("size"),
        is_longer_name(chunk).alias("is_longer_name"),
        is_complete_page.alias("is_whole"),
        chunk.rlike(_REVISION_TAG_PATTERN).alias("has_revision"),
        chunk.rlike(r"</revision\s*+>\s*+</page\s*+>\s*+\z").alias("ends_a_page"),
        array(
            *(
                find_first_marker(*delimiters)
                for delimiters in SECTION_DELIMITERS.items()
            )
        ).alias("markers"),
        array(*map(get_exit_state, (chunk, *suffixes))).alias("exits"),
    )


def _drop_unmatched_openers(marks: DataFrame, n_chunks: int) -> DataFrame:
    """Keep a section open past the end of a chunk only if the next marker of its type is a matching closer.

    A closer does not match if the section would enclose a complete page and the chunk at either end
    looks like a separate page.
    """
    position = col("position")

    def add_position(marker: Column) -> Column:
        return when(
            marker.isNotNull(),
            struct(position, marker["closes"], marker["in_page"]).cast(_MARKER_SCHEMA),
        )

    def keep_nearest(farther: Column, nearer: Column) -> Column:
        return zip_with(nearer, farther, lambda near, far: coalesce(near, far))

    page_marker = when(
        col("is_whole"), struct(position, lit(False), lit(True)).cast(_MARKER_SCHEMA)
    )
    positioned_markers = array_append(transform("markers", add_position), page_marker)
    identity = array_repeat(lit(None).cast(_MARKER_SCHEMA), len(SECTION_DELIMITERS) + 1)
    reverse_scan_input = marks.withColumns(
        {"step": n_chunks - position, "value": positioned_markers}
    )

    def has_matching_closer(section_index: int, opener: str) -> Column:
        closer = col("before")[section_index]
        next_page = col("before")[len(SECTION_DELIMITERS)]
        # The closer's chunk may itself be a separate page, unless it has a bare "]]>" or the revision missing from the opener's chunk.
        is_same_page = lit(opener == CDATA_OPENER) | ~col("has_revision")
        encloses_page = (
            next_page["position"] <= closer["position"] - is_same_page.cast("int")
        ).eqNullSafe(True)
        return closer["closes"] & ~(
            encloses_page & (closer["in_page"] | col("ends_a_page"))
        )

    stays_open = array(
        lit(False),
        *(
            has_matching_closer(*indexed_opener)
            for indexed_opener in enumerate(SECTION_DELIMITERS)
        ),
    )
    exit_states = transform(
        "exits", lambda state: when(stays_open[state], state).otherwise(_STATE_OUTSIDE)
    )
    scanned = prefix_scan(
        reverse_scan_input, _FILE_KEY, n_chunks, keep_nearest, identity
    )
    return scanned.select(
        *CHUNK_KEY,
        "position",
        "size",
        "is_longer_name",
        "markers",
        exit_states.alias("exits"),
    )


def _assign_chunk_owners(marks: DataFrame, n_chunks: int) -> DataFrame:
    """Assign each chunk its ``owner``: the position of the last valid split at or before it."""

    def build_transition(state: Column, last_split: Column | None = None) -> Column:
        return struct(
            state.alias("state"), lit(last_split).cast("bigint").alias("last_cut")
        )

    def compose(earlier: Column, later: Column) -> Column:
        def chain_transition(first: Column) -> Column:
            second = later[first["state"]]
            return build_transition(
                second["state"], coalesce(second["last_cut"], first["last_cut"])
            )

        return transform(earlier, chain_transition)

    section_states = range(1, len(SECTION_DELIMITERS) + 1)
    exit_states = col("exits")
    transitions = array(
        build_transition(
            exit_states[_STATE_OUTSIDE], when(~col("is_longer_name"), col("position"))
        ),
        *(
            build_transition(
                when(col("markers")[state - 1].isNull(), state).otherwise(
                    exit_states[state]
                )
            )
            for state in section_states
        ),
    )
    identity = array(
        *(build_transition(lit(state)) for state in (_STATE_OUTSIDE, *section_states))
    )
    scan_input = marks.select(
        *CHUNK_KEY, "size", col("position").alias("step"), transitions.alias("value")
    )
    owner = coalesce(
        compose(col("before"), col("value"))[_STATE_OUTSIDE]["last_cut"], lit(1)
    )
    scanned = prefix_scan(scan_input, _FILE_KEY, n_chunks, compose, identity)
    return scanned.select(
        *CHUNK_KEY, "size", col("step").alias("position"), owner.alias("owner")
    )
