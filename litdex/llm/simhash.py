"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints, without comparing all pairs.

A fingerprint is treated as a ring of eight segments. If two differ in at most ``d`` bits, there is a
start segment from which every chain of ``n`` consecutive segments differs in at most ``n * d / 8`` bits
(Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search"). For small ``d``,
four segments near that start must be equal, and these form the bucket key. Within a bucket, the chain
distance limits prune candidate pairs before all 64 bits are compared. There are no false negatives.

Identical fingerprints are deduplicated first, oversized buckets are split by a new ring over the bits
outside their key, and each task emits only enough edges to span the components it finds.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, product, repeat
from operator import le

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    size,
    struct,
)
from xxhash import xxh64_intdigest

from litdex.llm.batches import add_columns, map_batches, temp_column_name, utf8
from litdex.operators.graphs import connected_components
from litdex.operators.joins import skew_join
from litdex.operators.sieves import deduplicate_by_key, split_by_keys
from litdex.sources.scratch import materialize, materialize_with_metric

_SEED = 42
_N_SEGMENTS = 8
_KEY_SEGMENTS = 4
_CHAIN_LENGTH = 7
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def add_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint`` of each ``text`` as a signed bigint.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Words are split on
    ASCII whitespace and A to Z are lower-cased. A text shorter than ``shingle_words`` forms a single
    shingle, and a text with no words has fingerprint 0. Run time is linear in text length, and each
    text must fit in one worker's memory along with its words and their hashes.
    """
    return add_columns(
        documents,
        "fingerprint bigint",
        partial(_compute_fingerprints, shingle_words),
        utf8("text"),
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row of ``(doc_id, text)``; see ``group_fingerprints``."""
    fingerprints = add_fingerprints(
        documents.select("doc_id", "text"), shingle_words
    ).drop("text")
    return group_fingerprints(materialize(fingerprints), max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    If several rows share a retained id, the one with the smallest text is kept. Rows with a null id are
    dropped. Documents are filtered against the ids to remove, so retained documents are not shuffled.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    keep_flags = groups.groupBy("doc_id").agg(
        bool_or(col("doc_id") == col("component_id")).alias("stays")
    )
    row_col = temp_column_name("row")
    deduplicated = deduplicate_by_key(
        documents.select("doc_id", struct("*").alias(row_col)),
        "doc_id",
        [f"{row_col}.text"],
    )
    _, retained = split_by_keys(
        deduplicated, keep_flags.where(~col("stays")).select("doc_id")
    )
    return retained.select(f"{row_col}.*")


def group_fingerprints(
    df: DataFrame, max_distance: int = 3, max_bucket_size: int = 16_384
) -> DataFrame:
    """Add ``component_id``, the smallest id in each connected component, to materialized ``(doc_id, fingerprint)`` rows.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``, which must be
    from 0 to 4. Duplicate rows are preserved, and rows with a null id are connected like any other.
    Buckets with more than ``max_bucket_size`` fingerprints are split, which does not change the result.
    """
    if not 0 <= max_distance <= _N_SEGMENTS - _KEY_SEGMENTS:
        raise ValueError(
            f"max_distance must be from 0 to {_N_SEGMENTS - _KEY_SEGMENTS}, not {max_distance}."
        )
    fingerprints = materialize(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    buckets = _build_candidate_buckets(fingerprints, max_distance, max_bucket_size)
    edges = map_batches(
        buckets, "a bigint, b bigint", partial(_find_spanning_edges, max_distance)
    )
    components = connected_components(materialize(edges.distinct())).withColumnRenamed(
        "node", "fingerprint"
    )

    min_ids = (
        components.join(fingerprints, "fingerprint")
        .groupBy("component")
        .agg(F.min("first_id").alias("linked_id"))
    )
    component_ids = fingerprints.join(
        skew_join(components, min_ids, ["component"]), "fingerprint", "left"
    ).select("fingerprint", coalesce("linked_id", "first_id").alias("component_id"))
    return skew_join(df, component_ids, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    hashes = [
        _hash_shingles(text.lower().split(), shingle_words)
        for text in texts.to_pylist()
    ]
    shingle_counts = np.array([len(text_hashes) for text_hashes in hashes])
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    return [
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
        ).view("<i8")
    ]


def _hash_shingles(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = zip(
        *(words[shift:] for shift in range(min(shingle_words, len(words)))),
        strict=False,
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )


def _chain_distance_limits(max_distance: int) -> list[int]:
    """Return the maximum Hamming distance allowed for a chain of 1, 2, ... segments."""
    return [
        length * max_distance // _N_SEGMENTS for length in range(1, _N_SEGMENTS + 1)
    ]


def _assign_ring_buckets(
    df: DataFrame, max_distance: int, segment_bits: int
) -> DataFrame:
    """Explode each row into one finer ``bucket`` per key of its ``code``, keeping the non-key bits as the new code.

    There is a key for each start segment and each pattern of differing segments that the chain distance limits allow.
    """
    key_layouts = {
        tuple(offset for offset in range(_N_SEGMENTS) if not diff_mask[offset])[
            :_KEY_SEGMENTS
        ]
        for diff_mask in product((0, 1), repeat=_N_SEGMENTS)
        if all(map(le, accumulate(diff_mask), _chain_distance_limits(max_distance)))
    }
    # Each order lists the key segments, beginning at the start of the chain, followed by the non-key segments.
    segment_orders = [
        [
            (start + offset) % _N_SEGMENTS
            for offset in sorted(
                range(_N_SEGMENTS), key=lambda offset: offset not in layout
            )
        ]
        for start, layout in product(range(_N_SEGMENTS), sorted(key_layouts))
    ]

    def pack_segments(positions: range) -> str:
        mask = (1 << segment_bits) - 1
        segments = (
            f"shiftright(code, order[{position}] * {segment_bits}) & {mask}"
            for position in positions
        )
        return " | ".join(
            f"shiftleft({segment}, {n * segment_bits})"
            for n, segment in enumerate(segments)
        )

    orders_sql = ", ".join(f"array{tuple(order)}" for order in segment_orders)
    return df.selectExpr("*", f"explode(array({orders_sql})) AS order").selectExpr(
        "fingerprint",
        "coalesce(start, order[0]) AS start",
        f"xxhash64(bucket, order, {pack_segments(range(_KEY_SEGMENTS))}) AS bucket",
        f"{pack_segments(range(_KEY_SEGMENTS, _N_SEGMENTS))} AS code",
    )


def _build_candidate_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return ``(start, members)`` buckets of bounded size such that every pair within ``max_distance`` shares a bucket."""
    pending = fingerprints.selectExpr(
        "fingerprint", "int(NULL) AS start", "0L AS bucket", "fingerprint AS code"
    )
    completed = []
    for segment_bits in (8, 4, 2, 1):
        bucketed = _assign_ring_buckets(pending, max_distance, segment_bits)
        # The last ring leaves four non-key bits, so no bucket has more than 16 members.
        sizes = (
            bucketed.groupBy("bucket")
            .count()
            .where(col("count") > max(max_bucket_size, 16))
        )
        oversized, n_oversized = materialize_with_metric(
            sizes.select("bucket"), count("*")
        )
        if not n_oversized:
            completed.append(bucketed)
            break
        completed.append(skew_join(bucketed, oversized, ["bucket"], "left_anti"))
        pending = materialize(skew_join(bucketed, oversized, ["bucket"], "left_semi"))
    return (
        reduce(DataFrame.unionByName, completed)
        .repartition("bucket")
        .groupBy("bucket", "start")
        .agg(collect_list("fingerprint").alias("members"))
        .where(size("members") > 1)
        .select("start", "members")
    )


def _find_spanning_edges(max_distance: int, buckets: pa.RecordBatch) -> Iterator[dict]:
    """Compare the members of each bucket and emit an edge from each fingerprint to the smallest in its component."""
    buckets = buckets.take(np.argsort(-buckets["members"].value_lengths().to_numpy()))
    sizes = buckets["members"].value_lengths().to_numpy()
    members = buckets["members"].flatten().to_numpy().view(np.uint64)
    rotation = np.repeat(8 * buckets["start"].to_numpy(), sizes).astype(np.uint64)
    rotated = members >> rotation | members << (64 - rotation) % 64
    # Only the longest chain per limit needs checking, as it implies the others. The bucket key already enforces limit 0.
    chains = {
        limit: length
        for length, limit in enumerate(
            _chain_distance_limits(max_distance)[:_CHAIN_LENGTH], 1
        )
        if limit
    }

    nodes, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    for offset in range(1, sizes[0]):
        end = sizes[sizes > offset].sum()
        left = np.arange(end - offset)
        diff_bits = rotated[: end - offset] ^ rotated[offset:end]
        for limit, length in chains.items():
            is_candidate = (
                np.bitwise_count(diff_bits << np.uint64(64 - 8 * length)) <= limit
            )
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[
            np.bitwise_count(members[left] ^ members[left + offset]) <= max_distance
        ]
        roots = _union_sets(roots, node_ids[left], node_ids[left + offset])
    has_parent = roots != np.arange(len(nodes))
    yield {
        "a": nodes[has_parent].view(np.int64),
        "b": nodes[roots[has_parent]].view(np.int64),
    }


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find); ``roots`` maps every node directly to the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
