import re

import pytest
from xxhash import xxh64

from litdex.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from litdex.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_rng,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
        )
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def brute_force_clusters(rows, max_distance):
    """Label each ``(doc_id, fingerprint)`` row with the smallest id in its connected component, comparing all pairs."""
    component_ids = {}
    for doc_id, root in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, doc_id)
        for current in queue:
            for _, candidate in rows:
                if (
                    candidate not in component_ids
                    and ((current ^ candidate) % 2**64).bit_count() <= max_distance
                ):
                    component_ids[candidate] = doc_id
                    queue.append(candidate)
    return [(doc_id, simhash, component_ids[simhash]) for doc_id, simhash in rows]


def test_near_duplicate_groups_match_brute_force(spark):
    rng = make_rng()
    originals = [prose(rng, 60) for _ in range(12)]
    variants = [
        rng.choice(originals) + f" {rng.random()}" * rng.randint(0, 8)
        for _ in range(60)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                prose(rng, 2_000),
                *originals,
                originals[0].upper(),
                *variants,
            ],
            -2,
        )
    ]
    rows += [
        rows[11],
        (None, originals[1]),
        (None, "alone"),
        (20, "another text of a used id"),
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "fingerprint", "component_id"
    )
    expected = brute_force_clusters(
        [(doc_id, fingerprint(text)) for doc_id, text in rows], 3
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(find_near_duplicate_groups(docs_df), expected)


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(1, 1_000), (3, 1_000), (3, 16), (4, 1_000)]
)
def test_finds_all_pairs_regardless_of_differing_bit_positions(
    spark, max_distance, max_bucket
):
    rng = make_rng(max_distance)

    def flip_bits(bits, n_flips, positions=range(64)):
        return bits ^ sum(1 << position for position in rng.sample(positions, n_flips))

    originals = [rng.getrandbits(64) for _ in range(400)]
    variants = [
        flip_bits(original, max_distance + (i % 4 == 0))
        for i, original in enumerate(originals)
    ]
    dense_cluster = [
        flip_bits(originals[0], rng.randint(3, 7), range(0, 32, 2)) for _ in range(120)
    ]
    rows = list(enumerate(map(signed, [*originals, *variants, *dense_cluster])))
    fingerprints_df = materialize(
        spark.createDataFrame(rows, "doc_id bigint, fingerprint bigint")
    )
    assert_same_rows(
        group_fingerprints(fingerprints_df, max_distance, max_bucket),
        brute_force_clusters(rows, max_distance),
    )


def test_drop_near_duplicates_keeps_one_document_per_group(spark, either_plan):
    text = prose(make_rng(1), 300)
    other_text = prose(make_rng(2), 300)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (9, other_text),
        (7, None),
        (8, ""),
        (None, "no id"),
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "component_id", "rank"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 7, 9]


def test_handles_empty_input_and_rejects_excessive_max_distance(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicate_groups(documents(spark, []), max_distance=5)


def test_drop_near_duplicates_does_not_shuffle_retained_documents(spark):
    rng = make_rng()
    texts = [prose(rng, 20) for _ in range(30)]
    deduplicated_df = drop_near_duplicates(
        materialize(documents(spark, texts + texts[:5]))
    )
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert_same_rows(deduplicated_df, enumerate(texts))
