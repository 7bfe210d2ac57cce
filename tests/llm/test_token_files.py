import os
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer, models, pre_tokenizers

from litdex.llm.batches import BoundedCache
from litdex.llm.inputs import get_tokenizer_path
from litdex.llm.queries import token_report
from litdex.llm.token_files import read_manifest, read_tokens, write_tokens
from litdex.llm.tokenizer import Encoder
from tests import support
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_rng,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000",
    *"aZé漢😀07.!'",
    "'s",
    "'ll",
    "  ",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(library):
    return Encoder(library.to_str())


def expected_token_ids(library, text, end_id=0):
    return [*library.encode(text or "", add_special_tokens=False).ids, end_id]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_cached_encoding_matches_reference_tokenizer(library, encoder, texts):
    encoded = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary()), end_id=7
    )
    assert encoded.to_pylist() == [
        expected_token_ids(library, text, 7) for text in texts
    ]


def test_multi_script_text_matches_reference_tokenizer(library, encoder):
    text = "".join(
        f" a{chr(code_point)}n {chr(code_point) * 2}" for code_point in range(0x600)
    ) + prose(make_rng(), 300)
    assert encoder.encode(pa.array([text.encode()]), end_id=0).to_pylist() == [
        expected_token_ids(library, text)
    ]


def test_invalid_utf8_bytes_are_replaced(library, encoder):
    # Deliberately malformed UTF-8.
    text = b"one tw\xc3 thr\xffee \xa9 four"
    expected = expected_token_ids(library, text.decode(errors="replace"))
    assert encoder.encode(pa.array([text]), end_id=0).to_pylist() == [expected]


def test_bpe_merges_do_not_cross_word_boundaries():
    tokenizer = Tokenizer(
        models.BPE({"a": 1, "b": 2, "Ġ": 3, "aĠ": 4, "Ġb": 5}, [("a", "Ġ"), ("Ġ", "b")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    encoded = Encoder(tokenizer.to_str()).encode(pa.array([b" a b ba bb"]), end_id=0)
    assert encoded.to_pylist() == [expected_token_ids(tokenizer, " a b ba bb")]


def test_other_tokenizers_fall_back_to_whole_text_encoding():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS] * 10
    encoded = Encoder(tokenizer.to_str()).encode(
        pa.array([text.encode() for text in texts]), end_id=0
    )
    assert encoded.to_pylist() == [
        expected_token_ids(tokenizer, text) for text in texts
    ]


def test_full_cache_evicts_entries_and_returns_correct_values():
    cache_misses = []

    def compute_lengths(keys):
        cache_misses.extend(keys.to_pylist())
        return pa.array([len(key) for key in keys.to_pylist()], pa.int64())

    cache = BoundedCache(compute_lengths, pa.int64(), max_key_bytes=100)
    keys = [b"x" * n for n in range(30)] * 2
    for _ in range(3):
        assert cache(pa.array(keys)).to_pylist() == list(map(len, keys))
    assert cache_misses.count(b"x") == 1 and cache_misses.count(b"x" * 29) == 3


def test_token_files_contain_all_rows_in_order(spark, library, tmp_path, either_plan):
    rng = make_rng()
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, prose(rng, 8_000), *(prose(rng, 3) for _ in range(40))],
            -3,
        ),
        (None, "no id"),
    ]
    rows += [rows[12]] * 3
    rng.shuffle(rows)
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "ids",
        "shard",
        "content",
        "start",
    )
    report_df = token_report(docs_df, str(tmp_path / "tokens"))

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected_ids = [expected_token_ids(library, text) for _, text in rows]
    offsets = accumulate(map(len, expected_ids), initial=0)
    checksums = (
        zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        for token_ids in expected_ids
    )
    support.assert_same_rows(
        report_df,
        zip((row[0] for row in rows), offsets, map(len, expected_ids), checksums),
    )
    stored_table = pa.concat_tables(
        orc.read_table(shard_path)
        for shard_path in sorted((tmp_path / "tokens/shards").glob("*.orc"))
    )
    assert stored_table["ids"].to_pylist() == expected_ids


def test_point_lookup_skips_row_groups_and_stripes_are_read_in_parallel(
    spark, tmp_path
):
    rng, path = make_rng(), str(tmp_path / "tokens")
    docs_df = spark.createDataFrame(
        [(2 * i, prose(rng, 1)) for i in range(20_000)], DOCUMENTS_SCHEMA
    )
    with support.settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_tokens(docs_df, path, get_tokenizer_path(), 0, stripe_bytes=64 << 10)
    (shard_path,) = (tmp_path / "tokens/shards").glob("*.orc")
    assert (
        orc.ORCFile(shard_path).nstripes > 2
        and orc.ORCFile(shard_path).row_index_stride == 1_000
    )

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(str(shard_path)).where(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # An odd id is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert (count_scanned_rows(850), count_scanned_rows(851)) == (1_000, 0)
    assert "EqualTo(doc_id,850)" in support.get_physical_plan(
        read_tokens(spark, path).where("doc_id = 850")
    )
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": str(64 << 10)}):
        assert (
            read_tokens(spark, path)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 2
        )


def test_handles_empty_corpus_and_rejects_existing_output_path(spark, tmp_path):
    path = str(tmp_path / "tokens")
    assert (
        token_report(documents(spark, []), path).count()
        == read_manifest(spark, path).count()
        == 0
    )
    with pytest.raises(Exception, match="already exists"):
        write_tokens(documents(spark, ["text"]), path, get_tokenizer_path(), 0)
