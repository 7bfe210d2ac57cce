"""Tests that store commits are atomic and intermediate tables are written to the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from litdex.settings import BUCKET_BYTES
from litdex.sources.scratch import materialize, scratch_block, scratch_path
from litdex.sources.store import OutputNotFoundError, Store, Table
from tests.support import assert_same_rows, count_files_read, settings

LOG_TABLE = Table("log", partition_by=("value",))
KEYED_TABLE = Table("keyed", key=("id",), sort_by=("value",))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def rows(spark, *values):
    return spark.createDataFrame(values, "id bigint, value string")


def test_updates_append_or_upsert_and_compaction_preserves_rows(spark, store):
    with store.replace() as commit:
        commit.write(LOG_TABLE, rows(spark, (1, "a")))
        commit.write(KEYED_TABLE, rows(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d")))
    with store.update() as commit:
        commit.write(LOG_TABLE, rows(spark, (1, "b")))
        commit.write(
            KEYED_TABLE,
            rows(spark, (1, "e"), (4, "f")),
            clear=rows(spark, (1, ""), (2, "")),
        )
    for _ in range(2):
        assert_same_rows(store.head().read(LOG_TABLE), [(1, "a"), (1, "b")])
        assert_same_rows(store.head().read(KEYED_TABLE), [(1, "e"), (3, "d"), (4, "f")])
        store.compact()
    assert (len(store.status()["current"]), len(store.status()["superseded"])) == (2, 4)


def test_read_amplification_stays_bounded_across_repeated_updates(spark, store):
    table = Table.keyed("keyed", "id")
    expected = {key: "first" for key in range(30_000)}
    file_counts = []
    with settings(spark, {BUCKET_BYTES.key: "40000"}):
        with store.replace() as commit:
            commit.write(
                table, spark.range(30_000).selectExpr("id", "'first' AS value")
            )
        base = store.status()["current"]
        for i in range(30):
            upserts_df, deletes_df = (
                spark.sql(f"SELECT {key}L AS id, '{i}' AS value") for key in (i % 7, i)
            )
            with store.update() as commit:
                file_counts.append(
                    count_files_read(commit.read(table, upserts_df), "keyed")
                )
                commit.write(table, upserts_df, clear=deletes_df)
            del expected[i]
            expected[i % 7] = str(i)
    assert (
        0 < max(file_counts[10:]) <= max(file_counts[:10]) + 2
        and store.status()["current"][:1] == base
    )
    assert_same_rows(store.head().read(table), expected.items())


def test_replace_supersedes_previous_output_without_affecting_existing_readers(
    spark, store
):
    with store.replace() as commit:
        previous_df = commit.write_counting(LOG_TABLE, rows(spark, (1, "a")), "n_rows")
    with store.replace() as commit:
        commit.write(LOG_TABLE, rows(spark, (2, "b")))
    assert_same_rows(store.head().read(LOG_TABLE), [(2, "b")])
    assert store.head().notes == {}
    assert_same_rows(previous_df, [(1, "a")])


def test_interrupted_commit_is_not_published(spark, store):
    with store.replace() as commit:
        commit.write(KEYED_TABLE, rows(spark, (1, "a")))
    with pytest.raises(InterruptedError), store.update() as commit:
        commit.write(KEYED_TABLE, rows(spark, (1, "b")))
        raise InterruptedError
    assert_same_rows(store.head().read(KEYED_TABLE), [(1, "a")])
    assert store.status()["superseded"] == []


def test_concurrent_write_conflict_fails_later_commit(store):
    with pytest.raises(FileExistsError), store.update(), store.update():
        pass


def test_reading_missing_table_raises_output_not_found(store):
    with pytest.raises(OutputNotFoundError, match="No 'log' has been saved"):
        store.head().read(LOG_TABLE)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        f"{Path(checkpoint_dir).name}/litdex-" in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_block_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_block(spark):
        files = [
            Path(urlparse(file).path)
            for file in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(
        applicationId="made-up", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=fake_context, conf={}), "table")
