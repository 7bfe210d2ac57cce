"""Checksums of formatted output, for comparing two copies of a dataset without comparing the full text."""

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from litdex.llm.batches import add_columns, parse_arrow_schema
from litdex.shipping import ship_package

_DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_ROWS_PER_BATCH = 10_000


def add_token_checksums(tokens: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the CRC-32 of each row's ``ids`` as little-endian unsigned 32-bit integers."""
    return add_columns(tokens, "ids_crc32 bigint", _compute_checksums, col("ids"))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Summarise ``parse_turns`` output per conversation: counts, and SHA-256 digests of the turns and the loss text.

    SHA-256 is sequential, so each conversation is streamed through a single task without being buffered in full.
    """
    ship_package(turns.sparkSession)
    sorted_turns = turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_turns.mapInArrow(
        partial(_digest_batches, parse_arrow_schema(_DIGEST_SCHEMA)), _DIGEST_SCHEMA
    )


def _compute_checksums(ids: pa.ListArray) -> list[list[int]]:
    values = ids.flatten().to_numpy().astype("<u4")
    offsets = ids.offsets.to_numpy()
    return [
        [zlib.crc32(values[start:end]) for start, end in pairwise(offsets - offsets[0])]
    ]


def _digest_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    turns = (turn for batch in batches for turn in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(turns, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)


def _digest_conversation(conv_id: int | None, turns: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for turn in turns:
        turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_hash.update(turn["learnt"].encode())
        n_turns += 1
        loss_chars += len(turn["learnt"])
        formatted_chars += turn["formatted_chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
