"""Detect benchmark contamination in documents with a single Aho-Corasick automaton.

Documents and benchmark items are tokenized into words of digits, letters and non-ASCII characters,
with A to Z lowercased. Every word n-gram of an item is a pattern, so each text is scanned once
regardless of the pattern count, with no shuffle. Matches are mapped back to offsets in the original text.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    octet_length,
    struct,
    zeroifnull,
)

from litdex.llm.automaton import TEXT_SEPARATOR, WindowAutomaton
from litdex.llm.batches import (
    add_columns,
    temp_column_name,
    find_runs,
    iter_chunks,
    utf8,
)

_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
)

# End-of-text sentinel; it cannot appear in a normalised word.
_END_TOKEN = b"."

_SPACE = ord(" ")
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    item_texts: Sequence[str] = ("text",),
    max_benchmark_bytes: int = 256 << 20,
) -> DataFrame:
    """Annotate each row with the overlap between its ``text`` and the ``item_texts`` columns of ``benchmark``.

    Patterns are n-grams of ``window`` words; a shorter item is a single pattern. The added columns are
    ``n_words``; ``n_hit``, the number of words covered by a match; ``item_ids``, the sorted distinct
    ids of matched items as strings; ``spans``, the merged matches as half-open word and code point
    ranges; and ``contaminated``. Rows are processed independently, and each text is loaded in full,
    using about ten times its size in worker memory. Items without words match nothing. Items with a
    null ``item_id`` still match but are omitted from ``item_ids``.

    The automaton is broadcast and uses three to four times the size of the benchmark on each worker.
    A benchmark larger than ``max_benchmark_bytes`` raises ``ValueError`` before it is collected.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    items = benchmark.select(
        col("item_id").cast("string"),
        explode(array(*map(utf8, item_texts))).alias("content"),
    )
    (n_bytes,) = items.agg(
        F.sum(length("content") + zeroifnull(octet_length("item_id")) + 1)
    ).first()
    if (n_bytes or 0) > max_benchmark_bytes:
        raise ValueError(
            f"The benchmark has {n_bytes} bytes; raise max_benchmark_bytes if memory allows."
        )
    matcher = documents.sparkSession.sparkContext.broadcast(
        _BenchmarkMatcher(items.toArrow(), window)
    )
    annotated = add_columns(
        documents,
        _CONTAMINATION_SCHEMA,
        lambda texts: matcher.value.scan(texts),
        utf8("text"),
    )
    return annotated.withColumn("contaminated", col("n_hit") > 0)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the documents that contain no benchmark n-gram, preserving all their columns."""
    row_col = temp_column_name("row")
    annotated = find_contamination(
        documents.select("text", struct("*").alias(row_col)), benchmark, window
    )
    return annotated.where(~col("contaminated")).select(f"{row_col}.*")


class _BenchmarkMatcher:
    """An automaton built from a benchmark's ``(item_id, content)`` rows, with its word-to-token-id vocabulary."""

    def __init__(self, items: pa.Table, window: int):
        word_chunks = (
            _tokenize(chunk[rows]).values
            for chunk in items["content"].chunks
            for rows in iter_chunks(chunk)
        )
        encoded = (
            pa.chunked_array(word_chunks, pa.string())
            .dictionary_encode()
            .combine_chunks()
        )
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = encoded.dictionary
        self._automaton = WindowAutomaton(self._number(encoded), window)

    def scan(self, texts: pa.Array) -> list[Sequence]:
        """Return the ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` columns for a batch of texts."""
        words = _tokenize(texts)
        offsets = words.offsets.to_numpy()
        starts, ends, patterns = self._automaton.find(
            self._number(words.values.dictionary_encode())
        )
        text_indices = np.searchsorted(offsets, ends) - 1
        n_hit = np.zeros(len(texts), np.int64)
        item_ids = [[]] * len(texts)
        spans = [[]] * len(texts)
        for run_start, count in zip(*find_runs(text_indices), strict=True):
            row = text_indices[run_start]
            run = slice(run_start, run_start + count)
            ranges = _merge_ranges(
                np.column_stack([starts[run], ends[run]]) - offsets[row]
            )
            text = texts[row].as_py()
            n_hit[row], spans[row] = np.diff(ranges).sum(), _add_char_offsets(
                ranges, text, text.translate(_NORMALISATION_TABLE)
            )
            matched_ids = self._item_ids.take(self._automaton.owners(patterns[run]))
            item_ids[row] = sorted(matched_ids.drop_null().unique().to_pylist())
        return [np.diff(offsets) - 1, n_hit, item_ids, spans]

    def _number(self, words: pa.DictionaryArray) -> np.ndarray:
        # Build the hash table from the batch's few distinct words, rather than from the full vocabulary on every call.
        dict_indices = (
            pc.index_in(self._vocabulary, words.dictionary).fill_null(-1).to_numpy()
        )
        token_ids = np.full(len(words.dictionary), TEXT_SEPARATOR, np.int32)
        token_ids[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0)
        token_ids[
            pc.equal(words.dictionary, _END_TOKEN.decode()).to_numpy(
                zero_copy_only=False
            )
        ] = TEXT_SEPARATOR
        return token_ids[words.indices.to_numpy()]


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Return the normalised words of each text, followed by ``_END_TOKEN``."""
    normalised = [
        (text.translate(_NORMALISATION_TABLE) + b" " + _END_TOKEN).lstrip()
        for text in texts.to_pylist()
    ]
    return pc.ascii_split_whitespace(
        pa.array(normalised, pa.binary()).view(pa.string())
    )


def _merge_ranges(word_ranges: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent half-open ranges, given one per row."""
    starts, ends = np.sort(word_ranges, axis=0).T
    has_gap = starts[1:] > ends[:-1]
    return np.column_stack(
        [starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]]
    )


def _add_char_offsets(
    word_ranges: np.ndarray, text: bytes, normalised: bytes
) -> list[dict]:
    """Add code point offsets to word ranges; ``normalised`` must align with ``text`` byte for byte."""
    boundaries = np.flatnonzero(
        np.diff(
            np.frombuffer(normalised, np.uint8) != _SPACE, prepend=False, append=False
        )
    )
    boundaries -= np.searchsorted(
        np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10), boundaries
    )
    return [
        {
            "first_word": start,
            "end_word": end,
            "start": boundaries[2 * start],
            "end": boundaries[2 * end - 1],
        }
        for start, end in word_ranges.tolist()
    ]
