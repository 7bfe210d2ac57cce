"""Remove long word sequences that occur earlier in the corpus, using fixed-block anchors.

1. Each text is split into non-overlapping blocks of half a window, called anchors. The first
   occurrence of any window contains a complete anchor.
2. Every sliding block of that length is a probe, matched against the anchors. Probes repeated within
   a chunk of text are combined map-side, so a common passage does not become a hot key.
3. Both sides of a hit are extended, left and right, to all windows that contain them. Extending every
   probe against every anchor would be quadratic in the number of copies of a passage. Instead, equal
   extensions are grouped by a digest of over 96 bits, and the earliest is the original.
4. The remaining extensions are merged into maximal repeats, which are removed from the text.

A false positive only costs an extra extension, so probes can use short fingerprints.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from xxhash import xxh3_128_digest

from litdex.llm.batches import (
    add_columns,
    to_list_array,
    map_batches,
    concat_ranges,
    find_runs,
    iter_chunks,
    utf8,
)
from litdex.llm.exchange import PACK_SCHEMA, Exchange
from litdex.sources.scratch import materialize, releasing_shuffles

_PROBE_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("doc_id", "<i8"),
        ("place", "<i4"),
        ("is_anchor", "?"),
        ("is_hit", "?"),
    ]
)
_POSITION_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("place", "<i4"), ("version", "<i4")]
)
_EXTENSION_DTYPE = np.dtype([*_POSITION_DTYPE.descr, ("digest", "<u8")])

_POSITIONS_SCHEMA = "doc_id bigint, versions array<int>, places array<int>"
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, repeats array<struct<first_word: bigint, end_word: bigint>>"

# Each bucket matches the probes from at most this much text, about a million probes.
_TEXT_BYTES_PER_BUCKET = 8 << 20

# Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_WORD_WITH_TRAILING_SPACE = re.compile(rb"\S+\s*")


def remove_duplicate_substrings(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` consecutive words that also occurs earlier.

    Words are split on ASCII whitespace and compared without normalisation. An occurrence is earlier if
    it has a smaller ``doc_id`` or starts further left in the same text, always based on the original
    input. A word is removed along with its trailing whitespace. Adds the columns ``n_words``,
    ``n_removed`` and ``repeats``, the half-open word ranges that were removed.

    Rows with the same id and text count as one document and get the same result; different texts with
    the same id are ordered by their hash. Rows with a null id lose no words and never count as earlier
    occurrences. Each text must fit in one worker's memory along with a few hashes per word.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    result_cols = "text", "n_words", "n_removed", "repeats"
    texts = documents.select(
        col("doc_id").cast("bigint"),
        utf8("text").alias("content"),
        struct("*").dropFields(*result_cols).alias("others"),
    ).withColumn("version", F.hash("content"))
    n_bytes = texts.agg(F.sum(F.length("content"))).first()[0] or 0
    n_buckets = max(
        n_bytes / _TEXT_BYTES_PER_BUCKET,
        2 * documents.sparkSession.sparkContext.defaultParallelism,
    )
    finder = _DuplicateSubstringFinder(
        window, block=(window + 1) // 2, bucket_bits=math.ceil(math.log2(n_buckets))
    )

    with releasing_shuffles(documents.sparkSession):
        hits = materialize(finder.find_hits(texts.select("doc_id", "content").dropna()))
        originals = materialize(
            finder.find_originals(texts.drop("others").join(hits, "doc_id"))
        )
    joined = texts.join(hits, "doc_id", "left").join(originals, "doc_id", "left")
    input_cols = map(col, ("content", "version", "hits", "versions", "places"))
    return add_columns(joined, _RESULT_SCHEMA, finder.cut_repeats, *input_cols).select(
        "others.*", *result_cols
    )


@dataclass(frozen=True)
class _DuplicateSubstringFinder:
    """The stages of the duplicate substring search, for given window and block sizes in words."""

    window: int
    block: int
    bucket_bits: int

    def find_hits(self, texts: DataFrame) -> DataFrame:
        """Return ``(doc_id, hits)``: the start positions of all probes that match an anchor, and of those anchors."""
        exchange = Exchange(
            _PROBE_DTYPE, self.bucket_bits, key_bits=32, combine=_deduplicate_probes
        )
        hits = exchange.deliver(
            map_batches(texts, PACK_SCHEMA, partial(self._probe, exchange)),
            PACK_SCHEMA,
            self._match,
        )
        return self._homeward.deliver(
            hits, _POSITIONS_SCHEMA, _group_positions_by_document
        ).selectExpr("doc_id", "places AS hits")

    def find_originals(self, texts: DataFrame) -> DataFrame:
        """Return, per document, the ``versions`` and ``places`` of the windows around hits that are first occurrences."""
        exchange = Exchange(
            _EXTENSION_DTYPE,
            self.bucket_bits,
            key_bits=32,
            combine=_keep_first_occurrences,
        )
        originals = exchange.deliver(
            map_batches(texts, PACK_SCHEMA, partial(self._extend, exchange)),
            PACK_SCHEMA,
            self._elect,
        )
        return self._homeward.deliver(
            originals, _POSITIONS_SCHEMA, _group_positions_by_document
        )

    def cut_repeats(
        self, texts: pa.Array, versions: pa.Array, *lists: pa.ListArray
    ) -> list[tuple]:
        """Remove the windows around hits that are not first occurrences, and return the result columns."""
        return list(
            zip(
                *map(
                    self._cut,
                    texts.to_pylist(),
                    versions.to_pylist(),
                    *map(_to_numpy_arrays, lists),
                ),
                strict=True,
            )
        )

    @property
    def _homeward(self) -> Exchange:
        return Exchange(_POSITION_DTYPE, self.bucket_bits, key_bits=0)

    def _send_home(self, records: np.ndarray, *field_names: str) -> dict:
        fields = {name: records[name] for name in ("doc_id", *field_names)}
        return self._homeward.pack(
            key=_document_shuffle_key(records["doc_id"]), **fields
        )

    def _probe(self, probes: Exchange, batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk in iter_chunks(batch["content"]):
            words = _HashedWords(batch["content"][chunk])
            n_probes = (words.counts - self.block + 1).clip(0)
            positions = concat_ranges(np.zeros_like(n_probes), n_probes)
            yield probes.pack(
                key=words.run_hashes(
                    concat_ranges(words.firsts, n_probes), self.block, lane=0
                ),
                doc_id=batch["doc_id"][chunk].to_numpy().repeat(n_probes),
                place=positions,
                is_anchor=positions % self.block == 0,
            )

    def _match(self, probes: np.ndarray) -> dict:
        indices, starts, lengths = _group_duplicate_keys(probes)
        probes["is_hit"][indices] |= np.logical_or.reduceat(
            probes["is_anchor"][indices], starts
        ).repeat(lengths)
        return self._send_home(probes.compress(probes["is_hit"]), "place")

    def _extend(self, extensions: Exchange, batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk in iter_chunks(batch["content"]):
            rows, words = batch[chunk], _HashedWords(batch["content"][chunk])
            starts = list(
                map(
                    np.flatnonzero,
                    map(
                        self._windows_around,
                        _to_numpy_arrays(rows["hits"]),
                        words.counts,
                    ),
                )
            )
            row_ids, positions = np.arange(len(rows)).repeat(
                [len(row_starts) for row_starts in starts]
            ), np.concatenate(starts)
            doc_fields = {
                name: rows[name].to_numpy()[row_ids] for name in ("doc_id", "version")
            }
            key, digest = (
                words.run_hashes(words.firsts[row_ids] + positions, self.window, lane)
                for lane in (0, 1)
            )
            yield extensions.pack(key=key, digest=digest, place=positions, **doc_fields)

    def _elect(self, extensions: np.ndarray) -> dict:
        return self._send_home(_keep_first_occurrences(extensions), "place", "version")

    def _windows_around(self, hits: np.ndarray, n_words: int) -> np.ndarray:
        """Return a mask of the windows in a text that fully contain a block starting at one of ``hits``."""
        return _range_coverage_mask(
            hits + self.block - self.window, hits + 1, n_words - self.window + 1
        )

    def _cut(
        self,
        text: bytes,
        version: int,
        hits: np.ndarray,
        versions: np.ndarray,
        originals: np.ndarray,
    ) -> tuple:
        n_words, repeat_starts = len(text.split()), hits
        if len(hits):
            is_repeated = self._windows_around(hits, n_words)
            is_repeated[
                originals[(versions == version) & (originals < len(is_repeated))]
            ] = False
            repeat_starts = np.flatnonzero(is_repeated)
        if not len(repeat_starts):
            return text.decode(errors="replace"), n_words, 0, []
        is_removed = _range_coverage_mask(
            repeat_starts, repeat_starts + self.window, n_words
        )
        leading_space = text[: len(text) - len(text.lstrip())]
        cleaned_text = leading_space + b"".join(
            compress(_WORD_WITH_TRAILING_SPACE.findall(text), (~is_removed).tolist())
        )
        repeats = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        return (
            cleaned_text.decode(errors="replace"),
            n_words,
            is_removed.sum(),
            list(map(tuple, repeats.tolist())),
        )


class _HashedWords:
    """The flattened words of a batch of texts, each stored as the two 64-bit lanes of a 128-bit hash."""

    def __init__(self, texts: pa.Array):
        digests = [
            b"".join(map(xxh3_128_digest, text.split())) for text in texts.to_pylist()
        ]
        self.counts = np.array([len(text_digests) // 16 for text_digests in digests])
        self.firsts = np.cumsum(self.counts) - self.counts
        self._lanes = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2).T

    def run_hashes(self, starts: np.ndarray, length: int, lane: int) -> np.ndarray:
        """Hash ``length`` words from each of ``starts``, which index the flattened words; lanes are independent."""
        hashes, width = self._lanes[lane], 1
        while shift := min(width, length - width):
            hashes = _mix_hash(_mix_hash(hashes[:-shift]) + hashes[shift:])
            width += shift
        return hashes[starts]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> 32
    return values


def _range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the indices below ``size`` that are covered by any of the half-open ranges."""
    size = max(size, 0)
    n_starts, n_ends = (
        np.bincount(np.minimum(np.maximum(bounds, 0), size), minlength=size + 1)
        for bounds in (starts, ends)
    )
    return np.cumsum(n_starts - n_ends)[:size] > 0


def _document_shuffle_key(doc_ids: np.ndarray) -> np.ndarray:
    """Return the shuffle key used to group positions by document."""
    return doc_ids.astype(np.uint64) * _HASH_MULTIPLIER


def _group_duplicate_keys(
    probes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of probes with duplicate keys, grouped by key, and the start and length of each group."""
    keys = probes["key"].copy()
    order = np.argsort(keys)
    _, lengths = find_runs(keys[order])
    indices = order[(lengths > 1).repeat(lengths)]
    return indices, *find_runs(keys[indices])


def _deduplicate_probes(probes: np.ndarray) -> np.ndarray:
    """Keep one probe per key for matching. Duplicates always count as hits, so the rest are re-keyed by document."""
    indices, starts, _ = _group_duplicate_keys(probes)
    probes["is_anchor"][indices[starts]] = np.logical_or.reduceat(
        probes["is_anchor"][indices], starts
    )
    probes["is_hit"][indices] = True
    duplicates = np.delete(indices, starts)
    probes["key"][duplicates] = _document_shuffle_key(probes["doc_id"][duplicates])
    return probes


def _keep_first_occurrences(extensions: np.ndarray) -> np.ndarray:
    """Deduplicate extensions, keeping the earliest occurrence of each in corpus order."""
    order = np.lexsort(
        [extensions[name] for name in ("place", "version", "doc_id", "key", "digest")]
    )
    starts, _ = find_runs(extensions["key"][order], extensions["digest"][order])
    return extensions.take(np.sort(order[starts]))


def _group_positions_by_document(places: np.ndarray) -> dict:
    order = np.lexsort([places["place"], places["doc_id"]])
    starts, lengths = find_runs(places["doc_id"][order])
    return {
        "doc_id": places["doc_id"][order[starts]],
        "versions": to_list_array(places["version"][order], lengths),
        "places": to_list_array(places["place"][order], lengths),
    }


def _to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each list to a NumPy array, treating null as empty."""
    return np.split(
        lists.flatten().to_numpy(),
        np.cumsum(lists.value_lengths().fill_null(0).to_numpy())[:-1],
    )
