"""Encode texts with a ``tokenizers`` vocabulary file, caching the token ids of each distinct word.

A byte-level BPE tokenizer first splits a text with a fixed regex and encodes each part independently.
A text can therefore be split wherever that regex is guaranteed to split, and the token ids cached
per segment. Any other kind of tokenizer is given whole texts.
"""

import json
import os
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from litdex.llm.batches import BoundedCache, iter_chunks

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_BYTES_PER_CALL = 256 << 10

# The character that represents a space in byte-level vocabularies.
_BYTE_LEVEL_SPACE = "Ġ"

# A space followed by Latin, Greek or Cyrillic letters. The pre-tokenizer never splits this in any Unicode version.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
_WORDS_PER_RUN = 128

# The pre-tokenizer always splits where a byte's class id exceeds the previous byte's. Unlisted bytes have no class.
_BYTE_CLASSES = (string.ascii_letters + string.digits, string.punctuation, " \n")
_SPACE_CLASS_ID = len(_BYTE_CLASSES)
_BYTE_CLASS_TABLE = bytes(
    sum(
        class_id
        for class_id, chars in enumerate(_BYTE_CLASSES, 1)
        if chr(byte) in chars
    )
    for byte in range(256)
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Encoder:
    """A broadcastable tokenizer wrapper. Each worker lazily builds its own tokenizer and cache."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._definition = definition
        self._splits_at_words = _is_plain_byte_level(config)
        self._added_tokens = [
            token["content"].encode() for token in config.get("added_tokens") or []
        ]

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token ids of each UTF-8 text followed by ``end_id``, without adding other special tokens."""
        if self._splits_at_words:
            segments, text_ends = _cut(texts.to_pylist(), self._added_tokens)
            encoded = self._remembered(segments)
        else:
            encoded_chunks = [
                _encode_batch(self._tokenizer, texts[chunk])
                for chunk in iter_chunks(texts, _BYTES_PER_CALL)
            ]
            encoded = pa.concat_arrays(encoded_chunks)
            text_ends = np.arange(len(texts)) + 1
        token_ends = encoded.offsets.to_numpy()[text_ends]
        offsets = np.concatenate([[0], token_ends]) + np.arange(len(texts) + 1)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32),
            np.insert(encoded.values.to_numpy(), token_ends, end_id),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _remembered(self) -> BoundedCache:
        return BoundedCache(self._encode_pieces, _TOKEN_IDS_TYPE)

    @cached_property
    def _opens_word(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        is_word_start = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_start[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.startswith(_BYTE_LEVEL_SPACE)
            ]
        ] = True
        return is_word_start

    @cached_property
    def _merger(self) -> Tokenizer:
        """The tokenizer with regex pre-tokenization disabled."""
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        return tokenizer

    def _encode_pieces(self, segments: pa.Array) -> pa.Array:
        is_word = pc.match_substring_regex(
            segments.view(pa.string()), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        encoded_parts = [
            self._encode_words(segments.filter(is_word)),
            _encode_batch(self._tokenizer, segments.filter(~is_word)),
        ]
        return pa.concat_arrays(encoded_parts).take(
            np.argsort(~is_word, kind="stable").argsort()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words in concatenated runs to avoid per-word overhead, then split the token ids at spaces.

        If every word still starts a token, no BPE merge crossed a word boundary. Otherwise, encode each word separately.
        """
        run_offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_RUN), len(words)
        ).astype(np.int32)
        token_ids = _encode_batch(
            self._merger,
            pc.binary_join(pa.ListArray.from_arrays(run_offsets, words), b""),
        ).values
        word_starts = np.flatnonzero(self._opens_word[token_ids.to_numpy()])
        if len(word_starts) != len(words):
            return _encode_batch(self._tokenizer, words)
        return pa.ListArray.from_arrays(
            np.append(word_starts, len(token_ids)).astype(np.int32), token_ids
        )


def _encode_batch(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    return pa.array(
        [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ],
        _TOKEN_IDS_TYPE,
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and "merges" in model
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not any(
            token["content"].replace(" ", "").isalpha()
            for token in config.get("added_tokens") or []
        )
    )


def _cut(texts: list[bytes], added_tokens: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments and return them with the cumulative segment count at the end of each text.

    A text containing an added token is not split, because the library matches those before pre-tokenization.
    """
    joined = b"".join(texts)
    byte_values = np.frombuffer(joined, np.uint8)
    class_ids = np.frombuffer(joined.translate(_BYTE_CLASS_TABLE), np.uint8)
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[1:-1] = (class_ids[1:] > class_ids[:-1]) & (class_ids[:-1] > 0)
    multibyte_positions = np.flatnonzero(
        (class_ids[2:] == _SPACE_CLASS_ID) & (byte_values[1:-1] >= 0x80)
    )
    is_boundary[multibyte_positions + 2] = ~np.isin(
        byte_values[multibyte_positions], _UNICODE_SPACE_BYTES
    )

    end_offsets = np.cumsum([len(text) for text in texts])
    for token in filter(joined.__contains__, added_tokens):
        for text, end in zip(texts, end_offsets, strict=True):
            if token in text:
                is_boundary[end - len(text) : end] = False
    is_boundary[0] = is_boundary[end_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.Array.from_buffers(
        pa.binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(joined)],
    )
    return segments, np.searchsorted(boundaries, end_offsets)
