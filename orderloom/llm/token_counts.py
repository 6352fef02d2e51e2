"""Exact SentencePiece token counts using a two-tier, map-side lookup.

No piece spans a word and the spaces after it, so a text's count is the sum over its pre-tokens
(words with their leading spaces). The first tier is a broadcast hash table of token counts for
frequent pre-tokens. The rest are encoded and cached on the worker. No shuffle is needed.
"""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderloom.llm.tasks import WorkerCache, iter_slices, map_texts, broadcast_model

_SPACE_MARK = "▁"
_KEY_BYTES = 16
_KEY_TYPE = pa.binary(_KEY_BYTES)
# Row n is a mask that keeps the first n bytes of a key.
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view(np.uint64)


class PreTokens:
    """The pre-tokens of a batch of texts, as `starts` and `ends` offsets into a shared buffer.

    `first_of_text` holds the index of each text's first pre-token. Pre-tokens exclude their first
    space, which the model adds back during encoding.
    """

    def __init__(self, texts: list[bytes]):
        prefixed_texts = [
            text and b" " + text.replace(_SPACE_MARK.encode(), b" ") for text in texts
        ]
        text_offsets = np.cumsum([0, *map(len, prefixed_texts)])
        self.buffer = b"".join([*prefixed_texts, bytes(_KEY_BYTES)])
        is_boundary = np.frombuffer(self.buffer, np.uint8) == ord(" ")
        is_boundary[1:] &= ~is_boundary[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        self.starts = boundaries[:-1] + 1
        self.ends = boundaries[1:]
        self.first_of_text = np.searchsorted(boundaries, text_offsets)

    def keys(self) -> np.ndarray:
        """Pack each pre-token into two 64-bit words, with its byte length in the last byte.

        Pre-tokens that are too long to fit get length 16; such keys are never stored in the table.
        """
        sizes = np.minimum(self.ends - self.starts, _KEY_BYTES)
        num_windows = len(self.buffer) - _KEY_BYTES + 1
        windows = np.ndarray(num_windows, f"V{_KEY_BYTES}", self.buffer, strides=1)
        keys = windows[self.starts].view(np.uint64).reshape(-1, 2) & _KEY_MASKS.take(
            sizes, axis=0
        )
        keys.view(np.uint8)[:, -1] = sizes
        return keys


class TokenCountTable:
    """A hash table from packed keys to token counts, with 17 bytes per slot and no probing.

    Full keys are stored, so there are no false positives. On a collision, the first key is kept.
    """

    def __init__(self, keys: np.ndarray, token_counts: np.ndarray):
        self._bits = max(1, (2 * len(keys) - 1).bit_length())
        self._keys = np.zeros((2**self._bits, 2), np.uint64)
        self._lengths = np.zeros(2**self._bits, np.uint8)
        slots, first_indices = np.unique(self._slots(keys), return_index=True)
        self._keys[slots], self._lengths[slots] = (
            keys[first_indices],
            token_counts[first_indices],
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[:, 0] * 0x9E3779B97F4A7C15 + keys[:, 1] * 0xC2B2AE3D27D4EB4F
        return (hashes >> (64 - self._bits)).astype(np.intp)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or 0 on a miss."""
        slots = self._slots(keys)
        matches = self._keys.take(slots, axis=0) == keys
        return (self._lengths[slots] * (matches[:, 0] & matches[:, 1])).astype(np.int64)


class TokenCounter:
    """Two-tier token counter for a serialized model.

    `frequent_keys` lists packed keys in descending order of frequency.
    """

    def __init__(self, model: bytes, frequent_keys: list[bytes], cached_words: int):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._cached_words = cached_words
        pieces = self._processor.id_to_piece(list(range(self._processor.piece_size())))
        spans_words = any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
        probe = " a\t\nﬁ  b "
        if spans_words or self._processor.normalize(probe) != f" {probe}".replace(
            " ", _SPACE_MARK
        ):
            raise ValueError(
                "the model must leave text as it is and keep its pieces within words"
            )
        token_counts = np.array(
            [self._encode(key[: key[-1]]) for key in frequent_keys], np.uint8
        )
        keys = np.frombuffer(b"".join(frequent_keys), np.uint64).reshape(-1, 2)
        self.table = TokenCountTable(keys, token_counts)

    def _encode(self, pre_token: bytes) -> int:
        """Return the model's token count. An empty pre-token represents a single trailing space."""
        return len(self._processor.encode(pre_token)) or 1

    @cached_property
    def _cache(self) -> WorkerCache:
        return WorkerCache(self._encode, self._cached_words)

    def count(self, texts: list[bytes]) -> pa.Array:
        """Return the number of tokens in each UTF-8 text."""
        pre_tokens, cache = PreTokens(texts), self._cache
        counts = self.table.look_up(pre_tokens.keys())
        misses = np.flatnonzero(counts == 0)
        spans = zip(
            pre_tokens.starts[misses].tolist(), pre_tokens.ends[misses].tolist()
        )
        counts[misses] = [cache[pre_tokens.buffer[start:end]] for start, end in spans]
        return pa.array(
            np.diff(np.concatenate([[0], np.cumsum(counts)])[pre_tokens.first_of_text])
        )


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_slices(batch["text"], pc.binary_length(batch["text"])):
            pre_tokens = PreTokens(texts.to_pylist())
            keys = pre_tokens.keys()[pre_tokens.ends - pre_tokens.starts < _KEY_BYTES]
            packed_keys = pa.Array.from_buffers(
                _KEY_TYPE, len(keys), [None, pa.py_buffer(keys)]
            )
            counts = packed_keys.value_counts()
            yield pa.record_batch(
                {"key": counts.field(0).cast(pa.binary()), "seen": counts.field(1)}
            )


def find_frequent_pre_tokens(
    docs: DataFrame, entries: int, sample_bytes: int
) -> list[bytes]:
    """Return packed keys for the most frequent short pre-tokens in about `sample_bytes` of text."""
    byte_length = F.octet_length("text")
    texts = docs.select(F.col("text").cast("binary")).filter(
        byte_length.between(1, sample_bytes)
    )
    total_bytes = texts.agg(F.sum(byte_length)).first()[0] or 1
    sample = texts.sample(min(1.0, sample_bytes / total_bytes), seed=0)
    partial_counts = sample.mapInArrow(_count_keys, "key binary, seen long").toArrow()
    key_counts = partial_counts.group_by("key", use_threads=False).aggregate(
        [("seen", "sum")]
    )
    repeated = key_counts.filter(pc.field("seen_sum") > 1).sort_by(
        [("seen_sum", "descending")]
    )
    return repeated["key"][:entries].to_pylist()


def count_tokens(
    docs: DataFrame,
    model_path: str,
    table_entries: int = 2**18,
    sample_bytes: int = 16 * 2**20,
    cached_words: int = 500_000,
) -> DataFrame:
    """Add `n_tokens`, the token count of each full `text`, without adding special tokens.

    The lookup table holds up to `table_entries` pre-tokens chosen from `sample_bytes` of text, and
    each worker caches up to `cached_words` more. These limits only affect performance; counts are
    always exact. Null and empty texts have zero tokens, duplicate rows are preserved, an existing
    `n_tokens` column is overwritten, and empty input gives an empty result.
    """
    frequent_keys = find_frequent_pre_tokens(docs, table_entries, sample_bytes)
    counter = TokenCounter(Path(model_path).read_bytes(), frequent_keys, cached_words)
    broadcast_counter = broadcast_model(docs.sparkSession, counter)
    counts = map_texts(
        "text", lambda texts: broadcast_counter.value.count(texts), "long"
    )
    return docs.withColumn("n_tokens", counts)
