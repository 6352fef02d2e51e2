"""Encode and decode documents with a word-level BPE tokenizer compiled into an automaton.

The automaton is compiled once and broadcast; its size depends only on the vocabulary. Every
operator is a row-wise map with no shuffle. Duplicate rows are preserved, empty input produces
empty output, and an output column overwrites an input column of the same name.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderloom.llm.rows import pack, unpack
from orderloom.llm.tasks import iter_slices, list_array, map_texts, broadcast_model
from orderloom.llm.token_automaton import NO_TOKEN, WORD_END, TokenAutomaton

# NFC-invariant characters that all current Unicode versions lowercase and classify identically:
# ASCII, Latin, Greek, Cyrillic, common punctuation, kana, CJK ideographs and Hangul syllables.
STABLE_CHARACTERS = "!-~¡-įı-ɏΑ-ΡΣ-ώЀ-џ‐-‧、。ぁ-ゖァ-ヺ一-龥가-힣"

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [byte for byte in range(33, 256) if chr(byte).isprintable()]
_BYTE_LEVEL_DECODE_TABLE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=256)
)

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# This byte never occurs in UTF-8, so an added token prefixed with it cannot collide with a word.
_ADDED_TOKEN_MARKER = b"\xff"


def _word_pattern(config: dict) -> str:
    """Return the pre-tokenizer's word regex, or raise ValueError for an unsupported tokenizer."""
    match config:
        case {
            "model": {"end_of_word_suffix": str(), "dropout": None} as model,
            "normalizer": {"normalizers": normalizers},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "decoder": None,
        } if normalizers == _NORMALIZERS and not model.get("ignore_merges"):
            return pattern
    raise ValueError(
        "only lower-case, byte-level BPE that marks the ends of words is supported"
    )


def _decode_byte_level(encoded: str) -> bytes:
    return encoded.translate(_BYTE_LEVEL_DECODE_TABLE).encode("latin-1")


def _segment_sums(values: np.ndarray, lengths: pa.Array) -> np.ndarray:
    """Sum `values` over consecutive segments of the given lengths."""
    return np.diff(
        np.append(0, np.cumsum(values))[np.cumsum(lengths.to_numpy())], prepend=0
    )


class WordBpe:
    """A BPE tokenizer that loads a `tokenizers` JSON file and matches that library's output.

    The automaton produces all tokens. The library is loaded without a vocabulary and is only used
    to normalise and pre-tokenize text whose handling depends on the Unicode version.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text("utf-8"))
        self._pattern = _word_pattern(config)
        model = config["model"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added = (
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or " "
        )

        id_to_bytes = {
            token_id: _ADDED_TOKEN_MARKER + text.encode() + WORD_END
            for text, token_id in added_tokens.items()
        }
        for token, token_id in model["vocab"].items():
            stem = token.removesuffix(model["end_of_word_suffix"])
            if token_id not in id_to_bytes and WORD_END not in (
                token_bytes := _decode_byte_level(stem)
            ):
                id_to_bytes[token_id] = token_bytes + WORD_END * (stem != token)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.automaton = TokenAutomaton(
            model["vocab"] | added_tokens, merges, id_to_bytes
        )

        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | added_tokens).items()
        }
        self._labels = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        empty_vocab_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        hf_tokenizer = Tokenizer.from_str(json.dumps(config | empty_vocab_config))
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer

    def _split_by_library(self, chunk: bytes) -> Iterator[bytes]:
        for index, part in enumerate(
            re.split(f"({self._added})", chunk.decode("utf-8", "replace"))
        ):
            if index % 2:
                yield _ADDED_TOKEN_MARKER + part.encode() + WORD_END
            else:
                words = self._splitter.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                )
                yield from (_decode_byte_level(word) + WORD_END for word, _ in words)

    def _split(self, chunks: pa.StringArray) -> pa.BinaryArray:
        """Pre-tokenize whitespace-free chunks into normalised words, each ending in `WORD_END`."""
        use_fast_path = pc.and_not(
            pc.match_substring_regex(chunks, f"^[{STABLE_CHARACTERS}]*$"),
            pc.match_substring_regex(chunks, self._added),
        )
        lowercased = pc.utf8_lower(pc.if_else(use_fast_path, chunks, ""))
        words = pc.replace_substring_regex(lowercased, self._pattern, rb"\0" + WORD_END)
        fallback_chunks = (
            chunks.cast(pa.binary()).filter(pc.invert(use_fast_path)).to_pylist()
        )
        fallback_words = pa.array(
            [b"".join(self._split_by_library(chunk)) for chunk in fallback_chunks],
            pa.binary(),
        )
        return pc.replace_with_mask(
            words.cast(pa.binary()), pc.invert(use_fast_path), fallback_words
        )

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids of each UTF-8 text, encoding each distinct chunk only once."""
        chunks = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        dict_encoded = chunks.flatten().dictionary_encode()
        words = self._split(dict_encoded.dictionary)
        byte_lengths = pc.binary_length(words)
        ids_by_end_offset = self.automaton.encode(
            np.frombuffer(
                words.buffers()[2], np.uint8, pc.sum(byte_lengths, min_count=0).as_py()
            )
        )
        is_token_end = ids_by_end_offset != NO_TOKEN
        ids_by_chunk = list_array(
            _segment_sums(is_token_end, byte_lengths), ids_by_end_offset[is_token_end]
        ).take(dict_encoded.indices)
        token_counts = _segment_sums(
            ids_by_chunk.value_lengths().to_numpy(), chunks.value_lengths()
        )
        return list_array(token_counts, ids_by_chunk.flatten())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Convert each list of ids to its token strings, joined by spaces."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._labels.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._labels)))
        )
        row_indices = np.repeat(
            np.arange(len(ids)), ids.value_lengths().fill_null(0).to_numpy()
        )
        in_vocab = tokens.is_valid().to_numpy(zero_copy_only=False)
        lengths = np.bincount(row_indices[in_vocab], minlength=len(ids))
        return pc.binary_join(list_array(lengths, tokens.drop_null()), " ")


def encode_documents(docs: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Add `token_ids` for the full `text`. Null or blank text produces an empty array.

    No special tokens are inserted, but any already in the text are encoded with their own ids.
    """
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer)
    ids = map_texts(
        "text", lambda texts: broadcast_tokenizer.value.encode(texts), "array<int>"
    )
    return docs.withColumn("token_ids", ids)


def decode_documents(docs: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Decode `token_ids` into `decoded`, skipping null and unknown ids ('' if none remain)."""
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from map(
                broadcast_tokenizer.value.decode, iter_slices(ids, ids.value_lengths())
            )

    return docs.withColumn("decoded", decode("token_ids"))


def encode_and_decode(docs: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Combine `encode_documents` and `decode_documents` in one pass through the Python worker."""
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer)

    def round_trip(texts: list[bytes]) -> pa.Array:
        ids = broadcast_tokenizer.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_tokenizer.value.decode(ids)], ["ids", "decoded"]
        )

    packed = pack(
        docs, both=map_texts("text", round_trip, "ids array<int>, decoded string")
    )
    return unpack(packed, token_ids=F.col("both.ids"), decoded=F.col("both.decoded"))
