"""Test the token automaton against naive BPE merging, and the encoder against `tokenizers`."""

import hashlib
import re
from itertools import chain, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm.bpe import (
    STABLE_CHARACTERS,
    WordBpe,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from orderloom.llm.queries import bpe_round_trip
from orderloom.llm.settings import WORD_TOKENIZER, tokenizer_path
from orderloom.llm.token_automaton import NO_TOKEN, WORD_END, TokenAutomaton
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    read_shared_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_folder, make_df


@pytest.fixture(scope="module")
def tokenizer():
    return WordBpe(tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))


def round_trip(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


def assert_same_ids(tokenizer, library, texts):
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert tokenizer.encode([text.encode() for text in texts]).to_pylist() == expected


def apply_merges_sequentially(symbols, merges):
    for pair in merges:
        i = 0
        while i < len(symbols) - 1:
            if tuple(symbols[i : i + 2]) == pair:
                symbols[i : i + 2] = ["".join(pair)]
            i += 1
    return symbols


def build_automaton(merges):
    base_tokens = [
        chr(byte) + end for byte in range(256) for end in ("", " ") if byte != ord(" ")
    ]
    vocab = [*base_tokens, *map("".join, merges)]
    token_to_id = {token: token_id for token_id, token in enumerate(vocab)}
    id_to_bytes = {
        token_id: token.encode("latin-1") for token, token_id in token_to_id.items()
    }
    return TokenAutomaton(token_to_id, merges, id_to_bytes), vocab


def test_automaton_matches_sequential_merges(draw):
    words = [
        "".join(letters)
        for length in range(1, 9)
        for letters in product("ab", repeat=length)
    ]
    word_bytes = np.frombuffer(
        b"".join(word.encode() + WORD_END for word in words), np.uint8
    )
    for _ in range(30):
        tokens, merges = ["a", "b", "a ", "b "], []
        while len(merges) < 12:
            pair = draw.choice([t for t in tokens if " " not in t]), draw.choice(tokens)
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        automaton, vocab = build_automaton(merges)
        actual = [
            vocab[token_id]
            for token_id in automaton.encode(word_bytes)
            if token_id != NO_TOKEN
        ]
        expected = (
            apply_merges_sequentially([*word[:-1], word[-1] + " "], merges)
            for word in words
        )
        assert actual == [*chain(*expected)]


def test_rejects_out_of_order_merges_and_unsupported_tokenizers():
    with pytest.raises(ValueError, match="earlier tokens"):
        build_automaton([("ab", "c"), ("a", "b")])
    with pytest.raises(ValueError, match="ends of words"):
        WordBpe(tokenizer_path("byte_bpe_50k.json"))


def test_token_ids_match_library_for_all_stable_characters(tokenizer, library):
    stable_chars = re.findall(
        f"[{STABLE_CHARACTERS}]", "".join(map(chr, range(0xD800)))
    )
    assert_same_ids(tokenizer, library, [f"a{c}{c}!{c}1'{c}" for c in stable_chars])


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text() | st.text("aeth' S.1\n"), min_size=1, max_size=8))
def test_token_ids_match_library_for_arbitrary_text(tokenizer, library, texts):
    assert_same_ids(tokenizer, library, texts)


def test_edge_cases_round_trip_in_one_or_two_passes(spark, tokenizer, library):
    docs = with_conflicting_columns(documents(spark, edge_case_rows())).coalesce(2)
    expected = [
        (doc_id, *round_trip(library, text), "extra")
        for doc_id, text in edge_case_rows()
    ]
    two_pass_df = decode_documents(encode_documents(docs, tokenizer), tokenizer)
    for result in (encode_and_decode(docs, tokenizer), two_pass_df):
        assert_rows(result.select("doc_id", "token_ids", "decoded", "row"), expected)


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    df = make_df(
        spark, [(None,), ([],), ([320, None, -1, 10**6, 320],)], "token_ids array<int>"
    )
    decoded_df = decode_documents(df.coalesce(1), tokenizer).select("decoded")
    assert_rows(decoded_df, [("",), ("",), ("a</w> a</w>",)])


def test_query_hashes_match_library_round_trip(spark, library):
    def build_expected_row(doc_id, text):
        ids, decoded = round_trip(library, text)
        texts = " ".join(map(str, ids)), decoded
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    rows = read_shared_rows("documents", "doc_id", "text")
    assert_rows(
        bpe_round_trip(spark, data_folder("sf0.01")),
        [build_expected_row(*row) for row in rows],
    )
