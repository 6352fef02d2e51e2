"""Tests for token counting, checked against running SentencePiece on the full text."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from orderloom.llm import queries
from orderloom.llm.settings import PIECE_TOKENIZER, tokenizer_path
from orderloom.llm.tasks import WorkerCache
from orderloom.llm.token_counts import (
    PreTokens,
    TokenCounter,
    count_tokens,
    find_frequent_pre_tokens,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    read_shared_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_folder


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_path(PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def counter(spark, model_path):
    docs = documents(
        spark, [(1, "the a the  a \0 the seventeen-letters " * 3 + "once")]
    )
    frequent_pre_tokens = find_frequent_pre_tokens(
        docs, entries=100, sample_bytes=10_000
    )
    return TokenCounter(
        Path(model_path).read_bytes(), frequent_pre_tokens, cached_words=10
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("the a▁\n\0"), min_size=1, max_size=8))
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library, texts):
    counts = counter.count([text.encode() for text in texts]).to_pylist()
    assert counts == [len(library.encode(text)) for text in texts]


def test_lookup_table_contains_only_short_frequent_pre_tokens(counter):
    keys = PreTokens([b"the once seventeen-letters the\0"]).keys()
    assert counter.table.look_up(keys).tolist() == [1, 0, 0, 0]


def test_cache_is_bounded_and_retains_earliest_keys():
    cache = WorkerCache(len, capacity=10)
    assert [cache[b"x" * n] for n in range(100)] == [*range(100)]
    assert len(cache) <= 10 and b"x" in cache and max(map(len, cache)) <= 64


@pytest.mark.parametrize(
    "tiers", [{}, {"table_entries": 0, "cached_words": 0}], ids=["on", "off"]
)
def test_counts_tokens_in_edge_case_rows_without_shuffle(
    spark, model_path, library, capsys, tiers
):
    result = count_tokens(
        with_conflicting_columns(documents(spark, edge_case_rows())),
        model_path,
        **tiers,
    )
    assert_rows(
        result.select("doc_id", "n_tokens", "key"),
        [
            (doc_id, len(library.encode(text or "")), "extra")
            for doc_id, text in edge_case_rows()
        ],
    )
    result.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_token_counts_query_flags_documents_exceeding_context_length(spark, library):
    rows = read_shared_rows("documents", "doc_id", "text")
    counts = [
        (doc_id, len(text.encode()), len(library.encode(text))) for doc_id, text in rows
    ]
    result = queries.token_counts(spark, data_folder("sf0.01"))
    assert_rows(result, [(*row, row[2] > 4096) for row in counts])
