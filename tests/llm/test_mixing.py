"""Tests for source mixing, checked against sorting each source by position and truncating at its target."""

from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from orderloom.llm import mixing
from orderloom.llm.queries import source_mix
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    read_shared_rows,
    with_conflicting_columns,
)
from tests.support import data_folder, collect_rows

CYCLIC_WEIGHTS = mixing.cyclic_weights([1, 2, 3])


def redistributed_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([1, 2, 3]))
    )
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if words_per_weight * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                name: words_per_weight * weights[name] for name in uncapped
            }
        capped |= newly_capped


@pytest.fixture
def rows(draw):
    """Return rows skewed towards one source, forcing its boundary bucket to be refined."""
    row_counts = {"hot": 6000, "Z": 900, "Ａ": 40, "\U0001f5b1": 700, "": 5, None: 300}
    source_names = [name for name, count in row_counts.items() for _ in range(count)]
    generated_rows = [
        (n, "w " * draw.randint(0, 30), name) for n, name in enumerate(source_names)
    ]
    return [*generated_rows, (-1, "", "wordless")]


@pytest.mark.usefixtures("either_join")
def test_each_budget_selects_closest_prefix_and_includes_smaller_mixes(spark, rows):
    measured = mixing.measure_documents(documents(spark, rows))
    plan = mixing.plan_mixes(measured, CYCLIC_WEIGHTS, shares=[0.1, 1.0, 5.0])
    columns = "source share target position size copies doc_id".split()
    groups = defaultdict(list)
    copies_by_doc = defaultdict(list)
    for row in collect_rows(
        mixing.assign_copies(measured, plan).orderBy("share").select(columns)
    ):
        groups[row[:3]].append(row[3:6])
        copies_by_doc[row[6]].append(row[5])

    assert len(copies_by_doc) == len(rows)
    assert all(
        copies == sorted(copies) and copies[2] <= 3 for copies in copies_by_doc.values()
    )
    sizes = {key[0]: sum(size for _, size, _ in docs) for key, docs in groups.items()}
    targets = {source: target for source, share, target in groups if share == 1}
    assert targets == pytest.approx(redistributed_targets(sizes))
    for (_, _, target), docs in groups.items():
        prefix_sums = accumulate((size for _, size, _ in 3 * sorted(docs)), initial=0)
        sampled_words = sum(size * copies for _, size, copies in docs)
        assert (
            abs(sampled_words - target)
            <= min(abs(n_words - target) for n_words in prefix_sums) + 1
        )


def test_mix_repeats_whole_rows_independently_of_partitioning(spark, rows):
    docs = documents(spark, rows)
    weights = mixing.weights_by_name({"hot": 1, "Z": 1})
    original_mix, repartitioned_mix = (
        Counter(collect_rows(mixing.mix_sources(df, weights, share=0.5)))
        for df in (docs, docs.repartition(3))
    )
    assert original_mix == repartitioned_mix and original_mix.keys() <= {
        *collect_rows(docs)
    }
    words_by_source = Counter()
    for (_, text, _, source, _), copies in original_mix.items():
        words_by_source[source] += len(text.split()) * copies
    target_words = sum(len(text.split()) for _, text, _ in rows) / 4
    assert words_by_source == pytest.approx(
        {"hot": target_words, "Z": target_words}, abs=16
    )


def test_single_source_mix_includes_each_edge_case_row_once(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    mixed = mixing.mix_sources(docs, CYCLIC_WEIGHTS)
    assert mixed.columns == docs.columns
    assert Counter(collect_rows(mixed)) == Counter(collect_rows(docs))
    sizes = Counter(
        collect_rows(mixing.measure_documents(docs).select("doc_id", "size"))
    )
    assert sizes == Counter(
        (n, len((text or "").encode().split())) for n, text in edge_case_rows()
    )


def test_corpus_without_words_returns_empty_mix(spark):
    assert mixing.mix_sources(
        documents(spark, [(1, None), (2, " ")]), CYCLIC_WEIGHTS
    ).isEmpty()


def test_source_mix_query_is_within_half_a_document_of_each_target(spark):
    source_by_doc = dict(read_shared_rows("documents", "doc_id", "source"))
    groups = defaultdict(list)
    mix = source_mix(spark, data_folder("sf0.01"))
    for doc_id, size, source_size, target, sampled_words in collect_rows(mix):
        groups[source_by_doc[doc_id], source_size, target].append((size, sampled_words))
    targets = redistributed_targets({source: size for source, size, _ in groups})
    for (source, source_size, target), docs in groups.items():
        sizes, sampled_words = zip(*docs)
        assert (source_size, target) == (sum(sizes), pytest.approx(targets[source]))
        assert abs(sum(sampled_words) - target) <= max(sizes) / 2 + 1
