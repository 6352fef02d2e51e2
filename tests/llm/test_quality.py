"""Tests for the quality classifier's solver, training sample and accuracy on held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import quality, settings
from orderloom.llm.quality import QualityModel, fit_quality_model, score_quality
from orderloom.llm.queries import quality_scores
from tests.llm.corpus import (
    LABELS,
    documents,
    edge_case_rows,
    generate_text,
    read_shared_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_folder, make_df, collect_rows


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    indicators = rng.random((80, 12)) < 0.4
    scales = rng.normal(size=12)
    signs = np.sign(indicators @ rng.normal(size=12) + rng.normal(size=80))
    inputs = np.column_stack([indicators * scales, np.ones(80)]) * signs[:, None]

    def objective(coefs):
        return coefs @ coefs / 2 + np.maximum(1 - inputs @ coefs, 0).sum()

    subgradient_coefs = np.zeros(13)
    for step in range(1, 20_000):
        subgradient_coefs -= (
            subgradient_coefs - inputs[inputs @ subgradient_coefs < 1].sum(0)
        ) / step
    examples = [np.flatnonzero(row) for row in indicators]
    weights, bias = quality.dual_coordinate_descent(examples, signs, scales, cost=1)
    assert objective(np.append(weights / scales, bias)) <= 1.01 * objective(
        subgradient_coefs
    )


def test_log_count_ratios_indicate_class_and_ignore_unseen_features():
    examples = [np.array(features) for features in ([0, 2], [0, 2], [0, 2], [1, 2])]
    positive, negative, shared, unseen = quality.log_count_ratios(
        examples, np.array([1, 1, 1, -1])
    )[:4]
    assert positive > 0 > negative and shared == unseen == 0


def test_detects_repetition_of_unseen_words_and_at_end_of_text(draw):
    texts = [generate_text(draw, 60) for _ in range(150)] + [
        f"{generate_text(draw, 1)} " * 60 for _ in range(50)
    ]
    examples = [quality.ngram_indicators(text.encode()) for text in texts]
    model = QualityModel.fit(examples, np.arange(200) < 150, cost=1.0)
    long_text = generate_text(draw, 500).encode()
    clean_features, repetitive_features = (
        quality.ngram_indicators(long_text + suffix) for suffix in (b"", b" z" * 60)
    )
    assert (
        model.weights[repetitive_features].sum() < model.weights[clean_features].sum()
    )
    repetitive_score, clean_score = model.score(
        [b"zyx " * 60, generate_text(draw, 60).encode()]
    ).to_pylist()
    assert repetitive_score < 0.3 < 0.7 < clean_score


@pytest.mark.parametrize(("scale", "bar"), [("sf0.01", 0.95), ("sf0.1", 0.99)])
def test_held_out_accuracy_meets_threshold(spark, scale, bar):
    labels = dict(read_shared_rows("labels", "doc_id", "quality", scale=scale))
    scored = collect_rows(quality_scores(spark, data_folder(scale)))
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, is_held_out, *_ in scored
    )
    correct = [
        labels[n] == predicted
        for n, is_held_out, _, predicted in scored
        if is_held_out and n in labels
    ]
    assert np.mean(correct) >= bar


def test_held_out_labels_and_other_columns_do_not_affect_scores(spark, tmp_path):
    folder = data_folder("sf0.001")
    docs, labels = (
        settings.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    flipped = F.when(settings.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(
        quality_scores(spark, str(tmp_path)),
        collect_rows(quality_scores(spark, folder)),
    )


def test_training_sample_respects_limits_and_excludes_ambiguous_labels(
    spark, monkeypatch
):
    monkeypatch.setattr(QualityModel, "fit", lambda examples, good, cost: len(examples))
    docs = documents(
        spark, [*((n, "ten bytes.") for n in range(40)), *[(0, "ten bytes.")] * 99]
    )
    noisy_labels = [(1, 0), (None, 1), (38, None), (39, 7), (2, 1)]
    labels = make_df(spark, [*((n, 1) for n in range(38)), *noisy_labels], LABELS)
    assert fit_quality_model(docs, labels) == 136
    assert fit_quality_model(docs, labels, max_examples=50) == 36
    assert fit_quality_model(docs, labels, max_bytes=55) == 5


@pytest.mark.parametrize(
    ("labels", "lowest", "highest"),
    [([], 1, 1), ([(4, 1)], 1, 1), ([(4, 0)], 0, 0), ([(0, 1), (6, 1), (13, 0)], 0, 1)],
)
def test_scores_edge_case_rows_for_any_label_set(spark, labels, lowest, highest):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    scored = score_quality(
        docs, fit_quality_model(docs, make_df(spark, labels, LABELS))
    )
    scores = collect_rows(scored.select("text", "score"))
    assert len(scores) == len(edge_case_rows())
    assert all(lowest <= score <= highest for _, score in scores)
    assert dict(scores)[None] == dict(scores)[""]
