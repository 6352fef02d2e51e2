"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features, scaled by their log-count ratios between
the two classes. A linear model with hinge loss is trained on the scaled features by dual
coordinate descent (Hsieh et al., 2008). Platt scaling (Platt, 1999), fitted on cross-validated
margins, converts each margin to a probability.
"""

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.tasks import list_array, map_texts, broadcast_model
from orderloom.operators.frames import literal_frame

_FEATURE_BITS = 20
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_WORD_NGRAM = 2
_MAX_SHAPE_NGRAM = 8
_NUM_FOLDS = 4
_PRIOR_SLOPE = 4.0
_MAX_PASSES = 200
_TOLERANCE = 0.02


def _byte_classes() -> bytes:
    """Map whitespace to 0 and alphanumerics to one byte per class, keeping symbols distinct."""
    classes = b"?" + bytes(range(1, 256))
    replacements = {
        rb"\s": b"\0",
        rb"[a-z\x80-\xff]": b"a",
        rb"[A-Z]": b"A",
        rb"[0-9]": b"0",
    }
    for pattern, class_byte in replacements.items():
        classes = re.sub(pattern, class_byte, classes)
    return classes


_BYTE_CLASSES = _byte_classes()


def _hash_ngrams(tokens: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Hash all n-grams for n = 1, 2, 4 and so on up to `max_n`."""
    ngram_hashes, n = [tokens * 0x9E3779B97F4A7C15], 1
    while n < max_n:
        left = ngram_hashes[-1][:-n]
        right = ngram_hashes[-1][n:]
        ngram_hashes.append(
            ((left ^ left >> 29) * 0xBF58476D1CE4E5B9 + right) * 0x94D049BB133111EB
        )
        n *= 2
    return ngram_hashes


def ngram_indicators(text: bytes) -> np.ndarray:
    """Return the sorted, distinct feature indices for the full text.

    Features are word unigrams, word bigrams and word shape n-grams. A shape encodes the classes of
    a word's first and last characters and whether it repeats the previous word. This captures
    all-caps text, symbol noise and repetition even in words and languages unseen during training.
    """
    word_hashes = np.fromiter(map(crc32, text.split()), np.uint64)
    classes = np.frombuffer((b" %b " % text).translate(_BYTE_CLASSES), np.uint8)
    boundaries = np.flatnonzero(np.diff(classes != 0))
    shapes = (
        classes[boundaries[::2] + 1].astype(np.uint64) << 8
        | classes[boundaries[1::2]]
        | 2**40
    )
    shapes[1:][word_hashes[1:] == word_hashes[:-1]] = 2**41
    ngram_hashes = np.concatenate(
        _hash_ngrams(word_hashes, _MAX_WORD_NGRAM)
        + _hash_ngrams(shapes, _MAX_SHAPE_NGRAM)
    )
    features = np.sort((ngram_hashes >> (64 - _FEATURE_BITS)).astype(np.int32))
    return features[np.diff(features, prepend=-1) != 0]


def log_count_ratios(examples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's rate in positive (+1) versus negative (-1) examples.

    Counts are smoothed with one pseudo-example, split between the classes in proportion to their
    sizes. An unseen feature therefore gets zero, regardless of class imbalance.
    """
    rates = []
    for label in (1, -1):
        class_indices = np.flatnonzero(labels == label)
        counts = np.zeros(_NUM_FEATURES)
        for i in class_indices:
            counts[examples[i]] += 1
        rates.append(counts / max(len(class_indices), 1) + 1 / max(len(labels), 1))
    return np.log(rates[0] / rates[1])


def dual_coordinate_descent(
    examples: list[np.ndarray], labels: np.ndarray, scales: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized hinge-loss model on +1/-1 labels and return its weights and bias.

    Binary feature j is scaled by `scales[j]`, and the returned weights include that factor.
    Examples that need no update are skipped until the active set converges (shrinking).
    """
    squared_scales = scales**2
    weights = np.zeros(len(scales))
    bias = 0.0
    hessian_diag = [1 + squared_scales.take(features).sum() for features in examples]
    duals = np.zeros(len(examples))
    all_indices = range(len(examples))
    rng = np.random.default_rng(0)
    active_indices = all_indices
    for _ in range(_MAX_PASSES):
        updated_indices, max_gradient = [], 0.0
        for i in rng.permutation(active_indices):
            features, label = examples[i], labels[i]
            gradient = label * (weights.take(features).sum() + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := (dual - duals[i]) * label:
                weights[features] += step * squared_scales.take(features)
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
                updated_indices.append(i)
        if max_gradient < _TOLERANCE and active_indices is all_indices:
            break
        active_indices = all_indices if max_gradient < _TOLERANCE else updated_indices
    return weights, bias


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept using damped Newton steps.

    When the data underdetermines them, the prior maps a zero margin to the class base rate.
    """
    inputs = np.column_stack([margins, np.ones(len(margins))]) * labels[:, None]
    params = prior = np.array(
        [_PRIOR_SLOPE, np.log((labels > 0).sum() / (labels < 0).sum())]
    )

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -inputs @ candidate).sum()
            + ((candidate - prior) ** 2).sum() / 2
        )

    for _ in range(30):
        errors = _sigmoid(-inputs @ params)
        hessian = (inputs.T * errors * (1 - errors)) @ inputs + np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ errors - (params - prior))
        candidates = [params + step / 2**halvings for halvings in range(12)]
        params = min(
            [params, *(candidate for candidate in candidates if candidate[0] > 0)],
            key=loss,
        )
    return params[0], params[1]


@dataclass(frozen=True)
class QualityModel:
    """Linear model whose log odds of high quality are `bias` plus the text's n-gram `weights`."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, examples: list[np.ndarray], is_positive: np.ndarray, cost: float
    ) -> "QualityModel":
        """Fit on arrays of feature indices. If either class is missing, the score is constant."""
        if is_positive.all() or not is_positive.any():
            return cls(
                np.zeros(_NUM_FEATURES), np.inf if is_positive.all() else -np.inf
            )
        labels = np.where(is_positive, 1.0, -1.0)

        def fit_subset(indices: np.ndarray) -> tuple[np.ndarray, float]:
            train_examples = [examples[i] for i in indices]
            ratios = log_count_ratios(train_examples, labels[indices])
            return dual_coordinate_descent(
                train_examples, labels[indices], ratios, cost
            )

        indices_by_class = np.argsort(labels, kind="stable")
        cv_margins = np.zeros(len(labels))
        for fold in range(_NUM_FOLDS):
            val_indices = indices_by_class[fold::_NUM_FOLDS]
            weights, bias = fit_subset(np.setdiff1d(indices_by_class, val_indices))
            cv_margins[val_indices] = [
                weights[examples[i]].sum() + bias for i in val_indices
            ]
        slope, intercept = _fit_sigmoid(cv_margins, labels)
        weights, bias = fit_subset(indices_by_class)
        return cls(slope * weights, slope * bias + intercept)

    def score(self, texts: list[bytes]) -> pa.Array:
        """Return the probability that each UTF-8 text is high quality."""
        weight_sums = np.array(
            [self.weights.take(ngram_indicators(text)).sum() for text in texts]
        )
        return pa.array(_sigmoid(weight_sums + self.bias))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample labeled IDs in hash order within the row and byte limits, as `doc_id` and `good`."""
    consistent_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    doc_sizes = docs.groupBy("doc_id").agg(
        F.count("*").alias("rows"),
        F.zeroifnull(F.sum(F.octet_length("text"))).alias("size"),
    )
    candidates = (
        consistent_labels.join(doc_sizes, "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    sampled_labels = []
    remaining_rows = max_examples
    remaining_bytes = max_bytes
    for doc_id, quality, num_rows, num_bytes in candidates.repartition(1).collect():
        if num_rows <= remaining_rows and num_bytes <= remaining_bytes:
            sampled_labels.append((doc_id, quality == 1))
            remaining_rows = remaining_rows - num_rows
            remaining_bytes = remaining_bytes - num_bytes
    return literal_frame(docs.sparkSession, sampled_labels, "doc_id long, good boolean")


def _indicator_lists(texts: list[bytes]) -> pa.Array:
    features = [ngram_indicators(text) for text in texts]
    return list_array(list(map(len, features)), np.concatenate(features))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_bytes: int = 32 * 2**20,
    cost: float = 1.0,
) -> QualityModel:
    """Train a model to predict `labels.quality` (1 high, 0 low) from `text`, joined on `doc_id`.

    Training uses a deterministic sample of at most `max_examples` untruncated texts totaling at
    most `max_bytes`. `cost` is the SVM C parameter, which trades hinge loss against regularization.
    Null IDs, other label values and IDs with conflicting labels are ignored, and duplicate labels
    count once. If the sample is empty or all positive, every text scores 1; if all negative, 0.
    """
    sampled_labels = _sample_training_examples(docs, labels, max_examples, max_bytes)
    features = map_texts("text", _indicator_lists, "array<int>")
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.xxhash64("doc_id", "text").alias("place"),
            "good",
            features.alias("features"),
        )
        .toArrow()
    )
    hash_order = np.argsort(sample["place"].to_numpy())
    examples = [features.values.to_numpy() for features in sample["features"]]
    is_positive = sample["good"].to_numpy()
    return QualityModel.fit(
        [examples[i] for i in hash_order], is_positive[hash_order], cost
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of high quality, computed solely from the full `text`.

    This is a map-only operation with a fixed-size broadcast model. Null and empty texts have no
    n-grams, so their score depends only on the bias. Duplicate rows are preserved, an existing
    `score` column is overwritten, and empty input produces empty output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    scores = map_texts(
        "text", lambda texts: model_broadcast.value.score(texts), "double"
    )
    return docs.withColumn("score", scores)
