"""Suggest categories from product names using a classifier trained on the category rules.

The model is naive Bayes, stored as a table of counts. A name that already has a rule is scored
leave-one-out by subtracting its own counts, which avoids retraining for each name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.audits.product_names import count_product_names
from orderloom.operators.frames import (
    broadcast_if_small,
    materialize_with_metrics,
    with_columns_evaluated_once,
)
from orderloom.operators.rule_table import deduplicate_rules

# Added to every name so that every category is a candidate. It contributes only the prior.
_BIAS_FEATURE = ""
# Smoothing pseudo-count per feature, in product names.
_SMOOTHING = 2.0


def _with_features(names: DataFrame) -> DataFrame:
    """Explode names into one row per `feature`: bias, unigrams and bigrams (`$` marks the end)."""
    words = F.regexp_extract_all(
        F.lower("product_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words", next_words, lambda a, b: F.concat_ws(" ", a, F.nvl(b, F.lit("$")))
    )
    features = F.array_distinct(
        F.concat(F.array(F.lit(_BIAS_FEATURE)), "words", bigrams)
    )
    return with_columns_evaluated_once(names, words=words).select(
        *names.columns, F.explode(features).alias("feature")
    )


def suggest_categories(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct product name with its row count, rule category and suggestion."""
    examples, metrics = materialize_with_metrics(
        deduplicate_rules(rules).select(
            "product_name", F.col("product_category").alias("category")
        ),
        names=F.count("*"),
    )
    category_counts = examples.groupBy("category").agg(
        F.count("*").alias("in_category")
    )
    model = (
        _with_features(examples)
        .groupBy("feature", "category")
        .agg(F.count("*").alias("with_feature"))
        .join(category_counts, "category")
    )
    labels = examples.withColumnRenamed("category", "rule_category")
    names = count_product_names(df).join(labels, "product_name", "left")

    held_out_count = F.col("category").eqNullSafe(F.col("rule_category")).cast("int")
    training_count = metrics["names"] - F.col("rule_category").isNotNull().cast("int")
    prior = F.try_divide(
        F.nullifzero(F.col("in_category") - held_out_count), training_count
    )
    feature_score = F.log1p(
        (F.col("with_feature") - held_out_count) / (_SMOOTHING * prior)
    )
    score = F.sum(
        F.when(F.col("feature") == _BIAS_FEATURE, F.ln(prior)).otherwise(feature_score)
    )
    sort_key = F.when(
        F.col("score").isNotNull(), F.struct(-F.round("score", 9), "category")
    )
    return (
        _with_features(names)
        .join(broadcast_if_small(model), "feature", "left")
        .groupBy(*names.columns, "category")
        .agg(score.alias("score"))
        .groupBy(*names.columns)
        .agg(F.min_by("category", sort_key).alias("suggested_category"))
    )
