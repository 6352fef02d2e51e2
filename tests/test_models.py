"""Model quality against simple baselines on held-out orders, and checks for data leakage."""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.functions.calendar import utc_day_start
from orderloom.models import queries
from orderloom.models.category_suggestions import suggest_categories
from orderloom.models.customer_outlook import churn_scores, value_forecast
from orderloom.models.recommendations import recommend_products
from orderloom.models.suspicious_orders import score_orders
from orderloom.operators.enrich import to_cleaned_silver
from orderloom.session import run_concurrently
from orderloom.sources.datasets import read_feed, read_orders
from orderloom.sources.schemas import CATEGORY_RULES_SCHEMA
from tests.support import (
    assert_rows,
    data_folder,
    parse_date,
    for_each_folder,
    make_df,
    order,
    collect_rows,
    select,
)

DATED_ORDERS_SQL = (
    "valid_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL"
)
CUSTOMERS_BEFORE_APRIL_SQL = (
    f"{DATED_ORDERS_SQL} GROUP BY 1 HAVING min(order_date) < '2025-04-01'"
)
NEXT_QUARTER_FILTER = "order_date BETWEEN '2025-04-01' AND '2025-06-30'"
LAST_QUARTER_FILTER = "order_date BETWEEN '2024-12-31' AND '2025-03-31'"

# Maps each query to its prediction column, that column's upper bound, and SQL for preceding columns.
MODEL_EXPECTATIONS = {
    queries.customer_segments: (
        "segment",
        4,
        "customer_id, greatest(DATE '2025-07-01' - max(order_date), 0), count(*), "
        f"sum(total_amount) FROM {DATED_ORDERS_SQL} GROUP BY 1",
    ),
    queries.customer_churn_scores: (
        "churn_probability",
        1,
        "customer_id, DATE '2025-04-01' - max(order_date) FILTER (order_date < '2025-04-01'), "
        f"NOT bool_or({NEXT_QUARTER_FILTER}) FROM {CUSTOMERS_BEFORE_APRIL_SQL}",
    ),
    queries.customer_value_forecast: (
        "predicted_value",
        math.inf,
        f"customer_id, sum(if({LAST_QUARTER_FILTER}, total_amount, 0)), "
        f"sum(if({NEXT_QUARTER_FILTER}, total_amount, 0)) FROM {CUSTOMERS_BEFORE_APRIL_SQL}",
    ),
    queries.category_revenue_forecast: (
        "forecast_revenue",
        math.inf,
        "product_category, DATE '2025-06-03' + n::INT AS day, "
        "sum(if(order_date = DATE '2025-06-03' + n::INT, total_amount, 0)) "
        "FROM valid_orders, range(28) days(n) GROUP BY 1, 2 HAVING min(order_date) < '2025-06-03'",
    ),
    queries.suspicious_order_scores: (
        "suspicion_score",
        math.inf,
        "order_id, customer_id, product_name, quantity, unit_price, order_timestamp "
        "FROM valid_orders",
    ),
}


def run_on_shared_tables(spark, query, scale="sf0.1"):
    return query(spark, data_folder(scale)).toArrow().to_pandas()


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def squared_distances(points, labels):
    centroids = np.stack(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def split_purchases(folder):
    """Split each customer's products into training (before April 2025) and holdout sets."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    columns = "customer_id, product_name, order_date < '2025-04-01'"
    for customer, product, before_cutoff in select(
        f"{columns} FROM {DATED_ORDERS_SQL}", folder
    ):
        if product is not None:
            (train if before_cutoff else holdout)[customer].add(product)
    return dict(train), holdout


def collect_recommendations(df):
    recommendations = defaultdict(list)
    for customer, rank, product in sorted(collect_rows(df)):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    return recommendations


@pytest.mark.parametrize(
    ("query", "cutoff", "outcome"),
    [
        (queries.customer_churn_scores, "2025-04-01", "churned"),
        (queries.customer_value_forecast, "2025-04-01", "actual_value"),
        (queries.category_revenue_forecast, "2025-06-03", "actual_revenue"),
        (queries.product_recommendations, "2025-04-01", "none"),
    ],
)
def test_future_orders_do_not_leak_into_predictions(
    spark, tmp_path, query, cutoff, outcome
):
    folder = data_folder("sf0.01")
    history_df = read_feed(spark, folder).where(
        F.col("order_timestamp") < utc_day_start(parse_date(cutoff))
    )
    future_df = make_df(spark, [order(1, "GUEST", "New", 900, placed=cutoff)])
    history_df.union(future_df).write.parquet(f"{tmp_path}/order_feed.parquet")
    original_df, modified_df = run_concurrently(
        spark, (partial(query, spark, str(f)) for f in (folder, tmp_path))
    )
    assert_rows(modified_df.drop(outcome), collect_rows(original_df.drop(outcome)))


@pytest.fixture(
    params=[("sf0.01", "1900-01-01"), ("sf0.1", "1900-01-01"), ("sf0.1", "2025-01-01")]
)
def history(spark, request):
    """Return the shared orders, either in full or starting 90 days before the cutoff."""
    scale, start_date = request.param
    return read_orders(spark, data_folder(scale)).where(
        F.col("order_date") >= start_date
    )


def test_churn_model_matches_recency_baseline_auc_and_is_calibrated(history):
    predictions = churn_scores(history, parse_date("2025-04-01")).toArrow().to_pandas()
    baseline_auc = area_under_roc(predictions.recency_days, predictions.churned)
    assert (
        area_under_roc(predictions.churn_probability, predictions.churned)
        >= baseline_auc - 0.02
    )
    assert predictions.churn_probability.mean() == pytest.approx(
        predictions.churned.mean(), abs=0.1
    )


def test_value_forecast_beats_previous_quarter_baseline(history):
    predictions = (
        value_forecast(history, parse_date("2025-04-01")).toArrow().to_pandas()
    )
    errors = (
        predictions[["predicted_value", "previous_value"]]
        .sub(predictions.actual_value, axis=0)
        .abs()
    )
    assert errors.predicted_value.mean() < errors.previous_value.mean()
    assert predictions.predicted_value.sum() == pytest.approx(
        predictions.actual_value.sum(), rel=0.25
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segment_cost_is_close_to_best_kmeans_restart(spark, scale):
    customers = run_on_shared_tables(spark, queries.customer_segments, scale)
    log_rfm = np.log1p(
        customers[["recency_days", "total_orders", "lifetime_value"]].to_numpy()
    )
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    segments = customers.segment.to_numpy()

    def compute_kmeans_cost(seed):
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(40):
            labels = squared_distances(points, labels).argmin(axis=1)
        return squared_distances(points, labels).min(axis=1).sum()

    assert set(segments) == set(range(5))
    distances = squared_distances(points, segments)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    cost = distances[np.arange(len(points)), segments].sum()
    assert cost <= 1.2 * min(map(compute_kmeans_cost, range(20)))


def test_recommends_products_bought_by_similar_customers(spark):
    products_by_segment = {
        "cook": ("Pan", "Pot", "Whisk", "Knife"),
        "player": ("Dice", "Cards", "Chips"),
    }
    history = [
        order(customer=f"{segment} {i}", product=product)
        for segment, customer_count in (("cook", 600), ("player", 300))
        for i in range(customer_count)
        for product in products_by_segment[segment]
    ]
    orders_df = to_cleaned_silver(
        make_df(spark, [*history, order(customer="new", product="Dice")])
    )
    assert {
        *collect_recommendations(recommend_products(orders_df, count=2))["new"]
    } == {"Cards", "Chips"}


def test_recommends_only_unpurchased_products_when_history_is_chunked(spark):
    history = [order(customer="shared", product=f"P{n}") for n in range(300)]
    history += [order(customer="other", product=f"P{n}") for n in range(295, 303)]
    orders_df = to_cleaned_silver(make_df(spark, history))
    recommendations = collect_recommendations(
        recommend_products(orders_df, lot_size=16)
    )
    assert sorted(recommendations["shared"]) == ["P300", "P301", "P302"]


def test_price_score_does_not_saturate_and_unusable_prices_are_flagged(spark):
    prices = {"A": 1e6, "B": 1e9, "C": math.inf}
    normal_orders = [order(0, product=product) for product in prices for _ in range(50)]
    outliers = [
        order(1, product=product, price=price) for product, price in prices.items()
    ]
    flagged_df = score_orders(
        to_cleaned_silver(make_df(spark, normal_orders + outliers))
    ).where("needs_review")
    high, extreme, unusable = collect_rows(
        flagged_df.sort("product_name")["price_score", "unusable_price"]
    )
    assert 50 < high[0] < extreme[0] and unusable == (0.0, True)


def test_category_suggestions_match_most_held_out_rules(spark):
    suggestions = run_on_shared_tables(spark, queries.category_suggestions)
    labeled = suggestions[suggestions.rule_category.notna()]
    assert (labeled.suggested_category == labeled.rule_category).mean() >= 0.85


def test_every_product_gets_its_rule_category_and_a_valid_suggestion(spark, folders):
    def check(folder):
        suggestions = queries.category_suggestions(spark, folder).toArrow()
        expected_sql = (
            "product_name, count(*), product_category FROM order_feed LEFT JOIN first_rules "
            "USING (product_name) WHERE product_name IS NOT NULL GROUP BY ALL"
        )
        assert_rows(
            suggestions.drop("suggested_category"), select(expected_sql, folder)
        )
        suggested_categories = collect_rows(suggestions.select(["suggested_category"]))
        assert {*suggested_categories} <= {
            *select("product_category FROM first_rules", folder)
        }

    for_each_folder(spark, folders, check)


def test_category_suggestion_excludes_own_rule(spark):
    rules = [
        (1, "Red Mouse", "Input"),
        (2, "Blue Mouse", "Input"),
        (3, "Grey Mouse", "Pets"),
    ]
    orders_df = make_df(spark, [order(product="Grey Mouse")])
    for known_rules, expected_category in ((rules, "Input"), (rules[2:], None)):
        suggestions_df = suggest_categories(
            orders_df, make_df(spark, known_rules, CATEGORY_RULES_SCHEMA)
        )
        assert_rows(suggestions_df, [("Grey Mouse", 1, "Pets", expected_category)])


def test_flags_most_price_outliers_with_low_review_rate(spark):
    scored = run_on_shared_tables(spark, queries.suspicious_order_scores)
    price_ratio = scored.unit_price / scored.groupby(
        "product_name"
    ).unit_price.transform("median")
    assert scored.needs_review[(price_ratio > 10) | (price_ratio < 0.1)].mean() >= 0.9
    assert scored.needs_review.mean() <= 0.02


def test_injected_anomalies_score_highest_with_expected_signal(spark):
    normal_orders = [
        order(
            0,
            f"C{n % 10}",
            price=10 + n % 3 / 10,
            placed=f"2025-03-{n // 10 + 1:02} 13:00",
        )
        for n in range(300)
    ]
    anomalies = [
        order(1, "C1", price=1000.0, placed="2025-04-01 13:00"),
        order(2, "C2", quantity=200, placed="2025-04-01 13:00"),
        order(3, "C3", placed="2025-04-01 02:00"),
        *[order(4, "C4", placed="2025-04-01 13:00")] * 12,
    ]
    scored_df = score_orders(
        to_cleaned_silver(make_df(spark, normal_orders + anomalies))
    )
    assert_rows(
        scored_df.where("suspicion_score > 1")
        .select("order_id", "main_signal")
        .distinct(),
        [(1, "price"), (2, "quantity"), (3, "hour"), (4, "pace")],
    )
    assert scored_df.where("needs_review").count() == len(anomalies)
