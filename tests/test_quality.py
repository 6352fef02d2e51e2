"""Row-level validation rules and table-level quality gates."""

import pytest

from orderloom.operators.enrich import enrich_orders
from orderloom.operators.quality import (
    NEGATIVE_AMOUNT,
    NOT_EMPTY,
    NULL_ORDER_ID,
    ORDER_RULES,
    Gate,
    Inspection,
    evaluate_gates,
    filter_invalid,
    filter_valid,
    rule_gates,
)
from tests.sample_orders import EDGE_CASES
from tests.support import assert_rows, make_df, order, collect_rows


@pytest.fixture
def orders(spark):
    return enrich_orders(make_df(spark, EDGE_CASES))


def test_every_row_is_either_valid_or_invalid(orders):
    combined_df = filter_valid(orders).union(
        filter_invalid(orders).drop("failed_rules")
    )
    assert_rows(combined_df, collect_rows(orders))


def test_invalid_rows_list_all_failed_rules(orders):
    assert_rows(
        filter_invalid(orders).select("order_id", "failed_rules"),
        [
            (None, "valid_order_id"),
            (2, "valid_quantity"),
            (3, "valid_quantity"),
            (4, "valid_quantity,valid_price"),
            (5, "valid_quantity"),
            (6, "valid_price"),
        ],
    )


def test_filter_valid_accepts_custom_rules(orders):
    assert filter_valid(orders, {"large": "total_amount >= 20"}).count() == 2
    assert filter_valid(orders, {}).count() == len(EDGE_CASES)


def test_nan_price_is_treated_as_positive(spark):
    orders_df = enrich_orders(make_df(spark, [order(price=float("nan"))]))
    assert not evaluate_gates(
        orders_df, [NEGATIVE_AMOUNT, *rule_gates(ORDER_RULES)]
    ).failures


def test_gates_count_violations(orders):
    zero_price_gate = Gate.no_rows("free", "unit_price = 0")
    result = evaluate_gates(
        orders, [NOT_EMPTY, NULL_ORDER_ID, NEGATIVE_AMOUNT, zero_price_gate]
    )
    assert result.row_count == 10
    assert result.failures == {"null_order_id": 1, "negative_amount": 1, "free": 1}


def test_empty_table_fails_only_not_empty_gate(orders):
    result = evaluate_gates(orders.limit(0), [NOT_EMPTY, NULL_ORDER_ID])
    assert result == Inspection(0, {"not_empty": 1, "null_order_id": 0})


def test_rule_violation_counts_sum_across_batches(spark):
    gates = rule_gates(ORDER_RULES)
    first, second = (
        evaluate_gates(make_df(spark, rows), gates)
        for rows in (EDGE_CASES[:3], EDGE_CASES[3:])
    )
    expected_counts = {
        "valid_order_id": 1,
        "valid_quantity": 4,
        "valid_price": 2,
        "all_rules": 6,
    }
    assert first + second == Inspection(10, expected_counts)
