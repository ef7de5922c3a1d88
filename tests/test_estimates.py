"""Tests that sketch estimates stay within their error bounds of the exact results."""

import math

from termbook.catalog import load_reference_sql
from termbook.plans.revenue import estimates, queries
from tests.support.compare import collect_sorted, run_sql
from tests.support.data import make_order, create_orders_df


def assert_quantiles(estimated, groups, probabilities, rank_error):
    """Assert that (key, count, quantiles) rows match (key, sorted values) rows within ``rank_error``."""
    n_quantiles = len(probabilities)
    assert [row[:-n_quantiles] for row in estimated] == [
        (*key, len(values)) for *key, values in groups
    ]
    for row, (*_, values) in zip(estimated, groups):
        for probability, estimate in zip(probabilities, row[-n_quantiles:]):
            min_rank = max(math.floor((probability - rank_error) * len(values)), 1)
            max_rank = min(
                math.ceil((probability + rank_error) * len(values)) + 1, len(values)
            )
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_order_value_quantiles(spark, data_dir):
    query = queries.approx_order_value_quantiles
    groups = run_sql(load_reference_sql(query, "sorted_order_values"), data_dir)
    assert_quantiles(
        collect_sorted(query(spark, data_dir)), groups, [0.5, 0.9, 0.99], 0.005
    )


def test_median_preserves_max_decimal_amount(spark):
    max_order = make_order("2025-01-01", None, amount="9999999999999999.99")
    assert (
        estimates.order_value_quantiles(create_orders_df(spark, [max_order]))
        .first()
        .p50
        == max_order.contract_amount
    )


def test_account_revenue_quantiles(spark, data_dir):
    query = queries.approx_account_arr_quantiles
    groups = run_sql(load_reference_sql(query, "sorted_account_revenue"), data_dir)
    assert_quantiles(
        collect_sorted(query(spark, data_dir)), groups, [0.1, 0.5, 0.9], 0.01
    )


def test_active_accounts(spark, data_dir):
    query = queries.approx_active_accounts
    exact = run_sql(load_reference_sql(query, "exact_active_accounts"), data_dir)
    estimated = collect_sorted(query(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        for estimate, count in zip(estimated_row[2:], exact_row[2:]):
            assert abs(estimate - count) <= max(0.05 * count, 2)
