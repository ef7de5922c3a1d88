"""Tests that the models outperform their baselines on held-out data, are deterministic, and don't leak future data."""

from datetime import date
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, datediff, lit

from termbook import Inputs
from termbook.catalog import load_reference_sql
from termbook.plans.models import cross_sell, forecast, propensity, queries, segments
from termbook.sources.schemas import INPUT_SCHEMAS
from tests.support.compare import assert_matches_sql, collect_sorted, run_sql
from tests.support.data import (
    create_df,
    make_order,
    create_orders_df,
    get_sample_data_dir,
)

CUTOFF = date(2024, 8, 8)
AS_OF = date(2025, 8, 8)
ORIGIN = date(2025, 1, 31)
CLOSED = date(2025, 7, 31)


def test_propensity_scores_every_held_out_example(spark, data_dir):
    query = queries.renewal_propensity_model
    scored = query(spark, data_dir)
    assert_matches_sql(
        scored.drop("score"),
        load_reference_sql(query, "held_out_renewal_cases"),
        data_dir,
    )
    assert all(0 < score < 1 for (score,) in collect_sorted(scored, "score"))


def test_propensity_outperforms_base_rate_and_is_deterministic(spark, sample):
    inputs = Inputs(spark, sample)
    scored, metrics = propensity.backtest(
        inputs.orders, inputs.customers, CUTOFF, AS_OF
    )
    scored_pdf = scored.toPandas()
    positive_scores = scored_pdf.score[scored_pdf.renewed].to_numpy()
    negative_scores = scored_pdf.score[~scored_pdf.renewed].to_numpy()
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.63 and metrics.area_under_roc == pytest.approx(auc, abs=0.001)
    assert metrics.log_loss == pytest.approx(
        -np.log([*positive_scores, *(1 - negative_scores)]).mean()
    )
    assert metrics.log_loss < metrics.baseline_log_loss
    rescored, _ = propensity.backtest(
        inputs.orders.repartition(5), inputs.customers, CUTOFF, AS_OF
    )
    assert collect_sorted(rescored) == collect_sorted(scored)


@pytest.mark.parametrize("end_date", [date(2024, 12, 31), date(2025, 7, 31)])
def test_features_use_only_orders_booked_at_least_60_days_before_expiry(
    spark, awkward, end_date
):
    inputs = Inputs(spark, awkward)

    def collect_features(orders):
        examples = propensity.build_labeled_examples(orders, inputs.customers, AS_OF)
        return collect_sorted(
            examples.where(col("end_date") == end_date).drop("renewed")
        )

    point_in_time_features = collect_features(
        inputs.orders.where(datediff(lit(end_date), "contract_date") >= 60)
    )
    assert point_in_time_features and point_in_time_features == collect_features(
        inputs.orders
    )


def get_ranked_candidates(data_dir):
    """Map each (account, unpurchased product) pair to its popularity rank and whether it was purchased later."""
    rows = run_sql(
        load_reference_sql(queries.cross_sell_recommendations, "cross_sell_candidates"),
        data_dir,
    )
    return {row[:2]: row[2:] for row in rows}


def test_recommendations_are_candidates_ranked_by_score(spark, data_dir):
    recommendations = collect_sorted(
        queries.cross_sell_recommendations(spark, data_dir)
    )
    candidates = get_ranked_candidates(data_dir)
    expected_ranks = sorted(
        (account, rank) for (account, _), (rank, _) in candidates.items() if rank <= 3
    )
    assert [row[:2] for row in recommendations] == expected_ranks
    assert len(
        {(account, product) for account, _, product, _ in recommendations}
        & candidates.keys()
    ) == len(recommendations)
    assert all(
        row[3] >= next_row[3]
        for row, next_row in pairwise(recommendations)
        if row[0] == next_row[0]
    )


def test_recommendations_outperform_popularity_baseline_and_ignore_future_orders(
    spark, sample
):
    inputs = Inputs(spark, sample)
    recommendations, hits = cross_sell.backtest(
        inputs.orders, inputs.products, CUTOFF, 3
    )
    purchased_ranks = {
        pair: rank
        for pair, (rank, was_purchased) in get_ranked_candidates(sample).items()
        if was_purchased
    }
    assert hits.model == len(
        purchased_ranks.keys()
        & collect_sorted(recommendations, "account_id", "product_id")
    )
    assert hits.popularity == sum(rank <= 3 for rank in purchased_ranks.values())
    assert hits.model >= 1.25 * hits.popularity
    training_orders = inputs.orders.where(col("contract_date") < CUTOFF).repartition(5)
    assert collect_sorted(
        cross_sell.backtest(training_orders, inputs.products, CUTOFF, 3)[0]
    ) == collect_sorted(recommendations)


def test_recommendations_scale_to_thousands_of_products(spark):
    products = [(product, None, 1, 1, date(2020, 1, 1)) for product in range(3000)]
    purchases = [
        (account, account % 1500 * 2 + offset)
        for account in range(6000)
        for offset in range(1 + (account >= 1500))
    ]
    orders = create_orders_df(
        spark,
        [
            make_order("2024-01-01", None, account=account, product=product)
            for account, product in purchases
        ],
    )
    recommendations, _ = cross_sell.backtest(
        orders, create_df(spark, products, INPUT_SCHEMAS["dim_products"]), CUTOFF, 3
    )
    assert recommendations.count() == 3 * 6000 and not set(purchases) & set(
        collect_sorted(recommendations, "account_id", "product_id")
    )


def test_every_paying_account_is_assigned_a_segment(spark, data_dir):
    query = queries.account_segments
    segmented = query(spark, data_dir)
    assert_matches_sql(
        segmented.drop("segment"),
        load_reference_sql(query, "account_profiles"),
        data_dir,
    )
    assert all(1 <= segment <= 5 for (segment,) in collect_sorted(segmented, "segment"))


@pytest.mark.parametrize(
    "amounts, expected",
    [(["5"], [1]), (["5", "5"], [1, 1]), (["5", "900", "5"], [1, 2, 1])],
)
def test_segment_count_does_not_exceed_distinct_account_profiles(
    spark, amounts, expected
):
    orders = [
        make_order("2025-01-01", "2026-01-01", account=n, amount=amount)
        for n, amount in enumerate(amounts)
    ]
    segmented = segments.segment_accounts(
        create_orders_df(spark, orders), CLOSED, 5, 42
    )
    assert [row[-1] for row in collect_sorted(segmented)] == expected


def test_segments_are_compact_and_deterministic(spark, sample):
    segmented = collect_sorted(queries.account_segments(spark, sample))
    _, revenue, product_counts, tenure, labels = np.array(segmented).T
    features = np.column_stack([np.log1p(revenue), product_counts, tenure])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [features[labels == label] for label in range(1, 6)]
    squared_distances = np.column_stack(
        [((features - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters]
    )

    def compute_inertia(groups):
        return sum(len(group) * group.var(axis=0).sum() for group in groups)

    assert np.mean(squared_distances.argmin(axis=1) + 1 == labels) >= 0.95
    assert compute_inertia(clusters) <= 0.8 * compute_inertia(
        np.array_split(features[revenue.argsort()], 5)
    )
    assert (
        collect_sorted(
            segments.segment_accounts(
                Inputs(spark, sample).orders.repartition(5), CLOSED, 5, 42
            )
        )
        == segmented
    )


def test_forecast_backtest_includes_baseline_and_actuals(spark, data_dir):
    query = queries.arr_forecast_backtest
    forecasts = query(spark, data_dir)
    assert_matches_sql(
        forecasts.drop("forecast_arr"),
        load_reference_sql(query, "baseline_and_actual_revenue"),
        data_dir,
    )
    assert all(
        0 <= value < float("inf")
        for (value,) in collect_sorted(forecasts, "forecast_arr")
    )


def test_forecast_outperforms_naive_baseline_and_ignores_future_orders(spark):
    orders = Inputs(spark, get_sample_data_dir("sf0.1")).orders
    result, errors = forecast.backtest(orders, ORIGIN, 6)
    assert errors.forecast < errors.baseline
    point_in_time_forecast = forecast.forecast(
        orders.where(col("contract_date") <= ORIGIN), ORIGIN, 6
    )
    assert collect_sorted(point_in_time_forecast.drop("actual_arr")) == collect_sorted(
        result.drop("actual_arr")
    )
