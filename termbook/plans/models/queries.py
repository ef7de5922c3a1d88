"""Entry points for the models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from termbook.functions.dates import (
    last_closed_month_end,
    month_end_before,
    one_year_before,
)
from termbook.plans.models import cross_sell, forecast, propensity, segments
from termbook.settings import DEFAULT_RUN_DATE, DEFAULT_SEED
from termbook.sources.inputs import Inputs


def cross_sell_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought by the same customers, and which of the two is usually bought first.

    ``confidence`` is the share of a product's owners who also own the other product. ``lift`` divides
    it by the share of all accounts that own the other product.
    """
    return cross_sell.compute_affinity(Inputs(spark, data_dir).orders)


def cross_sell_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE, count: int = 3
) -> DataFrame:
    """Recommend products to each account as of a year ago, and log how many were later bought.

    Each account gets up to ``count`` launched products that it didn't own, ranked by score. The log
    compares the hit count with a popularity baseline.
    """
    inputs = Inputs(spark, data_dir)
    recommendations, _ = cross_sell.backtest(
        inputs.orders, inputs.products, one_year_before(as_of), count
    )
    return recommendations


def renewal_propensity_model(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Score the past year's expired positions with a model trained on earlier ones, and log the metrics.

    ``score`` is the renewal probability from a logistic regression on features as of 60 days before expiry:
    size, product, customer type and prior renewals and lapses. ``renewed`` is the actual outcome.
    """
    inputs = Inputs(spark, data_dir)
    predictions, _ = propensity.backtest(
        inputs.orders, inputs.customers, one_year_before(as_of), as_of
    )
    return predictions


def account_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    count: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster the paying accounts of the last closed month by revenue, product count and tenure.

    The segments come from k-means, and are numbered from 1 in ascending order of revenue.
    """
    return segments.segment_accounts(
        Inputs(spark, data_dir).orders, last_closed_month_end(as_of), count, seed
    )


def arr_forecast_backtest(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE, months: int = 6
) -> DataFrame:
    """Forecast the latest closed months using only earlier data, and log the error.

    Returns one row per product and month with the forecast, the actual value and a naive baseline:
    the last value known at the forecast origin.
    """
    origin = month_end_before(last_closed_month_end(as_of), months)
    result, _ = forecast.backtest(Inputs(spark, data_dir).orders, origin, months)
    return result
