"""Trend-based forecasts of recurring revenue per product."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    when,
    zeroifnull,
)

from termbook.cluster.scratch import materialize
from termbook.functions.dates import month_end, month_end_before, month_number_of
from termbook.functions.money import monthly_amount, sum_or_zero
from termbook.operators.intervals import totals_per_period
from termbook.operators.orders import month_intervals

logger = logging.getLogger(__name__)

TREND_MONTHS = 12


@dataclass(frozen=True)
class ForecastErrors:
    """Total absolute errors of the forecast and of the naive no-change baseline."""

    forecast: float
    baseline: float


def forecast(orders: DataFrame, origin: date, horizon_months: int) -> DataFrame:
    """Forecast month-end revenue after ``origin`` from the orders booked by then, and include the actuals.

    Revenue is extrapolated using its median monthly change over the past year. The median is robust to
    outliers from a single large contract. Months before a product's first sale are excluded.
    """
    origin_month = month_number_of(origin)
    amount = col("contract_amount")
    recent_orders = orders.filter(
        col("end_date") > month_end_before(origin, TREND_MONTHS)
    )
    measures = {"known": when(col("contract_date") <= origin, amount), "actual": amount}
    intervals = month_intervals(
        recent_orders, month_end_before(origin, -horizon_months)
    )
    history = (
        totals_per_period(intervals, ["product_id"], measures, "month")
        .groupBy("product_id")
        .agg(
            map_from_entries(collect_list(struct("month", struct(*measures)))).alias(
                "by_month"
            )
        )
    )
    by_month = col("by_month")
    month = col("month")
    prev = by_month[month - 1]["known"]
    curr = by_month[month]["known"]
    change = when(
        coalesce(prev, curr).isNotNull(),
        monthly_amount(zeroifnull(curr) - zeroifnull(prev)),
    )
    baseline = monthly_amount(by_month[origin_month]["known"])
    return (
        history.filter(baseline > 0)
        .withColumn(
            "month",
            explode(sequence(lit(origin_month - TREND_MONTHS + 1), lit(origin_month))),
        )
        .groupBy("product_id")
        .agg(first(by_month).alias("by_month"), median(change).alias("trend"))
        .withColumn(
            "month",
            explode(
                sequence(lit(origin_month + 1), lit(origin_month + horizon_months))
            ),
        )
        .select(
            "product_id",
            month_end(month).alias("month_end"),
            baseline.alias("baseline_arr"),
            monthly_amount(zeroifnull(by_month[month]["actual"])).alias("actual_arr"),
            greatest(baseline + col("trend") * (month - origin_month), lit(0.0)).alias(
                "forecast_arr"
            ),
        )
    )


def backtest(
    orders: DataFrame, origin: date, horizon_months: int
) -> tuple[DataFrame, ForecastErrors]:
    """Return the forecast and the total absolute errors of the forecast and the baseline."""
    result = materialize(forecast(orders, origin, horizon_months), "forecast")
    error_aggs = (
        sum_or_zero(F.abs(col(name) - col("actual_arr")))
        for name in ("forecast_arr", "baseline_arr")
    )
    errors = ForecastErrors(*result.agg(*error_aggs).first())
    logger.info("revenue forecast from %s: %s", origin, errors)
    return result, errors
