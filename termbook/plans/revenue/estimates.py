"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    when,
    year,
)

from termbook.functions.dates import month_end
from termbook.functions.money import AMOUNT, TOTAL, monthly_amount
from termbook.functions.terms import has_account
from termbook.operators.intervals import explode_periods
from termbook.operators.orders import month_intervals
from termbook.plans.revenue.steps import dense_steps

# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard deviations.
SKETCH_BITS = 14
TRAILING_MONTHS = 12

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_active_accounts(orders: DataFrame) -> DataFrame:
    """Estimate distinct accounts per product at each month end and over the trailing twelve months.

    Rows with a null product cover all products. Each order is added to a single HLL sketch, keyed
    by product and month interval. Later stages only explode and merge sketches.
    """
    term_sketches = (
        month_intervals(orders.filter(has_account()))
        .groupBy("product_id", "since", "until")
        .agg(hll_sketch_agg("account_id", SKETCH_BITS).alias("sketch"))
    )
    monthly_sketches = (
        term_sketches.withColumn("month", explode_periods())
        .groupingSets([["month", "product_id"], ["month"]], "month", "product_id")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    is_current_month = col("age") == 0
    return (
        monthly_sketches.withColumn("age", explode(lit(list(range(TRAILING_MONTHS)))))
        .groupBy("product_id", month_end(col("month") + col("age")).alias("month_end"))
        .agg(
            F.max(when(is_current_month, hll_sketch_estimate("sketch"))).alias(
                "active_accounts"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("accounts_12m"),
        )
        .filter(col("active_accounts").isNotNull())
    )


def _quantiles(value: Column, **probabilities: float) -> dict[str, Column]:
    """Return approximate quantile expressions keyed by name. Spark computes the shared sketch once."""
    quantiles = percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return {name: quantiles[index] for index, name in enumerate(probabilities)}


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of non-null order amounts per product and booking year."""
    amount = col("contract_amount")
    # The sketch stores doubles, so clamp each estimate to the observed range to guard against rounding.
    estimates = [
        least(greatest(estimate.cast(TOTAL), F.min(amount)), F.max(amount))
        .cast(AMOUNT)
        .alias(name)
        for name, estimate in _quantiles(
            amount.cast("double"), p50=0.5, p90=0.9, p99=0.99
        ).items()
    ]
    return (
        orders.filter(amount.isNotNull())
        .groupBy("product_id", year("contract_date").alias("booking_year"))
        .agg(count("*").alias("order_rows"), *estimates)
    )


def account_revenue_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 of revenue per paying account at each month end."""
    paying_steps = dense_steps(orders.filter(has_account()), ["account_id"]).filter(
        col("amount") > 0
    )
    estimates = _quantiles(col("value"), p10=0.1, p50=0.5, p90=0.9)
    return (
        paying_steps.withColumn("value", monthly_amount("amount"))
        .withColumn("month", explode_periods())
        .groupBy("month")
        .agg(
            count("*").alias("accounts"),
            *(estimate.alias(name) for name, estimate in estimates.items()),
        )
        .select(month_end("month").alias("month_end"), "accounts", *estimates)
    )
