"""Forecast renewals and revenue from open positions (active and not yet renewed)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    floor,
    least,
    lit,
    product,
    sequence,
    size,
    sort_array,
    struct,
    trunc,
    when,
    zeroifnull,
)

from termbook.functions.dates import month_end, month_number, month_number_of
from termbook.functions.money import monthly_amount, ratio, sum_or_zero, total
from termbook.functions.renewal_odds import renewal_factor
from termbook.functions.terms import has_account, is_traceable
from termbook.operators.intervals import totals_per_period
from termbook.operators.joins import cross_join_chunked
from termbook.operators.orders import month_intervals, positions_with_renewals
from termbook.settings import RunSettings
from termbook.sources.schemas import small_frame


def _is_open(as_of: date) -> Column:
    return (col("end_date") >= as_of) & ~col("renewed")


def renewal_forecast(
    orders: DataFrame, day_curves: DataFrame, settings: RunSettings
) -> DataFrame:
    """Forecast expected renewals per product and expiry month.

    A position gets one renewal trial on each of its remaining days of the renewal curve. Positions with
    the same factor and remaining days have the same probability, so it is computed once per group.
    """
    as_of = settings.run_date
    is_renewal_day = (
        (col("curve") == "renewal") & (col("day_count") >= 1) & col("prob").isNotNull()
    )
    # A zero-probability row for day 0 keeps the cross join from dropping positions if the curve is empty.
    sentinel_row = small_frame(
        orders.sparkSession, [(0, 0.0)], "day_count int, prob double"
    )
    curve = (
        day_curves.filter(is_renewal_day)
        .select("day_count", "prob")
        .union(sentinel_row)
    )
    max_day_count = curve.agg(F.max("day_count")).scalar()
    unexpired_orders = orders.filter(
        has_account() & ((col("end_date") >= as_of) | (col("start_date") >= as_of))
    )
    group_cols = {
        "expiry_month": trunc("end_date", "month"),
        "days_left": least(datediff("end_date", lit(as_of)) + 1, max_day_count),
        "factor": renewal_factor(zeroifnull("active_quantity"), settings),
    }
    position_groups = (
        positions_with_renewals(unexpired_orders)
        .filter(_is_open(as_of))
        .withColumns(group_cols)
        .groupBy("product_id", *group_cols)
        .agg(count("*").alias("positions"), total("amount").alias("amount"))
    )
    no_renewal_prob = aggregate(
        F.filter("curve", lambda day: day["day_count"] <= col("days_left")),
        lit(1.0),
        lambda acc, day: acc * (1 - col("factor") * day["prob"] / 100),
    )
    renewal_prob = col("chance")
    return (
        cross_join_chunked(position_groups, curve, struct("day_count", "prob"), "curve")
        .groupBy(position_groups.columns)
        .agg((1 - product(no_renewal_prob)).alias("chance"))
        .groupBy("product_id", "expiry_month")
        .agg(
            F.sum("positions").alias("positions"),
            total("amount").alias("expiring_amount"),
            F.sum(renewal_prob * col("positions")).alias("expected_renewals"),
            F.sum(renewal_prob * col("amount")).alias("expected_amount"),
        )
    )


def renewal_projection(
    orders: DataFrame, as_of: date, horizon_months: int
) -> DataFrame:
    """Project each product's contracted and renewal revenue for the upcoming month ends.

    Open positions are assumed to renew annually at the renewal rate of the product's expired positions.
    """
    is_expired = col("end_date") < as_of
    by_expiry = (
        positions_with_renewals(orders.filter(is_traceable()))
        .groupBy(
            "product_id",
            when(_is_open(as_of), month_number("end_date")).alias("expiry"),
        )
        .agg(
            count_if(is_expired).alias("expired"),
            count_if(is_expired & col("renewed")).alias("renewed"),
            monthly_amount(sum_or_zero("amount")).alias("value"),
        )
    )
    first_month = month_number_of(as_of)
    # A product's open value is already aggregated to one entry per expiry month.
    open_value = when(col("expiry").isNotNull(), struct("expiry", "value"))
    product_months = (
        by_expiry.groupBy("product_id")
        .agg(
            zeroifnull(ratio(F.sum("renewed"), F.sum("expired"))).alias("rate"),
            sort_array(collect_list(open_value)).alias("open"),
        )
        .filter(size("open") > 0)
        .withColumn(
            "month",
            explode(sequence(lit(first_month), lit(first_month + horizon_months - 1))),
        )
    )
    month = col("month")
    renewal_arr = aggregate(
        F.filter("open", lambda entry: entry["expiry"] <= month),
        lit(0.0),
        lambda acc, entry: acc
        + entry["value"] * F.pow("rate", floor((month - entry["expiry"]) / 12) + 1),
    )
    unexpired_intervals = month_intervals(
        orders.filter(has_account() & (col("end_date") > as_of))
    )
    contracted_totals = totals_per_period(
        unexpired_intervals, ["product_id"], {"amount": col("contract_amount")}, "month"
    )
    return product_months.join(
        contracted_totals, ["product_id", "month"], "left"
    ).select(
        "product_id",
        month_end(month).alias("month_end"),
        monthly_amount(zeroifnull("amount")).alias("contracted_arr"),
        renewal_arr.alias("renewal_arr"),
    )
