"""Fit curves to the order history, in the schemas that the order run reads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from termbook.cluster.sizes import repartition_if_large
from termbook.functions.dates import month_number, month_number_of
from termbook.functions.money import ratio, sum_or_zero
from termbook.functions.terms import SUBSCRIPTION, is_traceable
from termbook.operators.joins import join_ranges, look_up, magnitude_bin
from termbook.operators.orders import (
    first_purchases,
    deduplicate_contracts,
    positions_with_renewals,
)
from termbook.plans.booking.new_logos import MATURITY_MONTHS
from termbook.plans.booking.purchases import NEW, RENEWAL_DOWN, RENEWAL_UP
from termbook.plans.lifecycle.coverage import find_lapses
from termbook.plans.lifecycle.renewals import outcomes
from termbook.settings import RENEWAL_WINDOW_DAYS

# A band's weight is the number of win-backs per this many lapsed days.
BAND_WEIGHT_DAYS = 10_000

_LONGEST_LAPSE_DAYS = 2**31 - 1


def _percentages(
    count: Column, cumulative_count: Column, total_count: Column
) -> dict[str, Column]:
    """Build ``prob`` and ``running_total`` from integer counts, so the running total ends at exactly 100."""
    return {
        "prob": ratio(count * 100, total_count),
        "running_total": ratio(cumulative_count * 100, total_count),
    }


def renewal_curve(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute the distribution of expired positions' renewals over the days of the renewal window."""
    day = col("day_count")

    def count_renewals_between(
        min_days: Column | int, max_days: Column | int
    ) -> Column:
        entries_in_range = F.filter(
            "histogram",
            lambda entry: entry["days_to_expiry"].between(min_days, max_days),
        )
        return aggregate(
            entries_in_range,
            lit(0).cast("bigint"),
            lambda acc, entry: acc + entry["count"],
        )

    counts = [
        count_renewals_between(*bounds)
        for bounds in [(day, day), (day, RENEWAL_WINDOW_DAYS), (1, RENEWAL_WINDOW_DAYS)]
    ]
    return (
        outcomes(orders, as_of)
        .filter(col("days_to_expiry").between(1, RENEWAL_WINDOW_DAYS))
        .groupBy("days_to_expiry")
        .count()
        .agg(collect_list(struct("days_to_expiry", "count")).alias("histogram"))
        .withColumn("day_count", explode(sequence(lit(1), lit(RENEWAL_WINDOW_DAYS))))
        .withColumns({"renewals": counts[0], **_percentages(*counts)})
        .drop("histogram")
    )


def quantity_curves(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the distributions of first-order quantities and of seats added or dropped at renewal, per product type."""
    traceable = orders.filter(is_traceable())
    first_order = F.min(struct("start_date", "contract_id", "quantity"))
    # Pre-aggregate to limit skew: a task receives at most one row per start date for a hot subscription.
    start_key = [*SUBSCRIPTION, "start_date"]
    first_per_start = (
        repartition_if_large(traceable, *start_key)
        .groupBy(start_key)
        .agg(first_order.alias("first_order"))
    )
    by_subscription = repartition_if_large(first_per_start, *SUBSCRIPTION).groupBy(
        SUBSCRIPTION
    )
    first_sales = by_subscription.agg(
        lit(NEW).alias("curve"),
        F.min("first_order")["quantity"].cast("bigint").alias("quantity"),
    )
    quantity_delta = col("renewed_quantity") - col("active_quantity")
    direction = when(quantity_delta > 0, RENEWAL_UP).otherwise(RENEWAL_DOWN)
    renewal_changes = positions_with_renewals(deduplicate_contracts(traceable)).select(
        *SUBSCRIPTION, direction.alias("curve"), F.abs(quantity_delta).alias("quantity")
    )
    observations = first_sales.unionByName(renewal_changes).filter(col("quantity") > 0)
    count = col("observations")
    curve_window = Window.partitionBy("curve", "ptype_id")
    return (
        look_up(
            observations,
            products.select("product_id", "ptype_id").dropna(),
            "product_id",
            "inner",
        )
        .groupBy("curve", "ptype_id", "quantity")
        .agg(F.count("*").alias("observations"))
        .withColumns(
            _percentages(
                count,
                F.sum(count).over(curve_window.orderBy("quantity")),
                F.sum(count).over(curve_window),
            )
        )
    )


def recapture_bands(orders: DataFrame, bands: DataFrame, as_of: date) -> DataFrame:
    """Compute each band's win-back rate relative to its exposure, the days lapsed subscriptions spent in it."""
    days = col("days")
    min_days = col("min_days")
    max_days = col("max_days")
    count_aggs = F.count("*").alias("lapses"), count_if("won_back").alias("won")
    lapses_by_duration = find_lapses(orders, as_of).groupBy(days).agg(*count_aggs)
    lapses_with_bands = join_ranges(
        lapses_by_duration,
        bands.filter(min_days <= max_days),
        days,
        min_days,
        lit(_LONGEST_LAPSE_DAYS),
        magnitude_bin,
    )
    days_in_band = greatest(
        least(days, max_days) - greatest(min_days, lit(1)) + 1, lit(0)
    )
    return (
        lapses_with_bands.filter(min_days.isNotNull())
        .unionByName(bands, allowMissingColumns=True)
        .groupBy(min_days, max_days)
        .agg(
            sum_or_zero(col("lapses") * days_in_band).alias("exposure_days"),
            sum_or_zero(when(days <= max_days, col("won"))).alias("win_backs"),
        )
        .withColumn(
            "fitted_recap_prob",
            ratio(col("win_backs") * BAND_WEIGHT_DAYS, "exposure_days"),
        )
    )


def fit_launch_curve(
    orders: DataFrame,
    products: DataFrame,
    planned_curve: DataFrame,
    closed_month_end: date,
) -> DataFrame:
    """Compare average first-time buyers per product-month with the planned figure, by product type and age."""
    key = ["ptype_id", "months_since_launch"]
    first_month = greatest("history_start", col("launch") + 1)
    last_month = lit(month_number_of(closed_month_end))
    product_months = (
        products.dropna(subset=["ptype_id", "intro_date"])
        .withColumn("launch", month_number("intro_date"))
        .withColumn(
            "history_start", orders.agg(month_number(F.min("contract_date"))).scalar()
        )
        .filter(col("history_start").isNotNull() & (first_month <= last_month))
        .withColumn("month", explode(sequence(first_month, last_month)))
        .withColumn(
            "months_since_launch",
            least(col("month") - col("launch"), lit(MATURITY_MONTHS)),
        )
    )
    buyer_counts = (
        first_purchases(orders)
        .groupBy("product_id", month_number("bought_on").alias("month"))
        .count()
    )
    fitted = (
        product_months.join(buyer_counts, ["product_id", "month"], "left")
        .groupBy(key)
        .agg(
            F.count("*").alias("product_months"),
            sum_or_zero("count").alias("new_logos"),
        )
        .withColumn("fitted_per_month", ratio("new_logos", "product_months"))
    )
    return look_up(
        fitted,
        planned_curve.withColumnRenamed("new_logos_per_month", "planned_per_month"),
        key,
    )
