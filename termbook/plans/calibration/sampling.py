"""Expose the curves' probability buckets and sampled values for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lag, lit, when, zeroifnull

from termbook.functions.draws import random_percent
from termbook.operators import curves
from termbook.operators.curves import CURVE_KEY, union_curve_outcomes, curve_window
from termbook.operators.orders import deduplicate_contracts
from termbook.plans.booking.purchases import NEW
from termbook.sources.inputs import Inputs


def build_curve_buckets(quantity_curves: DataFrame, day_curves: DataFrame) -> DataFrame:
    """Build each outcome's probability range, from the immediately preceding outcome's running total to its own.

    If that outcome is missing, the range starts at 0, so a skipped outcome shows up as an overlap.
    """
    is_consecutive = lag("place").over(curve_window()) == col("place") - 1
    lower_bound = when(is_consecutive, lag("running_total").over(curve_window()))
    return union_curve_outcomes(quantity_curves, day_curves).select(
        *CURVE_KEY,
        "outcome",
        zeroifnull(lower_bound).alias("lower_prob"),
        col("running_total").alias("upper_prob"),
    )


def sample_per_contract(orders: DataFrame, inputs: Inputs, seed: int) -> DataFrame:
    """Sample a first-sale quantity and a start delay for each contract, keeping the random draws in the output."""
    draws = deduplicate_contracts(orders).select(
        "contract_id",
        "product_id",
        random_percent(seed, "sample quantity", "contract_id").alias("quantity_draw"),
        random_percent(seed, "sample start", "contract_id").alias("start_draw"),
    )
    quantity_ranges = curves.quantity_draw_ranges(inputs.quantity_curves)
    delay_ranges = curves.start_draw_ranges(inputs.day_curves)
    with_quantity = curves.with_drawn_quantity(
        draws.withColumn("curve", lit(NEW)), inputs.products, quantity_ranges
    )
    return curves.with_start_delay(with_quantity, delay_ranges).select(
        *draws.columns, "drawn_quantity", "days_to_start"
    )
