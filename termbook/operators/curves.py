"""Weighted sampling from probability curves.

A curve lists outcomes with their cumulative percentages: quantities in ascending order, day counts
in descending order. A draw selects the first outcome whose running total is at least the draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, greatest, least, lit

from termbook.operators.joins import join_ranges, look_up

CURVE_KEY = ["curve", "ptype_id"]


def _quantity_outcomes(quantity_curves: DataFrame) -> DataFrame:
    quantity = col("quantity")
    return quantity_curves.select(
        *CURVE_KEY,
        quantity.alias("outcome"),
        quantity.cast("bigint").alias("place"),
        "prob",
        "running_total",
    )


def _day_outcomes(day_curves: DataFrame) -> DataFrame:
    days = col("day_count")
    null_ptype_id = lit(None).cast("bigint").alias("ptype_id")
    return day_curves.select(
        "curve",
        null_ptype_id,
        days.alias("outcome"),
        (-days.cast("bigint")).alias("place"),
        "prob",
        "running_total",
    )


def union_curve_outcomes(
    quantity_curves: DataFrame, day_curves: DataFrame
) -> DataFrame:
    """Union quantity and day curves into a common schema, with ``place`` as the ascending sort key."""
    return _quantity_outcomes(quantity_curves).unionByName(_day_outcomes(day_curves))


def curve_window() -> WindowSpec:
    """Return the ordered per-curve window for the output of ``union_curve_outcomes``."""
    return Window.partitionBy(CURVE_KEY).orderBy("place")


def _percent_bin(percent: Column) -> Column:
    return ceil(least(greatest(percent, lit(0.0)), lit(100.0)))


def _build_draw_ranges(outcomes: DataFrame) -> DataFrame:
    # Start each range at the maximum preceding total so that ranges never overlap, even if a
    # manually maintained curve skips an outcome or has missing or out-of-order totals.
    preceding_window = curve_window().rowsBetween(Window.unboundedPreceding, -1)
    return outcomes.select(
        *CURVE_KEY,
        "outcome",
        coalesce(F.max("running_total").over(preceding_window), lit(0.0)).alias(
            "above"
        ),
        col("running_total").alias("up_to"),
    )


def quantity_draw_ranges(quantity_curves: DataFrame) -> DataFrame:
    """Return the draw range for each quantity, per curve and product type."""
    return _build_draw_ranges(_quantity_outcomes(quantity_curves))


def start_draw_ranges(day_curves: DataFrame) -> DataFrame:
    """Return the draw range for each booking-to-start delay, in days."""
    return _build_draw_ranges(
        _day_outcomes(day_curves.filter(col("curve") == "start"))
    ).drop(*CURVE_KEY)


def _with_sampled_outcome(
    df: DataFrame, ranges: DataFrame, keys: list[str], draw_col: str, output_col: str
) -> DataFrame:
    bounds = col("above"), col("up_to")
    sampled_df = join_ranges(
        df, ranges, col(draw_col), *bounds, _percent_bin, keys, low_included=False
    )
    return sampled_df.drop("above", "up_to").withColumnRenamed("outcome", output_col)


def with_drawn_quantity(
    df: DataFrame, products: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Add ``drawn_quantity``, sampled with ``quantity_draw`` from the ``curve`` for the product's type.

    It is null if the product, its type or the curve is unknown, or the draw exceeds the curve's maximum total.
    """
    with_ptype = look_up(df, products.select("product_id", "ptype_id"), "product_id")
    return _with_sampled_outcome(
        with_ptype, ranges, CURVE_KEY, "quantity_draw", "drawn_quantity"
    ).drop("ptype_id")


def with_start_delay(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``days_to_start``, sampled with ``start_draw`` from the start curve, or null if no range matches."""
    return _with_sampled_outcome(df, ranges, [], "start_draw", "days_to_start")
