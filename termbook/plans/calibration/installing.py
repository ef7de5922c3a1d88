"""Publish the fitted curves to the live curve tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, lag, least, lit, sequence, when

from termbook.cluster.parallel import run_concurrently
from termbook.cluster.scratch import materialize
from termbook.operators.curves import CURVE_KEY, union_curve_outcomes
from termbook.operators.joins import join_null_safe
from termbook.plans.calibration import fitting
from termbook.plans.quality.list_checks import require_valid_curves
from termbook.sources.inputs import Inputs

# Gaps between observed quantities are filled in chunks of this size, so no array has to hold a whole large gap.
_GAP_CHUNK_SIZE = 10_000


def fill_quantity_gaps(fitted: DataFrame) -> DataFrame:
    """Expand the fitted curves to one row per quantity, starting at 1. Unobserved quantities get zero probability."""
    curve_window = Window.partitionBy(CURVE_KEY).orderBy("observed")
    observed = col("observed")
    quantity = col("quantity")
    gaps = fitted.withColumnRenamed("quantity", "observed").withColumns(
        {
            "first": lag("observed", 1, 0).over(curve_window) + 1,
            "total_before": lag("running_total", 1, 0.0).over(curve_window),
        }
    )
    is_observed = quantity == observed
    return (
        gaps.withColumn(
            "first", explode(sequence("first", observed, lit(_GAP_CHUNK_SIZE)))
        )
        .withColumn(
            "quantity",
            explode(
                sequence("first", least(col("first") + _GAP_CHUNK_SIZE - 1, observed))
            ),
        )
        .select(
            *CURVE_KEY,
            quantity.cast("int"),
            when(is_observed, col("prob")).otherwise(0.0).alias("prob"),
            when(is_observed, col("running_total"))
            .otherwise(col("total_before"))
            .alias("running_total"),
        )
    )


def recalibrate(inputs: Inputs, as_of: date) -> DataFrame:
    """Fit, validate and upsert the curves, and return both live tables as stored, with a ``refitted`` flag."""
    quantity_curves, day_curves = run_concurrently(
        inputs.spark,
        lambda: materialize(
            fill_quantity_gaps(fitting.quantity_curves(inputs.orders, inputs.products)),
            "curves",
        ),
        lambda: materialize(_fit_renewal_day_curve(inputs.orders, as_of), "curves"),
    )
    require_valid_curves(quantity_curves, day_curves)

    def upsert_curves(table_name: str, fitted: DataFrame, key: list[str]) -> DataFrame:
        unchanged = inputs.read_or_empty(table_name).join(
            fitted.select(key).distinct(), key, "left_anti"
        )
        return inputs.warehouse.table(table_name).replace(unchanged.unionByName(fitted))

    stored_curves = run_concurrently(
        inputs.spark,
        lambda: upsert_curves("quantity_curves", quantity_curves, CURVE_KEY),
        lambda: upsert_curves("day_curves", day_curves, ["curve"]),
    )
    refitted_keys = (
        union_curve_outcomes(quantity_curves, day_curves)
        .select(*CURVE_KEY, lit(True).alias("refitted"))
        .distinct()
    )
    return join_null_safe(
        union_curve_outcomes(*stored_curves).drop("place"),
        refitted_keys,
        CURVE_KEY,
        "left",
    ).fillna(False)


def _fit_renewal_day_curve(orders: DataFrame, as_of: date) -> DataFrame:
    """Return the fitted renewal curve in the ``day_curves`` schema, or no rows if there were no renewals."""
    fitted = fitting.renewal_curve(orders, as_of).filter(col("prob").isNotNull())
    return fitted.select(
        lit("renewal").alias("curve"), "day_count", "prob", "running_total"
    )
