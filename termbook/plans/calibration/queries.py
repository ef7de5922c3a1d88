"""Entry points for inspecting and refitting the curves."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from termbook.functions.dates import last_closed_month_end
from termbook.plans.calibration import fitting, installing, sampling
from termbook.settings import DEFAULT_RUN_DATE, DEFAULT_SEED
from termbook.sources.inputs import Inputs


def curve_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative probability range of each outcome of each curve.

    A range runs from ``lower_prob`` (exclusive) to ``upper_prob`` (inclusive). Stored running totals
    are used as is, so an invalid curve shows gaps or overlaps.
    """
    inputs = Inputs(spark, data_dir)
    return sampling.build_curve_buckets(inputs.quantity_curves, inputs.day_curves)


def weighted_curve_sampling(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a quantity and a start delay for every contract.

    For auditing, both random draws are returned with the values they selected from the first-sale
    and start curves. The draws depend only on the seed and the contract id.
    """
    inputs = Inputs(spark, data_dir)
    return sampling.sample_per_contract(inputs.orders, inputs, seed)


def fit_renewal_curve(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Refit the timing of renewals within their window, and store the curve.

    ``fitted_renewal_curve`` has a row for each of the 60 days, with its share of historical renewals.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    return inputs.warehouse.table("fitted_renewal_curve").replace(
        fitting.renewal_curve(inputs.orders, as_of)
    )


def fit_quantity_curves(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refit the quantities of first sales, upsells and downsells, and store the curves.

    ``fitted_quantity_curves`` has a row for each observed combination of curve, product type and quantity.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    curves = fitting.quantity_curves(inputs.orders, inputs.products)
    return inputs.warehouse.table("fitted_quantity_curves").replace(curves)


def curve_recalibration(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Refit the renewal and quantity curves, and publish them for later runs to sample from.

    A curve and product type without observations keeps its existing rows. Fitted curves are validated
    before anything is overwritten. Returns every row of both live tables, with a ``refitted`` flag.
    """
    return installing.recalibrate(Inputs(spark, data_dir, warehouse_dir), as_of)


def fit_recapture_bands(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Refit the weight of each win-back band from the observed lapses and win-backs.

    The fitted weight is the number of win-backs per 10,000 days that lapsed subscriptions spent in
    the band.
    """
    inputs = Inputs(spark, data_dir)
    return fitting.recapture_bands(inputs.orders, inputs.recap_bands, as_of)


def fit_new_logos_curve(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare the planned launch curve with actual first-time buyer counts.

    Returns one row per product type and age in months, capped at 12. Months without a sale count
    towards the average.
    """
    inputs = Inputs(spark, data_dir)
    return fitting.fit_launch_curve(
        inputs.orders,
        inputs.products,
        inputs.new_logos_curve,
        last_closed_month_end(as_of),
    )
