"""Entry points for subscription lifecycle queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from termbook.plans.lifecycle import chains, coverage, kinds, outlook, renewals
from termbook.settings import DEFAULT_RUN_DATE, DEFAULT_SETTINGS, RunSettings
from termbook.sources.inputs import Inputs


def order_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each contract by comparing its term with the account's other terms.

    An order that starts on an earlier term's end date is a renewal, and one that shares an earlier
    term's end date is an add-on. Any other later term is a recapture if it follows a gap, and an
    overlap otherwise. A subscription's first term is a cross-sell if the account previously started
    another product, and a new logo otherwise.
    """
    return kinds.with_order_kind(Inputs(spark, data_dir).orders).select(
        "contract_id", "order_kind"
    )


def bookings_by_order_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly and year-to-date bookings by product and order kind.

    Orders are classified as in ``order_kinds`` and assigned to months by contract date. Duplicate
    rows are counted once.
    """
    return kinds.bookings_by_kind(Inputs(spark, data_dir).orders)


def renewal_outcomes(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Classify each expired position's outcome as lapsed, upsell, downsell or flat.

    A position's renewals are the orders that start on its end date. ``days_to_expiry`` is the day of
    the renewal window on which the first renewal was booked, and is 0 or less for a late renewal.
    """
    return renewals.outcomes(Inputs(spark, data_dir).orders, as_of)


def renewal_rates(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the observed renewal, upsell and downsell rates for calibrating the run settings.

    Returns one row per product, expiry quarter and size band (up to 10 seats, up to 25, or more).
    """
    return renewals.compute_renewal_rates(Inputs(spark, data_dir).orders, as_of)


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each position back to its original sale and compute cumulative bookings.

    ``renewals`` is the number of steps back to a position with no predecessor. ``chain_amount``
    is the total for the position and all its predecessors.
    """
    return chains.trace_renewal_chains(Inputs(spark, data_dir).orders)


def coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each subscription's terms into contiguous spans and compute the gaps between them.

    A term that starts on another term's end date extends the same span. End dates are exclusive
    for both terms and spans.
    """
    return coverage.spans_with_gaps(Inputs(spark, data_dir).orders)


def subscription_survival(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate the subscription survival curve for each product.

    Returns one row for each duration, in days, at which a coverage span lapsed. Active spans are
    right-censored: they count as at risk up to their current duration.
    """
    return coverage.survival_curve(Inputs(spark, data_dir).orders, as_of)


def renewal_forecast(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast the number and value of open positions that will renew on time.

    Returns one row per product and expiry month. Uses the renewal probabilities that the daily runs
    would apply over the remaining days.
    """
    inputs = Inputs(spark, data_dir)
    return outlook.renewal_forecast(inputs.orders, inputs.day_curves, settings)


def arr_renewal_projection(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE, months: int = 36
) -> DataFrame:
    """Project each product's ARR from its contracts and its historical renewal rate.

    ``contracted_arr`` is committed revenue. ``renewal_arr`` is the expected revenue from unrenewed
    positions after they expire, multiplied by the renewal rate each year.
    """
    return outlook.renewal_projection(Inputs(spark, data_dir).orders, as_of, months)
