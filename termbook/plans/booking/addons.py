"""Add-ons: additional seats for the remainder of an active term."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from termbook.functions.draws import in_any_run, random_percent_for_run
from termbook.functions.money import prorated_amount
from termbook.functions.terms import POSITION, SUBSCRIPTION, has_account
from termbook.operators.joins import look_up
from termbook.operators.price_lists import price_ranges, with_tier_price
from termbook.plans.booking.purchases import ADDON, position_purchases
from termbook.settings import RunSettings
from termbook.sources.inputs import Inputs


def find_candidates(orders: DataFrame, as_of: date) -> DataFrame:
    """Return the active positions of subscriptions with no order starting on or after ``as_of``."""
    start_date = col("start_date")
    active_orders = orders.filter((start_date < as_of) & (col("end_date") > as_of))
    pending_subscriptions = (
        orders.filter(start_date >= as_of).select(SUBSCRIPTION).distinct()
    )
    positions = active_orders.groupBy(POSITION).agg(
        F.sum("quantity").alias("active_quantity")
    )
    return positions.join(pending_subscriptions, SUBSCRIPTION, "left_anti")


def _buys_addon(settings: RunSettings) -> Column:
    return (
        random_percent_for_run(settings, ADDON, *POSITION) <= settings.addon_daily_prob
    )


def is_relevant(runs: Sequence[RunSettings]) -> Column:
    """Match orders that belong to a position sampled for an add-on, or could make one ineligible."""
    return in_any_run(runs, _buys_addon) | (
        col("start_date") >= min(settings.run_date for settings in runs)
    )


def generate_purchases(orders: DataFrame, settings: RunSettings) -> DataFrame:
    """Generate purchases for the positions that buy an add-on on the run date.

    The random draw depends only on the position key, so Spark pushes the filter down to just after
    the scan and shuffles only the orders of the few sampled positions.
    """
    buyers = find_candidates(orders, settings.run_date).filter(_buys_addon(settings))
    return position_purchases(buyers, lit(ADDON), settings, ADDON)


def build_quotes(orders: DataFrame, inputs: Inputs, as_of: date) -> DataFrame:
    """Price every add-on quantity on the product type's curve for each candidate with an account."""
    addon_curve = inputs.quantity_curves.filter(col("curve") == ADDON)
    candidates = look_up(
        find_candidates(orders.filter(has_account()), as_of),
        inputs.products,
        "product_id",
        "inner",
    )
    with_quantities = look_up(
        candidates,
        addon_curve.select("ptype_id", col("quantity").alias("addon_quantity")),
        "ptype_id",
        "inner",
    )
    offers = with_quantities.withColumn(
        "pricing_quantity", col("active_quantity") + col("addon_quantity")
    )
    amount = prorated_amount(
        col("unit_price"), col("addon_quantity"), datediff("end_date", lit(as_of))
    )
    return with_tier_price(
        offers, price_ranges(inputs.pricing), lit(as_of), col("pricing_quantity")
    ).select(
        *POSITION,
        "addon_quantity",
        "pricing_quantity",
        "unit_price",
        amount.alias("quote_amount"),
    )
