"""Convert purchase decisions into priced orders.

Each branch of a run only decides who buys. The resulting *purchases* share one schema, so the curves
and price lists are joined once per batch rather than once per branch.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_add, greatest, lit, when

from termbook.cluster.parallel import run_concurrently
from termbook.cluster.scratch import materialize
from termbook.functions.dates import one_year_after
from termbook.functions.draws import random_percent_for_run
from termbook.functions.money import prorated_amount, yearly_amount
from termbook.functions.terms import POSITION, SUBSCRIPTION, term_days
from termbook.operators.curves import (
    quantity_draw_ranges,
    start_draw_ranges,
    with_drawn_quantity,
    with_start_delay,
)
from termbook.operators.price_lists import price_ranges, with_tier_price
from termbook.settings import RunSettings
from termbook.sources.inputs import Inputs
from termbook.sources.schemas import ORDER_CONTENT_COLUMNS

# Purchase types, each named after the quantity curve it samples from. A flat renewal has no curve.
RENEWAL_UP = "renewal_up"
RENEWAL_DOWN = "renewal_down"
ADDON = "addon"
RECAPTURE = "recapture"
NEW = "new"
QUANTITY_CURVES = [RENEWAL_UP, RENEWAL_DOWN, ADDON, RECAPTURE, NEW]


class PricingLookups(NamedTuple):
    """Lookup tables for purchase quantities, start delays and prices. They are valid for any run date."""

    products: DataFrame
    quantities: DataFrame
    delays: DataFrame
    prices: DataFrame

    @classmethod
    def of(cls, inputs: Inputs) -> PricingLookups:
        curves = quantity_draw_ranges(inputs.quantity_curves), start_draw_ranges(
            inputs.day_curves
        )
        return cls(inputs.products, *curves, price_ranges(inputs.pricing))

    def materialized(self) -> PricingLookups:
        """Materialize the lookups so they aren't recomputed for every batch."""
        tasks = (
            partial(materialize, ranges, "tariff")
            for ranges in (self.quantities, self.delays, self.prices)
        )
        return PricingLookups(
            self.products, *run_concurrently(self.products.sparkSession, *tasks)
        )


def position_purchases(
    positions: DataFrame, curve: Column, settings: RunSettings, salt_prefix: str
) -> DataFrame:
    """Build purchases based on an existing position's quantity and end date."""
    return positions.select(
        *SUBSCRIPTION,
        curve.alias("curve"),
        "active_quantity",
        col("end_date").alias("position_end"),
        random_percent_for_run(settings, f"{salt_prefix} quantity", *POSITION).alias(
            "quantity_draw"
        ),
        lit(None).cast("double").alias("start_draw"),
    )


def new_term_purchases(
    buyers: DataFrame, curve: str, settings: RunSettings, draw_key: list[str]
) -> DataFrame:
    """Build purchases that start a new term after a sampled delay, with no existing position."""
    return buyers.select(
        *SUBSCRIPTION,
        lit(curve).alias("curve"),
        lit(None).cast("bigint").alias("active_quantity"),
        lit(None).cast("date").alias("position_end"),
        random_percent_for_run(settings, f"{curve} quantity", *draw_key).alias(
            "quantity_draw"
        ),
        random_percent_for_run(settings, f"{curve} start", *draw_key).alias(
            "start_draw"
        ),
    )


def with_order_columns(
    purchases: DataFrame, lookups: PricingLookups, settings: RunSettings
) -> DataFrame:
    """Add the quantity, term dates and amount to each purchase.

    An add-on runs from the run date to the end of its position. It is priced at the tier of the
    combined quantity and prorated. All other terms last a year: a renewal from the previous end date,
    a new term from its sampled start date. Values missing from a curve or price list stay null.
    """
    run_date = lit(settings.run_date)
    curve = col("curve")
    active_quantity = col("active_quantity")
    drawn_quantity = col("drawn_quantity")
    is_addon = curve == ADDON
    order_quantity = (
        when(curve.isNull(), active_quantity)
        .when(curve == RENEWAL_UP, active_quantity + drawn_quantity)
        .when(
            (curve == RENEWAL_DOWN) & drawn_quantity.isNotNull(),
            greatest(active_quantity - drawn_quantity, lit(1)),
        )
        .otherwise(drawn_quantity)
    )
    start_date = when(is_addon, run_date).otherwise(
        coalesce("position_end", date_add(run_date, "days_to_start"))
    )
    end_date = when(is_addon, col("position_end")).otherwise(one_year_after(start_date))

    with_quantities = with_drawn_quantity(
        purchases, lookups.products, lookups.quantities
    )
    terms = with_start_delay(with_quantities, lookups.delays).withColumns(
        {
            "contract_date": run_date,
            "quantity": order_quantity.try_cast("int"),
            "start_date": start_date,
            "end_date": end_date,
        }
    )

    quantity = col("quantity")
    unit_price = col("unit_price")
    priced_orders = with_tier_price(
        terms,
        lookups.prices,
        run_date,
        when(is_addon, active_quantity + quantity).otherwise(quantity),
    )
    amount = when(
        is_addon, prorated_amount(unit_price, quantity, term_days())
    ).otherwise(yearly_amount(unit_price, quantity))
    return priced_orders.withColumn("contract_amount", amount)


def priced_orders(
    purchases: DataFrame, inputs: Inputs, settings: RunSettings
) -> DataFrame:
    """Convert a single branch's purchases into priced orders, without ids."""
    return with_order_columns(purchases, PricingLookups.of(inputs), settings).select(
        ORDER_CONTENT_COLUMNS
    )
