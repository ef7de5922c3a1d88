"""Entry points for pricing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from termbook.plans.pricing import list_prices, price_volume
from termbook.plans.pricing.backfill import backfill_amounts
from termbook.settings import DEFAULT_RUN_DATE
from termbook.sources.inputs import Inputs


def order_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each contract's price list and tier, or the reason why it has no price.

    Uses the price list effective on the contract date. ``list_amount`` is for one year, regardless of
    the term.
    """
    inputs = Inputs(spark, data_dir)
    return list_prices.explain_list_prices(inputs.orders, inputs.pricing)


def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare booked amounts with list prices to identify discounts and data entry errors.

    Returns one row per product and quarter. Only one-year contracts with an amount and a positive
    list amount are compared; a ``realization`` of 1 means that they were booked at list price.
    """
    inputs = Inputs(spark, data_dir)
    return list_prices.compute_price_realization(inputs.orders, inputs.pricing)


def price_change_impact(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate the impact of next January's price lists on the value of currently active seats.

    Each subscription's active seats are priced together, then summed per product. Subscriptions missing
    either price are excluded from the values and counted as ``unpriced``.
    """
    inputs = Inputs(spark, data_dir)
    return list_prices.compute_price_change_impact(
        inputs.orders, inputs.pricing, as_of, date(as_of.year + 1, 1, 1)
    )


def order_amount_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill missing amounts in the stored orders from the price lists, and return those contracts.

    Existing amounts and the row count don't change. ``filled_amount`` stays null without a price
    or a valid term.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    return backfill_amounts(inputs.orders, inputs.pricing, inputs.warehouse.orders)


def renewal_price_volume_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each renewed position's change in annual value into seat and price effects.

    Prorated add-ons and other non-annual terms are annualized. ``seat_effect`` values the added or
    removed seats at the old average price, and ``price_effect`` is the residual. A null amount or
    quantity propagates to its sum and to both effects.
    """
    return price_volume.decompose_renewal_change(Inputs(spark, data_dir).orders)
