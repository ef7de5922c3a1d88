"""Entry points for the data quality checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from termbook.plans.quality import list_checks, order_checks, readiness
from termbook.settings import DEFAULT_RUN_DATE
from termbook.sources.inputs import Inputs


def order_validation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate orders, quarantine the invalid ones, and return those with their failure reasons.

    A valid order has a known account and product, an amount, at least one seat and a valid term,
    and does not precede its product's launch. Orders are deduplicated by contract and written to
    either ``orders_clean`` or ``orders_faulty``.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    invalid_orders = order_checks.quarantine_invalid_orders(
        inputs.warehouse, inputs.orders, inputs.customers, inputs.products
    )
    return invalid_orders.select("contract_id", "reasons", "copies")


def order_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed run dates, duplicate inserts, late-arriving and unpriced orders, and unconfirmed batches.

    Returns one row per day of the order history. An order is late if it was appended after an order
    with a later date, and a batch is unconfirmed if it is past the run marker.
    """
    inputs = Inputs(spark, data_dir)
    return order_checks.audit_batches(inputs.orders, inputs.run_marker)


def reference_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned values in each foreign key column.

    ``orphan_rows`` counts the rows whose key is missing from the referenced table, and
    ``orphan_ids`` counts the distinct keys in those rows.
    """
    return list_checks.check_foreign_keys(Inputs(spark, data_dir))


def curve_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the probability curves before a run samples from them.

    A curve is ``valid`` if its percentages are non-null, non-negative and sum to 100, its outcomes
    have no gaps, and the stored running totals match the percentages.
    """
    inputs = Inputs(spark, data_dir)
    return list_checks.check_curves(inputs.quantity_curves, inputs.day_curves)


def price_tier_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each price list's tiers, and count the contracts that depend on it.

    A price list is ``valid`` if every tier has a price and each quantity from 1 to 9999 falls in
    exactly one tier.
    """
    inputs = Inputs(spark, data_dir)
    return list_checks.check_price_lists(inputs.pricing, inputs.orders)


def run_readiness_check(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Flag products whose next orders would have no quantity or price, before a run books them.

    A product is ``ready`` if it has an active price list and all five quantity curves for its type
    reach a running total of 100.
    """
    return readiness.check_products(Inputs(spark, data_dir), as_of)
