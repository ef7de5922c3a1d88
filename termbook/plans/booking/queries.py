"""Entry points for booking orders."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termbook.plans.booking import (
    addons,
    batch,
    new_logos,
    recapture,
    renewals,
    rerun,
    run,
)
from termbook.plans.booking.history import scan_history
from termbook.plans.booking.purchases import PricingLookups, priced_orders
from termbook.settings import (
    DEFAULT_RUN_DATE,
    DEFAULT_SEED,
    DEFAULT_SETTINGS,
    RunSettings,
)
from termbook.sources import schemas
from termbook.sources.inputs import Inputs

DEFAULT_RERUN = RunSettings(date(2024, 1, 31))


def daily_order_run(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Book one run date's renewals, add-ons, win-backs and new logos, and return them as stored.

    The batch is generated from the orders of earlier dates. Its ids are assigned in random order,
    above those of all other dates. Writes ``contract_orders``, ``active_pricing`` and ``run_marker``,
    and logs the status of each. Rerunning a date overwrites its batch if the generated orders differ;
    otherwise all orders and ids are unchanged.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    run.run_day(inputs, settings)
    return inputs.warehouse.orders.read_batches([settings.run_date])


def order_catch_up_run(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Book every run date since the last completed one, and return the new orders as stored.

    This is the job to schedule, and to restart after a failure. It discards the partial output of an
    incomplete run, and advances the run marker after each date.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    return inputs.warehouse.orders.read_batches(
        {status.run_date for status in run.run_pending_dates(inputs, settings)}
    )


def order_backdated_rerun(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_RERUN,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Reprocess a past date with new ids, and list the orders that were removed, booked or orphaned.

    The new batch takes later orders into account; their rows and ids are preserved. A later order is
    'orphaned' if it renewed, or added to, a term that existed only in removed orders. The run marker
    and the active prices are unchanged.
    """
    return rerun.rerun_batch(Inputs(spark, data_dir, warehouse_dir), settings)


def order_batch_preview(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Preview the orders that a run with these settings would book, without assigning ids or storing them.

    Use this dry run to check the effect of different probabilities or curves before they go live.
    """
    inputs = Inputs(spark, data_dir)
    history = scan_history(
        inputs.orders.filter(col("contract_date") < settings.run_date),
        inputs,
        [settings],
    )
    return batch.build_order_batch(history, inputs, PricingLookups.of(inputs), settings)


def order_file_append(
    spark: SparkSession,
    data_dir: str,
    orders_path: str,
    warehouse_dir: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign ids to the orders in the Parquet files at ``orders_path`` and append them idempotently.

    Identical rows are deduplicated, and ids in the files are ignored. Orders are matched by content,
    so reloading the files inserts only those that are no longer in the table.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    inputs.warehouse.orders.create_if_missing(inputs.read_or_empty("contract_orders"))
    return batch.append_batch(
        inputs.warehouse.orders,
        spark.read.schema(schemas.ORDERS_SCHEMA).parquet(orders_path),
        seed,
    )


def active_pricing_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rebuild the table that maps each product to its active price list.

    ``price_date`` is the latest effective date on or before ``as_of``. Products with only
    future-dated price lists are omitted.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    return run.refresh_active_pricing(inputs.warehouse, inputs.pricing, as_of)


def expected_daily_orders(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate a batch's renewals, add-ons and win-backs per product without generating it.

    Each row has a branch's candidate count, and the mean and standard deviation of its order count.
    An actual batch far outside that range indicates a misconfigured curve.
    """
    inputs = Inputs(spark, data_dir)
    return batch.expected_orders(inputs.orders, inputs, settings)


def renewal_candidates(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the unrenewed positions in their last 60 days, with their renewal probability on the run date.

    ``days_to_expiry`` is 1 on the end date. ``act_renewal_prob`` is in percent: the renewal curve's
    value for that day, multiplied by a factor that increases with the position's seat count.
    """
    inputs = Inputs(spark, data_dir)
    return renewals.candidates(inputs.orders, inputs.day_curves, settings)


def renewal_decisions(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each renewal candidate's random draws and their outcome, so that a run can be audited.

    A position is ``renewed`` if its first draw doesn't exceed its renewal probability. The second
    draw determines the ``movement``: upsell, downsell or flat.
    """
    inputs = Inputs(spark, data_dir)
    return renewals.draw_decisions(inputs.orders, inputs.day_curves, settings)


def renewal_orders(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Generate and price the run date's renewals, each for a year from the previous end date.

    Upsells and downsells adjust the seat count by a value sampled from the product type's curve,
    leaving at least one seat. The amount is the resulting seat count at the run date's tier price.
    """
    inputs = Inputs(spark, data_dir)
    return priced_orders(
        renewals.purchases(inputs.orders, inputs.day_curves, settings), inputs, settings
    )


def addon_candidates(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List the active positions that are eligible for an add-on.

    Any order that starts on or after ``as_of``, such as a booked renewal, makes all positions of its
    subscription ineligible.
    """
    return addons.find_candidates(Inputs(spark, data_dir).orders, as_of)


def addon_orders(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Generate and price the run date's add-ons, prorated to the end of the active term.

    The existing and added seats together determine the price tier, but only the added seats are charged.
    """
    inputs = Inputs(spark, data_dir)
    return priced_orders(
        addons.generate_purchases(inputs.orders, settings), inputs, settings
    )


def addon_price_quotes(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Quote every add-on quantity for each eligible position.

    There is a row for each quantity on the product type's add-on curve, priced as in
    ``addon_orders``. ``pricing_quantity`` is the position's quantity including the add-on.
    """
    inputs = Inputs(spark, data_dir)
    return addons.build_quotes(inputs.orders, inputs, as_of)


def recapture_candidates(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the lapsed subscriptions with their win-back probability on the run date.

    The probability, in percent, comes from the band matching the days since the last term ended.
    Where bands overlap, a subscription has a row for each; if none matches, it has one row with a
    null probability.
    """
    inputs = Inputs(spark, data_dir)
    return recapture.candidates(inputs.orders, inputs.recap_bands, settings)


def recapture_orders(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Generate and price the run date's win-backs.

    The quantity and start delay are sampled from their curves. The term lasts a year.
    """
    inputs = Inputs(spark, data_dir)
    relevant_orders = inputs.orders.filter(
        recapture.is_relevant(inputs.recap_bands, [settings])
    )
    return priced_orders(
        recapture.purchases(relevant_orders, inputs.recap_bands, settings),
        inputs,
        settings,
    )


def new_logo_probability(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each launched product's age and its daily probability of acquiring a new customer.

    Age is the number of month boundaries since launch. ``prob`` is the launch curve's monthly value
    divided by the days in the month, in percent, and can exceed 100.
    """
    inputs = Inputs(spark, data_dir)
    return new_logos.daily_probabilities(inputs.products, inputs.new_logos_curve, as_of)


def never_bought_pairs(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List the launched products that each customer has never ordered.

    These are the cross-sell opportunities. Even an invalid or long-expired order counts as a
    purchase.
    """
    inputs = Inputs(spark, data_dir)
    return new_logos.find_unpurchased_products(
        inputs.orders,
        inputs.customers,
        new_logos.get_launched_products(inputs.products, as_of),
    )


def new_customer_pick(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sample each launched product's next new customer, and flag whether its launch curve triggers a sale.

    Sampling is uniform over the customers who never bought the product. ``customer_id`` is null if
    there are none.
    """
    inputs = Inputs(spark, data_dir)
    launched_products = new_logos.get_launched_products(
        inputs.products, settings.run_date
    )
    buyers = new_logos.sample_buyers(
        inputs.orders, inputs.customers, launched_products, settings
    )
    return new_logos.with_launch_flag(buyers, inputs, settings)


def new_logo_orders(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Generate and price the run date's new-logo orders, one per launched product.

    The buyers match those of ``new_customer_pick``. A product that every customer owns gets an order
    with a null ``account_id``.
    """
    inputs = Inputs(spark, data_dir)
    return new_logos.generate_new_logo_orders(inputs.orders, inputs, settings)


def planned_new_logo_orders(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Generate and price only the new-logo orders that the launch curves trigger and that have a buyer.

    This matches what a run books for this branch with ``strict_new_logos``.
    """
    return new_logo_orders(spark, data_dir, replace(settings, strict_new_logos=True))
