"""New logos and cross-sell: a launched product's first sale to a customer."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    min_by,
    when,
)

from termbook.cluster.scratch import materialize
from termbook.functions.dates import month_number, month_number_of
from termbook.functions.draws import in_any_run, random_percent_for_run
from termbook.functions.terms import has_account
from termbook.operators.joins import look_up, cross_join_chunked
from termbook.plans.booking.purchases import (
    NEW,
    PricingLookups,
    new_term_purchases,
    with_order_columns,
)
from termbook.settings import RunSettings
from termbook.sources.inputs import Inputs
from termbook.sources.schemas import ORDER_CONTENT_COLUMNS

# From this age on, a product acquires new customers at a constant rate.
MATURITY_MONTHS = 12

# Expected number of customers per product whose random draw is at or below the low-draw threshold.
EXPECTED_LOW_DRAWS = 200

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


def get_launched_products(products: DataFrame, as_of: date) -> DataFrame:
    """Return the launched products with their age in calendar months, and the capped age as ``months_fix``."""
    age_months = month_number_of(as_of) - month_number("intro_date")
    return products.filter(col("intro_date") <= as_of).withColumns(
        {
            "months_since_launch": age_months,
            "months_fix": least(age_months, lit(MATURITY_MONTHS)),
        }
    )


def daily_probabilities(
    products: DataFrame, launch_curve: DataFrame, as_of: date
) -> DataFrame:
    """Return each launched product's planned new logos per day, in percent; null if the curve has no value."""
    monthly_targets = launch_curve.withColumnRenamed(
        "months_since_launch", "months_fix"
    )
    _, days_in_month = calendar.monthrange(as_of.year, as_of.month)
    probability = col("new_logos_per_month") / days_in_month * 100
    return look_up(
        get_launched_products(products, as_of),
        monthly_targets,
        ["ptype_id", "months_fix"],
    ).select(
        "product_id", "months_since_launch", "months_fix", probability.alias("prob")
    )


def find_unpurchased_products(
    orders: DataFrame, customers: DataFrame, on_sale: DataFrame
) -> DataFrame:
    """Return every pair of customer and ``on_sale`` product that has no orders.

    Only one row per customer is shuffled, containing its purchased products. The unpurchased ones
    come from a set difference with the catalogue, after the last shuffle.
    """
    purchased = (
        orders.filter(has_account())
        .groupBy(col("account_id").alias("customer_id"))
        .agg(collect_set("product_id").alias("owned"))
    )
    customer_products = cross_join_chunked(
        customers.join(purchased, "customer_id", "left"),
        on_sale,
        "product_id",
        "products",
    )
    unpurchased = array_except("products", coalesce("owned", array()))
    return customer_products.select(
        "customer_id", explode(unpurchased).alias("product_id")
    )


def _customer_draw(settings: RunSettings, customer_col: str = "customer_id") -> Column:
    """Return a random draw per customer and product. Taking the lowest samples a buyer uniformly without a sort."""
    return random_percent_for_run(
        settings,
        "new customer",
        *(col(key).cast("bigint") for key in (customer_col, "product_id")),
    )


def _low_draw_threshold(inputs: Inputs) -> float:
    return 100 * EXPECTED_LOW_DRAWS / max(inputs.customer_count, 1)


def is_relevant(inputs: Inputs, runs: Sequence[RunSettings]) -> Column:
    """Match orders that make a customer-product pair with a low draw ineligible."""
    threshold = _low_draw_threshold(inputs)
    return in_any_run(
        runs, lambda settings: _customer_draw(settings, "account_id") <= threshold
    )


def _select_lowest_draws(
    candidates: DataFrame, on_sale: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return one row per ``on_sale`` product, with its candidate count and lowest-draw customer, if any."""
    return (
        candidates.withColumn("lot", _customer_draw(settings))
        .unionByName(on_sale.select("product_id"), allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            count("lot").alias("eligible_customers"),
            min_by("customer_id", "lot").alias("customer_id"),
        )
    )


def sample_buyers(
    orders: DataFrame, customers: DataFrame, on_sale: DataFrame, settings: RunSettings
) -> DataFrame:
    """For each product, count the customers who never bought it and sample one; null if there are none."""
    return _select_lowest_draws(
        find_unpurchased_products(orders, customers, on_sale), on_sale, settings
    )


def winners(
    orders: DataFrame,
    relevant: DataFrame,
    inputs: Inputs,
    on_sale: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Select the same customers as ``sample_buyers`` without shuffling the full order history.

    The selected customer has a very low draw unless nearly everyone owns the product. The first pass
    therefore considers only pairs with a low draw, which requires only the ``relevant`` orders.
    Products left without a buyer fall back to ``sample_buyers``, using the full history in ``orders``.
    """
    is_low_draw = _customer_draw(settings) <= _low_draw_threshold(inputs)
    customers = inputs.customers.select("customer_id")
    customer_products = cross_join_chunked(customers, on_sale, "product_id", "products")
    candidates = customer_products.select(
        "customer_id", explode("products").alias("product_id")
    ).filter(is_low_draw)
    purchased = (
        relevant.select(col("account_id").alias("customer_id"), "product_id")
        .filter(is_low_draw)
        .distinct()
    )
    buyers = materialize(
        _select_lowest_draws(
            candidates.join(purchased, _CUSTOMER_PRODUCT_KEY, "left_anti"),
            on_sale,
            settings,
        ),
        "winners",
    )
    unmatched_products = buyers.filter(col("customer_id").isNull()).select("product_id")
    if not unmatched_products.isEmpty():
        fallback_orders = look_up(orders, unmatched_products, "product_id", "left_semi")
        buyers = buyers.dropna().unionByName(
            materialize(
                sample_buyers(fallback_orders, customers, unmatched_products, settings),
                "winners",
            )
        )
    return buyers.select(_CUSTOMER_PRODUCT_KEY)


def with_launch_flag(df: DataFrame, inputs: Inputs, settings: RunSettings) -> DataFrame:
    """Add ``new_flag``: whether the product is sampled for a new logo on the run date, per its launch curve."""
    probabilities = daily_probabilities(
        inputs.products, inputs.new_logos_curve, settings.run_date
    ).select("product_id", "prob")
    return (
        look_up(df, probabilities, "product_id")
        .withColumn("flag_draw", random_percent_for_run(settings, NEW, "product_id"))
        .withColumn("new_flag", coalesce(col("flag_draw") <= col("prob"), lit(False)))
        .drop("prob")
    )


def purchases(inputs: Inputs, settings: RunSettings) -> DataFrame:
    """Generate one new-logo purchase per launched product, or per flagged product with ``strict_new_logos``.

    Quantity, start date and price don't depend on the buyer, who is assigned later by ``with_buyers``.
    """
    sales = get_launched_products(inputs.products, settings.run_date).withColumn(
        "account_id", lit(None).cast("bigint")
    )
    if settings.strict_new_logos:
        sales = with_launch_flag(sales, inputs, settings).filter("new_flag")
    return new_term_purchases(sales, NEW, settings, ["product_id"])


def with_buyers(
    priced_orders: DataFrame, buyers: DataFrame, settings: RunSettings
) -> DataFrame:
    """Assign the buyers from ``winners`` to new-logo orders. ``strict_new_logos`` drops those without a buyer."""
    is_new_logo = col("curve").eqNullSafe(NEW)
    account_id = when(is_new_logo, col("customer_id")).otherwise(col("account_id"))
    assigned_orders = look_up(priced_orders, buyers, "product_id").withColumn(
        "account_id", account_id
    )
    return (
        assigned_orders.filter(~is_new_logo | has_account())
        if settings.strict_new_logos
        else assigned_orders
    )


def generate_new_logo_orders(
    orders: DataFrame, inputs: Inputs, settings: RunSettings
) -> DataFrame:
    """Generate the orders for the new-logo branch alone, without ids."""
    buyers = winners(
        orders,
        orders,
        inputs,
        get_launched_products(inputs.products, settings.run_date),
        settings,
    )
    priced_orders = with_order_columns(
        purchases(inputs, settings), PricingLookups.of(inputs), settings
    )
    return with_buyers(priced_orders, buyers, settings).select(ORDER_CONTENT_COLUMNS)
