"""Pre-run check that each product's orders can be assigned a quantity and a price."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    size,
    sort_array,
)

from termbook.functions.terms import runs_on
from termbook.operators.joins import look_up
from termbook.operators.price_lists import active_price_dates
from termbook.plans.booking.new_logos import get_launched_products
from termbook.plans.booking.purchases import QUANTITY_CURVES
from termbook.plans.quality.list_checks import PERCENT_TOLERANCE
from termbook.sources.inputs import Inputs


def check_products(inputs: Inputs, as_of: date) -> DataFrame:
    """Return one row per launched or in-use product, with its missing reference data and account count.

    A run doesn't fail on a missing price list, or on a curve that is missing or totals less than 100.
    It silently books orders with null amounts or quantities, which cause gaps in downstream revenue.
    """
    active_products = (
        inputs.orders.filter(runs_on(as_of))
        .select("product_id", "account_id")
        .unionByName(
            get_launched_products(inputs.products, as_of).select("product_id"),
            allowMissingColumns=True,
        )
        .groupBy("product_id")
        .agg(count_distinct("account_id").alias("accounts"))
    )
    complete_curves = inputs.quantity_curves.filter(
        col("running_total") >= 100 - PERCENT_TOLERANCE
    )
    curves_by_type = complete_curves.groupBy("ptype_id").agg(
        collect_set("curve").alias("complete")
    )
    with_type = look_up(
        active_products, inputs.products.select("product_id", "ptype_id"), "product_id"
    )
    enriched = look_up(
        look_up(with_type, curves_by_type, "ptype_id"),
        active_price_dates(inputs.pricing, as_of),
        "product_id",
    )
    incomplete_curves = sort_array(
        array_except(lit(QUANTITY_CURVES), coalesce("complete", array()))
    )
    return enriched.select(
        "product_id",
        "accounts",
        "price_date",
        array_join(incomplete_curves, ",").alias("incomplete_curves"),
        (col("price_date").isNotNull() & (size(incomplete_curves) == 0)).alias("ready"),
    )
