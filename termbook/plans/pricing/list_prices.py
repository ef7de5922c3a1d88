"""List price valuation of orders and active seats."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trunc, when

from termbook.functions.money import TOTAL, ratio, total
from termbook.functions.terms import (
    SUBSCRIPTION,
    has_account,
    is_one_year_term,
    runs_on,
)
from termbook.operators.joins import look_up
from termbook.operators.orders import deduplicate_contracts
from termbook.operators.price_lists import price_ranges, with_tier_price


def with_list_price_at_booking(orders: DataFrame, pricing: DataFrame) -> DataFrame:
    """Add each order's price tier as of its contract date, and its ``list_amount`` for one year."""
    priced = with_tier_price(
        orders, price_ranges(pricing), col("contract_date"), col("quantity")
    )
    return priced.withColumn(
        "list_amount", (col("unit_price") * col("quantity")).cast(TOTAL)
    )


def explain_list_prices(orders: DataFrame, pricing: DataFrame) -> DataFrame:
    """Return each contract's list price, with a ``price_status`` giving the reason if it is missing."""
    products = pricing.select(
        col("prod_id").alias("product_id"), lit(True).alias("listed")
    ).distinct()
    status = (
        when(col("listed").isNull(), "never_priced")
        .when(col("price_date").isNull(), "not_yet_priced")
        .when(col("min_qty").isNull(), "no_tier")
        .when(col("unit_price").isNull(), "no_unit_price")
        .otherwise("priced")
    )
    return look_up(
        with_list_price_at_booking(deduplicate_contracts(orders), pricing),
        products,
        "product_id",
    ).select(
        "contract_id",
        "price_date",
        "min_qty",
        "unit_price",
        "list_amount",
        status.alias("price_status"),
    )


def compute_price_realization(orders: DataFrame, pricing: DataFrame) -> DataFrame:
    """Compare booked and list amounts of one-year contracts, per product and quarter."""
    booked_amount = col("contract_amount")
    list_amount = col("list_amount")
    comparable_orders = orders.filter(
        is_one_year_term() & booked_amount.isNotNull() & (col("quantity") > 0)
    )
    return (
        with_list_price_at_booking(deduplicate_contracts(comparable_orders), pricing)
        .filter(col("unit_price") > 0)
        .groupBy(
            "product_id", trunc("contract_date", "quarter").alias("booking_quarter")
        )
        .agg(
            count("*").alias("order_count"),
            count_if(booked_amount < list_amount).alias("below_list"),
            count_if(booked_amount > list_amount).alias("above_list"),
            total(booked_amount).alias("booked_amount"),
            total(list_amount).alias("list_amount"),
        )
        .withColumn("realization", ratio("booked_amount", "list_amount"))
    )


def compute_price_change_impact(
    orders: DataFrame, pricing: DataFrame, as_of: date, future_date: date
) -> DataFrame:
    """Value each product's active seats at the list prices effective on ``as_of`` and on ``future_date``."""
    seats = col("seats")
    ranges = price_ranges(pricing)
    subscriptions = (
        orders.filter(has_account() & runs_on(as_of))
        .groupBy(SUBSCRIPTION)
        .agg(F.sum("quantity").alias("seats"))
        .filter(seats > 0)
    )
    for name, price_date in {"now": as_of, "next": future_date}.items():
        priced = with_tier_price(subscriptions, ranges, lit(price_date), seats)
        subscriptions = priced.select(
            *subscriptions.columns, (col("unit_price") * seats).alias(name)
        )
    current_value = col("now")
    future_value = col("next")
    has_both_prices = current_value.isNotNull() & future_value.isNotNull()
    return subscriptions.groupBy("product_id").agg(
        count("*").alias("subscriptions"),
        count_if(~has_both_prices).alias("unpriced"),
        total(when(has_both_prices, current_value)).alias("value_now"),
        total(when(has_both_prices, future_value)).alias("value_next"),
        count_if(future_value > current_value).alias("dearer"),
    )
