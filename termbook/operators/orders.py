"""Base views of the order history, shared across jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    last_day,
    least,
    lit,
    posexplode,
    unix_date,
    when,
)

from termbook.cluster.sizes import repartition_if_large
from termbook.functions.dates import month_number, month_number_of
from termbook.functions.terms import SUBSCRIPTION, has_account, has_term, runs_on


def deduplicate_contracts(orders: DataFrame) -> DataFrame:
    """Drop duplicates caused by retried inserts. Rows with the same contract id are identical."""
    return repartition_if_large(orders, "contract_id").dropDuplicates(["contract_id"])


def month_intervals(orders: DataFrame, cutoff_date: date | None = None) -> DataFrame:
    """Return orders active on at least one month end, with that month range as ``since`` and ``until``.

    If ``cutoff_date`` is given, months after that date's month are excluded.
    """
    until = month_number("end_date")
    orders = orders.filter(has_term())
    if cutoff_date is not None:
        orders = orders.filter(col("start_date") <= last_day(lit(cutoff_date)))
        until = least(until, lit(month_number_of(cutoff_date) + 1))
    intervals = orders.withColumns(
        {"since": month_number("start_date"), "until": until}
    )
    return intervals.filter(col("since") < col("until"))


def day_intervals(orders: DataFrame) -> DataFrame:
    """Return orders active on at least one day, with that day range as ``since`` and ``until``."""
    return orders.filter(has_term()).withColumns(
        {"since": unix_date("start_date"), "until": unix_date("end_date")}
    )


def paying_accounts(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Return accounts whose orders active on ``as_of_date`` sum to a positive ``amount``."""
    active_orders = orders.filter(has_account() & runs_on(as_of_date))
    return (
        active_orders.groupBy("account_id")
        .agg(F.sum("contract_amount").alias("amount"))
        .filter(col("amount") > 0)
    )


def first_purchases(orders: DataFrame) -> DataFrame:
    """Return the first order date per account and product as ``bought_on``."""
    return (
        orders.filter(has_account())
        .groupBy(SUBSCRIPTION)
        .agg(F.min("contract_date").alias("bought_on"))
    )


def positions_with_renewals(orders: DataFrame) -> DataFrame:
    """Return one row per position with its renewals: orders of the same subscription that start on its end date.

    ``active_quantity`` and ``amount`` describe the position; ``renewed``, ``renewed_quantity`` and
    ``renewed_on`` (the earliest booking date) describe its renewals. Exploding each order into its start
    and end dates replaces a self-join with one scan and one aggregation with map-side combine.
    """
    boundaries = orders.select(
        *SUBSCRIPTION,
        "contract_date",
        "contract_amount",
        "quantity",
        posexplode(array("start_date", "end_date")).alias("edge", "day"),
    )
    is_start = col("edge") == 0
    is_end = col("edge") == 1
    return (
        repartition_if_large(
            boundaries.filter(col("day").isNotNull()), *SUBSCRIPTION, "day"
        )
        .groupBy(*SUBSCRIPTION, col("day").alias("end_date"))
        .agg(
            bool_or(is_end).alias("is_position"),
            F.sum(when(is_end, col("quantity"))).alias("active_quantity"),
            F.sum(when(is_end, col("contract_amount"))).alias("amount"),
            bool_or(is_start).alias("renewed"),
            F.sum(when(is_start, col("quantity"))).alias("renewed_quantity"),
            F.min(when(is_start, col("contract_date"))).alias("renewed_on"),
        )
        .filter("is_position")
        .drop("is_position")
    )
