"""Price-volume decomposition of the change in a position's annual value at renewal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    posexplode,
    signum,
    when,
)

from termbook.cluster.sizes import repartition_if_large
from termbook.functions.money import DAYS_PER_YEAR, TOTAL
from termbook.functions.terms import (
    SUBSCRIPTION,
    is_one_year_term,
    is_traceable,
    term_days,
)

_CENTS_TYPE = "decimal(38,0)"


def _rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide and round to the nearest integer, half away from zero. Plain decimal division would round twice."""
    remainder = dividend % divisor
    adjustment = (
        when(2 * F.abs(remainder) >= divisor, signum(dividend)).otherwise(0).cast("int")
    )
    return (((dividend - remainder) / divisor).cast(_CENTS_TYPE) + adjustment).cast(
        _CENTS_TYPE
    )


def decompose_renewal_change(orders: DataFrame) -> DataFrame:
    """Compute seat and price effects per renewed position. Exploding the term dates avoids a self-join."""
    cents = (col("contract_amount") * 100).cast(_CENTS_TYPE)
    annualized = when(is_one_year_term(), cents).otherwise(
        _rounded_quotient(cents * DAYS_PER_YEAR, term_days())
    )
    term_dates = posexplode(array("start_date", "end_date")).alias("edge", "day")
    boundaries = orders.filter(is_traceable()).select(
        *SUBSCRIPTION, "quantity", annualized.alias("yearly"), term_dates
    )
    is_new = col("edge") == 0
    is_old = col("edge") == 1

    def sum_if_no_nulls(condition: Column, name: str) -> Column:
        return when(
            count_if(condition & col(name).isNull()) == 0,
            F.sum(when(condition, col(name))),
        )

    renewed = (
        repartition_if_large(boundaries, *SUBSCRIPTION, "day")
        .groupBy(*SUBSCRIPTION, col("day").alias("end_date"))
        .agg(
            sum_if_no_nulls(is_old, "quantity").alias("old_seats"),
            sum_if_no_nulls(is_new, "quantity").alias("new_seats"),
            sum_if_no_nulls(is_old, "yearly").alias("old_value"),
            sum_if_no_nulls(is_new, "yearly").alias("new_value"),
            (bool_or(is_old) & bool_or(is_new)).alias("is_renewed"),
        )
        .filter("is_renewed")
        .drop("is_renewed")
    )
    old_seats, new_seats, old_value, new_value = map(
        col, ("old_seats", "new_seats", "old_value", "new_value")
    )
    is_comparable = new_value.isNotNull() & (old_seats > 0) & (new_seats > 0)
    seat_effect = when(
        is_comparable, _rounded_quotient((new_seats - old_seats) * old_value, old_seats)
    )
    amounts_in_cents = {
        "old_value": old_value,
        "new_value": new_value,
        "seat_effect": seat_effect,
        "price_effect": new_value - old_value - seat_effect,
    }
    return renewed.withColumns(
        {name: (value / 100).cast(TOTAL) for name, value in amounts_in_cents.items()}
    )
