"""Renewal outcomes and rates for expired positions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, trunc, when

from termbook.functions.money import ratio
from termbook.functions.renewal_odds import size_band
from termbook.functions.terms import POSITION, is_traceable
from termbook.operators.orders import positions_with_renewals


def outcomes(orders: DataFrame, as_of: date) -> DataFrame:
    """Return the renewal outcome and lead time for each position that ended before ``as_of``."""
    active_quantity = col("active_quantity")
    renewed_quantity = col("renewed_quantity")
    outcome = (
        when(~col("renewed"), "lapsed")
        .when(renewed_quantity > active_quantity, "upsell")
        .when(renewed_quantity < active_quantity, "downsell")
        .when(renewed_quantity == active_quantity, "flat")
        .otherwise("unknown")
    )
    expired = positions_with_renewals(orders.filter(is_traceable())).filter(
        col("end_date") < as_of
    )
    days_to_expiry = datediff("end_date", "renewed_on") + 1
    return expired.select(
        *POSITION,
        active_quantity,
        renewed_quantity,
        days_to_expiry.alias("days_to_expiry"),
        outcome.alias("outcome"),
    )


def compute_renewal_rates(orders: DataFrame, as_of: date) -> DataFrame:
    """Aggregate renewal outcomes by product, expiry quarter and size band, for positions with active seats."""
    seats = col("active_quantity")
    outcome = col("outcome")
    quarter = trunc("end_date", "quarter")
    renewed_count = count_if(outcome != "lapsed")
    return (
        outcomes(orders, as_of)
        .filter(seats > 0)
        .groupBy(
            "product_id",
            quarter.alias("expiry_quarter"),
            size_band(seats).alias("size_band"),
        )
        .agg(
            count("*").alias("positions"),
            renewed_count.alias("renewed"),
            ratio(renewed_count, count("*")).alias("renewal_rate"),
            count_if(outcome == "upsell").alias("upsells"),
            count_if(outcome == "downsell").alias("downsells"),
        )
    )
