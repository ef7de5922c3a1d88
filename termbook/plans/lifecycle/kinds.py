"""Classify orders as new logos, cross-sells, renewals, add-ons or win-backs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    posexplode,
    trunc,
    unix_date,
    when,
    year,
)

from termbook.cluster.sizes import repartition_by_size, repartition_if_large
from termbook.functions.money import TOTAL, sum_or_zero, total
from termbook.functions.terms import POSITION, SUBSCRIPTION, is_traceable
from termbook.operators.joins import MAX_HOT_KEYS, get_salt_count, join_salted
from termbook.operators.orders import deduplicate_contracts

_TERM_KEY = [*SUBSCRIPTION, "start_date", "end_date"]


def _classify_terms(terms: DataFrame) -> DataFrame:
    """Add ``order_kind`` to each distinct term, based on the terms that started earlier, and keep its ``count``.

    The windows run over distinct terms rather than orders, so the date range bounds their partition size.
    """
    start = col("start_date")
    end = col("end_date")
    day = col("day")
    is_end = col("edge") == 1
    # Emit a second row for a position's first term on its end date, so renewals starting that day can match it.
    timeline = (
        repartition_by_size(terms, *SUBSCRIPTION)
        .withColumn(
            "joins_position", start > F.min(start).over(Window.partitionBy(POSITION))
        )
        .withColumn(
            "days",
            when(col("joins_position"), array(start)).otherwise(array(start, end)),
        )
        .select(
            *_TERM_KEY,
            "count",
            "joins_position",
            posexplode("days").alias("edge", "day"),
        )
    )
    timeline_window = Window.partitionBy(SUBSCRIPTION).orderBy(unix_date(day))
    last_expiry = F.max(when(is_end, day)).over(
        timeline_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    max_prior_end = F.max(end).over(
        timeline_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    kind = (
        when(last_expiry == start, "renewal")
        .when(col("joins_position"), "addon")
        .when(max_prior_end < start, "recapture")
        .when(max_prior_end.isNotNull(), "overlap")
    )
    classified = timeline.withColumn("kind", kind).filter(~is_end)

    # Only an account's initial terms must share a partition. The rest are also keyed by start date to limit skew.
    partition_key = ["account_id", "later_start"]
    classified = repartition_if_large(
        classified.withColumn("later_start", when(col("kind").isNotNull(), start)),
        *partition_key,
    )
    account_window = Window.partitionBy(partition_key)
    initial_kind = when(
        start > F.min(start).over(account_window), "cross_sell"
    ).otherwise("new_logo")
    return classified.select(
        *_TERM_KEY, "count", coalesce("kind", initial_kind).alias("order_kind")
    )


def with_order_kind(orders: DataFrame) -> DataFrame:
    """Deduplicate contracts and add ``order_kind``, which is 'unclassified' for those without an account or a term.

    The shuffle that finds the distinct terms also identifies hot keys. Unclassified orders are always salted.
    """
    term_counts = (
        repartition_if_large(orders.filter(is_traceable()), *_TERM_KEY)
        .groupBy(_TERM_KEY)
        .count()
    )
    top_terms = broadcast(
        term_counts.orderBy(desc("count"), *_TERM_KEY).limit(MAX_HOT_KEYS)
    )
    contracts = deduplicate_contracts(orders).join(top_terms, _TERM_KEY, "left")
    is_hot = (col("count") > get_salt_count(orders.sparkSession)) | ~is_traceable()
    joined = join_salted(
        contracts,
        _classify_terms(term_counts),
        _TERM_KEY,
        is_hot,
        "contract_id",
        "left",
    )
    return joined.drop("count").fillna("unclassified", ["order_kind"])


def bookings_by_kind(orders: DataFrame) -> DataFrame:
    """Aggregate monthly and year-to-date bookings per product and order kind."""
    group_key = ["booking_month", "product_id", "order_kind"]
    bookings = with_order_kind(orders).withColumn(
        "booking_month", trunc("contract_date", "month")
    )
    # A distinct count would also group by account, but its task size would grow with the number of orders.
    monthly_totals = (
        repartition_if_large(bookings, *group_key, "account_id", sized_like=orders)
        .groupBy(*group_key, "account_id")
        .agg(
            count("*").alias("orders"),
            F.sum("quantity").alias("seats"),
            F.sum("contract_amount").alias("amount"),
        )
        .groupBy(group_key)
        .agg(
            sum_or_zero("orders").alias("order_count"),
            count("account_id").alias("accounts"),
            sum_or_zero("seats").alias("seats"),
            total("amount").alias("amount"),
        )
    )
    ytd_window = Window.partitionBy(
        "product_id", "order_kind", year("booking_month")
    ).orderBy("booking_month")
    return monthly_totals.withColumn(
        "amount_ytd", F.sum("amount").over(ytd_window).cast(TOTAL)
    )
