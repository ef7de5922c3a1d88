"""Continuous coverage spans, lapses and survival analysis."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    desc,
    lag,
    lead,
    least,
    lit,
    product,
)

from termbook.functions.terms import SUBSCRIPTION, is_traceable
from termbook.operators.intervals import merge_intervals
from termbook.operators.orders import day_intervals


def spans(
    orders: DataFrame, count_aggs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Merge each subscription's overlapping or adjacent terms into spans. ``span_end`` is exclusive."""
    return merge_intervals(
        day_intervals(orders.filter(is_traceable())), SUBSCRIPTION, count_aggs
    ).select(
        *SUBSCRIPTION,
        date_from_unix_date("since").alias("span_start"),
        date_from_unix_date("until").alias("span_end"),
        "span_no",
        *(count_aggs or {}),
    )


def spans_with_gaps(orders: DataFrame) -> DataFrame:
    """Return each span with its contract count and the gap in days since the previous span."""
    previous_end = lag("span_end").over(
        Window.partitionBy(SUBSCRIPTION).orderBy("span_no")
    )
    spans_with_counts = spans(orders, {"order_count": count_distinct("contract_id")})
    return spans_with_counts.withColumn(
        "gap_days", datediff("span_start", previous_end)
    )


def find_lapses(orders: DataFrame, as_of: date) -> DataFrame:
    """Return the gap after each span that ended before ``as_of``, with its elapsed ``days`` and a ``won_back`` flag."""
    next_start = lead("span_start").over(
        Window.partitionBy(SUBSCRIPTION).orderBy("span_no")
    )
    return (
        spans(orders.filter(col("start_date") <= as_of))
        .withColumn("returned_on", next_start)
        .filter(col("span_end") < as_of)
        .select(
            *SUBSCRIPTION,
            datediff(coalesce("returned_on", lit(as_of)), "span_end").alias("days"),
            col("returned_on").isNotNull().alias("won_back"),
        )
    )


def survival_curve(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier curve of each product's spans. Spans still active on ``as_of`` are censored."""
    duration = datediff(least("span_end", lit(as_of)), "span_start")
    by_duration = (
        spans(orders)
        .filter(col("span_start") < as_of)
        .groupBy("product_id", duration.alias("duration_days"))
        .agg(
            count("*").alias("spans"), count_if(col("span_end") < as_of).alias("lapsed")
        )
    )
    product_window = Window.partitionBy("product_id")
    survival_prob = product(1 - col("lapsed") / col("at_risk")).over(
        product_window.orderBy("duration_days")
    )
    return (
        by_duration.withColumn(
            "at_risk",
            F.sum("spans").over(product_window.orderBy(desc("duration_days"))),
        )
        .filter(col("lapsed") > 0)
        .select(
            "product_id",
            "duration_days",
            "at_risk",
            "lapsed",
            survival_prob.alias("survival"),
        )
    )
