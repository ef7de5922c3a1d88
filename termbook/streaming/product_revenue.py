"""Recurring revenue per product at every month end, past and future.

The streaming state holds the net change per product and month. Each order therefore updates two state
rows regardless of its term length, and state size depends only on the number of products and months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, year
from pyspark.sql.streaming import StreamingQuery

from termbook.functions.dates import month_end
from termbook.functions.money import monthly_amount
from termbook.operators.intervals import (
    accumulate_changes,
    explode_periods,
    compute_net_changes,
)
from termbook.operators.orders import month_intervals
from termbook.plans.revenue.steps import order_measures
from termbook.sources.partitioned import KeyedTable
from termbook.sources.warehouse import Warehouse
from termbook.streaming import runtime

REVENUE_SCHEMA = (
    "product_id bigint, month_end date, order_rows bigint, monthly_arr double"
)


def revenue_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table(
        "arr_by_product", REVENUE_SCHEMA, ["product_id", "month_end"], year("month_end")
    )


def _compute_monthly_revenue(changes_df: DataFrame) -> DataFrame:
    running_totals_df = accumulate_changes(
        changes_df, ["product_id"], list(order_measures())
    ).filter(col("order_rows") > 0)
    revenue = when(col("priced_rows") > 0, monthly_amount("amount"))
    return running_totals_df.withColumn("month", explode_periods()).select(
        "product_id",
        month_end("month").alias("month_end"),
        "order_rows",
        revenue.alias("monthly_arr"),
    )


def start_revenue(
    orders_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the changed monthly revenue rows after each micro-batch.

    ``every`` is the trigger interval; see ``runtime.start``.
    """
    table = revenue_table(warehouse)

    def write_batch(batch_df: DataFrame, _label: str) -> None:
        table.upsert(_compute_monthly_revenue(batch_df).subtract(table.read()))

    changes_df = compute_net_changes(
        month_intervals(orders_df), ["product_id"], order_measures()
    )
    return runtime.start(changes_df, table, write_batch, every, output_mode="complete")
