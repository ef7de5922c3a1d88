"""Streaming account and subscription aggregates, stored independently of the as-of date.

Each table aggregates orders by contract term and is partitioned by the term's end month. Micro-batches
are pre-aggregated map-side, so high-volume accounts cause no skew, and each batch rewrites only the
partitions in which its terms end. Metrics for a given date are computed at read time.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from termbook.functions.bridge import bridge_category
from termbook.functions.dates import month_number_of
from termbook.functions.money import TOTAL, monthly_amount, sum_or_zero
from termbook.functions.terms import SUBSCRIPTION, has_account, runs_on
from termbook.operators.orders import month_intervals
from termbook.settings import RENEWAL_WINDOW_DAYS
from termbook.sources.partitioned import KeyedTable, month_partition
from termbook.sources.warehouse import Warehouse
from termbook.streaming import runtime

ACCOUNT_BRIDGE_SCHEMA = f"account_id bigint, since int, until int, amount {TOTAL}"
SUBSCRIPTION_STATE_SCHEMA = (
    "account_id bigint, product_id bigint, start_date date, end_date date, "
    "quantity bigint, contract_date date, contract_id bigint"
)


def bridge_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of amounts per account, active at month ends from ``since`` to ``until`` (exclusive)."""
    return warehouse.keyed_table(
        "account_bridge",
        ACCOUNT_BRIDGE_SCHEMA,
        ["account_id", "since", "until"],
        col("until"),
    )


def state_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the seat count and latest order for each subscription and term."""
    key_columns = [*SUBSCRIPTION, "start_date", "end_date"]
    return warehouse.keyed_table(
        "subscription_state",
        SUBSCRIPTION_STATE_SCHEMA,
        key_columns,
        month_partition("end_date"),
    )


def start_bridge_stream(
    orders_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that merges each micro-batch into the account bridge totals."""
    table = bridge_table(warehouse)
    agg_exprs = {"amount": F.sum("amount")}
    amounts_df = month_intervals(orders_df.filter(has_account())).select(
        *table.key, col("contract_amount").alias("amount")
    )
    return runtime.start(
        amounts_df,
        table,
        lambda df, label: table.add_up(df, agg_exprs, label),
        trigger_interval,
    )


def start_subscriptions(
    orders_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that merges each micro-batch into the subscription state table."""
    table = state_table(warehouse)
    latest_order = F.max(struct("contract_date", "contract_id"))
    agg_exprs = {"quantity": F.sum("quantity")} | {
        name: latest_order[name] for name in ("contract_date", "contract_id")
    }
    return runtime.start(
        orders_df.filter(has_account()),
        table,
        lambda df, label: table.add_up(df, agg_exprs, label),
        trigger_interval,
    )


def get_closing_bridge(warehouse: Warehouse, closing_date: date) -> DataFrame:
    """Return each account's revenue movement from the previous month end to ``closing_date``.

    Partitions for terms that ended earlier are pruned.
    """
    table = bridge_table(warehouse)
    closing_month = month_number_of(closing_date)
    active_at_open, active_at_close = (
        (col("since") <= month) & (col("until") > month)
        for month in (closing_month - 1, closing_month)
    )
    opening_amount, closing_amount = (
        sum_or_zero(when(is_active, col("amount")))
        for is_active in (active_at_open, active_at_close)
    )
    return (
        table.read(range(closing_month, month_number_of(date.max) + 1))
        .filter(active_at_open | active_at_close)
        .groupBy("account_id")
        .agg(
            monthly_amount(opening_amount).alias("cust_local_bop"),
            monthly_amount(closing_amount).alias("cust_local_eop"),
            bridge_category(opening_amount, closing_amount).alias("bridge_category"),
        )
    )


def subscription_state(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return each subscription's latest order, with its active seats and expiry status on ``as_of``."""
    max_end_date = F.max("end_date")
    status = (
        when(max_end_date.isNull(), "unknown")
        .when(max_end_date < as_of, "lapsed")
        .when(max_end_date < as_of + timedelta(days=RENEWAL_WINDOW_DAYS), "expiring")
        .otherwise("covered")
    )
    return (
        state_table(warehouse)
        .read()
        .groupBy(SUBSCRIPTION)
        .agg(
            F.max(struct("contract_date", "contract_id"))["contract_id"].alias(
                "latest_contract_id"
            ),
            max_end_date.alias("last_end"),
            sum_or_zero(when(runs_on(as_of), col("quantity"))).alias("active_quantity"),
            status.alias("status"),
        )
    )
