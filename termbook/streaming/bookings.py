"""Daily bookings per product, deduplicated so that retried rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from termbook.cluster.scratch import materialize
from termbook.functions.money import TOTAL, sum_or_zero
from termbook.sources.partitioned import KeyedTable, month_partition
from termbook.sources.warehouse import Warehouse
from termbook.streaming import runtime

BOOKINGS_SCHEMA = f"contract_date date, product_id bigint, order_count bigint, unpriced_orders bigint, seats bigint, amount {TOTAL}"

_KEY_COLUMNS = ["contract_date", "product_id"]
_COUNTED_CONTRACTS_SCHEMA = "contract_id bigint, contract_date date"


def bookings_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table(
        "daily_bookings",
        BOOKINGS_SCHEMA,
        _KEY_COLUMNS,
        month_partition("contract_date"),
    )


def _to_bookings(contracts_df: DataFrame) -> DataFrame:
    return contracts_df.select(
        *_KEY_COLUMNS,
        lit(1).alias("order_count"),
        isnull("contract_amount").cast("int").alias("unpriced_orders"),
        col("quantity").alias("seats"),
        col("contract_amount").alias("amount"),
    )


def start_bookings(
    orders_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that aggregates new contracts by date and product, however late they arrive."""
    incoming_df = orders_df.select(
        "contract_id", *_KEY_COLUMNS, "quantity", "contract_amount"
    )
    counted_contracts = warehouse.partitioned_table(
        "daily_bookings_contracts",
        _COUNTED_CONTRACTS_SCHEMA,
        month_partition("contract_date"),
    )
    bookings = bookings_table(warehouse)
    agg_exprs = {
        name: sum_or_zero(name)
        for name in ("order_count", "unpriced_orders", "seats", "amount")
    }

    # Record the contracts last, so a replayed batch still treats them as new if its totals were not committed.
    def write_batch(batch_df: DataFrame, label: str) -> None:
        new_contracts_df = materialize(
            runtime.filter_new_contracts(batch_df, counted_contracts), "new"
        )
        bookings.add_up(_to_bookings(new_contracts_df), agg_exprs, label)
        counted_contracts.append(new_contracts_df, label)

    return runtime.start(incoming_df, bookings, write_batch, trigger_interval)
