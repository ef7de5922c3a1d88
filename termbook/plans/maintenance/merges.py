"""Incremental table merges that rewrite only the affected partitions."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from termbook.cluster.scratch import materialize, materialize_partitioned
from termbook.cluster.sizes import repartition_if_large
from termbook.functions.money import TOTAL, monthly_amount
from termbook.functions.terms import POSITION, SUBSCRIPTION
from termbook.operators.joins import join_null_safe
from termbook.plans.loading.declared import is_accepted, keep_last_record_per_key
from termbook.plans.revenue.snapshots import monthly_amounts
from termbook.plans.revenue.steps import sparse_steps
from termbook.sources.order_book import OrderBook, folders_added_since, make_bookmark
from termbook.sources.partitioned import KeyedTable, month_partition
from termbook.sources.schemas import CUSTOMER_COLUMNS
from termbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The snapshot stores exact contract amounts. Adding to monthly amounts (1/12) would accumulate rounding errors.
SNAPSHOT_SCHEMA = (
    f"account_id bigint, product_id bigint, month_end date, amount {TOTAL}"
)
SNAPSHOT_KEY = [*SUBSCRIPTION, "month_end"]
# Orders aggregated by position and start date. Rows keep the order column names, so they can be used in place of orders.
POSITIONS_SCHEMA = (
    "account_id bigint, product_id bigint, end_date date, start_date date, "
    f"quantity bigint, contract_date date, contract_amount {TOTAL}, order_rows bigint"
)
POSITION_KEY = [*POSITION, "start_date"]


def snapshot_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table(
        "arr_snapshot_amounts",
        SNAPSHOT_SCHEMA,
        SNAPSHOT_KEY,
        month_partition("month_end"),
    )


def position_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table(
        "positions", POSITIONS_SCHEMA, POSITION_KEY, month_partition("end_date")
    )


def merge_customers(table: KeyedTable, records: DataFrame) -> DataFrame:
    """Upsert each customer's last accepted record and return the table with a ``merge_action`` column.

    Customers missing from the file are left unchanged and marked 'absent'.
    """
    attributes = struct(*(name for name in CUSTOMER_COLUMNS if name != "customer_id"))
    stored = table.read().select("customer_id", attributes.alias("stored"))
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("incoming").isNull(), "absent")
        .when(col("stored").eqNullSafe(col("incoming")), "unchanged")
        .otherwise("updated")
    )
    incoming = keep_last_record_per_key(
        records.filter(is_accepted()).select("line_no", *CUSTOMER_COLUMNS),
        ["customer_id"],
    )
    joined = stored.join(
        incoming.select("customer_id", attributes.alias("incoming")),
        "customer_id",
        "full",
    )
    merged = joined.withColumn("current", coalesce("incoming", "stored"))
    merged = materialize(
        merged.select("customer_id", "current.*", action.alias("merge_action")),
        "customers",
    )
    table.upsert(
        merged.filter(col("merge_action").isin("inserted", "updated")).drop(
            "merge_action"
        )
    )
    return merged


def snapshot_amounts(orders: DataFrame) -> DataFrame:
    """Return the rows that ``orders`` contribute to the snapshot, rebalanced by year.

    Steps are split by year and shuffled before being exploded into months, which shuffles several times fewer rows.
    """
    since = col("since")
    until = col("until")
    year = col("year")
    years = sequence(floor(since / 12).cast("int"), floor((until - 1) / 12).cast("int"))
    steps = sparse_steps(orders).withColumn("amount", col("amount").cast(TOTAL))
    clipped_bounds = {
        "since": greatest(since, year * 12),
        "until": least(until, year * 12 + 12),
    }
    yearly_steps = steps.withColumn("year", explode(years)).withColumns(clipped_bounds)
    return monthly_amounts(yearly_steps.hint("rebalance", "year"))


def merge_into_snapshot(table: KeyedTable, batch: DataFrame, label: str) -> DataFrame:
    """Merge a batch of new orders into the snapshot table and return the changed rows.

    ``label`` is the batch's idempotency key. Reapplying it changes nothing and returns no rows.
    """
    if table.has_applied(label):
        logger.info("the increment %s was applied before", label)
        batch = batch.limit(0)
    deltas = materialize(
        snapshot_amounts(batch).withColumnRenamed("amount", "added"), "increment"
    )
    split = table.split_for_update(deltas)
    stored = (
        table.read_keys(split)
        .withColumn("was_stored", lit(True))
        .withColumnRenamed("amount", "old")
    )
    old_amount = col("old")
    added_amount = col("added")
    # An inexact split also reads rows that have no delta; the full join preserves them.
    join_type = "left" if split.exact else "full"
    merged = join_null_safe(
        deltas.withColumn("is_added", lit(True)), stored, SNAPSHOT_KEY, join_type
    )
    merged_columns = {
        "amount": coalesce(old_amount + added_amount, old_amount, added_amount),
        "is_added": col("is_added").isNotNull(),
    }
    merged = materialize_partitioned(
        merged.withColumns(merged_columns).drop("added"), "snapshot", by="is_added"
    )
    table.upsert(merged.select(*SNAPSHOT_KEY, "amount"), label, split)
    return merged.filter("is_added").select(
        *SNAPSHOT_KEY,
        monthly_amount(old_amount).alias("old_value"),
        monthly_amount("amount").alias("new_value"),
        when(col("was_stored"), "updated").otherwise("inserted").alias("merge_action"),
    )


def _position_aggregates() -> dict[str, Column]:
    sums = {name: F.sum(name) for name in ("quantity", "contract_amount", "order_rows")}
    return sums | {"contract_date": F.max("contract_date")}


def merge_into_positions(table: KeyedTable, batch: DataFrame, label: str) -> None:
    """Merge a batch of orders into the position table, unless ``label`` has already been applied.

    Orders are aggregated with max and sum, so the result doesn't depend on how they are batched.
    """
    orders = repartition_if_large(batch, *POSITION_KEY).withColumn("order_rows", lit(1))
    table.add_up(orders, _position_aggregates(), label)


def follow_order_book(table: KeyedTable, book: OrderBook) -> None:
    """Sync the position table with the order book: merge appended orders, or fully rebuild if any were replaced."""
    folders = book.folders()
    last_write = table.last_write()
    new_folders = folders_added_since(last_write.label, folders) if last_write else None
    if new_folders is None:
        aggregates = (
            aggregate.alias(name) for name, aggregate in _position_aggregates().items()
        )
        orders = repartition_if_large(
            book.read_folders(folders), *POSITION_KEY
        ).withColumn("order_rows", lit(1))
        table.replace(
            orders.groupBy(POSITION_KEY).agg(*aggregates), make_bookmark(folders)
        )
    elif new_folders:
        merge_into_positions(
            table, book.read_folders(new_folders), make_bookmark(folders)
        )


def with_position_totals(positions: DataFrame) -> DataFrame:
    """Return the seat count per position and start date, along with position-level aggregates."""
    position_window = Window.partitionBy(POSITION)
    return positions.select(
        *POSITION_KEY,
        col("quantity").alias("start_quantity"),
        F.min("start_date").over(position_window).alias("first_start"),
        F.max("contract_date").over(position_window).alias("last_booked"),
        F.sum("order_rows").over(position_window).alias("order_rows"),
        F.sum("quantity").over(position_window).alias("active_quantity"),
        F.sum("contract_amount").over(position_window).alias("total_amount"),
    )
