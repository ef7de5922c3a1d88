"""Entry points for table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termbook.plans.loading.declared import parse_customer_records
from termbook.plans.maintenance import housekeeping, merges
from termbook.sources import schemas
from termbook.sources.inputs import Inputs
from termbook.sources.warehouse import Warehouse


def customer_list_merge(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Upsert the refreshed customer file into the customer table and report each customer's merge action.

    A customer's last valid record overwrites its stored row, including with nulls. ``merge_action`` is
    'inserted', 'updated', 'unchanged' or 'absent'. Absent customers are missing from the file but
    retained in the table.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    inputs.warehouse.customers.create_if_missing(inputs.read_or_empty("dim_customers"))
    return merges.merge_customers(
        inputs.warehouse.customers,
        parse_customer_records(inputs.lines_to_load(csv_dir)),
    )


def snapshot_file_merge(
    spark: SparkSession, orders_path: str, label: str, warehouse_dir: str
) -> DataFrame:
    """Merge the orders at ``orders_path`` into the snapshot table, once per ``label``, and return the changed rows.

    Only the affected monthly partitions are written. Initialize the table by merging the full order history.
    """
    table = merges.snapshot_table(Warehouse(spark, warehouse_dir))
    batch = spark.read.schema(schemas.ORDERS_SCHEMA).parquet(orders_path)
    return merges.merge_into_snapshot(table, batch, label)


def position_file_merge(
    spark: SparkSession, orders_path: str, label: str, warehouse_dir: str
) -> DataFrame:
    """Merge the orders at ``orders_path`` into the position table, once per ``label``, and return the table.

    The table has one row per position and start date. The stored rows can be used in place of the order
    history to find renewal, add-on and win-back candidates for any date.
    """
    table = merges.position_table(Warehouse(spark, warehouse_dir))
    batch = spark.read.schema(schemas.ORDERS_SCHEMA).parquet(orders_path)
    merges.merge_into_positions(table, batch, label)
    return merges.with_position_totals(table.read())


def rerun_duplicate_cleanup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Remove duplicates caused by reruns and retries from the stored orders, and report what was removed.

    Orders that match on everything but contract ID are duplicates, and the lowest ID is kept. Each
    contract that had rows removed is listed with the ID of the retained order.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    return housekeeping.remove_duplicates(inputs.orders, inputs.warehouse.orders)


def publish_orders_copy(
    spark: SparkSession,
    data_dir: str,
    target: str | None = "demo_orders",
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish all orders to the ``target`` table and return the copy, or an empty DataFrame if there is no target.

    The copy is exact, including duplicate and invalid rows. Readers see the previous copy until the new
    one is complete.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    published = housekeeping.publish_orders(
        inputs.orders, inputs.warehouse.table(target) if target else None
    )
    return inputs.orders.limit(0) if published is None else published
