"""The warehouse directory that holds the jobs' output tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import Column, SparkSession

from termbook.sources import schemas
from termbook.sources.order_book import OrderBook
from termbook.sources.partitioned import (
    KeyedTable,
    PartitionedTable,
    bucket_partition,
    is_partitioned,
)
from termbook.sources.tables import CsvTable, Table


class Warehouse:
    """Named tables under a root directory. ``expire_own`` is forwarded to partitioned tables."""

    def __init__(
        self, spark: SparkSession, root: str, expire_own: bool = False
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.expire_own = expire_own
        # Order batches published by batch runs for the streams to consume, one directory per date.
        self.outbox = self.path("booked_orders")

    @cached_property
    def orders(self) -> OrderBook:
        return OrderBook(self.spark, self.path("contract_orders"), self.expire_own)

    @cached_property
    def customers(self) -> KeyedTable:
        return self.keyed_table(
            "dim_customers",
            schemas.CUSTOMERS_SCHEMA,
            ["customer_id"],
            bucket_partition("customer_id"),
        )

    def path(self, name: str) -> str:
        """Return a table's path. Names can come from file names, so they are escaped to prevent path traversal."""
        return f"{self.root}/{quote(name, safe='').replace('.', '%2E') or '%'}"

    def table(self, name: str, schema: str | None = None) -> Table:
        """Return a table by name. New tables are unpartitioned; other jobs' partitioned tables can be read."""
        if name in ("contract_orders", "dim_customers"):
            return self.orders if name == "contract_orders" else self.customers
        table = Table(self.spark, self.path(name), schema)
        return (
            PartitionedTable(self.spark, table.path, schema, None, False)
            if is_partitioned(table)
            else table
        )

    def partitioned_table(
        self, name: str, schema: str, partition_expr: Column
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.path(name), schema, partition_expr, self.expire_own
        )

    def keyed_table(
        self, name: str, schema: str, key_columns: Sequence[str], partition_expr: Column
    ) -> KeyedTable:
        return KeyedTable(
            self.spark,
            self.path(name),
            schema,
            key_columns,
            partition_expr,
            self.expire_own,
        )

    def csv_table(self, name: str, schema: str) -> CsvTable:
        return CsvTable(self.spark, self.path(name), schema)
