"""Access to the input tables."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termbook.cluster import files
from termbook.cluster.scratch import scratch_path
from termbook.sources.csv_folder import read_csv_folder
from termbook.sources.schemas import INPUT_SCHEMAS, column_types, empty_frame
from termbook.sources.tables import Table
from termbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _input_table(name: str) -> cached_property[DataFrame]:
    return cached_property(lambda inputs: inputs.read(name))


class Inputs:
    """The input tables, each a Parquet file or folder at ``<data_dir>/<table>.parquet``.

    Jobs write to ``warehouse``. A warehouse table takes precedence over the input of the same name,
    so reports see booked orders and runs see reloaded prices. ``data_dir`` may itself be a
    warehouse, so one folder can serve as both.

    Tables are opened lazily, so a job requires only the tables that it reads.
    DataFrames in ``sources``, keyed by table name, override the Parquet files.
    """

    orders = _input_table("contract_orders")
    customers = _input_table("dim_customers")
    products = _input_table("dim_products")
    pricing = _input_table("dim_pricing")
    countries = _input_table("dim_country")
    names = _input_table("dim_names")
    quantity_curves = _input_table("quantity_curves")
    day_curves = _input_table("day_curves")
    recap_bands = _input_table("recap_bands")
    new_logos_curve = _input_table("new_logos_curve")
    run_marker = _input_table("run_marker")
    csv_lines = _input_table("csv_lines")

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None = None,
        **sources: DataFrame,
    ) -> None:
        if unknown := sources.keys() - INPUT_SCHEMAS.keys():
            raise ValueError(f"no such input tables: {sorted(unknown)}")
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.warehouse_dir = warehouse_dir
        self.sources = sources

    @cached_property
    def warehouse(self) -> Warehouse:
        """The output warehouse. Defaults to a new folder in shared scratch space if ``warehouse_dir`` is unset."""
        if not self.warehouse_dir:
            self.warehouse_dir = scratch_path(self.spark, "warehouse")
            logger.info(
                "no warehouse was named, so tables are written below %s",
                self.warehouse_dir,
            )
        return Warehouse(self.spark, self.warehouse_dir)

    @cached_property
    def customer_count(self) -> int:
        return self.customers.count()

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read the current version of a table with its declared schema."""
        schema = INPUT_SCHEMAS[table]
        stored_table = self._stored(table)
        df = stored_table.read() if stored_table else self.sources.get(table)
        if df is None:
            return self.spark.read.schema(schema).parquet(self.path(table))
        return df.select(
            [col(name).cast(dtype) for name, dtype in column_types(schema).items()]
        )

    def read_or_empty(self, table: str) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table doesn't exist, as on a job's first run."""
        if (
            table in self.sources
            or self._stored(table)
            or files.exists(self.spark, self.path(table))
        ):
            return self.read(table)
        return empty_frame(self.spark, INPUT_SCHEMAS[table])

    def lines_to_load(self, csv_dir: str | None = None) -> DataFrame:
        """Return the lines of the CSV files in ``csv_dir`` if given, otherwise the ``csv_lines`` table."""
        return read_csv_folder(self.spark, csv_dir) if csv_dir else self.csv_lines

    def _stored(self, table: str) -> Table | None:
        candidates = (
            Warehouse(self.spark, root).table(table)
            for root in (self.warehouse_dir, self.data_dir)
            if root
        )
        return next(filter(Table.exists, candidates), None)
