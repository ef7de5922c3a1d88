"""Entry points for loading reference data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termbook.plans.loading import declared, folder, install, synthetic
from termbook.settings import DEFAULT_SEED
from termbook.sources import schemas
from termbook.sources.inputs import Inputs


def csv_folder_upload(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load each CSV file into an all-string table and report its load status and row count.

    Table and column names are uppercase. A file is skipped, and the reason logged, if it has no header,
    an empty or duplicate column name, or a record with more fields than the header.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    return folder.upload_as_text(inputs.warehouse, inputs.lines_to_load(csv_dir))


def typed_reference_load(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load each CSV file into a typed table and report each column's type and null count.

    A column is inferred as ``bigint`` or ``double`` if all its values match that format, else as ``string``.
    Launch and effective dates are parsed as month/day/year. Malformed files are skipped. The tables are
    named ``typed_<file>`` in lowercase, and no job reads them; use ``list_install`` to update the live tables.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    return folder.load_typed(inputs.warehouse, inputs.lines_to_load(csv_dir))


def list_install(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    files: Sequence[str] = (),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the folder's files into the live reference tables and report row and reject counts per table.

    Files with default names are discovered automatically: ``<table>.csv``, ``dim_<name list>.csv``,
    ``<curve>_quantity_curve.csv`` and ``<curve>_day_curve.csv``. Specify any others in ``files``, as
    ``<table>=<file>`` or ``<table>.<curve or list>=<file>``. Columns are matched by name. No table is
    overwritten if a file is malformed or a curve's probabilities don't sum to 100.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    stored = install.load_reference_folder(
        inputs,
        inputs.lines_to_load(csv_dir),
        dict(file.split("=", 1) for file in files),
    )
    rejected = {
        name: inputs.warehouse.table(f"{name}_rejected").read() for name in stored
    }
    report = [(name, stored[name].count(), rejected[name].count()) for name in stored]
    return schemas.small_frame(
        spark, report, "table_name string, row_count bigint, rejected_lines bigint"
    )


def customer_csv_load(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Overwrite the customer table from its CSV file and return every record with its validation result.

    Valid records, including duplicates, are written to ``dim_customers_v2``, and the last record per ID
    to ``dim_customers``. Invalid records are written to ``dim_customers_v2_rejected`` with their raw line
    and ``reject_reason``.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    return declared.load_customers(inputs.warehouse, inputs.lines_to_load(csv_dir))


def pricing_csv_load(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Overwrite the pricing table from its CSV file, parsing dates and amounts into typed columns.

    If a tier is duplicated, its last record is kept. Records with the wrong field count or an invalid
    value are written to ``dim_pricing_rejected``.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    return declared.load_pricing(inputs.warehouse, inputs.lines_to_load(csv_dir))


def synthetic_customers(
    spark: SparkSession,
    data_dir: str,
    count: int | None = None,
    seed: int = DEFAULT_SEED,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Generate synthetic customers and write them as CSV.

    ``count`` defaults to the current number of customers or 10,000, whichever is larger.
    Use ``load_lists_then_run`` to load the output into the customer table.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    if count is None:
        count = max(
            synthetic.MIN_CUSTOMERS, inputs.read_or_empty("dim_customers").count()
        )
    customers = synthetic.generate_customers(
        inputs.countries, inputs.names, count, seed
    )
    return inputs.warehouse.csv_table(
        "synthetic_customers", schemas.CUSTOMERS_SCHEMA
    ).replace(customers)
