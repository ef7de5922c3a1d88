"""Entry points for end-to-end workflows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termbook.plans.booking.run import run_day
from termbook.plans.workflows import daily, demo_dataset
from termbook.settings import DEFAULT_SETTINGS, RunSettings
from termbook.sources.inputs import Inputs


def load_lists_then_run(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    csv_dir: str | None = None,
    use_synthetic_customers: bool = False,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load customers, products, prices and the first-order curve from CSV, then use them to book the run date.

    Reference data whose file is missing or malformed is left unchanged, and rejected lines go to ``<table>_rejected``.
    With ``use_synthetic_customers``, the stored output of ``synthetic_customers`` is used instead of the customer
    file. The loaded data also applies to later runs. Writes ``run_status`` and returns the stored batch.
    """
    initial_inputs = Inputs(spark, data_dir, warehouse_dir)
    warehouse = initial_inputs.warehouse
    lines = initial_inputs.lines_to_load(csv_dir)
    load_statuses = daily.load_reference_tables(
        initial_inputs, lines, settings.run_date, use_synthetic_customers
    )
    daily.record_status(
        warehouse,
        load_statuses + run_day(Inputs(spark, data_dir, warehouse.root), settings),
    )
    return warehouse.orders.read_batches([settings.run_date])


def daily_run_to_bridge(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline: book the run date, update positions and revenue tables, and publish to the streams.

    Returns each order in the batch with its position's seat count and the revenue and bridge of its
    start month, all read back from the stored tables. ``run_status`` lists the tables that were
    written. The job is idempotent: rerunning it after a failure at any point produces the same tables.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    run_date = settings.run_date
    statuses = run_day(inputs, settings) + daily.update_derived_tables(
        inputs.warehouse, run_date
    )
    daily.publish_batch_to_streams(inputs.warehouse, run_date)
    daily.record_status(inputs.warehouse, statuses)
    return daily.trace_batch(inputs.warehouse, run_date)


def demo_dataset_build(
    spark: SparkSession,
    data_dir: str,
    target: str = "demo_dataset",
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish the deduplicated, valid orders of finished runs, with missing amounts backfilled and dimension names added.

    All other rows go to ``<target>_dropped``, with the first ``stage`` that dropped them: 'unfinished' if
    dated after the run marker, then 'duplicate', then 'invalid'. The orders table is not modified.
    """
    return demo_dataset.build_demo_dataset(
        Inputs(spark, data_dir, warehouse_dir), target
    )
