"""Pre- and post-run stages: loading reference tables and updating everything derived from the orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import last_day

from termbook.cluster import files
from termbook.cluster.parallel import run_concurrently
from termbook.cluster.scratch import materialize, scratch_scope
from termbook.cluster.sizes import broadcast_if_few_rows
from termbook.functions.terms import POSITION, SUBSCRIPTION
from termbook.operators.joins import join_null_safe
from termbook.plans.booking.run import TableWriteStatus, reported
from termbook.plans.loading import declared, install
from termbook.plans.maintenance import merges
from termbook.plans.revenue.bridges import build_analysis_frames
from termbook.plans.revenue.steps import sparse_steps
from termbook.sources import schemas
from termbook.sources.csv_folder import has_file
from termbook.sources.inputs import Inputs
from termbook.sources.tables import Table
from termbook.sources.warehouse import Warehouse

STATUS_SCHEMA = (
    "run_date date, table_name string, status string, row_count bigint, seconds double"
)
DAILY_REFERENCE_SOURCES = ("dim_products", "quantity_curves.new")


def load_reference_tables(
    inputs: Inputs, lines: DataFrame, run_date: date, use_synthetic: bool
) -> list[TableWriteStatus]:
    """Overwrite the customers, prices, products and first-order curve, skipping any whose source file is missing."""
    warehouse, writes = inputs.warehouse, {}
    if use_synthetic:
        synthetic_table = warehouse.csv_table(
            "synthetic_customers", schemas.CUSTOMERS_SCHEMA
        )
        if not synthetic_table.exists():
            raise FileNotFoundError(
                f"no synthetic customers are stored at {synthetic_table.path}"
            )
        writes["dim_customers"] = partial(
            warehouse.customers.replace, synthetic_table.read()
        )
    elif has_file(lines, declared.CUSTOMER_FILE):
        writes["dim_customers"] = partial(declared.load_customers, warehouse, lines)
    if has_file(lines, declared.PRICING_FILE):
        writes["dim_pricing"] = partial(declared.load_pricing, warehouse, lines)
    loads = (
        partial(install.load_list, lines, target, install.DEFAULT_FILES[target])
        for target in DAILY_REFERENCE_SOURCES
    )
    for table, loaded_sources in install.group_by_table(
        run_concurrently(inputs.spark, *loads)
    ).items():
        writes[table] = partial(install.install_table, inputs, loaded_sources)
    return run_concurrently(
        inputs.spark, *(partial(reported, run_date, *write) for write in writes.items())
    )


def update_derived_tables(
    warehouse: Warehouse, run_date: date
) -> list[TableWriteStatus]:
    """Sync the positions and the three revenue tables with the stored orders, regardless of their previous state."""
    with scratch_scope(warehouse.spark):
        steps = materialize(sparse_steps(warehouse.orders.read()), "steps")
        writes = {
            name: partial(warehouse.table(name).replace, df)
            for name, df in build_analysis_frames(steps).items()
        }
        writes["positions"] = partial(
            merges.follow_order_book, merges.position_table(warehouse), warehouse.orders
        )
        return run_concurrently(
            warehouse.spark,
            *(partial(reported, run_date, *write) for write in writes.items()),
        )


def publish_batch_to_streams(warehouse: Warehouse, run_date: date) -> None:
    """Publish the run date's batch to the outbox once. Streams can't retract orders, so it is never overwritten."""
    batch_dir = f"{warehouse.outbox}/{run_date}"
    if not files.exists(warehouse.spark, batch_dir):
        staging_table = Table(warehouse.spark, f"{warehouse.outbox}_drafts")
        staging_table.replace(warehouse.orders.read_batches([run_date]))
        files.rename(
            warehouse.spark,
            f"{staging_table.path}/{staging_table.last_write().name}",
            batch_dir,
        )


def record_status(
    warehouse: Warehouse, statuses: Sequence[TableWriteStatus]
) -> DataFrame:
    """Overwrite ``run_status`` with one row per written table, including its current row count."""
    positions = merges.position_table(warehouse)
    tables = (
        positions if status.table == "positions" else warehouse.table(status.table)
        for status in statuses
    )
    counts = run_concurrently(
        warehouse.spark, *(table.read().count for table in tables)
    )
    rows = [
        (status.run_date, status.table, "written", count, status.seconds)
        for status, count in zip(statuses, counts)
    ]
    return warehouse.table("run_status").replace(
        schemas.small_frame(warehouse.spark, rows, STATUS_SCHEMA)
    )


def trace_batch(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Join each order of the run date to its stored position quantity and the ARR and bridge of its start month."""
    batch = warehouse.orders.read_batches([run_date]).withColumn(
        "month_end", last_day("start_date")
    )
    positions = merges.position_table(warehouse)
    partition_counts = positions.partitions_of(batch)

    def filter_to_batch_keys(
        df: DataFrame, join_keys: list[str], *columns: str
    ) -> DataFrame:
        batch_keys = broadcast_if_few_rows(
            batch.select(join_keys).distinct(), sum(partition_counts.values())
        )
        return join_null_safe(
            df.select(*join_keys, *columns), batch_keys, join_keys, "left_semi"
        )

    by_position = filter_to_batch_keys(
        positions.read(partition_counts), POSITION, "quantity"
    ).groupBy(POSITION)
    enriched = join_null_safe(
        batch,
        by_position.agg(F.sum("quantity").alias("active_quantity")),
        POSITION,
        "left",
    )
    for table, join_keys, columns in [
        ("arr_monthly_snapshot", [*SUBSCRIPTION, "month_end"], ["monthly_arr_local"]),
        (
            "arr_bridge",
            ["account_id", "month_end"],
            ["cust_local_bop", "cust_local_eop", "bridge_category"],
        ),
    ]:
        enriched = join_null_safe(
            enriched,
            filter_to_batch_keys(warehouse.table(table).read(), join_keys, *columns),
            join_keys,
            "left",
        )
    return enriched
