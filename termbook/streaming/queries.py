"""Entry points for the streaming jobs.

Each one processes the order files and the batches booked by ``daily_run_to_bridge`` that are new since
its last run on the same warehouse, then returns the current result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from termbook.functions.dates import last_closed_month_end
from termbook.settings import DEFAULT_RUN_DATE
from termbook.sources.inputs import Inputs
from termbook.streaming import (
    aggregates,
    bookings,
    ingest,
    product_revenue,
    renewal_matches,
    runtime,
)


def _read_input_stream(inputs: Inputs, files_per_batch: int | None) -> DataFrame:
    source_paths = inputs.path("contract_orders"), f"{inputs.warehouse.outbox}/*"
    input_df, outbox_df = (
        runtime.arriving_orders(inputs.spark, path, files_per_batch)
        for path in source_paths
    )
    return input_df.union(outbox_df)


def stream_order_ingest(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Deduplicate incoming contracts and write them to the orders table or to quarantine.

    Orders with a missing account, an unknown product or an invalid term go to ``orders_rejected``.
    The result is the union of both tables, with ``reject_reason`` set on rejected rows.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    ingest.start_ingest(
        _read_input_stream(inputs, files_per_batch), inputs.products, inputs.warehouse
    ).awaitTermination()
    return ingest.read_ingested_orders(inputs.warehouse)


def stream_daily_bookings(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Update daily bookings per product, handling late and duplicate orders.

    ``daily_bookings`` counts each contract once, under its contract date.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    bookings.start_bookings(
        _read_input_stream(inputs, files_per_batch), inputs.warehouse
    ).awaitTermination()
    return bookings.bookings_table(inputs.warehouse).read()


def stream_arr_by_product(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Update month-end recurring revenue per product.

    ``arr_by_product`` equals the monthly snapshot summed over accounts, including future months.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    product_revenue.start_revenue(
        _read_input_stream(inputs, files_per_batch), inputs.warehouse
    ).awaitTermination()
    return product_revenue.revenue_table(inputs.warehouse).read()


def stream_closing_bridge(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    files_per_batch: int | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Update the customer revenue bridge and return it for the month being closed.

    A late renewal or credit reclassifies its customer into the correct dense bridge category.
    ``account_bridge`` covers all months, so changing ``as_of`` does not reprocess any orders.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    aggregates.start_bridge_stream(
        _read_input_stream(inputs, files_per_batch), inputs.warehouse
    ).awaitTermination()
    return aggregates.get_closing_bridge(inputs.warehouse, last_closed_month_end(as_of))


def stream_subscription_state(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    files_per_batch: int | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Update each subscription's state and return it as of the given date.

    ``status`` is 'lapsed', 'expiring' (ends within the renewal window), 'covered' (ends after it) or
    'unknown' (no end date). ``subscription_state`` covers all dates, so changing ``as_of`` does not
    reprocess any orders.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    aggregates.start_subscriptions(
        _read_input_stream(inputs, files_per_batch), inputs.warehouse
    ).awaitTermination()
    return aggregates.subscription_state(inputs.warehouse, as_of)


def stream_renewal_matches(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Match each renewal to its previous position and compute the change in seats.

    ``renewal_matches`` has one row per renewing contract, which is updated when an order for the
    previous position arrives late.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    renewal_matches.start_matching(
        _read_input_stream(inputs, files_per_batch), inputs.warehouse
    ).awaitTermination()
    return renewal_matches.match_table(inputs.warehouse).read().drop("day")
