"""Run order generation against a warehouse, for a single date or as a backfill of all missing dates."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from itertools import pairwise
from time import perf_counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_date, current_timestamp, lit

from termbook.cluster.parallel import run_concurrently
from termbook.cluster.scratch import scratch_scope
from termbook.operators.price_lists import active_price_dates
from termbook.plans.booking.batch import (
    get_last_contract_id,
    build_order_batch,
    write_daily_batch,
)
from termbook.plans.booking.history import OrderHistory, scan_history
from termbook.plans.booking.purchases import PricingLookups
from termbook.plans.booking.summary import load_history_before
from termbook.settings import RunSettings
from termbook.sources.inputs import Inputs
from termbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Number of run dates that share one history scan. More would make the scan's filter too long to compile well.
DATES_PER_SCAN = 3


@dataclass(frozen=True)
class TableWriteStatus:
    """The status of one table write in a run."""

    run_date: date
    table: str
    seconds: float


def reported(
    run_date: date, table: str, write: Callable[[], object]
) -> TableWriteStatus:
    """Execute and time a write, then log and return its status."""
    start_time = perf_counter()
    try:
        write()
    except Exception:
        logger.error("%s: %s failed and is unchanged", run_date, table)
        raise
    status = TableWriteStatus(run_date, table, perf_counter() - start_time)
    logger.info("%s: %s written in %.1f s", run_date, table, status.seconds)
    return status


def build_run_marker(spark: SparkSession, run_date: date) -> DataFrame:
    """Build the single-row marker of a completed run, with its execution time and the date it booked."""
    return spark.range(0, 1, numPartitions=1).select(
        current_timestamp().alias("last_run_datetime"),
        current_date().alias("last_run_date"),
        lit(run_date).alias("last_gen_date"),
    )


def refresh_active_pricing(
    warehouse: Warehouse, pricing: DataFrame, as_of: date
) -> DataFrame:
    """Rebuild the table of active price lists and return it as stored."""
    return warehouse.table("active_pricing").replace(active_price_dates(pricing, as_of))


def _write_run_outputs(
    inputs: Inputs, batch: DataFrame, last_id: int, settings: RunSettings
) -> list[TableWriteStatus]:
    run_date = settings.run_date
    warehouse = inputs.warehouse
    statuses = run_concurrently(
        inputs.spark,
        lambda: reported(
            run_date,
            "contract_orders",
            lambda: write_daily_batch(warehouse.orders, batch, last_id, settings),
        ),
        lambda: reported(
            run_date,
            "active_pricing",
            lambda: refresh_active_pricing(warehouse, inputs.pricing, run_date),
        ),
    )
    # Update the marker last, so it never points to a date whose orders are missing.
    marker = build_run_marker(inputs.spark, run_date)
    return [
        *statuses,
        reported(
            run_date,
            "run_marker",
            lambda: warehouse.table("run_marker").replace(marker),
        ),
    ]


def _read_history(
    inputs: Inputs, initial_orders: DataFrame | None, runs: Sequence[RunSettings]
) -> tuple[OrderHistory, int]:
    """Load the history and last contract id for the first run, from ``initial_orders`` if given, else the order book."""
    contract_date = col("contract_date")
    first_run_date = runs[0].run_date
    if initial_orders is None:
        prior_orders, last_id = load_history_before(
            inputs.warehouse.orders, first_run_date
        )
        return scan_history(prior_orders, inputs, runs), last_id
    history, last_id = run_concurrently(
        inputs.spark,
        lambda: scan_history(
            initial_orders.filter(contract_date < first_run_date), inputs, runs
        ),
        lambda: get_last_contract_id(
            initial_orders.filter(contract_date != first_run_date)
        ),
    )
    return history, last_id


def _book_days(
    inputs: Inputs, initial_orders: DataFrame | None, runs: Sequence[RunSettings]
) -> list[TableWriteStatus]:
    """Book consecutive dates from one history scan. Only the first date may already have orders.

    A new order book is initialized from ``initial_orders`` while the first batch is generated.
    """
    book = inputs.warehouse.orders

    def build_first_batch() -> tuple[OrderHistory, int, PricingLookups, DataFrame]:
        (history, last_id), pricing_lookups = run_concurrently(
            inputs.spark,
            lambda: _read_history(inputs, initial_orders, runs),
            lambda: PricingLookups.of(inputs).materialized(),
        )
        return (
            history,
            last_id,
            pricing_lookups,
            build_order_batch(history, inputs, pricing_lookups, runs[0]),
        )

    init_tasks = (
        []
        if initial_orders is None
        else [lambda: book.create_if_missing(initial_orders)]
    )
    (history, last_id, pricing_lookups, batch), *_ = run_concurrently(
        inputs.spark, build_first_batch, *init_tasks
    )
    statuses = _write_run_outputs(inputs, batch, last_id, runs[0])
    for previous_run, settings in pairwise(runs):
        previous_batch = book.read_batches([previous_run.run_date])
        history, last_id = (
            history.extended_by(previous_batch),
            last_id + previous_batch.count(),
        )
        statuses += _write_run_outputs(
            inputs,
            build_order_batch(history, inputs, pricing_lookups, settings),
            last_id,
            settings,
        )
    return statuses


def run_day(inputs: Inputs, settings: RunSettings) -> list[TableWriteStatus]:
    """Book one run date from the orders before it, and return the status of each table write.

    A warehouse without orders is initialized from the input orders, or empty if there are none.
    Rerunning a date overwrites its batch, unless the generated orders are identical.
    """
    initial_orders = (
        None
        if inputs.warehouse.orders.exists()
        else inputs.read_or_empty("contract_orders")
    )
    with scratch_scope(inputs.spark):
        return _book_days(inputs, initial_orders, [settings])


def run_pending_dates(inputs: Inputs, settings: RunSettings) -> list[TableWriteStatus]:
    """Backfill the dates after the run marker through ``settings.run_date``. Each builds on the earlier batches.

    Orders dated after the marker come from an incomplete run and are discarded first. Sampling is
    deterministic, so a backfill that is interrupted and restarted produces the same table.
    """
    last_completed = (
        inputs.read_or_empty("run_marker").agg(F.max("last_gen_date")).first()[0]
    )
    if last_completed is None or last_completed >= settings.run_date:
        logger.warning(
            "nothing to catch up on: the last finished date is %s",
            last_completed or "unknown",
        )
        return []
    day_offsets = range(1, (settings.run_date - last_completed).days + 1)
    runs = [
        replace(settings, run_date=last_completed + timedelta(days=offset))
        for offset in day_offsets
    ]
    book = inputs.warehouse.orders
    initial_orders = None
    statuses = []
    if book.exists():
        book.discard_after(last_completed)
    else:
        initial_orders = inputs.read_or_empty("contract_orders").filter(
            col("contract_date") <= last_completed
        )
    if initial_orders is not None and len(runs) > DATES_PER_SCAN:
        # Several scans are needed, so create the order book up front and let them all use its summary.
        book.create_if_missing(initial_orders)
        initial_orders = None
    for chunk_start in range(0, len(runs), DATES_PER_SCAN):
        with scratch_scope(inputs.spark):
            statuses += _book_days(
                inputs, initial_orders, runs[chunk_start : chunk_start + DATES_PER_SCAN]
            )
    return statuses
