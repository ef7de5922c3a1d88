"""Rerun a past date with new contract ids, leaving later dates unchanged."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, when

from termbook.cluster.scratch import materialize, scratch_scope
from termbook.functions.terms import SUBSCRIPTION, has_account
from termbook.operators.joins import is_hot_key, join_salted, filter_by_keys
from termbook.plans.booking.batch import (
    get_last_contract_id,
    build_order_batch,
    has_same_rows,
    with_contract_ids,
)
from termbook.plans.booking.history import scan_history
from termbook.plans.booking.purchases import PricingLookups
from termbook.settings import RunSettings
from termbook.sources.inputs import Inputs
from termbook.sources.schemas import ORDER_COLUMNS, ORDER_CONTENT_COLUMNS, ORDERS_SCHEMA

_DEPENDENCY_KEY = [*SUBSCRIPTION, "day"]


def rerun_batch(inputs: Inputs, settings: RunSettings) -> DataFrame:
    """Regenerate the run date's batch from all other dates, overwrite it, and return the stored affected orders.

    The audit table is written first, so an interruption loses no data. A repeat that yields the same batch is a no-op.
    """
    book = inputs.warehouse.orders
    run_date = settings.run_date
    audit_table = inputs.warehouse.table(
        f"rerun_{run_date:%Y_%m_%d}", f"{ORDERS_SCHEMA}, rerun_action string"
    )
    orders = inputs.read_or_empty("contract_orders")
    book.create_if_missing(orders)
    old_batch = book.read_batches([run_date])
    other_orders = orders.filter(col("contract_date") != run_date)
    with scratch_scope(inputs.spark):
        batch = build_order_batch(
            scan_history(other_orders, inputs, [settings]),
            inputs,
            PricingLookups.of(inputs),
            settings,
        )
        last_booked = (
            audit_table.read()
            .filter(col("rerun_action") == "booked")
            .select(ORDER_COLUMNS)
        )
        if (
            audit_table.exists()
            and has_same_rows(last_booked, old_batch)
            and has_same_rows(old_batch.select(ORDER_CONTENT_COLUMNS), batch)
        ):
            return audit_table.read()
        new_batch = materialize(
            with_contract_ids(batch, get_last_contract_id(orders), settings.seed),
            "batch",
        )
        actions = {
            "removed": old_batch.distinct(),
            "booked": new_batch,
            "orphaned": find_orphaned_orders(
                other_orders, old_batch, new_batch, run_date
            ),
        }
        audit_dfs = (
            df.withColumn("rerun_action", lit(action)) for action, df in actions.items()
        )
        affected_orders = audit_table.replace(reduce(DataFrame.unionByName, audit_dfs))
        book.replace_day(new_batch, run_date)
    return affected_orders


def find_orphaned_orders(
    other_orders: DataFrame, old_batch: DataFrame, new_batch: DataFrame, run_date: date
) -> DataFrame:
    """Return the orders that lose all their parent orders when ``new_batch`` replaces ``old_batch``.

    An order's parents are the earlier orders of its subscription that end on its start date or on its end date.
    """
    related_orders = materialize(
        filter_by_keys(other_orders, old_batch.filter(has_account()), SUBSCRIPTION),
        "related",
    )
    contract_date = col("contract_date")

    def select_end_dates(
        df: DataFrame, exists_before: bool, exists_after: bool
    ) -> DataFrame:
        date_cols = when(lit(exists_before), contract_date).alias("before"), when(
            lit(exists_after), contract_date
        ).alias("after")
        return df.select(*SUBSCRIPTION, col("end_date").alias("day"), *date_cols)

    def has_parent(parent_date_col: str) -> Column:
        return count_if(col(parent_date_col) < contract_date) > 0

    earliest_bookings = (
        select_end_dates(related_orders, True, True)
        .union(select_end_dates(old_batch, True, False))
        .union(select_end_dates(new_batch, False, True))
        .groupBy(_DEPENDENCY_KEY)
        .agg(F.min("before").alias("before"), F.min("after").alias("after"))
    )
    term_boundaries = related_orders.filter(contract_date > run_date).withColumn(
        "day", explode(array("start_date", "end_date"))
    )
    return (
        join_salted(
            term_boundaries,
            earliest_bookings,
            _DEPENDENCY_KEY,
            is_hot_key(term_boundaries, _DEPENDENCY_KEY),
            "contract_id",
        )
        .groupBy(ORDER_COLUMNS)
        .agg((has_parent("before") & ~has_parent("after")).alias("is_orphan"))
        .filter("is_orphan")
        .select(ORDER_COLUMNS)
    )
