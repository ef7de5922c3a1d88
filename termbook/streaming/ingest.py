"""Streaming ingestion into the orders table, deduplicated by contract."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from termbook.cluster.parallel import run_concurrently
from termbook.cluster.scratch import materialize, scratch_scope
from termbook.functions.terms import has_account, has_term
from termbook.operators.joins import look_up
from termbook.operators.orders import deduplicate_contracts
from termbook.sources import schemas
from termbook.sources.partitioned import PartitionedTable, month_partition
from termbook.sources.warehouse import Warehouse
from termbook.streaming import runtime

# Label prefix for writes whose rows have passed validation.
_VALIDATED_LABEL_PREFIX = "checked"


def quarantine_table(warehouse: Warehouse) -> PartitionedTable:
    schema = f"{schemas.ORDERS_SCHEMA}, reject_reason string"
    return warehouse.partitioned_table(
        "orders_rejected", schema, month_partition("contract_date")
    )


def with_reject_reason(orders_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first failed validation rule, or null. Null amounts and quantities are allowed."""
    reason = (
        when(~has_account(), "no_account")
        .when(col("is_listed").isNull(), "unknown_product")
        .when(~has_term(), "bad_term")
    )
    joined_df = look_up(
        orders_df,
        products_df.select("product_id", lit(True).alias("is_listed")),
        "product_id",
    )
    return joined_df.select(*schemas.ORDER_COLUMNS, reason.alias("reject_reason"))


def _new_validated_label() -> str:
    return f"{_VALIDATED_LABEL_PREFIX}_{uuid.uuid4().hex[:12]}"


def validate_stored_orders(warehouse: Warehouse, products_df: DataFrame) -> None:
    """Apply the ingest validation rules to the month partitions that other jobs have written to.

    Rows are deduplicated, and invalid ones are moved to quarantine. The quarantine table is written
    first, so if the job fails between the two writes, the next call completes the move.
    """
    orders_table = warehouse.orders
    quarantine = quarantine_table(warehouse)
    if not (
        months := {
            folder.partition
            for folder in orders_table.folders()
            if f"-{_VALIDATED_LABEL_PREFIX}_" not in folder.name
        }
    ):
        return
    with scratch_scope(warehouse.spark):
        flagged_df = materialize(
            with_reject_reason(
                deduplicate_contracts(orders_table.read(months)), products_df
            ),
            "judged",
        )
        is_valid = col("reject_reason").isNull()
        prior_rejects_df = quarantine.read(months).join(
            flagged_df, "contract_id", "left_anti"
        )
        quarantine.replace_partitions(
            months, flagged_df.filter(~is_valid).unionByName(prior_rejects_df)
        )
        orders_table.replace_partitions(
            months, flagged_df.filter(is_valid), _new_validated_label()
        )


def start_ingest(
    orders_df: DataFrame,
    products_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each new contract to the orders table, or to quarantine if it is invalid."""
    orders_table = warehouse.orders
    quarantine = quarantine_table(warehouse)
    validate_stored_orders(warehouse, products_df)

    # Replayed batches aren't skipped by label; deduplication drops any rows the first attempt committed.
    def write_batch(batch_df: DataFrame, _label: str) -> None:
        flagged_df = materialize(
            with_reject_reason(
                runtime.filter_new_contracts(batch_df, orders_table, quarantine),
                products_df,
            ),
            "judged",
        )
        is_valid = col("reject_reason").isNull()
        run_concurrently(
            batch_df.sparkSession,
            lambda: orders_table.append(
                flagged_df.filter(is_valid), _new_validated_label()
            ),
            lambda: quarantine.append(flagged_df.filter(~is_valid)),
        )

    return runtime.start(orders_df, orders_table, write_batch, trigger_interval)


def read_ingested_orders(warehouse: Warehouse) -> DataFrame:
    """Return the union of the stored accepted and rejected orders."""
    return warehouse.orders.read().unionByName(
        quarantine_table(warehouse).read(), allowMissingColumns=True
    )
