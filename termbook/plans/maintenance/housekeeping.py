"""Deduplicate orders and publish a copy of the orders table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from termbook.cluster.scratch import materialize
from termbook.cluster.sizes import broadcast_if_few_rows
from termbook.functions.money import TOTAL
from termbook.operators.joins import join_null_safe
from termbook.sources.order_book import OrderBook
from termbook.sources.schemas import ORDER_COLUMNS, ORDER_CONTENT_COLUMNS
from termbook.sources.tables import Table

logger = logging.getLogger(__name__)


def deduplicate_by_content(orders: DataFrame) -> DataFrame:
    """Deduplicate orders on their non-ID columns, keeping the lowest contract ID and the group size in ``rows``."""
    return orders.groupBy(ORDER_CONTENT_COLUMNS).agg(
        F.min("contract_id").alias("contract_id"), count("*").alias("rows")
    )


def remove_duplicates(orders: DataFrame, target: OrderBook) -> DataFrame:
    """Write the orders retained by ``deduplicate_by_content`` and return the contracts that had rows removed.

    ``target`` must be either a new table or the source of ``orders``. Duplicates share a contract date,
    so in an existing table only the monthly partitions containing duplicates are rewritten.
    """
    canonical_orders = materialize(
        deduplicate_by_content(orders).filter(col("rows") > 1).select(ORDER_COLUMNS),
        "doubled",
    )
    affected_partitions = target.partitions_of(canonical_orders)
    duplicate_groups = broadcast_if_few_rows(
        canonical_orders.withColumnRenamed("contract_id", "kept_contract_id"),
        sum(affected_partitions.values()),
    )
    orders = target.read(affected_partitions) if target.exists() else orders
    unique_orders = join_null_safe(
        orders, duplicate_groups, ORDER_CONTENT_COLUMNS, "left_anti"
    )
    if not target.exists():
        target.append(unique_orders.unionByName(canonical_orders))
    elif affected_partitions:
        target.replace_partitions(
            affected_partitions, canonical_orders, unchanged=unique_orders
        )
    removed_rows = col("count") - (col("contract_id") == col("kept_contract_id")).cast(
        "int"
    )
    return (
        join_null_safe(orders, duplicate_groups, ORDER_CONTENT_COLUMNS)
        .groupBy("contract_id", "kept_contract_id", "contract_amount")
        .count()
        .filter(removed_rows > 0)
        .select(
            "contract_id",
            "kept_contract_id",
            removed_rows.alias("removed_rows"),
            (col("contract_amount") * removed_rows).cast(TOTAL).alias("removed_amount"),
        )
    )


def publish_orders(orders: DataFrame, target: Table | None) -> DataFrame | None:
    """Overwrite ``target`` with all orders and return the stored copy. Return None if there is no target."""
    if target is None:
        logger.warning("no target is configured, so the orders are not published")
        return None
    try:
        published = target.replace(orders)
    except Exception:
        logger.error(
            "publishing to %s failed; its earlier copy is still in place", target.path
        )
        raise
    logger.info("orders published to %s", target.path)
    return published
