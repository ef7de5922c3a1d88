"""Build a cleaned, labelled copy of the order history for demos."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from termbook.cluster.scratch import materialize, materialize_partitioned, scratch_scope
from termbook.operators.joins import (
    is_hot_key,
    join_salted,
    look_up,
    split_by_bloom_filter,
)
from termbook.plans.maintenance.housekeeping import deduplicate_by_content
from termbook.plans.pricing.backfill import fill_amounts
from termbook.plans.quality.order_checks import with_failure_reasons
from termbook.plans.revenue.rollups import with_dimension_names
from termbook.sources.inputs import Inputs
from termbook.sources.schemas import ORDER_COLUMNS, ORDER_CONTENT_COLUMNS

LABELS = [
    "customer",
    "cust_type",
    "country",
    "subregion",
    "region",
    "product",
    "pfamily",
    "ptype",
]


def with_labels(orders: DataFrame, inputs: Inputs) -> DataFrame:
    """Add customer, geography and product names to each order. Unmatched ids yield null."""
    join_keys = ["account_id"]
    customers = inputs.customers.withColumnRenamed("customer_id", "account_id")
    enriched = join_salted(
        orders,
        customers,
        join_keys,
        is_hot_key(orders, join_keys),
        "contract_id",
        "left",
    )
    enriched = look_up(
        look_up(enriched, inputs.countries, "country_id"), inputs.products, "product_id"
    )
    labelled = with_dimension_names(
        enriched, inputs.names, "cust_type", "subregion", "region", "pfamily", "ptype"
    )
    return labelled.select(*orders.columns, *(f"{label}_name" for label in LABELS))


def _validate_orders(orders: DataFrame, inputs: Inputs) -> DataFrame:
    """Deduplicate, backfill amounts, add ``reasons``, and materialize partitioned by ``is_sound`` and ``is_doubled``."""
    deduplicated = deduplicate_by_content(orders).select(
        *ORDER_COLUMNS, (col("rows") > 1).alias("is_doubled")
    )
    validated = with_failure_reasons(
        fill_amounts(deduplicated, inputs.pricing),
        inputs.customers,
        inputs.products,
        accounts=orders,
    )
    flagged = validated.withColumn("is_sound", col("reasons") == "")
    return materialize_partitioned(flagged, "judged", by=["is_sound", "is_doubled"])


def _find_duplicates(orders: DataFrame, duplicated_orders: DataFrame) -> DataFrame:
    """Return the rows that ``deduplicate_by_content`` drops. ``duplicated_orders`` has one order per duplicate group.

    All rows in a group get the same Bloom filter result, so only the rows that pass need to be grouped.
    """
    candidates = materialize(
        split_by_bloom_filter(orders, duplicated_orders, ORDER_CONTENT_COLUMNS)[0],
        "suspects",
    )
    return candidates.exceptAll(
        deduplicate_by_content(candidates).select(ORDER_COLUMNS)
    )


def build_demo_dataset(inputs: Inputs, target: str) -> DataFrame:
    """Overwrite ``target`` and ``<target>_dropped``, which together hold every order once, and return ``target``."""
    last_gen_date = (
        inputs.read_or_empty("run_marker").agg(F.max("last_gen_date")).first()[0]
    )
    is_finished = col("contract_date") <= (last_gen_date or date.max)
    is_valid = col("is_sound")
    orders = inputs.orders.filter(is_finished)
    with scratch_scope(inputs.spark):
        validated = _validate_orders(orders, inputs)
        with_original_amounts = validated.withColumn(
            "contract_amount", when(~col("amount_filled"), col("contract_amount"))
        )
        dropped_by_stage = {
            "unfinished": inputs.orders.filter(~is_finished),
            "duplicate": _find_duplicates(
                orders, with_original_amounts.filter("is_doubled")
            ),
            "invalid": with_original_amounts.filter(~is_valid).select(
                *ORDER_COLUMNS, "reasons"
            ),
        }
        dropped_dfs = [
            df.withColumn("stage", lit(stage)) for stage, df in dropped_by_stage.items()
        ]
        quarantined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dropped_dfs
        )
        inputs.warehouse.table(f"{target}_dropped").replace(quarantined)
        valid_orders = validated.filter(is_valid).select(
            *ORDER_COLUMNS, "amount_filled"
        )
        return inputs.warehouse.table(target).replace(with_labels(valid_orders, inputs))
