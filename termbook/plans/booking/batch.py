"""Build order batches, estimate their size, assign ids and append them."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
)

from termbook.cluster.parallel import run_concurrently
from termbook.cluster.scratch import materialize
from termbook.functions.draws import keyed_hash, null_safe_keys
from termbook.operators.ranking import number_by_hash
from termbook.plans.booking import addons, new_logos, recapture, renewals
from termbook.plans.booking.history import OrderHistory
from termbook.plans.booking.purchases import PricingLookups, with_order_columns
from termbook.settings import DEFAULT_SEED, RunSettings
from termbook.sources.inputs import Inputs
from termbook.sources.order_book import OrderBook
from termbook.sources.schemas import ORDER_COLUMNS, ORDER_CONTENT_COLUMNS

FIRST_CONTRACT_ID = 10002


def build_order_batch(
    history: OrderHistory,
    inputs: Inputs,
    lookups: PricingLookups,
    settings: RunSettings,
) -> DataFrame:
    """Build the run date's deduplicated orders from all four branches, without ids."""
    relevant_orders = history.relevant
    launched_products = new_logos.get_launched_products(
        inputs.products, settings.run_date
    )

    def price_purchases() -> DataFrame:
        branches = [
            renewals.purchases(relevant_orders, inputs.day_curves, settings),
            addons.generate_purchases(relevant_orders, settings),
            recapture.purchases(relevant_orders, inputs.recap_bands, settings),
            new_logos.purchases(inputs, settings),
        ]
        orders = with_order_columns(
            reduce(DataFrame.unionByName, branches), lookups, settings
        )
        return materialize(orders.select("curve", *ORDER_CONTENT_COLUMNS), "batch")

    select_buyers = partial(
        new_logos.winners,
        history.orders,
        relevant_orders,
        inputs,
        launched_products,
        settings,
    )
    priced_orders, buyers = run_concurrently(
        inputs.spark, price_purchases, select_buyers
    )
    return (
        new_logos.with_buyers(priced_orders, buyers, settings)
        .select(ORDER_CONTENT_COLUMNS)
        .distinct()
    )


def expected_orders(
    orders: DataFrame, inputs: Inputs, settings: RunSettings
) -> DataFrame:
    """Compute the mean and standard deviation of the order count per product and probabilistic branch."""
    branches = {
        "renewal": (
            renewals.candidates(orders, inputs.day_curves, settings),
            col("act_renewal_prob"),
        ),
        "addon": (
            addons.find_candidates(orders, settings.run_date),
            lit(float(settings.addon_daily_prob)),
        ),
        "recapture": (
            recapture.candidates(orders, inputs.recap_bands, settings),
            col("act_recap_prob"),
        ),
    }
    candidates = [
        df.select("product_id", lit(branch).alias("branch"), percent.alias("percent"))
        for branch, (df, percent) in branches.items()
    ]
    probability = least(greatest("percent", lit(0.0)), lit(100.0)) / 100
    return (
        reduce(DataFrame.unionByName, candidates)
        .groupBy("product_id", "branch")
        .agg(
            count("*").alias("candidates"),
            F.sum(probability).alias("expected_orders"),
            sqrt(F.sum(probability * (1 - probability))).alias("std_dev"),
        )
    )


def get_last_contract_id(orders: DataFrame, external_max_id: int | None = None) -> int:
    """Return the id after which the next batch starts. ``external_max_id`` is the highest id outside ``orders``."""
    max_id = greatest(F.max("contract_id"), lit(external_max_id))
    return orders.agg(coalesce(max_id, lit(FIRST_CONTRACT_ID - 1))).first()[0]


def with_contract_ids(batch: DataFrame, last_id: int, seed: int) -> DataFrame:
    """Assign consecutive ids after ``last_id`` to distinct orders, in random order.

    ``batch`` is read twice, so materialize it first if it is expensive to compute.
    """
    row_hash = keyed_hash(seed, "contract id", *null_safe_keys(ORDER_CONTENT_COLUMNS))
    numbered = number_by_hash(batch.select(ORDER_CONTENT_COLUMNS), row_hash, "place")
    return numbered.withColumn("contract_id", col("place") + last_id).select(
        ORDER_COLUMNS
    )


def has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether both DataFrames contain the same rows, including duplicate counts."""
    signed = left.withColumn("_sign", lit(1)).unionByName(
        right.withColumn("_sign", lit(-1))
    )
    return (
        signed.groupBy(left.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter(col("_sign") != 0)
        .isEmpty()
    )


def write_daily_batch(
    order_book: OrderBook, batch: DataFrame, last_id: int, settings: RunSettings
) -> None:
    """Insert or overwrite the run date's orders. If the stored batch is identical, its ids are preserved."""
    existing_orders = order_book.read_batches([settings.run_date]).select(
        ORDER_CONTENT_COLUMNS
    )
    assign_ids = partial(with_contract_ids, batch, last_id, settings.seed)
    batch_with_ids, is_new = run_concurrently(
        order_book.spark, assign_ids, existing_orders.isEmpty
    )
    if is_new:
        order_book.append(batch_with_ids)
    elif not has_same_rows(existing_orders, batch):
        order_book.replace_day(batch_with_ids, settings.run_date)


def append_batch(
    order_book: OrderBook, batch: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign ids to a batch of any size, append it, and return it as stored.

    Identical rows are deduplicated. The append is idempotent: existing rows keep their ids, so
    replaying a batch inserts only rows that have since been deleted. The check for existing rows
    reads only the batch's month partitions.
    """
    is_incoming = col("contract_id").isNull()
    deduplicated = materialize(
        order_book.read(order_book.partitions_of(batch))
        .unionByName(batch.select(ORDER_CONTENT_COLUMNS), allowMissingColumns=True)
        .groupBy(ORDER_CONTENT_COLUMNS)
        .agg(
            bool_or(is_incoming).alias("is_delivered"),
            F.min("contract_id").alias("contract_id"),
        )
        .filter("is_delivered")
        .select(ORDER_COLUMNS),
        "batch",
    )
    new_orders = deduplicated.filter(col("contract_id").isNull())
    if new_orders.isEmpty():
        return deduplicated
    existing_folders = set(order_book.folders())
    order_book.append(
        with_contract_ids(
            new_orders,
            get_last_contract_id(order_book.read_folders(existing_folders)),
            seed,
        )
    )
    return deduplicated.dropna(subset="contract_id").union(
        order_book.read_folders(set(order_book.folders()) - existing_folders)
    )
