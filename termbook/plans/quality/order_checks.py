"""Order validation and daily batch audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    date_sub,
    desc,
    explode,
    lag,
    lit,
    sequence,
    when,
    zeroifnull,
)

from termbook.cluster.parallel import run_concurrently
from termbook.cluster.scratch import materialize
from termbook.cluster.sizes import is_within_broadcast_limit
from termbook.functions.terms import has_account, has_term
from termbook.operators.joins import is_hot_key, join_salted, look_up
from termbook.operators.orders import deduplicate_contracts
from termbook.sources.warehouse import Warehouse


def with_failure_reasons(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Add ``reasons``: the comma-separated validation rules that an order fails, or empty if it is valid.

    Orders are joined to the unknown accounts rather than to all customers. The unknown accounts are
    usually few enough to broadcast, which avoids shuffling the orders. Finding them takes a scan of
    the orders, or of ``accounts`` if given: a DataFrame with the same account ids that is cheaper to read.
    """
    accounts = orders if accounts is None else accounts
    join_keys = ["account_id"]
    known_ids = customers.select(col("customer_id").alias("account_id"))
    unknown_ids = (
        accounts.select(join_keys)
        .filter(has_account())
        .distinct()
        .join(known_ids, join_keys, "left_anti")
    )
    unknown_accounts = materialize(unknown_ids, "accounts").withColumn(
        "is_stranger", lit(True)
    )
    if is_within_broadcast_limit(unknown_accounts.count()):
        joined = orders.join(broadcast(unknown_accounts), join_keys, "left")
    else:
        joined = join_salted(
            orders,
            unknown_accounts,
            join_keys,
            is_hot_key(accounts, join_keys),
            "contract_id",
            "left",
        )
    joined = look_up(
        joined,
        products.select("product_id", "intro_date", lit(True).alias("is_listed")),
        "product_id",
    )
    rules = {
        "no_account": ~has_account(),
        "unknown_account": col("is_stranger"),
        "unknown_product": col("is_listed").isNull(),
        "no_amount": col("contract_amount").isNull(),
        "bad_quantity": zeroifnull("quantity") < 1,
        "bad_term": ~has_term(),
        "before_launch": col("contract_date") < col("intro_date"),
    }
    reasons = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return joined.select(*orders.columns, reasons.alias("reasons"))


def quarantine_invalid_orders(
    warehouse: Warehouse, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Write deduplicated orders to ``orders_clean`` if valid or ``orders_faulty`` if not, and return the latter."""
    validated = with_failure_reasons(orders, customers, products)
    is_valid = col("reasons") == ""
    valid_orders = deduplicate_contracts(validated.filter(is_valid).drop("reasons"))
    invalid_orders = (
        validated.filter(~is_valid)
        .groupBy(validated.columns)
        .agg(F.count("*").alias("copies"))
    )
    _, quarantined_orders = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("orders_clean").replace(valid_orders),
        lambda: warehouse.table("orders_faulty").replace(invalid_orders),
    )
    return quarantined_orders


def audit_batches(orders: DataFrame, run_marker: DataFrame) -> DataFrame:
    """Return one row per calendar day of the order history, with batch size, data quality counts and status.

    An order is late if a later date has a lower contract id. This only needs the minimum id over all later
    dates, which is one row per day, so the unpartitioned window and the broadcast are bounded in size.
    """
    date_window = Window.orderBy(desc("contract_date"))
    min_later_ids = (
        orders.groupBy("contract_date")
        .agg(F.min("contract_id").alias("lowest_id"))
        .select(
            "contract_date",
            F.min("lowest_id")
            .over(date_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("lowest_later_id"),
            lag("contract_date").over(date_window).alias("next_date"),
        )
    )
    batches = (
        orders.groupBy(
            "contract_id",
            "contract_date",
            col("contract_amount").isNull().alias("is_unpriced"),
        )
        .agg(F.count("*").alias("copies"))
        .join(broadcast(min_later_ids), "contract_date")
        .groupBy("contract_date", "next_date")
    )
    counts = {
        "order_rows": F.sum("copies"),
        "order_count": F.count("*"),
        "unpriced_orders": count_if("is_unpriced"),
        "late_orders": count_if(col("contract_id") > col("lowest_later_id")),
    }
    # Fill date gaps: each batch also emits a row for every empty day before the next batch.
    run_dates = sequence(
        "contract_date", coalesce(date_sub("next_date", 1), "contract_date")
    )
    is_empty = col("run_date") > col("contract_date")
    confirmed_through = run_marker.agg(F.max("last_gen_date")).scalar()
    status = (
        when(is_empty, "missing")
        .when(col("run_date") > confirmed_through, "unconfirmed")
        .otherwise("done")
    )
    return (
        batches.agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("run_date", explode(run_dates))
        .select(
            "run_date",
            *(when(is_empty, 0).otherwise(col(name)).alias(name) for name in counts),
            status.alias("batch_status"),
        )
    )
