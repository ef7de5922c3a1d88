"""Customer-level ARR bridges, the company-level waterfall, and their reconciliation."""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    stack,
    when,
    zeroifnull,
)

from termbook.cluster.parallel import run_concurrently
from termbook.cluster.scratch import materialize
from termbook.cluster.sizes import repartition_by_size
from termbook.functions import bridge
from termbook.functions.bridge import bridge_category
from termbook.functions.dates import month_end
from termbook.functions.money import monthly_amount, sum_or_zero
from termbook.functions.terms import SUBSCRIPTION, has_account
from termbook.operators.intervals import (
    accumulate_changes,
    explode_periods,
    compute_net_changes,
    totals_per_period,
)
from termbook.operators.joins import look_up
from termbook.operators.orders import month_intervals
from termbook.plans.revenue.snapshots import movement, compute_movements, build_snapshot
from termbook.plans.revenue.steps import (
    dense_steps,
    explode_months,
    split_first_month,
    sparse_steps,
    sum_per_account,
)
from termbook.sources.warehouse import Warehouse

WATERFALL_CHANGES = {
    "new_arr": bridge.NEW,
    "upsell_arr": bridge.UPSELL,
    "downsell_arr": bridge.DOWNSELL,
    "lost_arr": bridge.LOST,
    "other_arr": bridge.UNDEFINED,
}


def _bridge_columns(opening: Column, closing: Column) -> dict[str, Column]:
    return movement("cust_local", opening, closing) | {
        "bridge_category": bridge_category(opening, closing)
    }


def sparse_bridge(steps: DataFrame) -> DataFrame:
    """Build the sparse bridge from ``sparse_steps`` by summing each account's movements over its active products."""
    return explode_months(sum_per_account(steps), ["account_id"], _bridge_columns)


def dense_bridge(orders: DataFrame) -> DataFrame:
    """Compare each account's revenue with the previous calendar month, so churned customers are included."""
    return explode_months(
        dense_steps(orders, ["account_id"]), ["account_id"], _bridge_columns
    )


def compare_categories(orders: DataFrame) -> DataFrame:
    """Count accounts per month for each combination of sparse and dense bridge category.

    Both bridges have the same closing amounts, so the dense category can be derived from adjacent
    sparse steps. The sparse category is null in the month after an account's last order has ended.
    """
    account_window = Window.partitionBy("account_id").orderBy("since")
    since = col("since")
    until = col("until")
    amount = col("amount")
    closing = zeroifnull("amount")
    steps = sum_per_account(sparse_steps(orders)).withColumns(
        {
            "month_before": when(
                lag(until).over(account_window) == since,
                lag(closing).over(account_window),
            ).otherwise(0),
            "next_since": lead(since).over(account_window),
        }
    )
    subintervals = [
        (
            since,
            since + 1,
            bridge_category(col("opening"), amount),
            bridge_category(col("month_before"), closing),
        ),
        (since + 1, until, bridge_category(amount, amount), lit(bridge.NO_CHANGE)),
        (
            until,
            least(until + 1, "next_since"),
            lit(None),
            bridge_category(closing, lit(0)),
        ),
    ]
    category_cols = ["sparse_category", "dense_category"]
    split_steps = steps.select(
        stack(lit(len(subintervals)), *chain(*subintervals)).alias(
            "since", "until", *category_cols
        )
    ).filter(since < until)
    account_counts = totals_per_period(
        split_steps, category_cols, {"accounts": lit(1)}, "month"
    )
    return account_counts.select(
        month_end("month").alias("month_end"), *category_cols, "accounts"
    )


def build_analysis_frames(steps: DataFrame) -> dict[str, DataFrame]:
    return {
        "arr_monthly_snapshot": build_snapshot(steps),
        "arr_bop_eop": compute_movements(steps),
        "arr_bridge": sparse_bridge(steps),
    }


def write_analysis_tables(
    warehouse: Warehouse, orders: DataFrame, partition_by_month: bool = False
) -> dict[str, DataFrame]:
    """Overwrite the snapshot, movement and bridge tables using a single scan of the orders.

    ``partition_by_month`` partitions them by month end, which is worthwhile once each month has
    enough data to avoid small files.
    """
    results = build_analysis_frames(materialize(sparse_steps(orders), "steps"))
    partition_by = "month_end" if partition_by_month else None
    writes = [
        partial(warehouse.table(name).replace, df, partition_by=partition_by)
        for name, df in results.items()
    ]
    return dict(zip(results, run_concurrently(warehouse.spark, *writes)))


def register_views(orders: DataFrame) -> None:
    """Register the snapshot, movements and bridge as Spark SQL temp views, without persisting them."""
    for name, df in build_analysis_frames(sparse_steps(orders)).items():
        df.createOrReplaceTempView(name)


def build_waterfall(orders: DataFrame) -> DataFrame:
    """Aggregate the dense bridge by month, so that opening plus the five change categories equals closing."""
    opening = col("opening")
    closing = col("amount")
    category = col("category")
    split_steps = split_first_month(dense_steps(orders, ["account_id"]))
    categorised = split_steps.withColumn("category", bridge_category(opening, closing))
    measures = {"opening": opening, "amount": closing, "accounts": lit(1)}

    def sum_for_category(value: Column, label: str) -> Column:
        return sum_or_zero(when(category == label, value))

    return (
        totals_per_period(categorised, ["category"], measures, "month")
        .groupBy(month_end("month").alias("month_end"))
        .agg(
            monthly_amount(F.sum(opening)).alias("opening"),
            *(
                monthly_amount(sum_for_category(closing - opening, label)).alias(name)
                for name, label in WATERFALL_CHANGES.items()
            ),
            monthly_amount(F.sum(closing)).alias("closing"),
            sum_for_category(col("accounts"), bridge.NEW).alias("new_accounts"),
            sum_for_category(col("accounts"), bridge.LOST).alias("lost_accounts"),
        )
    )


def bridge_by_segment(
    orders: DataFrame, customers: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate the dense bridge of paying accounts by customer type and region."""
    # The join is cheap: steps are already partitioned by account, with few rows per account.
    with_customer = dense_steps(orders.filter(has_account()), ["account_id"]).join(
        customers.select(
            col("customer_id").alias("account_id"), "country_id", "cust_type_id"
        ),
        "account_id",
        "left",
    )
    with_region = look_up(
        with_customer, countries.select("country_id", "region_id"), "country_id"
    )
    opening = col("opening")
    closing = col("amount")
    split_steps = (
        split_first_month(with_region)
        .filter((opening > 0) | (closing > 0))
        .withColumn("bridge_category", bridge_category(opening, closing))
    )
    segment_cols = ["cust_type_id", "region_id", "bridge_category"]
    return totals_per_period(
        split_steps,
        segment_cols,
        {"accounts": lit(1), "change": closing - opening},
        "month",
    ).select(
        month_end("month").alias("month_end"),
        *segment_cols,
        "accounts",
        monthly_amount("change").alias("arr_change"),
    )


def movements_by_product(orders: DataFrame) -> DataFrame:
    """Break down each product's monthly revenue change by subscription movement type.

    A subscription is active while its amount is positive, so its first movement falls in the month
    it first becomes active. The same applies to an account.
    """
    terms = month_intervals(orders.filter(has_account()))
    changes = compute_net_changes(
        terms, SUBSCRIPTION, {"amount": col("contract_amount")}, many_keys=True
    )
    month = col("since")
    before = col("before")
    after = col("after")
    # All windows reuse one shuffle by account. An account has at most one row per product and month.
    movements = (
        accumulate_changes(
            repartition_by_size(changes, "account_id"), SUBSCRIPTION, ["amount"]
        )
        .withColumn("after", greatest("amount", lit(0)))
        .withColumn(
            "before",
            lag(after, 1, 0).over(Window.partitionBy(SUBSCRIPTION).orderBy(month)),
        )
        .filter(before != after)
    )
    movement_type = (
        when(after == 0, "lapse")
        .when(before > 0, when(after > before, "upsell").otherwise("downsell"))
        .when(month > F.min(month).over(Window.partitionBy(SUBSCRIPTION)), "recapture")
        .when(month > F.min(month).over(Window.partitionBy("account_id")), "cross_sell")
        .otherwise("new_logo")
    )
    return (
        movements.withColumn("movement", movement_type)
        .groupBy(month_end(month).alias("month_end"), "product_id", "movement")
        .agg(
            count("*").alias("subscriptions"),
            monthly_amount(F.sum(after - before)).alias("arr_change"),
        )
    )


def reconcile_sparse_bridge(orders: DataFrame) -> DataFrame:
    """Reconcile each month's opening balance in the sparse bridge with the previous month's closing.

    They differ because the sparse bridge drops lapsed subscriptions and opens reactivated ones with
    their stale pre-lapse value.
    """
    subscription_window = Window.partitionBy(SUBSCRIPTION).orderBy("since")
    since = col("since")
    until = col("until")
    month = col("month")
    amount = col("amount")
    interval_totals = (
        sparse_steps(orders)
        .withColumns(
            {
                "returns": ~since.eqNullSafe(lag(until).over(subscription_window)),
                "lapses": ~until.eqNullSafe(lead(since).over(subscription_window)),
            }
        )
        .groupBy(since, until, "returns", "lapses")
        .agg(F.sum(amount).alias("amount"), F.sum("opening").alias("opening"))
    )
    amounts = {
        "bop_total": when(month == since, col("opening")).when(month < until, amount),
        "previous_eop_total": when(month > since, amount),
        "dropped_value": when(col("lapses") & (month == until), amount),
        "stale_value": when(col("returns") & (month == since), col("opening")),
    }
    return (
        interval_totals.withColumn("month", explode_periods(until + 1))
        .groupBy(month)
        .agg(
            bool_or(month < until).alias("runs"),
            *(zeroifnull(F.sum(expr)).alias(name) for name, expr in amounts.items()),
        )
        .filter("runs")
        .select(
            month_end(month).alias("month_end"),
            *(monthly_amount(name).alias(name) for name in amounts),
            (col("bop_total") == col("previous_eop_total")).alias("balanced"),
        )
    )
