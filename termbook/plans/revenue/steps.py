"""Revenue as a step function over months, the base representation for the other revenue modules.

A step covers the months ``[since, until)`` with a constant, exact ``amount``. The opening balance
is ``opening`` in its first month and the step's own amount in every later month.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lag, lit, when, zeroifnull

from termbook.cluster.sizes import repartition_by_size
from termbook.functions.dates import month_end
from termbook.functions.terms import SUBSCRIPTION
from termbook.operators.intervals import (
    accumulate_changes,
    explode_periods,
    explode_boundaries,
    build_steps,
)
from termbook.operators.orders import month_intervals


def _previous_amount(keys: Sequence[str]) -> Column:
    return lag("amount", 1, 0).over(Window.partitionBy(*keys).orderBy("since"))


def _non_null_indicator(col_name: str) -> Column:
    return isnotnull(col_name).cast("int")


def order_measures() -> dict[str, Column]:
    """Return an active order's additive measures. ``priced_rows`` distinguishes a zero sum from all-null amounts."""
    return {
        "amount": col("contract_amount"),
        "order_rows": lit(1),
        "priced_rows": _non_null_indicator("contract_amount"),
    }


def dense_steps(
    orders: DataFrame, keys: Sequence[str], through: date | None = None
) -> DataFrame:
    """Build steps per key, split at every term boundary, with the previous month's amount as ``opening``.

    ``order_rows`` counts the active orders and ``priced_rows`` those with a non-null amount; null amounts
    contribute nothing. A step with no orders marks a lapse and is truncated to one month.
    """
    measures = order_measures()
    return build_steps(month_intervals(orders, through), keys, measures).select(
        *keys,
        "since",
        when(col("order_rows") > 0, col("until"))
        .otherwise(col("since") + 1)
        .alias("until"),
        *measures,
        _previous_amount(keys).alias("opening"),
    )


def sparse_steps(orders: DataFrame, through: date | None = None) -> DataFrame:
    """Return the steps in which a subscription has active orders. ``amount`` is null if all their amounts are.

    ``opening`` is the amount of the subscription's previous active step, regardless of gaps, or 0 for the first.
    """
    active_steps = dense_steps(orders, SUBSCRIPTION, through).filter(
        col("order_rows") > 0
    )
    amount = when(col("priced_rows") > 0, col("amount")).alias("amount")
    return active_steps.select(*SUBSCRIPTION, "since", "until", amount).withColumn(
        "opening", _previous_amount(SUBSCRIPTION)
    )


def sum_per_account(subscription_steps: DataFrame) -> DataFrame:
    """Aggregate ``sparse_steps`` by account. Sums ignore nulls, and are null if every input is null.

    An account's opening balance is its amount minus the deltas of the steps that start in that month.
    An account has at most one step per product and month, so all of its steps fit in one task.
    """
    measures = {
        "amount": col("amount"),
        "known": _non_null_indicator("amount"),
        "running": lit(1),
    }
    deltas = {
        "amount_jump": zeroifnull("amount") - zeroifnull("opening"),
        "known_jump": _non_null_indicator("amount") - _non_null_indicator("opening"),
    }
    by_account = repartition_by_size(subscription_steps, "account_id")
    changes = (
        explode_boundaries(
            by_account.withColumns(measures | deltas),
            ["account_id", *deltas],
            list(measures),
        )
        .groupBy("account_id", "since")
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            *(
                F.sum(when(col("begins"), col(name)).otherwise(0)).alias(name)
                for name in deltas
            ),
        )
    )
    amount = col("amount")
    non_null_count = col("known")
    return (
        accumulate_changes(changes, ["account_id"], list(measures))
        .filter(col("running") > 0)
        .select(
            "account_id",
            "since",
            "until",
            when(non_null_count > 0, amount).alias("amount"),
            when(non_null_count > col("known_jump"), amount - col("amount_jump")).alias(
                "opening"
            ),
        )
    )


def split_first_month(steps: DataFrame) -> DataFrame:
    """Split each step into its first month and the remainder, so ``opening`` is constant within each segment."""
    since, until = col("since"), col("until")
    is_first = col("piece") == 0
    segments = steps.withColumn("piece", explode(lit([0, 1]))).withColumns(
        {
            "since": since + col("piece"),
            "until": when(is_first, since + 1).otherwise(until),
            "opening": when(is_first, col("opening")).otherwise(col("amount")),
        }
    )
    return segments.filter(since < until)


def explode_months(
    steps: DataFrame,
    keys: Sequence[str],
    build_metrics: Callable[[Column, Column], dict[str, Column]],
) -> DataFrame:
    """Explode each step into one row per ``month_end``, with the columns from ``build_metrics(opening, closing)``.

    Only a step's first month needs exact arithmetic, which is evaluated before the explode.
    """
    constant_amount = col("amount").cast("double")
    first_metrics = build_metrics(col("opening"), col("amount"))
    later_metrics = build_metrics(constant_amount, constant_amount)
    with_metrics = steps.withColumns(
        later_metrics
        | {f"first_{name}": value for name, value in first_metrics.items()}
    )
    is_first = col("month") == col("since")
    return with_metrics.withColumn("month", explode_periods()).select(
        *keys,
        month_end("month").alias("month_end"),
        *(
            when(is_first, col(f"first_{name}")).otherwise(col(name)).alias(name)
            for name in later_metrics
        ),
    )
