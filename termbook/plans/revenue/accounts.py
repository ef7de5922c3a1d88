"""Account-level revenue metrics: retention, cohorts, top movers and concentration.

Orders without an account are excluded. ``last_closed`` is the last month end to report.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from termbook.functions.dates import month_end, month_number_of
from termbook.functions.money import monthly_amount, ratio
from termbook.functions.terms import has_account
from termbook.operators.intervals import (
    accumulate_changes,
    explode_periods,
    compute_net_changes,
    totals_per_period,
)
from termbook.operators.orders import month_intervals, paying_accounts
from termbook.operators.ranking import running_totals
from termbook.plans.revenue.steps import dense_steps

RETENTION_MONTHS = 12


def _account_changes(orders: DataFrame, last_closed: date) -> DataFrame:
    terms = month_intervals(orders.filter(has_account()), last_closed)
    return compute_net_changes(
        terms, ["account_id"], {"change": col("contract_amount")}, many_keys=True
    )


def compute_retention(orders: DataFrame, last_closed: date) -> DataFrame:
    """Compute net, gross and logo retention for accounts that were paying twelve months before each month end.

    Each account change is copied into a second measure, offset by twelve months. A single window
    then yields both the current and prior-year amounts, which avoids a self-join.
    """
    change = col("change")
    is_lagged = col("delay") > 0
    changes_with_lag = (
        _account_changes(orders, last_closed)
        .repartition("account_id")
        .withColumn("delay", explode(lit([0, RETENTION_MONTHS])))
        .select(
            "account_id",
            (col("since") + col("delay")).alias("since"),
            when(is_lagged, 0).otherwise(change).alias("current"),
            when(is_lagged, change).otherwise(0).alias("earlier"),
        )
    )
    prior_amount = col("earlier")
    current_amount = greatest("current", lit(0))
    retention_base = (
        accumulate_changes(changes_with_lag, ["account_id"], ["current", "earlier"])
        .withColumn("until", least("until", lit(month_number_of(last_closed) + 1)))
        .filter((prior_amount > 0) & (col("since") < col("until")))
    )
    measures = {
        "base_accounts": lit(1),
        "base": prior_amount,
        "net": current_amount,
        "gross": least(current_amount, prior_amount),
        "kept_accounts": (current_amount > 0).cast("int"),
    }
    return totals_per_period(retention_base, [], measures, "month").select(
        month_end("month").alias("month_end"),
        "base_accounts",
        monthly_amount("base").alias("base_arr"),
        ratio("net", "base").alias("net_retention"),
        ratio("gross", "base").alias("gross_retention"),
        ratio("kept_accounts", "base_accounts").alias("logo_retention"),
    )


def build_cohorts(orders: DataFrame, last_closed: date) -> DataFrame:
    """Group accounts into cohorts by first paying month and compute each cohort's monthly retention."""
    paying_steps = (
        dense_steps(orders.filter(has_account()), ["account_id"], last_closed)
        .filter(col("amount") > 0)
        .withColumn("cohort", F.min("since").over(Window.partitionBy("account_id")))
    )
    cohort_window = Window.partitionBy("cohort").orderBy("since")
    changes = compute_net_changes(
        paying_steps, ["cohort"], {"accounts": lit(1), "amount": col("amount")}
    )
    cohort_months = (
        accumulate_changes(changes, ["cohort"], ["accounts", "amount"])
        .withColumns(
            {
                "until": coalesce("until", lit(month_number_of(last_closed) + 1)),
                "first_accounts": first("accounts").over(cohort_window),
                "first_amount": first("amount").over(cohort_window),
            }
        )
        .filter(col("since") < col("until"))
        .withColumn("month", explode_periods())
    )
    return cohort_months.select(
        month_end("cohort").alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        col("first_accounts").alias("cohort_accounts"),
        col("accounts").alias("paying_accounts"),
        monthly_amount("amount").alias("monthly_arr"),
        ratio("accounts", "first_accounts").alias("account_share"),
        ratio("amount", "first_amount").alias("arr_share"),
    )


def top_movers(
    orders: DataFrame, customers: DataFrame, last_closed: date, top_n: int
) -> DataFrame:
    """Return the ``top_n`` largest gains and losses for each month.

    Spark optimizes the rank filter into a per-task top-k, so only a few rows per month reach the
    window.
    """
    change = col("change")
    rank_window = Window.partitionBy("since", "direction").orderBy(
        F.abs(change).desc(), "account_id"
    )
    movers = (
        _account_changes(orders, last_closed)
        .filter((col("since") <= month_number_of(last_closed)) & (change != 0))
        .withColumn("direction", when(change > 0, "gain").otherwise("loss"))
        .withColumn("mover_rank", row_number().over(rank_window))
        .filter(col("mover_rank") <= top_n)
    )
    return movers.join(
        customers, col("account_id") == col("customer_id"), "left"
    ).select(
        month_end("since").alias("month_end"),
        "direction",
        "mover_rank",
        "account_id",
        "customer_name",
        monthly_amount(change).alias("arr_change"),
    )


def compute_concentration(orders: DataFrame, last_closed: date) -> DataFrame:
    """Rank paying accounts by descending revenue, with their individual and cumulative revenue shares."""
    ranked = running_totals(
        paying_accounts(orders, last_closed),
        [desc("amount"), asc("account_id")],
        {"arr_rank": lit(1), "cumulative": col("amount")},
    )
    return ranked.select(
        "account_id",
        monthly_amount("amount").alias("monthly_arr"),
        "arr_rank",
        ratio("amount", "cumulative_overall").alias("arr_share"),
        ratio("cumulative", "cumulative_overall").alias("cumulative_share"),
    )
