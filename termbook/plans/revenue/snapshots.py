"""Monthly snapshots and each subscription's beginning-of-period (BOP) and end-of-period (EOP) revenue.

Movements come in two forms. The *sparse* form has rows only for months in which a subscription is
active and takes BOP from the previous active month, so lapses never appear. The *dense* form takes
BOP from the previous calendar month, so lapses appear and reactivations start from zero.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, explode, greatest, sequence

from termbook.functions.dates import month_end, month_number
from termbook.functions.money import monthly_amount
from termbook.functions.terms import SUBSCRIPTION
from termbook.operators.intervals import explode_periods
from termbook.plans.revenue.steps import explode_months


def build_month_end_spine(orders: DataFrame) -> DataFrame:
    """Return every month end from the earliest start to the first month beginning on or after the latest end."""
    first_month = month_number(F.min("start_date"))
    last_month = month_number(date_sub(F.max("end_date"), 1)) + 1
    months = orders.agg(
        sequence(first_month, greatest(first_month, last_month)).alias("months")
    )
    return months.select(explode("months").alias("month")).select(
        month_end("month").alias("month_end")
    )


def monthly_amounts(steps: DataFrame) -> DataFrame:
    """Explode ``sparse_steps`` into one row per subscription and ``month_end``, with the exact ``amount``."""
    months = steps.withColumn("month", explode_periods())
    return months.select(*SUBSCRIPTION, month_end("month").alias("month_end"), "amount")


def build_snapshot(steps: DataFrame) -> DataFrame:
    """Compute recurring revenue per subscription and month end from ``sparse_steps``."""
    revenue_steps = steps.withColumn("amount", monthly_amount("amount"))
    return monthly_amounts(revenue_steps).withColumnRenamed(
        "amount", "monthly_arr_local"
    )


def movement(prefix: str, opening: Column, closing: Column) -> dict[str, Column]:
    """Return columns for EOP, BOP and their exact difference, each converted to monthly revenue."""
    amounts = {"eop": closing, "bop": opening, "chg": closing - opening}
    return {
        f"{prefix}_{name}": monthly_amount(amount) for name, amount in amounts.items()
    }


def compute_movements(steps: DataFrame) -> DataFrame:
    """Compute each subscription's monthly BOP, EOP and change from its sparse or dense steps."""
    return explode_months(steps, SUBSCRIPTION, partial(movement, "arr_local"))
