"""Key columns and predicates for contract terms.

A *subscription* is identified by an account and a product. A *position* groups the orders of a
subscription that share an end date. A term includes its start date and excludes its end date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff

from termbook.functions.dates import one_year_after

SUBSCRIPTION = ["account_id", "product_id"]
POSITION = [*SUBSCRIPTION, "end_date"]


def has_account() -> Column:
    return col("account_id").isNotNull()


def has_term() -> Column:
    """Check that both term dates are non-null and the term lasts at least a day. Never returns null."""
    start = col("start_date")
    end = col("end_date")
    return start.isNotNull() & end.isNotNull() & (start < end)


def is_traceable() -> Column:
    """Check that the order has the account and valid term needed to place it in a subscription's history."""
    return has_account() & has_term()


def runs_on(day: date) -> Column:
    return (col("start_date") <= day) & (col("end_date") > day)


def term_days() -> Column:
    return datediff("end_date", "start_date")


def is_one_year_term() -> Column:
    return col("end_date") == one_year_after("start_date")
