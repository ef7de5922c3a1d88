"""Summarize the order book's closed months, so that a run reads only the summary and newer orders.

A run only needs to know that a subscription has expired orders and when the last one ended, so they
are compacted into one row. Active and future terms keep their dates and seats.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from termbook.cluster.scratch import materialize
from termbook.functions.dates import month_number_of
from termbook.functions.terms import SUBSCRIPTION
from termbook.plans.booking.batch import get_last_contract_id
from termbook.sources.order_book import OrderBook, folders_added_since, make_bookmark
from termbook.sources.tables import Table

SUMMARY_SCHEMA = (
    "account_id bigint, product_id bigint, start_date date, end_date date, quantity bigint, "
    "contract_date date, contract_id bigint"
)


class _SummaryLineage(NamedTuple):
    """Lineage stored in the summary's write label. ``folders`` is a bookmark of the source folders before ``month``."""

    month: int
    folders: str
    last_id: int

    @classmethod
    def of(cls, table: Table) -> _SummaryLineage | None:
        if not (last_write := table.last_write()):
            return None
        month, bookmark, last_id = last_write.label.split("_")
        return cls(int(month), bookmark, int(last_id))


def compact_orders(orders: DataFrame, cutoff_date: date) -> DataFrame:
    """Compact ``orders`` into rows that produce the same batch for any run date on or after ``cutoff_date``."""
    start = col("start_date")
    end = col("end_date")
    is_open = (end >= cutoff_date) | (start >= cutoff_date)
    max_aggs = (
        F.max(name).alias(name) for name in ("end_date", "contract_date", "contract_id")
    )
    open_term_key = when(is_open, start).alias("start_date"), when(is_open, end).alias(
        "_end"
    )
    return (
        orders.groupBy(*SUBSCRIPTION, *open_term_key)
        .agg(F.sum("quantity").alias("quantity"), *max_aggs)
        .drop("_end")
    )


def load_history_before(book: OrderBook, run_date: date) -> tuple[DataFrame, int]:
    """Return the compacted order history before ``run_date`` and the maximum contract id of all other dates.

    The summary is updated incrementally as months close. It is rebuilt only if a month it covers was rewritten.
    """
    summary_table = Table(book.spark, f"{book.path}/summary", SUMMARY_SCHEMA)
    folders = book.folders()
    month = month_number_of(run_date)
    lineage, added_folders = _SummaryLineage.of(summary_table), None
    if lineage and lineage.month <= month:
        added_folders = folders_added_since(
            lineage.folders,
            [folder for folder in folders if folder.partition < lineage.month],
        )
    closed_folders = [folder for folder in folders if folder.partition < month]

    if added_folders is None or lineage.month < month:
        if added_folders is None:
            source = book.read_folders(closed_folders)
        else:
            new_orders = book.read_folders(
                [
                    *added_folders,
                    *(
                        folder
                        for folder in closed_folders
                        if folder.partition >= lineage.month
                    ),
                ]
            )
            source = new_orders.unionByName(
                summary_table.read(), allowMissingColumns=True
            )
        compacted = materialize(
            compact_orders(source, run_date.replace(day=1)), "summary"
        )
        lineage, added_folders = (
            _SummaryLineage(
                month, make_bookmark(closed_folders), get_last_contract_id(compacted)
            ),
            [],
        )
        summary_table.replace(compacted, "_".join(map(str, lineage)))

    contract_date = col("contract_date")
    recent_orders = book.read_folders(
        [*added_folders, *(folder for folder in folders if folder.partition >= month)]
    )
    last_id = get_last_contract_id(
        recent_orders.filter(contract_date != run_date),
        lineage.last_id if closed_folders else None,
    )
    return (
        recent_orders.filter(contract_date < run_date).unionByName(
            summary_table.read(), allowMissingColumns=True
        ),
        last_id,
    )
