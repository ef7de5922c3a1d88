"""The stored orders table."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termbook.functions.dates import month_number_of
from termbook.sources import schemas
from termbook.sources.partitioned import (
    PartitionFolder,
    PartitionedTable,
    month_partition,
)


class OrderBook(PartitionedTable):
    """Orders partitioned by booking month. Replacing or deleting run dates rewrites only the affected partitions."""

    def __init__(
        self, spark: SparkSession, path: str, expire_own: bool = False
    ) -> None:
        super().__init__(
            spark,
            path,
            schemas.ORDERS_SCHEMA,
            month_partition("contract_date"),
            expire_own,
        )

    def read_batches(self, run_dates: Collection[date]) -> DataFrame:
        """Read the orders booked on ``run_dates``."""
        return self.read(set(map(month_number_of, run_dates))).filter(
            col("contract_date").isin(*run_dates)
        )

    def replace_day(self, batch: DataFrame, run_date: date) -> None:
        """Overwrite the orders for ``run_date`` with ``batch``, whose rows must all have that date."""
        partitions = [month_number_of(run_date)]
        self.replace_partitions(
            partitions,
            batch,
            unchanged=self.read(partitions).filter(col("contract_date") != run_date),
        )

    def discard_after(self, cutoff_date: date) -> None:
        """Delete all orders with a contract date after ``cutoff_date``."""
        is_retained = col("contract_date") <= cutoff_date
        cutoff_month = month_number_of(cutoff_date)
        partitions = {
            folder.partition
            for folder in self.folders()
            if folder.partition >= cutoff_month
        }
        if not self.read(partitions).filter(~is_retained).isEmpty():
            self.replace_partitions(
                partitions,
                self.read(()),
                unchanged=self.read([cutoff_month]).filter(is_retained),
            )


def make_bookmark(folders: Sequence[PartitionFolder]) -> str:
    """Return a short fingerprint of ``folders``, used to label the data derived from them."""
    digest = hashlib.sha256(
        " ".join(folder.name for folder in sorted(folders)).encode()
    ).hexdigest()[:16]
    return f"{max((folder.write_number for folder in folders), default=0)}x{digest}"


def folders_added_since(
    bookmark: str, folders: Sequence[PartitionFolder]
) -> list[PartitionFolder] | None:
    """Return the ``folders`` written after ``bookmark``, or None if any folder it covers has been replaced."""
    write_number, _, _ = bookmark.partition("x")
    added = [
        folder
        for folder in folders
        if write_number.isdigit() and folder.write_number > int(write_number)
    ]
    return (
        added if make_bookmark(sorted(set(folders) - set(added))) == bookmark else None
    )
