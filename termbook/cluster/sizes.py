"""Size-based broadcast hints and repartitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024

# With a few id and date columns, this many rows produce a hash table of tens of megabytes.
BROADCAST_LIMIT_ROWS = 500_000

# This much Parquet holds about 400,000 orders, which expand 10 to 50 times when grouped or sorted.
TASK_SOURCE_BYTES = 4 * 1024 * 1024

_UNKNOWN_BYTES = 2**63 - 1


def source_bytes(rows: DataFrame) -> int:
    """Return the total stored size of the source tables of ``rows``. Unknown sizes are treated as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if its source files are small; otherwise return it unchanged.

    Spark's own estimate multiplies sizes at every join, so it won't auto-broadcast lookups built from several tiny
    tables. Use this for manually maintained lookups, and ``broadcast_if_few_rows`` for data that grows with orders.
    """
    return (
        broadcast(lookup) if source_bytes(lookup) <= BROADCAST_LIMIT_BYTES else lookup
    )


def is_within_broadcast_limit(count: int) -> bool:
    return count <= BROADCAST_LIMIT_ROWS


def broadcast_if_few_rows(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Hint a broadcast join for a narrow DataFrame within the row limit, and a sort-merge join otherwise.

    Triggers a count unless ``count`` is given. Keys compress so well that a file size threshold, which Spark
    also uses, would allow millions of them to be broadcast.
    """
    return (
        broadcast(rows)
        if is_within_broadcast_limit(rows.count() if count is None else count)
        else rows.hint("merge")
    )


def _estimate_num_partitions(rows: DataFrame) -> int | None:
    """Estimate one partition per ``TASK_SOURCE_BYTES`` of source data.

    Returns None if the default parallelism is sufficient or the size is unknown.
    """
    size_bytes = source_bytes(rows)
    num_partitions = size_bytes // TASK_SOURCE_BYTES + 1
    return (
        num_partitions
        if size_bytes < _UNKNOWN_BYTES
        and num_partitions > rows.sparkSession.sparkContext.defaultParallelism
        else None
    )


def repartition_by_size(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input to keep partition sizes stable.

    Adaptive query execution sizes partitions by compressed bytes and would assign millions of narrow rows per task.
    """
    num_partitions = _estimate_num_partitions(rows)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def repartition_if_large(
    rows: DataFrame, *keys: Column | str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a large input by size before an aggregation or window on ``keys``, which reuses the partitioning.

    Intended for keys with few rows each, where map-side aggregation saves almost nothing but holds a whole file
    split in a hash table. Don't use it for low-cardinality keys, since all rows of a key go through one task.
    If ``sized_like`` is given, its source tables determine the partition count.
    """
    num_partitions = _estimate_num_partitions(
        rows if sized_like is None else sized_like
    )
    return rows.repartition(num_partitions, *keys) if num_partitions else rows
