"""Global row numbers and running totals without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Context, localcontext
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftright, spark_partition_id

from termbook.cluster.scratch import materialize

_SLICES_PER_SHUFFLE_PARTITION = 8
_DECIMAL_DIGITS = 38


def _slice_offsets(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Return, for each ``_slice``, the totals of all preceding slices and the grand totals.

    The slice count scales with the number of shuffle partitions, not the data size, so the per-slice
    sums are safe to collect to the driver.
    """
    per_slice = df.groupBy("_slice").agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    slice_sums = per_slice.toArrow().sort_by("_slice")
    offsets = {"_slice": slice_sums["_slice"]}
    for name in measures:
        with localcontext(Context(prec=_DECIMAL_DIGITS)):
            *prefix_sums, grand_total = accumulate(
                slice_sums[name].to_pylist(), initial=0
            )
        offsets[f"_before_{name}"] = pa.array(prefix_sums, slice_sums[name].type)
        offsets[f"{name}_overall"] = pa.array(
            [grand_total] * len(prefix_sums), slice_sums[name].type
        )
    return df.sparkSession.createDataFrame(pa.table(offsets))


def _totals_across_slices(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Compute running totals, given a ``_slice`` column that splits the sort order into contiguous ranges.

    Each slice is summed independently, then offset by the totals of the preceding slices.
    """
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumns(
            {
                name: F.sum(value).over(running_window)
                for name, value in measures.items()
            }
        )
        .join(broadcast(_slice_offsets(df, measures)), "_slice")
        .withColumns({name: col(name) + col(f"_before_{name}") for name in measures})
        .drop("_slice", *(f"_before_{name}" for name in measures))
    )


def running_totals(
    df: DataFrame, order_by: Sequence[Column], measures: Mapping[str, Column]
) -> DataFrame:
    """Add a running total for each measure, and its grand total as ``<name>_overall``.

    Measures must be non-null and ``order_by`` must have no ties. A running total of 1 gives a rank.

    Spark picks range partition bounds by sampling, so the slices are materialized before being read
    twice; otherwise the two reads could see different bounds.
    """
    sliced = df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    return _totals_across_slices(materialize(sliced, "ranking"), order_by, measures)


def number_by_hash(df: DataFrame, row_hash: Column, output_col: str) -> DataFrame:
    """Assign row numbers to distinct rows, starting at 1 and ordered by a 64-bit hash.

    The leading bits of the hash give evenly sized slices without sampling. The row numbers don't
    depend on the slice count.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = (num_partitions * _SLICES_PER_SHUFFLE_PARTITION).bit_length()
    hashed = df.withColumn("_hash", row_hash)
    sliced = hashed.withColumn("_slice", shiftright("_hash", 64 - slice_bits))
    return _totals_across_slices(
        sliced, ["_hash", *df.columns], {output_col: lit(1)}
    ).select(*df.columns, output_col)
