"""Aggregate and merge calendar intervals.

Every function takes half-open intervals as two integer columns of month or day numbers:
``since`` (inclusive) and ``until`` (exclusive). Raw rows are never joined to a calendar table or
exploded per period. They are pre-aggregated, so the size of a window partition is bounded by
the calendar regardless of how many input rows its key has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    lead,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from termbook.cluster.sizes import repartition_by_size, repartition_if_large


def _sum_by_interval(
    intervals: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    return intervals.groupBy(*keys, "since", "until").agg(
        *(F.sum(v).alias(name) for name, v in measures.items())
    )


def explode_boundaries(
    intervals: DataFrame, keep_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Explode each interval into a start row (``begins``) that adds its measures and an end row that subtracts them."""
    is_start = col("edge") == 0
    deltas = (
        zeroifnull(when(is_start, col(name)).otherwise(-col(name))).alias(name)
        for name in measures
    )
    boundaries = intervals.select(
        *keep_cols,
        *measures,
        posexplode(array("since", "until")).alias("edge", "since"),
    )
    return boundaries.select(*keep_cols, "since", is_start.alias("begins"), *deltas)


def compute_net_changes(
    intervals: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    many_keys: bool = False,
) -> DataFrame:
    """Compute the net change in each key's measures for every period (``since``) where an interval starts or ends.

    Null measures count as zero. Set ``many_keys`` when key cardinality grows with the input, as with accounts.
    """
    changes = explode_boundaries(
        intervals.withColumns(dict(measures)), keys, list(measures)
    )
    if many_keys:
        changes = repartition_if_large(changes, *keys, "since")
    return changes.groupBy(*keys, "since").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def accumulate_changes(
    changes: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Accumulate changes (any number per period) into steps: intervals over which a key's measures are constant.

    ``until`` is null in a key's last step.
    """
    key_window = Window.partitionBy(*keys).orderBy("since")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {name: F.sum(name).over(running_window) for name in measures}
    steps = changes.withColumns(
        {"until": lead("since").over(key_window), **running_totals}
    )
    return steps.filter(~col("since").eqNullSafe(col("until")))


def build_steps(
    intervals: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Sum each key's measures over time, returning one row per interval of constant totals.

    Intended for high-cardinality keys and coarse periods, such as accounts and months: shuffling whole intervals
    moves half as many rows as shuffling their boundaries. For days, accumulate ``compute_net_changes`` instead.
    """
    partitioned_df = repartition_if_large(intervals, *keys, "since", "until")
    interval_totals = repartition_by_size(
        _sum_by_interval(partitioned_df, keys, measures), *keys
    )
    return accumulate_changes(
        explode_boundaries(interval_totals, keys, list(measures)), keys, list(measures)
    )


def explode_periods(until: Column | None = None) -> Column:
    """Explode an interval into one row per period. The interval must be non-empty."""
    return explode(sequence("since", (col("until") if until is None else until) - 1))


def totals_per_period(
    intervals: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    period_col: str,
) -> DataFrame:
    """Sum the measures for each key and each period that one of its intervals covers.

    Intended for low-cardinality keys, such as products: identical intervals are pre-aggregated,
    so the number of rows to explode doesn't grow with the input.
    """
    exploded_df = _sum_by_interval(intervals, keys, measures).withColumn(
        period_col, explode_periods()
    )
    return exploded_df.groupBy(*keys, period_col).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def longest_interval_per_start(
    intervals: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Keep the longest interval per key and start period. The result covers the same periods as the input."""
    return intervals.groupBy(*keys, "since").agg(F.max("until").alias("until"), *aggs)


def _max_previous_end(keys: Sequence[str]) -> Column:
    """Return the maximum ``until`` over the key's preceding intervals."""
    return F.max("until").over(
        Window.partitionBy(*keys)
        .orderBy("since")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def trim_overlaps(longest_intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim the output of ``longest_interval_per_start`` so that no intervals overlap within a key.

    Counting these intervals gives exact distinct counts of keys per period.
    """
    trimmed_df = longest_intervals.select(
        *keys, greatest("since", _max_previous_end(keys)).alias("since"), "until"
    )
    return trimmed_df.filter(col("since") < col("until"))


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals (gaps and islands), numbering the results in ``span_no``.

    ``aggs`` must be additive across intervals with different start periods.
    """
    aggs = aggs or {}
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("since")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_span_start = col("reach").isNull() | (col("reach") < col("since"))
    return (
        longest_interval_per_start(
            intervals, keys, *(expr.alias(name) for name, expr in aggs.items())
        )
        .withColumn("reach", _max_previous_end(keys))
        .withColumn("span_no", count_if(is_span_start).over(running_window).cast("int"))
        .groupBy(*keys, "span_no")
        .agg(
            F.min("since").alias("since"),
            F.max("until").alias("until"),
            *(F.sum(n).alias(n) for n in aggs),
        )
    )
