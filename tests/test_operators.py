"""Tests for the shared operators against brute-force results, above and below their size thresholds."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from termbook.cluster import sizes
from termbook.cluster.scratch import materialize
from termbook.operators import intervals, joins, ranking
from tests.support.compare import sort_rows, collect_sorted
from tests.support.data import create_df
from tests.support.plans import get_executed_plan

_random = Random(1)
INTERVALS = [
    (
        _random.choice([None, 1, 1, 2, 3]),
        since,
        since + _random.randint(1, 4),
        _random.choice([None, -2, 1, 5]),
    )
    for since in _random.choices(range(-20, 20), k=80)
]
COVERED_PERIODS = {
    (key, period)
    for key, since, until, _ in INTERVALS
    for period in range(since, until)
}


@pytest.fixture
def spans(spark):
    return create_df(spark, INTERVALS, "key int, since int, until int, value int")


def compute_expected_period_totals():
    totals = Counter()
    for key, since, until, value in INTERVALS:
        totals.update({(key, period): value or 0 for period in range(since, until)})
    return sort_rows(
        (*group_key, total) for group_key, total in totals.items() if total
    )


def test_steps_match_expected_period_totals(spans):
    measures = {"total": col("value")}
    steps_from_changes = intervals.accumulate_changes(
        intervals.compute_net_changes(spans, ["key"], measures), ["key"], ["total"]
    )
    for steps in (intervals.build_steps(spans, ["key"], measures), steps_from_changes):
        assert (
            collect_sorted(
                steps.filter("total != 0").select(
                    "key", intervals.explode_periods(), "total"
                )
            )
            == compute_expected_period_totals()
        )


def test_totals_per_period(spans):
    totals = intervals.totals_per_period(
        spans, ["key"], {"total": col("value")}, "period"
    )
    assert (
        collect_sorted(totals.filter("total != 0")) == compute_expected_period_totals()
    )


def test_trim_overlaps_covers_each_period_once(spans):
    trimmed = intervals.trim_overlaps(
        intervals.longest_interval_per_start(spans, ["key"]), ["key"]
    )
    assert collect_sorted(
        trimmed.select("key", intervals.explode_periods())
    ) == sort_rows(COVERED_PERIODS)


def test_merged_intervals_begin_exactly_after_gaps(spans):
    merged = intervals.merge_intervals(spans, ["key"])
    assert collect_sorted(
        merged.select("key", intervals.explode_periods())
    ) == sort_rows(COVERED_PERIODS)
    assert collect_sorted(merged, "key", "since") == sort_rows(
        (key, period)
        for key, period in COVERED_PERIODS
        if (key, period - 1) not in COVERED_PERIODS
    )


def test_join_ranges_matches_every_range_containing_value(spark):
    ranges = [(-9, 0), (1, 30), (30, 31), (40, 2**31 - 1), (9, 3), (5, None)]
    values = [-10, -1, 0, 1, 16, 30, 32, 2**31 - 1]
    values_df = create_df(spark, zip([*values, None]), "value int")
    ranges_df = create_df(spark, ranges, "low int, high int")
    joined = joins.join_ranges(
        values_df, ranges_df, col("value"), col("low"), col("high"), joins.magnitude_bin
    )
    matches_by_value = {
        value: [
            low for low, high in ranges if high is not None and low <= value <= high
        ]
        for value in values
    }
    expected = [
        (value, low) for value in values for low in matches_by_value[value] or [None]
    ]
    assert collect_sorted(joined, "value", "low") == sort_rows(
        [*expected, (None, None)]
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
@pytest.mark.parametrize(
    "wanted", [[(1, 1), (1, 1), (None, 3), (3, None)], [(None, None)], []]
)
def test_filter_by_keys_keeps_matching_rows(
    spark, monkeypatch, broadcast_limit, wanted
):
    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_ROWS", broadcast_limit)
    rows = [(a, b) for a in (None, 1, 2, 3, 4) for b in (None, 1, 2, 3)] * 2
    matched = joins.filter_by_keys(
        create_df(spark, rows, "a int, b int"),
        create_df(spark, wanted, "a int, b int"),
        ["a", "b"],
    )
    assert collect_sorted(matched) == sort_rows(row for row in rows if row in wanted)


def test_running_totals_continue_across_partitions(spark, settings_of_session):
    settings_of_session({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    totals = ranking.running_totals(
        spark.range(5000), [desc("id")], {"rank": lit(1), "sum": col("id")}
    )
    descending_ids = range(4999, -1, -1)
    assert collect_sorted(totals, "rank", "id", "sum") == list(
        zip(range(1, 5001), descending_ids, accumulate(descending_ids))
    )
    assert collect_sorted(totals.select("sum_overall").distinct()) == [
        (sum(descending_ids),)
    ]


@pytest.mark.parametrize("partitions", [1, 3, 64])
def test_row_numbers_follow_hash_order_for_any_partition_count(
    spark, settings_of_session, partitions
):
    settings_of_session({"spark.sql.shuffle.partitions": partitions})
    df = spark.range(3000)
    hash_with_ties = xxhash64(col("id") % 1000)
    expected = [
        (row_number, id_)
        for row_number, (_, id_) in enumerate(
            collect_sorted(df.select(hash_with_ties, "id")), 1
        )
    ]
    assert (
        collect_sorted(
            ranking.number_by_hash(df, hash_with_ties, "place"), "place", "id"
        )
        == expected
    )


def test_only_small_tables_are_broadcast(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**9).filter("id < 10")
    assert (
        sizes.broadcast_if_small(large_df) is large_df
        and sizes.broadcast_if_small(small_df) is not small_df
    )


def test_large_key_set_is_not_broadcast_despite_small_compressed_size(spark):
    keys = materialize(
        spark.range(4_000_000).select((col("id") % 100).alias("id")), "keys"
    )
    assert sizes.source_bytes(keys) < sizes.BROADCAST_LIMIT_BYTES
    assert "Broadcast" not in get_executed_plan(
        spark.range(10**9).join(sizes.broadcast_if_few_rows(keys), "id", "left_anti")
    )
    assert "Broadcast" in get_executed_plan(
        spark.range(10**9).join(
            sizes.broadcast_if_few_rows(keys.limit(9)), "id", "left_anti"
        )
    )


def test_cross_join_chunked_returns_all_pairs_in_bounded_chunks(spark, monkeypatch):
    monkeypatch.setattr(joins, "LIST_CHUNK_ROWS", 10)
    chunked = joins.cross_join_chunked(
        spark.range(3).toDF("row"), spark.range(200), "id", "entries"
    )
    assert collect_sorted(chunked.select("row", explode("entries"))) == [
        (row, n) for row in range(3) for n in range(200)
    ]
    assert chunked.agg(F.max(size("entries"))).first()[0] < 30


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, settings_of_session
):
    settings_of_session(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    id_col = col("id")
    skewed_df = spark.range(9000).withColumn(
        "key", when(id_col % 3 == 0, 0).when(id_col % 100 > 0, id_col)
    )
    lookup_df = spark.range(0, 9000, 2).select(
        id_col.alias("key"), (-id_col).alias("fact")
    )
    salted_df = joins.join_salted(
        skewed_df,
        lookup_df,
        ["key"],
        joins.is_hot_key(skewed_df, ["key"]),
        "id",
        "left",
    )
    rows_with_partition_id = collect_sorted(
        salted_df.withColumn("task", spark_partition_id())
    )
    assert [row[:-1] for row in rows_with_partition_id] == collect_sorted(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert max(Counter(row[-1] for row in rows_with_partition_id).values()) < 9000 / 5
