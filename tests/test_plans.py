"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from termbook.catalog import QUERIES, load_reference_sql
from termbook.cluster import sizes
from termbook.operators import joins
from termbook.plans.lifecycle.kinds import with_order_kind
from termbook.plans.maintenance.housekeeping import remove_duplicates
from tests.support.compare import assert_matches_sql, collect_sorted
from tests.support.data import make_order, create_orders_df
from tests.support.plans import get_ancestor_nodes, get_executed_plan, recorded_writes

DATA_DIR_QUERIES = sorted(
    QUERIES.keys()
    - {
        "order_file_append",
        "position_file_merge",
        "list_install",
        "snapshot_file_merge",
    }
)
BOOKING_QUERIES = [
    "daily_order_run",
    "order_catch_up_run",
    "order_batch_preview",
    "order_backdated_rerun",
]


@pytest.fixture(autouse=True)
def plan_settings(settings_of_session):
    """Allow only explicit broadcasts, and avoid truncating paths and filters in plan output."""
    settings_of_session(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Lower the size thresholds to force the jobs onto their large-table code paths."""
    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_ROWS", -1)
    monkeypatch.setattr(joins, "LIST_CHUNK_ROWS", 2)


@pytest.mark.parametrize("name", DATA_DIR_QUERIES)
def test_large_table_plans_are_correct_and_avoid_nested_loop_joins(
    spark, awkward, request, name
):
    with recorded_writes() as plans:
        broadcast_result = (
            collect_sorted(QUERIES[name](spark, awkward))
            if name in BOOKING_QUERIES
            else None
        )
        request.getfixturevalue("nothing_is_small")
        result_df = QUERIES[name](spark, awkward)
    for plan in [*plans, get_executed_plan(result_df)]:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Coalesce 1", plan
        )
    if sql := load_reference_sql(QUERIES[name]):
        assert_matches_sql(result_df, sql, awkward)
    assert broadcast_result is None or broadcast_result == collect_sorted(result_df)


def test_remove_duplicates_splits_skewed_partitions(
    spark, warehouse, settings_of_session, nothing_is_small
):
    settings_of_session(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    contract_id = explode(sequence(lit(0), lit(149_999)))
    duplicates_df = (
        create_orders_df(spark, [make_order("2025-01-01", None)])
        .withColumn("contract_id", contract_id)
        .repartition(8)
    )
    orders_df = duplicates_df.withColumn(
        "account_id", when(col("contract_id") % 3 > 0, col("contract_id"))
    )
    removed_df = remove_duplicates(orders_df, warehouse.orders)
    assert removed_df.toArrow().num_rows == 49_999 and "skew=true" in get_executed_plan(
        removed_df
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("renewal_orders", 1),
        ("recapture_orders", 1),
        ("renewal_outcomes", 1),
        ("weighted_curve_sampling", 1),
        ("arr_monthly_snapshot", 2),
        ("arr_bop_eop", 2),
        ("arr_bridge_dense", 2),
        ("renewal_chains", 2),
    ],
)
def test_orders_are_scanned_once_with_expected_shuffle_count(
    spark, sample, name, shuffles
):
    plan = get_executed_plan(QUERIES[name](spark, sample))
    assert plan.count("contract_orders.parquet") == 1
    assert (
        get_ancestor_nodes(plan, "contract_orders.parquet").count("Exchange")
        == shuffles
    )


def test_hot_key_detection_adds_no_extra_scan(spark, sample):
    kinds_df = QUERIES["order_kinds"](spark, sample)
    kinds_df.toArrow()
    assert (
        get_executed_plan(kinds_df)
        .partition("== Initial Plan ==")[0]
        .count("contract_orders.parquet")
        == 2
    )


@pytest.mark.parametrize("hot_account, kind", [(0, "new_logo"), (None, "unclassified")])
def test_skewed_term_is_distributed_across_partitions(
    spark, settings_of_session, hot_account, kind
):
    settings_of_session({"spark.sql.adaptive.enabled": "false"})
    contract_id = explode(sequence(lit(0), lit(8999)))
    duplicates_df = create_orders_df(
        spark, [make_order("2025-01-01", "2026-01-01")]
    ).withColumn("contract_id", contract_id)
    account_id = when(col("contract_id") % 3 > 0, col("contract_id")).otherwise(
        hot_account
    )
    kinds_df = with_order_kind(
        duplicates_df.withColumn("account_id", account_id)
    ).withColumn("task", spark_partition_id())
    partition_counts = collect_sorted(
        kinds_df.filter(col("contract_id") % 3 == 0)
        .groupBy("task", "order_kind")
        .count()
    )
    assert (
        sum(count for _, actual_kind, count in partition_counts if actual_kind == kind)
        == 3000
    )
    assert max(count for _, _, count in partition_counts) < 1000


def test_scan_pushes_down_date_filter_and_prunes_columns(spark, sample):
    plan = get_executed_plan(QUERIES["renewal_candidates"](spark, sample))
    assert (
        "GreaterThanOrEqual(end_date,2025-08-08)" in plan
        and "contract_amount" not in plan
    )


@pytest.mark.parametrize("name", ["addon_orders", "recapture_orders"])
def test_sampling_filters_orders_before_any_shuffle(spark, sample, name):
    assert re.search(
        r"Filter .*xxhash64.*\n.*FileScan parquet \[account_id",
        get_executed_plan(QUERIES[name](spark, sample)),
    )


def test_three_day_catch_up_copies_and_filters_history_once(spark, sample):
    with recorded_writes() as plans:
        QUERIES["order_catch_up_run"](spark, sample)
    history_plans = [plan for plan in plans if "contract_orders.parquet" in plan]
    shuffle_keys = sorted(
        re.findall(r"Exchange hashpartitioning\((\w+)", plan) for plan in history_plans
    )
    assert shuffle_keys == [[], ["part"]]
