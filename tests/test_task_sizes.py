"""Tests that large inputs are repartitioned so that no task aggregates or sorts an entire file split."""

import re

import pytest

from termbook import Inputs
from termbook.catalog import QUERIES, load_reference_sql
from termbook.cluster import sizes
from termbook.plans.lifecycle.kinds import bookings_by_kind, with_order_kind
from termbook.streaming.runtime import filter_new_contracts
from tests.support.compare import assert_matches_sql, collect_sorted
from tests.support.data import make_order, create_orders_df
from tests.support.plans import get_executed_plan, recorded_writes

# Keys of the shuffles whose partition count must scale with the input size.
SIZED_SHUFFLES = {
    "arr_bridge_build": [
        "account_id product_id since until",
        "account_id product_id",
        "account_id",
    ],
    "daily_run_to_bridge": [
        "account_id product_id since until",
        "account_id product_id end_date start_date",
    ],
    "order_kinds": [
        "contract_id",
        "account_id product_id start_date end_date",
        "account_id later_start",
    ],
    "bridge_category_comparison": [
        "account_id product_id since until",
        "account_id product_id",
        "account_id",
    ],
    "bookings_by_order_kind": [
        "contract_id",
        "account_id product_id start_date end_date",
    ],
    "curve_recalibration": [
        "contract_id",
        "account_id product_id day",
        "account_id product_id start_date",
    ],
    "fit_quantity_curves": [
        "contract_id",
        "account_id product_id day",
        "account_id product_id start_date",
    ],
    "renewal_propensity_model": ["account_id product_id day", "account_id"],
    "arr_renewal_projection": ["account_id product_id day"],
    "renewal_outcomes": ["account_id product_id day"],
    "stream_renewal_matches": [
        "account_id product_id contract_id quantity is_end day",
        "account_id product_id day",
    ],
    "arr_movement_by_product": ["account_id product_id since", "account_id"],
    "renewal_price_volume_split": ["account_id product_id day"],
    "stream_order_ingest": ["contract_id"],
}


def get_sized_shuffle_keys(plans):
    matches = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\), REPARTITION_BY_NUM", "\n".join(plans)
    )
    return {" ".join(re.findall(r"(\w+)#", keys)) for keys in matches}


@pytest.mark.parametrize("name", SIZED_SHUFFLES)
def test_large_inputs_are_repartitioned_without_changing_results(
    spark, awkward, monkeypatch, name
):
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    with monkeypatch.context() as patch, recorded_writes() as plans:
        patch.setattr(
            sizes,
            "TASK_SOURCE_BYTES",
            sizes.source_bytes(Inputs(spark, awkward).orders) // num_tasks,
        )
        result_df = QUERIES[name](spark, awkward)
    assert get_sized_shuffle_keys([*plans, get_executed_plan(result_df)]) >= set(
        SIZED_SHUFFLES[name]
    )
    if sql := load_reference_sql(QUERIES[name]):
        assert_matches_sql(result_df, sql, awkward)
    else:
        assert collect_sorted(result_df) == collect_sorted(
            QUERIES[name](spark, awkward)
        )


def test_order_kind_join_and_aggregation_scale_partitions_with_input(
    spark, awkward, monkeypatch, settings_of_session
):
    settings_of_session({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    orders_df = Inputs(spark, awkward).orders
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sizes, "TASK_SOURCE_BYTES", sizes.source_bytes(orders_df) // num_tasks
    )
    assert with_order_kind(orders_df).rdd.getNumPartitions() > num_tasks
    assert "booking_month product_id order_kind account_id" in get_sized_shuffle_keys(
        [get_executed_plan(bookings_by_kind(orders_df))]
    )


def test_filter_new_contracts_uses_more_partitions_for_large_batch(
    spark, warehouse, monkeypatch
):
    orders = [
        make_order("2025-01-01", "2026-01-01", contract=contract_id)
        for contract_id in range(1, 201)
    ]
    warehouse.orders.append(create_orders_df(spark, orders[:100]))
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sizes,
        "TASK_SOURCE_BYTES",
        sizes.source_bytes(warehouse.orders.read()) // num_tasks,
    )
    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_ROWS", -1)
    new_contracts_df = filter_new_contracts(
        create_orders_df(spark, orders[50:] * 2), warehouse.orders
    )
    assert new_contracts_df.rdd.getNumPartitions() > num_tasks
    assert collect_sorted(new_contracts_df) == collect_sorted(
        create_orders_df(spark, orders[100:])
    )
