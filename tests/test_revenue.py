"""Tests for revenue and lifecycle results, using order histories small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from termbook import Inputs
from termbook.plans.lifecycle import chains
from termbook.plans.revenue import bridges, queries, rollups, snapshots
from termbook.plans.revenue.steps import sparse_steps
from tests.support.compare import collect_sorted
from tests.support.data import make_order, create_orders_df

REACTIVATION_ORDERS = [
    make_order("2025-01-01", "2025-03-01"),
    make_order("2025-05-01", "2025-06-01", amount="2400"),
]


def collect_categories(bridge_df):
    return {
        month_end.month: category
        for month_end, category in collect_sorted(
            bridge_df, "month_end", "bridge_category"
        )
    }


def get_sparse_categories(spark, orders):
    return collect_categories(
        bridges.sparse_bridge(sparse_steps(create_orders_df(spark, orders)))
    )


def get_dense_categories(spark, orders):
    return collect_categories(bridges.dense_bridge(create_orders_df(spark, orders)))


def test_sparse_bridge_omits_churn_before_reactivation(spark):
    assert get_sparse_categories(spark, REACTIVATION_ORDERS) == {
        1: "New Customer",
        2: "No Change",
        5: "Upsell",
    }


def test_dense_bridge_reports_churn_before_reactivation(spark):
    expected = {
        1: "New Customer",
        2: "No Change",
        3: "Lost Customer",
        5: "New Customer",
        6: "Lost Customer",
    }
    assert get_dense_categories(spark, REACTIVATION_ORDERS) == expected


def test_dropping_one_of_two_products_is_downsell_only_in_dense_bridge(spark):
    orders = [
        make_order("2025-01-01", "2025-03-01"),
        make_order("2025-01-01", "2025-02-01", product=2),
    ]
    assert (
        get_sparse_categories(spark, orders)[2],
        get_dense_categories(spark, orders)[2],
    ) == ("No Change", "Downsell")


def test_account_with_null_amounts_is_undefined_in_sparse_bridge(spark):
    assert get_sparse_categories(
        spark, [make_order("2025-01-01", "2025-02-01", amount=None)]
    ) == {1: "Undefined"}


def test_amounts_sum_without_rounding_error(spark):
    january_orders = [
        make_order("2025-01-01", "2025-02-01", amount=amount)
        for amount in ("0.10", "0.20")
    ]
    assert (
        get_dense_categories(
            spark,
            [*january_orders, make_order("2025-02-01", "2025-03-01", amount="0.30")],
        )[2]
        == "No Change"
    )


def test_one_cent_change_is_detected_when_total_exceeds_long_range(spark):
    max_amount_orders = [
        make_order("2025-01-01", "2025-03-01", amount="9999999999999999.99")
    ] * 20
    orders = [*max_amount_orders, make_order("2025-02-01", "2025-03-01", amount="0.01")]
    assert (
        get_sparse_categories(spark, orders)[2]
        == get_dense_categories(spark, orders)[2]
        == "Upsell"
    )


@pytest.mark.parametrize(
    "start, end, months",
    [
        ("2025-01-05", "2025-01-20", []),
        ("2025-01-31", "2025-03-31", [1, 2]),
        ("2025-03-01", "2025-01-01", []),
    ],
)
def test_snapshot_includes_term_at_month_ends_before_end_date(
    spark, start, end, months
):
    snapshot_df = snapshots.build_snapshot(
        sparse_steps(create_orders_df(spark, [make_order(start, end)]))
    )
    assert [
        (month_end.month, value) for *_, month_end, value in collect_sorted(snapshot_df)
    ] == [(month, 100) for month in months]


def test_deferral_schedule_recognizes_revenue_daily(spark):
    schedule_df = rollups.deferral_schedule(
        create_orders_df(spark, [make_order("2025-01-22", "2025-03-03", amount="400")])
    )
    assert [row[2:] for row in collect_sorted(schedule_df)] == [
        (400, 100, 300),
        (0, 280, 20),
        (0, 20, 0),
    ]


def test_rebuild_overwrites_all_analysis_tables_and_matches_views(
    spark, awkward, warehouse
):
    bridges.write_analysis_tables(
        warehouse, create_orders_df(spark, [make_order("1999-01-01", "2000-01-01")])
    )
    expected = {
        "arr_bridge": queries.arr_bridge_build(spark, awkward, warehouse.root),
        "arr_monthly_snapshot": queries.arr_monthly_snapshot(spark, awkward),
        "arr_bop_eop": queries.arr_bop_eop(spark, awkward),
    }
    bridges.register_views(Inputs(spark, awkward).orders)
    for name, expected_df in expected.items():
        assert (
            collect_sorted(warehouse.table(name).read())
            == collect_sorted(expected_df)
            == collect_sorted(spark.table(name))
        )


def test_month_partitioned_bridge_matches_unpartitioned_bridge(spark, awkward):
    bridge_df = queries.arr_bridge_build(spark, awkward, partition_by_month=True)
    assert all("/month_end=" in path for path in bridge_df.inputFiles())
    assert collect_sorted(bridge_df) == collect_sorted(
        queries.arr_bridge_build(spark, awkward)
    )


def test_snapshot_stops_at_cutoff_month(spark, awkward):
    expected_df = queries.arr_monthly_snapshot(spark, awkward).filter(
        "month_end <= '2025-02-28'"
    )
    assert collect_sorted(
        queries.arr_monthly_snapshot(spark, awkward, date(2025, 2, 10))
    ) == collect_sorted(expected_df)


def test_renewal_chains_resolve_to_root_at_any_depth(spark):
    first_day = date(1990, 1, 1)
    depths = [1, 2, 3, 4, 5, 8, 9, 4097]
    orders = [
        make_order(
            first_day + timedelta(days=step),
            first_day + timedelta(days=step + 1),
            account=depth,
            amount="1",
        )
        for depth in depths
        for step in range(depth)
    ]
    chain_rows = collect_sorted(
        chains.trace_renewal_chains(create_orders_df(spark, orders)),
        "account_id",
        "renewals",
        "chain_start",
        "chain_amount",
    )
    assert chain_rows == [
        (depth, step, first_day, step + 1) for depth in depths for step in range(depth)
    ]
