"""Tests for order runs against a warehouse: ID assignment, reruns, and recovery after a failure."""

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from termbook import Inputs, RunSettings
from termbook.functions.dates import month_number_of
from termbook.plans.booking import queries, run
from termbook.plans.booking.batch import append_batch
from termbook.sources.schemas import INPUT_SCHEMAS, ORDER_CONTENT_COLUMNS
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import sort_rows, collect_sorted
from tests.support.data import make_order, create_orders_df, write_tables
from tests.support.faults import stop_at_write
from tests.support.plans import partitions_read

SETTINGS = RunSettings(addon_daily_prob=20)
RUN_DATE = SETTINGS.run_date
MARKER_DATE = date(2025, 8, 6)


def assert_sequential_ids_after(batch, existing_rows):
    first_id = max((row[1] for row in existing_rows), default=10001) + 1
    assert sorted(row[1] for row in batch) == list(
        range(first_id, first_id + len(batch))
    )


def test_daily_run_overwrites_only_run_date(spark, awkward, warehouse):
    other_rows = collect_sorted(
        Inputs(spark, awkward).orders.filter(col("contract_date") != RUN_DATE)
    )
    batch = collect_sorted(
        queries.daily_order_run(spark, awkward, SETTINGS, warehouse.root)
    )
    assert batch and {row[2] for row in batch} == {RUN_DATE}
    assert_sequential_ids_after(batch, other_rows)
    assert collect_sorted(warehouse.orders.read()) == sort_rows(other_rows + batch)

    statuses = run.run_day(Inputs(spark, awkward, warehouse.root), SETTINGS)
    assert [status.table for status in statuses] == [
        "contract_orders",
        "active_pricing",
        "run_marker",
    ]
    assert collect_sorted(warehouse.orders.read()) == sort_rows(other_rows + batch)
    assert collect_sorted(warehouse.table("active_pricing").read()) == collect_sorted(
        queries.active_pricing_refresh(spark, awkward)
    )
    marker_df = warehouse.table("run_marker").read()
    assert collect_sorted(
        marker_df.filter("last_run_date = date(last_run_datetime)"), "last_gen_date"
    ) == [(RUN_DATE,)]


def test_batch_equals_union_of_branches_over_prior_orders(spark, awkward, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    tables["contract_orders"] = [
        row for row in tables["contract_orders"] if row.contract_date < RUN_DATE
    ]
    prior_data_dir = write_tables(tmp_path, **tables)
    branches = (
        queries.renewal_orders,
        queries.addon_orders,
        queries.recapture_orders,
        queries.new_logo_orders,
    )
    expected = sort_rows(
        {
            row
            for branch in branches
            for row in collect_sorted(branch(spark, prior_data_dir, SETTINGS))
        }
    )
    assert (
        collect_sorted(
            queries.daily_order_run(spark, awkward, SETTINGS), *ORDER_CONTENT_COLUMNS
        )
        == expected
    )
    assert (
        collect_sorted(queries.order_batch_preview(spark, awkward, SETTINGS))
        == expected
    )


def test_first_run_succeeds_without_orders_table(spark, awkward, tmp_path):
    for name in INPUT_SCHEMAS.keys() - {"contract_orders", "run_marker"}:
        (tmp_path / f"{name}.parquet").symlink_to(f"{awkward}/{name}.parquet")
    batch = collect_sorted(queries.daily_order_run(spark, str(tmp_path)))
    assert len(batch) == queries.new_logo_probability(spark, awkward).count()
    assert_sequential_ids_after(batch, [])


def test_run_accepts_dataframe_as_order_history(spark, awkward):
    history_df = create_orders_df(
        spark, [make_order("2025-01-01", "2026-01-01", contract=77)]
    )
    inputs = Inputs(spark, awkward, contract_orders=history_df)
    run.run_day(inputs, SETTINGS)
    assert_sequential_ids_after(
        collect_sorted(inputs.warehouse.orders.read_batches([RUN_DATE])),
        collect_sorted(history_df),
    )
    with pytest.raises(ValueError, match="orders"):
        Inputs(spark, awkward, orders=history_df)


@pytest.fixture(scope="module")
def caught_up(spark, awkward, tmp_path_factory):
    """Return the new orders and the full orders table from an uninterrupted catch-up run."""
    warehouse_dir = str(tmp_path_factory.mktemp("caught_up"))
    return collect_sorted(
        queries.order_catch_up_run(spark, awkward, SETTINGS, warehouse_dir)
    ), collect_sorted(Inputs(spark, warehouse_dir).orders)


def test_catch_up_discards_orders_after_marker_and_backfills_missed_dates(
    spark, awkward, caught_up
):
    booked_rows, all_rows = caught_up
    retained_rows = collect_sorted(
        Inputs(spark, awkward).orders.filter(col("contract_date") <= MARKER_DATE)
    )
    assert all_rows == sort_rows(retained_rows + booked_rows)
    assert_sequential_ids_after(booked_rows, retained_rows)
    contract_dates = [row[2] for row in sorted(booked_rows, key=lambda row: row[1])]
    assert contract_dates == sorted(contract_dates) and set(contract_dates) == {
        date(2025, 8, 7),
        RUN_DATE,
    }


@pytest.mark.parametrize(
    "table, number, after",
    [
        ("contract_orders", 2, False),
        ("contract_orders", 3, True),
        ("run_marker", 1, True),
    ],
)
def test_restarted_catch_up_matches_uninterrupted_run(
    spark, awkward, warehouse, caught_up, table, number, after
):
    with stop_at_write(table, number, after):
        queries.order_catch_up_run(spark, awkward, SETTINGS, warehouse.root)
    queries.order_catch_up_run(spark, awkward, SETTINGS, warehouse.root)
    assert collect_sorted(warehouse.orders.read()) == caught_up[1]
    assert queries.order_catch_up_run(
        spark, awkward, SETTINGS, warehouse.root
    ).isEmpty()


def test_multi_day_catch_up_matches_sequential_daily_runs(spark, awkward, warehouse):
    run_dates = [date(2025, 8, day) for day in range(7, 11)]
    catch_up_rows = collect_sorted(
        queries.order_catch_up_run(
            spark, awkward, replace(SETTINGS, run_date=run_dates[-1])
        )
    )
    warehouse.orders.replace(
        Inputs(spark, awkward).orders.filter(col("contract_date") <= MARKER_DATE)
    )
    batches = [
        queries.daily_order_run(
            spark, awkward, replace(SETTINGS, run_date=day), warehouse.root
        )
        for day in run_dates
    ]
    assert catch_up_rows == sort_rows(
        row for batch in batches for row in batch.collect()
    )


def test_catch_up_includes_prior_batches_in_history(spark, tmp_path):
    tables = generate_edge_case_tables(seed=1) | {
        "contract_orders": [
            make_order("2024-09-01", "2025-09-01", account=9, product=7, contract=1)
        ],
        "dim_customers": [(1, "Only customer", 1, 1)],
        "dim_products": [(1, "Only product", 1, 1, date(2020, 1, 1))],
        "day_curves": [("renewal", days, 200.0, None) for days in range(1, 61)],
    }
    booked_df = queries.order_catch_up_run(
        spark, write_tables(tmp_path, **tables), replace(SETTINGS, addon_daily_prob=0)
    )
    first_day = date(2025, 8, 7)
    expected = [(first_day, 1, 1), (first_day, 9, 7), (RUN_DATE, None, 1)]
    assert (
        collect_sorted(booked_df, "contract_date", "account_id", "product_id")
        == expected
    )


def test_catch_up_discards_orders_after_marker_in_existing_table(
    spark, awkward, warehouse, caught_up
):
    stale_df = create_orders_df(spark, [make_order("2025-12-24", None, contract=99999)])
    warehouse.orders.replace(Inputs(spark, awkward).orders.union(stale_df))
    queries.order_catch_up_run(spark, awkward, SETTINGS, warehouse.root)
    assert collect_sorted(warehouse.orders.read()) == caught_up[1]


def test_catch_up_is_noop_without_run_marker(spark, empty, warehouse):
    assert queries.order_catch_up_run(spark, empty, SETTINGS, warehouse.root).isEmpty()
    assert not warehouse.orders.exists()


def test_order_file_append_deduplicates_assigns_ids_and_is_idempotent(
    spark, awkward, warehouse, tmp_path
):
    incoming_orders = [
        make_order("2025-09-01", None, account=account, amount=None)
        for account in [None, None, *range(500), 3]
    ]
    create_orders_df(spark, incoming_orders).drop("contract_id").write.parquet(
        str(tmp_path / "first")
    )
    create_orders_df(spark, incoming_orders[::-1]).drop("contract_id").write.parquet(
        str(tmp_path / "again")
    )
    history = collect_sorted(Inputs(spark, awkward).orders)

    appended_df = queries.order_file_append(
        spark, awkward, str(tmp_path / "first"), warehouse.root
    )
    batch = collect_sorted(appended_df)
    assert Counter(row[0] for row in batch) == Counter([None, *range(500)])
    assert_sequential_ids_after(batch, history)
    assert abs(appended_df.corr("account_id", "contract_id")) < 0.2
    assert (
        collect_sorted(
            queries.order_file_append(
                spark, awkward, str(tmp_path / "again"), warehouse.root
            )
        )
        == batch
    )
    assert collect_sorted(warehouse.orders.read()) == sort_rows(history + batch)


def test_discarded_batch_is_reappended_with_new_ids(
    spark, awkward, warehouse, caught_up
):
    orders_table = warehouse.orders
    incoming_df = create_orders_df(
        spark,
        [
            make_order("2025-08-07", None, account=account, amount="77")
            for account in range(50)
        ],
    )
    orders_table.replace(Inputs(spark, awkward).orders)
    append_batch(orders_table, incoming_df)
    queries.order_catch_up_run(spark, awkward, SETTINGS, warehouse.root)
    reappended_rows = collect_sorted(append_batch(orders_table, incoming_df))
    assert_sequential_ids_after(reappended_rows, caught_up[1])
    assert len(reappended_rows) == 50 and collect_sorted(
        orders_table.read()
    ) == sort_rows(caught_up[1] + reappended_rows)


def test_completed_date_is_unchanged_by_catch_up_and_rerun(spark, awkward, warehouse):
    first_run_settings = replace(SETTINGS, run_date=date(2025, 8, 7))
    batch = collect_sorted(
        queries.daily_order_run(spark, awkward, first_run_settings, warehouse.root)
    )
    queries.order_catch_up_run(spark, awkward, SETTINGS, warehouse.root)
    folders = warehouse.orders.folders()
    assert (
        batch
        and collect_sorted(warehouse.orders.read_batches([first_run_settings.run_date]))
        == batch
    )
    assert (
        collect_sorted(
            queries.daily_order_run(spark, awkward, first_run_settings, warehouse.root)
        )
        == batch
    )
    assert warehouse.orders.folders() == folders


def test_incremental_runs_from_summary_match_full_history(spark, awkward, warehouse):
    def verify_run_and_get_scanned_months(day):
        settings = replace(SETTINGS, run_date=day, base_recap_prob=5)
        other_dates_filter = f"contract_date != '{day}'"
        expected = collect_sorted(
            queries.order_batch_preview(spark, warehouse.root, settings)
        )
        with partitions_read("contract_orders") as scanned_partitions:
            run.run_day(Inputs(spark, awkward, warehouse.root), settings)
        assert (
            collect_sorted(orders_table.read_batches([day]), *ORDER_CONTENT_COLUMNS)
            == expected
        )
        assert_sequential_ids_after(
            collect_sorted(orders_table.read_batches([day])),
            collect_sorted(orders_table.read().filter(other_dates_filter)),
        )
        return {month for month in scanned_partitions if month < month_number_of(day)}

    orders_table = warehouse.orders
    inputs = Inputs(spark, awkward)
    old_booking_date = date(2020, 5, 5)
    for name in INPUT_SCHEMAS:
        warehouse.table(name).replace(inputs.read(name))
    assert len(verify_run_and_get_scanned_months(date(2025, 8, 30))) > 2
    orders_table.append(
        create_orders_df(
            spark,
            [
                make_order(
                    "2024-09-05",
                    "2025-09-05",
                    account=77,
                    booked=old_booking_date,
                    contract=888_888,
                )
            ],
        )
    )
    assert verify_run_and_get_scanned_months(date(2025, 8, 31)) == {
        month_number_of(old_booking_date)
    }
    assert verify_run_and_get_scanned_months(date(2025, 9, 1)) == {
        month_number_of(old_booking_date),
        month_number_of(RUN_DATE),
    }
    orders_table.replace_day(create_orders_df(spark, []), old_booking_date)
    assert len(verify_run_and_get_scanned_months(date(2025, 9, 2))) > 2


def test_long_catch_up_scans_each_closed_month_once(spark, awkward, warehouse):
    settings = replace(
        SETTINGS, run_date=MARKER_DATE + timedelta(days=2 * run.DATES_PER_SCAN + 1)
    )
    with partitions_read("contract_orders") as scanned_partitions:
        queries.order_catch_up_run(spark, awkward, settings, warehouse.root)
    assert set(
        Counter(
            month for month in scanned_partitions if month < month_number_of(RUN_DATE)
        ).values()
    ) == {1}


def test_backdated_rerun_reports_orphaned_orders(spark, warehouse, tmp_path):
    rerun_date = queries.DEFAULT_RERUN.run_date
    history = [
        *[make_order(rerun_date, "2025-01-31", contract=1)] * 2,
        make_order("2025-01-31", "2026-01-31", contract=2),
        make_order("2024-06-01", "2025-01-31", contract=3),
        make_order(rerun_date, "2025-01-31", account=2, contract=4),
        make_order("2025-01-31", "2026-01-31", account=2, contract=5),
        make_order(rerun_date, "2025-01-31", account=None, contract=9),
        make_order("2025-01-31", "2026-01-31", account=None, contract=6),
    ]
    data_dir = write_tables(
        tmp_path, **generate_edge_case_tables(seed=1) | {"contract_orders": history}
    )
    affected_rows = collect_sorted(
        queries.order_backdated_rerun(spark, data_dir, warehouse_dir=warehouse.root)
    )
    booked_rows = [row[:-1] for row in affected_rows if row[-1] == "booked"]
    # Contract 2 still has the add-on (contract 3) as a predecessor, but the add-on itself is now orphaned.
    expected_actions = {
        1: "removed",
        4: "removed",
        9: "removed",
        3: "orphaned",
        5: "orphaned",
    }
    assert booked_rows and sorted(
        (row[1], row[-1]) for row in affected_rows if row[-1] != "booked"
    ) == sorted(expected_actions.items())
    assert_sequential_ids_after(booked_rows, history)

    assert (
        collect_sorted(
            queries.order_backdated_rerun(spark, data_dir, warehouse_dir=warehouse.root)
        )
        == affected_rows
    )
    assert collect_sorted(warehouse.orders.read()) == sort_rows(
        [*booked_rows, *(row for row in history if row[2] != rerun_date)]
    )
    assert (
        not warehouse.table("run_marker").exists()
        and not warehouse.table("active_pricing").exists()
    )
