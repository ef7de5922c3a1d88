"""Tests for table state after maintenance jobs, including failure recovery and idempotency."""

import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from termbook import Inputs
from termbook.catalog import load_reference_sql
from termbook.cluster import sizes
from termbook.functions.dates import month_number_of
from termbook.functions.money import monthly_amount
from termbook.operators import joins
from termbook.plans.booking.queries import (
    addon_candidates,
    recapture_candidates,
    renewal_candidates,
)
from termbook.plans.maintenance import merges, queries
from termbook.plans.pricing.queries import order_amount_backfill
from termbook.plans.quality.queries import order_validation
from termbook.plans.revenue.queries import arr_monthly_snapshot
from tests.support.compare import assert_matches_sql, sort_rows, collect_sorted
from tests.support.data import make_order, create_orders_df, write_tables
from tests.support.faults import stop_at_write
from tests.support.plans import (
    get_ancestor_nodes,
    partitions_read,
    recorded_writes,
    find_scans,
)


@pytest.fixture
def orders(spark, awkward):
    return Inputs(spark, awkward).orders


@pytest.fixture
def deliveries(orders, tmp_path):
    """Split the orders into three Parquet directories by contract ID, regardless of date."""
    batch_dirs = {
        f"part {index}": str(tmp_path / f"delivery_{index}") for index in range(3)
    }
    for index, batch_dir in enumerate(batch_dirs.values()):
        orders.filter(col("contract_id") % 3 == index).write.parquet(batch_dir)
    return batch_dirs


def test_validation_writes_each_contract_once_and_unchanged(
    spark, awkward, warehouse, orders
):
    order_validation(spark, awkward, warehouse.root)
    valid_rows, invalid_rows = (
        collect_sorted(warehouse.table(name).read(), *orders.columns)
        for name in ("orders_clean", "orders_faulty")
    )
    assert (
        valid_rows
        and invalid_rows
        and sort_rows(valid_rows + invalid_rows) == collect_sorted(orders.distinct())
    )


def test_deduplication_keeps_lowest_id_and_is_idempotent(spark, awkward, warehouse):
    queries.rerun_duplicate_cleanup(spark, awkward, warehouse.root)
    assert queries.rerun_duplicate_cleanup(spark, awkward, warehouse.root).isEmpty()
    reference_sql = load_reference_sql(
        queries.rerun_duplicate_cleanup, "orders_without_duplicates"
    )
    assert_matches_sql(warehouse.orders.read(), reference_sql, awkward)


def test_backfill_updates_only_missing_amounts_and_is_idempotent(
    spark, awkward, warehouse, orders
):
    filled_amounts = dict(
        collect_sorted(
            order_amount_backfill(spark, awkward, warehouse.root),
            "contract_id",
            "filled_amount",
        )
    )
    assert any(filled_amounts.values())
    order_amount_backfill(spark, awkward, warehouse.root)
    expected = [
        (*row[:3], filled_amounts.get(row[1], row[3]), *row[4:])
        for row in collect_sorted(orders)
    ]
    assert collect_sorted(warehouse.orders.read()) == sort_rows(expected)
    assert len(list(Path(warehouse.orders.path).iterdir())) == 1


def test_customer_merge_is_atomic_and_idempotent(spark, awkward, warehouse):
    with stop_at_write("dim_customers", 2):
        queries.customer_list_merge(spark, awkward, warehouse_dir=warehouse.root)
    assert collect_sorted(warehouse.customers.read()) == collect_sorted(
        Inputs(spark, awkward).customers
    )
    merged = collect_sorted(
        queries.customer_list_merge(spark, awkward, warehouse_dir=warehouse.root).drop(
            "merge_action"
        )
    )
    rerun_result = queries.customer_list_merge(
        spark, awkward, warehouse_dir=warehouse.root
    )
    assert set(collect_sorted(rerun_result, "merge_action")) == {
        ("absent",),
        ("unchanged",),
    }
    assert collect_sorted(Inputs(spark, warehouse.root).customers) == merged


def test_publish_overwrites_target_atomically(
    spark, sample, awkward, warehouse, orders
):
    initial_count = queries.publish_orders_copy(
        spark, sample, "demo", warehouse.root
    ).count()
    with stop_at_write("demo"):
        queries.publish_orders_copy(spark, awkward, "demo", warehouse.root)
    assert warehouse.table("demo").read().count() == initial_count
    queries.publish_orders_copy(spark, awkward, "demo", warehouse.root)
    assert collect_sorted(warehouse.table("demo").read()) == collect_sorted(orders)


def test_publish_is_skipped_without_target(spark, awkward, warehouse, caplog):
    assert queries.publish_orders_copy(spark, awkward, None, warehouse.root).isEmpty()
    assert "no target" in caplog.text and not Path(warehouse.root).exists()


def apply_with_interruption(merge_job, spark, batch_dirs, warehouse, table_name):
    def merge_all_batches():
        for label, batch_dir in batch_dirs.items():
            merge_job(spark, batch_dir, label, warehouse.root)

    with stop_at_write(table_name, 2):
        merge_all_batches()
    merge_all_batches()


def test_incremental_merges_match_full_snapshot(spark, awkward, warehouse, deliveries):
    apply_with_interruption(
        queries.snapshot_file_merge,
        spark,
        deliveries,
        warehouse,
        "arr_snapshot_amounts",
    )
    assert queries.snapshot_file_merge(
        spark, deliveries["part 1"], "part 1", warehouse.root
    ).isEmpty()
    snapshot = (
        merges.snapshot_table(warehouse)
        .read()
        .withColumn("amount", monthly_amount("amount"))
    )
    assert collect_sorted(snapshot) == collect_sorted(
        arr_monthly_snapshot(spark, awkward)
    )


def test_snapshot_merge_reports_changes_and_reads_only_affected_partitions(
    spark, warehouse
):
    table = merges.snapshot_table(warehouse)
    initial_orders = [
        make_order("2025-01-01", "2025-04-01"),
        make_order("2025-03-01", "2025-04-01", account=None, amount=None),
    ]
    late_orders = [
        make_order("2025-03-15", "2025-05-15", amount="120"),
        make_order("2025-03-01", "2025-04-01", account=None),
    ]
    merges.merge_into_snapshot(table, create_orders_df(spark, initial_orders), "first")
    with partitions_read("arr_snapshot_amounts") as scanned_partitions:
        changes = merges.merge_into_snapshot(
            table, create_orders_df(spark, late_orders), "second"
        )
    march = date(2025, 3, 31)
    april = date(2025, 4, 30)
    assert set(scanned_partitions) == {month_number_of(march)}
    assert collect_sorted(changes) == [
        (1, 1, march, 100, 110, "updated"),
        (1, 1, april, None, 10, "inserted"),
        (None, 1, march, None, 100, "updated"),
    ]


@pytest.mark.parametrize(
    "job, month", [(queries.rerun_duplicate_cleanup, 2), (order_amount_backfill, 3)]
)
def test_repair_jobs_rewrite_only_affected_partitions(
    spark, warehouse, tmp_path, job, month
):
    valid_orders = [
        make_order(date(2025, month, 1), date(2026, month, 1)) for month in (1, 2, 3, 4)
    ]
    warehouse.orders.replace(
        create_orders_df(
            spark,
            [
                *valid_orders,
                valid_orders[1],
                valid_orders[2]._replace(contract_amount=None),
            ],
        )
    )
    job(
        spark,
        write_tables(tmp_path, dim_pricing=[(1, date(2020, 1, 1), 1, 9, Decimal(5))]),
        warehouse.root,
    )
    rewritten_partitions = [
        folder.partition
        for folder in warehouse.orders.folders()
        if folder.write_number > 1
    ]
    assert rewritten_partitions == [month_number_of(date(2025, month, 1))]
    totals = warehouse.orders.read().agg(count("*"), F.sum("contract_amount")).first()
    assert tuple(totals) == ((5, 4800) if month == 2 else (6, 6005))


@pytest.mark.parametrize("sieve_words", [1, joins.SIEVE_WORDS])
def test_large_snapshot_write_and_merge_avoid_full_shuffle(
    spark, awkward, warehouse, monkeypatch, settings_of_session, sieve_words
):
    settings_of_session({"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_ROWS", -1)
    monkeypatch.setattr(joins, "SIEVE_WORDS", sieve_words)
    orders = Inputs(spark, awkward).orders
    table = merges.snapshot_table(warehouse)
    is_late = col("contract_id") % 9 == 0
    original_conf = dict(spark.conf.getAll)
    with recorded_writes() as plans:
        table.append(merges.snapshot_amounts(orders.filter(~is_late)), gathered=True)
        merges.merge_into_snapshot(table, orders.filter(is_late), "late")
    assert (
        "hashpartitioning(part" not in plans[0] and spark.conf.getAll == original_conf
    )
    plan_with_last_scan_tagged = re.sub(
        r"(?s)(.*)arr_snapshot_amounts", r"\1spared", plans[-1]
    )
    assert "Exchange" not in get_ancestor_nodes(plan_with_last_scan_tagged, "spared")
    snapshot = table.read().withColumn("amount", monthly_amount("amount"))
    assert collect_sorted(snapshot) == collect_sorted(
        arr_monthly_snapshot(spark, awkward)
    )


@pytest.mark.parametrize(
    "few_rows", [sizes.BROADCAST_LIMIT_ROWS, -1], ids=["few_keys", "many_keys"]
)
def test_snapshot_merge_looks_up_keys_once_and_preserves_unmatched_rows(
    spark, warehouse, monkeypatch, settings_of_session, few_rows
):
    settings_of_session({"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_ROWS", few_rows)
    two_month_order = make_order("2025-02-01", "2025-04-01")
    march_order = make_order("2025-03-01", "2025-04-01", amount="120")
    initial_orders = [
        two_month_order,
        two_month_order._replace(account_id=None, contract_amount=None),
    ]
    initial_orders += [march_order._replace(account_id=account) for account in (2, 3)]
    late_orders = [march_order._replace(contract_id=7)] * 2 + [
        march_order._replace(account_id=None),
        make_order("2025-03-01", None),
    ]
    late_orders += [
        march_order._replace(account_id=account, contract_amount=None)
        for account in (3, 4)
    ]
    table = merges.snapshot_table(warehouse)
    merges.merge_into_snapshot(table, create_orders_df(spark, initial_orders), "first")
    with recorded_writes() as plans:
        changes = merges.merge_into_snapshot(
            table, create_orders_df(spark, late_orders), "second"
        )
    assert merges.merge_into_snapshot(
        table, create_orders_df(spark, late_orders), "second"
    ).isEmpty()
    assert merges.merge_into_snapshot(
        table, create_orders_df(spark, []), "third"
    ).isEmpty()
    february = date(2025, 2, 28)
    march = date(2025, 3, 31)
    assert collect_sorted(
        changes, "account_id", "month_end", "old_value", "new_value", "merge_action"
    ) == [
        (1, march, 100, 120, "updated"),
        (3, march, 10, 10, "updated"),
        (4, march, None, None, "inserted"),
        (None, march, None, 10, "updated"),
    ]
    assert collect_sorted(table.read(), "month_end", "account_id", "amount") == [
        (february, 1, 1200),
        (february, None, None),
        (march, 1, 1440),
        (march, 2, 120),
        (march, 3, 120),
        (march, 4, None),
        (march, None, 120),
    ]
    assert len(plans) == 3 and len(find_scans(plans, "/arr_snapshot_amounts/")) == 2
