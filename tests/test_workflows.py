"""End-to-end tests for jobs that share a warehouse. The CSV files are synthetic and include deliberate errors."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from termbook import Inputs, RunSettings
from termbook.catalog import QUERIES, load_reference_sql
from termbook.cluster import sizes
from termbook.operators import joins
from termbook.plans.maintenance import merges
from termbook.plans.workflows import queries
from termbook.sources.schemas import ORDER_COLUMNS
from tests.support.compare import assert_matches_sql, sort_rows, collect_sorted
from tests.support.data import make_order, create_orders_df, write_files, write_tables
from tests.support.plans import recorded_writes, find_scans

SETTINGS = RunSettings(addon_daily_prob=20)
NEXT_DAY_SETTINGS = replace(SETTINGS, run_date=date(2025, 8, 9))

REFERENCE_FILES = {
    "dim_customers_v2.csv": "id,name,country,type\n7001,Old name,1,1\n7001,Only customer,1,1\nx,Bad id,1,1",
    "dim_pricing.csv": "prod_id,eff_date,min_qty,max_qty,unit_price\n90,1/1/2020,1,99,10\n91,1/1/2020,1,99,on request",
    "dim_products.csv": (
        "intro_date,ptype_id,pfamily_id,product_name,product_id\n1/1/2020,5,1,New,90\n1/1/2020,five,1,Bad type,91"
    ),
    "new_quantity_curve.csv": "quantity,prob,running_total,ptype_id,remark\n4,100,100,5,always four",
}


@pytest.fixture
def job(spark, awkward, warehouse):
    return lambda name, **options: QUERIES[name](
        spark, awkward, warehouse_dir=warehouse.root, **options
    )


def assert_derived_tables_are_current(warehouse, folder):
    data_dir = write_tables(
        folder, contract_orders=collect_sorted(warehouse.orders.read())
    )
    positions_df = merges.with_position_totals(merges.position_table(warehouse).read())
    assert_matches_sql(
        positions_df,
        load_reference_sql(QUERIES["position_file_merge"], "positions_of_all_orders"),
        data_dir,
    )
    for query in ("arr_monthly_snapshot", "arr_bop_eop", "arr_bridge_build"):
        assert_matches_sql(
            warehouse.table(query.removesuffix("_build")).read(),
            load_reference_sql(QUERIES[query]),
            data_dir,
        )
    return data_dir


def test_run_uses_loaded_reference_data_and_retains_it_after_malformed_load(
    job, warehouse, tmp_path
):
    batch_df = job(
        "load_lists_then_run", csv_dir=write_files(tmp_path / "csv", REFERENCE_FILES)
    )
    assert collect_sorted(
        batch_df.filter("product_id >= 90"), "account_id", "quantity", "contract_amount"
    ) == [(7001, 4, 40)]
    row_counts = dict(
        collect_sorted(warehouse.table("run_status").read(), "table_name", "row_count")
    )
    assert (
        row_counts.pop("contract_orders") == warehouse.orders.read().count()
        and row_counts.pop("quantity_curves") > 1
    )
    assert row_counts == dict(
        dim_customers=1, dim_pricing=1, dim_products=1, active_pricing=1, run_marker=1
    )
    assert collect_sorted(
        warehouse.table("dim_products_rejected").read(), "reject_reason"
    ) == [("bad_ptype_id",)]

    malformed_dir = write_files(
        tmp_path / "malformed", {"dim_products.csv": "product_id,product_id\n1,2"}
    )
    assert collect_sorted(
        job("load_lists_then_run", csv_dir=malformed_dir)
    ) == collect_sorted(batch_df)


def test_run_can_generate_orders_for_synthetic_customers(job, warehouse, tmp_path):
    synthetic_customers = collect_sorted(job("synthetic_customers", count=3))
    batch_df = job(
        "load_lists_then_run",
        csv_dir=write_files(tmp_path / "csv", REFERENCE_FILES),
        use_synthetic_customers=True,
    )
    assert collect_sorted(warehouse.customers.read()) == synthetic_customers
    assert collect_sorted(batch_df.filter("product_id = 90"), "account_id") in (
        [(1,)],
        [(2,)],
        [(3,)],
    )


def test_refitted_curves_are_valid_and_used_by_daily_run(spark, sample, warehouse):
    curves_df = QUERIES["curve_recalibration"](
        spark, sample, warehouse_dir=warehouse.root
    )
    refitted_keys = set(
        collect_sorted(curves_df.filter("refitted"), "curve", "ptype_id")
    )
    valid_df = QUERIES["curve_validation"](spark, warehouse.root).filter("valid")
    assert len(refitted_keys) > 3 and refitted_keys <= set(
        collect_sorted(valid_df, "curve", "ptype_id")
    )
    assert collect_sorted(
        QUERIES["curve_recalibration"](spark, sample, warehouse_dir=warehouse.root)
    ) == collect_sorted(curves_df)
    batch_df = QUERIES["daily_order_run"](
        spark, sample, warehouse_dir=warehouse.root
    ).drop("contract_id")
    assert collect_sorted(batch_df) not in (
        [],
        collect_sorted(QUERIES["order_batch_preview"](spark, sample)),
    )


def test_every_order_is_published_or_dropped_once(spark, awkward, warehouse):
    for _ in range(2):
        published_df = queries.demo_dataset_build(
            spark, awkward, warehouse_dir=warehouse.root
        )
    dropped_df = warehouse.table("demo_dataset_dropped").read()
    assert set(collect_sorted(dropped_df, "stage")) == {
        ("unfinished",),
        ("duplicate",),
        ("invalid",),
    }
    unfilled_df = published_df.withColumn(
        "contract_amount", when(~col("amount_filled"), col("contract_amount"))
    )
    all_rows = collect_sorted(unfilled_df, *ORDER_COLUMNS) + collect_sorted(
        dropped_df, *ORDER_COLUMNS
    )
    assert sort_rows(all_rows) == collect_sorted(
        Inputs(spark, awkward, warehouse.root).orders
    )


def test_demo_orders_are_grouped_and_validated_once(
    spark, awkward, settings_of_session
):
    settings_of_session({"spark.sql.maxMetadataStringLength": "1000"})
    with recorded_writes() as plans:
        queries.demo_dataset_build(spark, awkward)
    aggregation_plans = [plan for plan in plans if "min(contract_id" in plan]
    assert (
        sum(
            "LessThanOrEqual(contract_date" in scan
            for scan in find_scans(aggregation_plans, "/contract_orders.")
        )
        == 1
    )
    assert sum("unknown_product" in plan for plan in plans) == 1
    assert not any(
        "PartitionFilters: []" in scan for scan in find_scans(plans, "/judged-")
    )


@pytest.mark.parametrize("is_large", [False, True], ids=["small", "large"])
def test_edge_case_duplicates_are_dropped_with_original_values(
    spark, warehouse, tmp_path, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(sizes, "BROADCAST_LIMIT_ROWS", -1)
        monkeypatch.setattr(joins, "SIEVE_WORDS", 1)

    def copy_with_ids(row, *contract_ids):
        return [row._replace(contract_id=contract_id) for contract_id in contract_ids]

    valid_order = make_order("2025-01-01", "2026-01-01")
    late_order = make_order("2025-09-01", "2026-09-01")
    unpriced_order = valid_order._replace(contract_amount=None)
    orphan_order = valid_order._replace(account_id=9, product_id=2)
    order_with_nulls = make_order(
        None, None, account=None, amount=None, seats=None, booked="2025-01-01"
    )
    unique_orders = [
        valid_order._replace(contract_id=number, quantity=number)
        for number in range(100, 200)
    ]
    deduplicated = {
        "sound": copy_with_ids(valid_order, 1)
        + copy_with_ids(unpriced_order, 4)
        + unique_orders,
        "invalid": copy_with_ids(order_with_nulls, 1) + copy_with_ids(orphan_order, 7),
    }
    duplicates = (
        copy_with_ids(valid_order, 1, 2, 2, 3, None)
        + copy_with_ids(unpriced_order, 5)
        + copy_with_ids(order_with_nulls, 6)
        + copy_with_ids(orphan_order, 7)
    )
    data_dir = write_tables(
        tmp_path / "data",
        contract_orders=duplicates
        + deduplicated["sound"]
        + deduplicated["invalid"]
        + copy_with_ids(late_order, 8, 8),
        run_marker=[(None, date(2025, 8, 1), date(2025, 8, 1))],
        dim_pricing=[(1, date(2020, 1, 1), 1, 9, Decimal(5))],
        dim_customers=[(1, "Customer", 1, 1)],
        dim_products=[
            (product_id, "Product", 1, 1, date(2020, 1, 1)) for product_id in (1, 2, 2)
        ],
    )
    published_df = queries.demo_dataset_build(
        spark, data_dir, warehouse_dir=warehouse.root
    )
    expected_published = [
        row._replace(contract_amount=row.contract_amount or 5)
        for row in deduplicated["sound"]
    ]
    assert collect_sorted(published_df, *ORDER_COLUMNS) == sort_rows(expected_published)
    # An order is validated once per matching dim_products row, so duplicate product IDs fan out.
    expected_by_stage = {
        "unfinished": copy_with_ids(late_order, 8, 8),
        "duplicate": duplicates,
        "invalid": deduplicated["invalid"] + copy_with_ids(orphan_order, 7),
    }
    dropped_rows = collect_sorted(
        warehouse.table("demo_dataset_dropped").read(), *ORDER_COLUMNS, "stage"
    )
    assert dropped_rows == sort_rows(
        (*row, stage) for stage, rows in expected_by_stage.items() for row in rows
    )


def test_loads_runs_appends_and_streams_share_one_warehouse(
    spark, job, warehouse, tmp_path
):
    orders_path = str(tmp_path / "delivery")
    late_orders = [
        make_order("2025-08-09", "2026-08-09", account=account_id, amount="77")
        for account_id in range(1, 21)
    ]
    create_orders_df(spark, late_orders).write.parquet(orders_path)

    job("typed_reference_load")
    job("customer_csv_load")
    job("daily_order_run", settings=SETTINGS)
    job("order_file_append", orders_path=orders_path)
    job("order_catch_up_run", settings=NEXT_DAY_SETTINGS)
    appended_rows = collect_sorted(job("order_file_append", orders_path=orders_path))
    ingested_df = job("stream_order_ingest")
    bridge_df = job("arr_bridge_build")

    stored_rows = collect_sorted(warehouse.orders.read())
    assert len(appended_rows) == 20 and set(appended_rows) <= set(stored_rows)
    assert stored_rows == collect_sorted(
        ingested_df.filter("reject_reason IS NULL"), *ORDER_COLUMNS
    )
    assert ingested_df.count() == ingested_df.select("contract_id").distinct().count()
    assert all(
        account_id is not None and start < end
        for account_id, *_, start, end in stored_rows
    )
    assert_matches_sql(
        bridge_df,
        load_reference_sql(QUERIES["arr_bridge_build"]),
        write_tables(tmp_path, contract_orders=stored_rows),
    )
