"""Tests that streaming queries produce the same tables regardless of arrival order, batching or restarts."""

import os
from datetime import date
from random import Random

import pyarrow.parquet as pq
import pytest

from termbook.catalog import QUERIES, load_reference_sql
from termbook.functions.dates import month_number_of
from termbook.sources import schemas
from termbook.streaming import product_revenue, renewal_matches, runtime
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, collect_sorted
from tests.support.data import create_arrow_table, assign_contract_ids, make_order
from tests.support.plans import partitions_read, recorded_writes, find_scans

OUTPUT_TABLES = {
    "stream_order_ingest": "orders_rejected",
    "stream_daily_bookings": "daily_bookings",
    "stream_arr_by_product": "arr_by_product",
    "stream_closing_bridge": "account_bridge",
    "stream_subscription_state": "subscription_state",
    "stream_renewal_matches": "renewal_matches",
}
NUM_PARTS = 4


@pytest.fixture
def landing(awkward, tmp_path):
    """Create a landing directory with the product dimension and no order files."""
    landing_dir = tmp_path / "landing"
    (landing_dir / "contract_orders.parquet").mkdir(parents=True)
    (landing_dir / "dim_products.parquet").symlink_to(f"{awkward}/dim_products.parquet")
    return landing_dir


def write_order_parts(landing_dir, parts):
    """Write the given parts of the shuffled orders as Parquet files. Duplicates of a contract span different parts."""
    orders = generate_edge_case_tables(seed=1)["contract_orders"]
    Random(1).shuffle(orders)
    for part in parts:
        arrow_table = create_arrow_table(orders[part::NUM_PARTS], schemas.ORDERS_SCHEMA)
        pq.write_table(
            arrow_table, landing_dir / "contract_orders.parquet" / f"{part}.parquet"
        )


def test_running_stream_processes_new_files(spark, awkward, landing, warehouse):
    order_stream = runtime.arriving_orders(
        spark, str(landing / "contract_orders.parquet")
    )
    table = product_revenue.revenue_table(warehouse)
    write_order_parts(landing, [0, 1])
    query = product_revenue.start_revenue(order_stream, warehouse, every="1 second")
    try:
        query.processAllAvailable()
        write_order_parts(landing, [2, 3])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        table.read(), load_reference_sql(QUERIES["stream_arr_by_product"]), awkward
    )
    assert not any(spark.conf.get(name, None) for name in runtime.STATE_STORE_SETTINGS)


YEARLY_TERMS = assign_contract_ids(
    make_order(date(year, 3, 1), date(year + 1, 3, 1)) for year in range(2015, 2026)
)


def write_order_file(landing_dir, name, orders):
    pq.write_table(
        create_arrow_table(orders, schemas.ORDERS_SCHEMA),
        landing_dir / "contract_orders.parquet" / f"{name}.parquet",
    )


@pytest.mark.parametrize(
    "name, table, years",
    [
        ("stream_order_ingest", "contract_orders", [2016]),
        ("stream_daily_bookings", "daily_bookings_contracts", [2016]),
        ("stream_renewal_matches", "renewal_match_terms", [2016, 2017, 2025]),
    ],
)
def test_new_and_redelivered_orders_scan_only_affected_partitions(
    spark, landing, warehouse, name, table, years
):
    write_order_file(landing, "history", YEARLY_TERMS[:-1])
    QUERIES[name](spark, str(landing), warehouse_dir=warehouse.root)
    write_order_file(landing, "today", [YEARLY_TERMS[-1], YEARLY_TERMS[1]])
    with partitions_read(table) as scanned_partitions:
        result_df = QUERIES[name](spark, str(landing), warehouse_dir=warehouse.root)
    # The ingest query returns its full table, so exclude that final read.
    batch_partitions = (
        scanned_partitions[: -len(YEARLY_TERMS)]
        if table == "contract_orders"
        else scanned_partitions
    )
    assert sorted(batch_partitions) == [
        month_number_of(date(year, 3, 1)) for year in years
    ]
    assert result_df.count() == len(YEARLY_TERMS) - (name == "stream_renewal_matches")


@pytest.mark.parametrize(
    "name, expected",
    [
        ("stream_subscription_state", (1, 1, 20011, date(2026, 3, 1), 0, "lapsed")),
        ("stream_closing_bridge", (1, 100, 0, "Lost Customer")),
    ],
)
def test_changing_as_of_date_does_not_reread_orders(
    spark, landing, warehouse, name, expected
):
    write_order_file(landing, "history", YEARLY_TERMS)
    QUERIES[name](spark, str(landing), warehouse_dir=warehouse.root)
    write_order_file(landing, "history", [])
    assert collect_sorted(
        QUERIES[name](
            spark, str(landing), date(2026, 4, 2), warehouse_dir=warehouse.root
        )
    ) == [expected]


def test_matching_reads_first_batch_once_and_scans_starts_and_ends_separately(
    spark, landing, warehouse, settings_of_session
):
    settings_of_session({"spark.sql.maxMetadataStringLength": "1000"})
    write_order_file(landing, "history", YEARLY_TERMS)
    order_stream = runtime.arriving_orders(
        spark, str(landing / "contract_orders.parquet")
    )
    with recorded_writes() as plans:
        query = renewal_matches.start_matching(order_stream, warehouse)
        query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        YEARLY_TERMS
    )
    assert (
        sum("PartitionFilters: []" in scan for scan in find_scans(plans, "/edges-"))
        == 1
    )


@pytest.mark.parametrize("first_batch", [0, 2, 5, 9])
def test_edge_case_matches_are_independent_of_batch_boundaries(
    spark, landing, warehouse, first_batch
):
    previous = make_order("2024-01-01", "2025-01-01", seats=None)
    renewal = make_order("2025-01-01", "2026-01-01", seats=5)
    orders = [
        renewal._replace(contract_id=1, account_id=None),
        renewal._replace(contract_id=2, end_date=None),
        renewal._replace(contract_id=3),
        renewal._replace(contract_id=3),
        previous._replace(contract_id=4),
        previous._replace(contract_id=4),
        previous._replace(contract_id=5, quantity=2),
        renewal._replace(contract_id=3, end_date=date(2027, 1, 1)),
        renewal._replace(contract_id=6, quantity=None),
    ]
    for name, batch in [
        ("first", orders[:first_batch]),
        ("second", orders[first_batch:]),
    ]:
        write_order_file(landing, name, batch)
        matches_df = QUERIES["stream_renewal_matches"](
            spark, str(landing), warehouse_dir=warehouse.root
        )
    assert collect_sorted(matches_df) == [(3, 4, 2, 2, 3), (6, 4, 2, 2, None)]
