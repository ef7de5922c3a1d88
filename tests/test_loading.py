"""Tests for the tables written by the loaders. All file contents are synthetic, including the corrupted lines."""

import csv
import re
from collections import Counter
from datetime import date
from itertools import product
from pathlib import Path

import pytest

from termbook import Inputs
from termbook.plans.loading import queries
from termbook.sources.csv_folder import read_csv_folder
from tests.support.awkward import CSV_FILES, BOM
from tests.support.compare import assert_within_five_sigma, sort_rows, collect_sorted
from tests.support.data import write_files
from tests.support.faults import interrupted_write
from tests.support.plans import recorded_writes


def test_csv_folder_upload_loads_columns_as_strings(spark, empty, warehouse, tmp_path):
    files = {
        "a b+50%.csv": f'{BOM} id ,"Name"\r\n1, padded \r\n\r\n2,"a, ""b"""\r\n,\r\n3\r\n',
        "empty.csv": "",
        "notes.txt": "x\n1\n",
    }
    report = queries.csv_folder_upload(
        spark, empty, write_files(tmp_path / "csv", files), warehouse.root
    )
    assert collect_sorted(report) == [
        ("a b+50%.csv", "A B+50%", True, 4),
        ("empty.csv", "EMPTY", False, 0),
    ]
    table = warehouse.table("A B+50%").read()
    assert table.dtypes == [("ID", "string"), ("NAME", "string")]
    assert collect_sorted(table) == [
        ("1", " padded "),
        ("2", 'a, "b"'),
        ("3", None),
        (None, None),
    ]


def test_line_numbers_are_sequential_across_file_splits(
    spark, settings_of_session, tmp_path
):
    settings_of_session(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    line_counts = {"long.csv": 3000, "short.csv": 5}
    files = {
        name: "\n".join(map(str, range(1, count + 1)))
        for name, count in line_counts.items()
    }
    lines = read_csv_folder(spark, write_files(tmp_path, files)).filter("line != ''")
    assert collect_sorted(lines) == [
        (name, n, str(n))
        for name, count in line_counts.items()
        for n in range(1, count + 1)
    ]


def test_failed_write_does_not_block_other_files(spark, awkward, warehouse):
    with interrupted_write("DIM_PRODUCTS"):
        report = queries.csv_folder_upload(spark, awkward, warehouse_dir=warehouse.root)
    assert collect_sorted(
        report.filter("table_name = 'DIM_PRODUCTS'"), "loaded", "row_count"
    ) == [(False, 0)]
    loaded = collect_sorted(
        report.filter("loaded AND table_name != 'TYPES'"), "table_name", "row_count"
    )
    assert len(loaded) == 4 and all(
        warehouse.table(name).read().count() == count for name, count in loaded
    )


def test_typed_reference_load_writes_typed_values(spark, awkward, warehouse):
    queries.typed_reference_load(spark, awkward, warehouse_dir=warehouse.root)
    launch_dates = [
        (1, date(2024, 7, 31)),
        (2, None),
        (3, None),
        (4, None),
        (5, date(2020, 1, 2)),
    ]
    assert collect_sorted(warehouse.table("typed_dim_products").read()) == launch_dates
    mixed_type_rows = [
        (-2, 1.0, -0.5, "2", None, None),
        (1, 1234567890123456789.0, 1.0, "1.", None, "1/1/2024"),
    ]
    assert collect_sorted(warehouse.table("typed_types").read()) == mixed_type_rows
    assert collect_sorted(
        Inputs(spark, awkward, warehouse.root).pricing
    ) == collect_sorted(Inputs(spark, awkward).pricing)


def test_each_customer_record_is_either_accepted_or_rejected(spark, awkward, warehouse):
    queries.customer_csv_load(spark, awkward, warehouse_dir=warehouse.root)
    accepted = collect_sorted(warehouse.table("dim_customers_v2").read(), "line_no")
    rejected = collect_sorted(
        warehouse.table("dim_customers_v2_rejected").read(),
        "line_no",
        "line",
        "reject_reason",
    )
    records = {
        line_no: line
        for line_no, line in enumerate(CSV_FILES["dim_customers_v2.csv"], 1)
        if line_no > 2 and line
    }
    assert sorted(row[0] for row in accepted + rejected) == list(records)
    assert all(
        line == records[line_no] and reason for line_no, line, reason in rejected
    )


def test_inputs_read_latest_loaded_record_per_customer(
    spark, awkward, empty, warehouse
):
    records = queries.customer_csv_load(spark, awkward, warehouse_dir=warehouse.root)
    latest_by_customer = {
        row[1]: row[1:5]
        for row in collect_sorted(records.filter("reject_reason IS NULL"))
    }
    assert collect_sorted(
        Inputs(spark, awkward, warehouse.root).customers
    ) == sort_rows(latest_by_customer.values())
    queries.customer_csv_load(spark, empty, warehouse_dir=warehouse.root)
    assert warehouse.customers.read().count() == len(latest_by_customer)


def test_csv_folder_upload_parses_once_and_prunes_partitions_by_file(
    spark, awkward, settings_of_session
):
    settings_of_session({"spark.sql.maxMetadataStringLength": "1000"})
    with recorded_writes() as plans:
        queries.csv_folder_upload(spark, awkward)
    parse_plan, *table_plans = plans
    assert "csv_lines.parquet" in parse_plan and len(table_plans) > 4
    assert all(
        re.search(r"PartitionFilters: \[[^]]*file#", plan) and "csv_lines" not in plan
        for plan in table_plans
    )


def test_list_install_maps_columns_by_name_and_quarantines_invalid_rows(
    spark, awkward, warehouse, tmp_path
):
    curve = [
        "note,running_total,ptype_id,prob,quantity",
        "a,1,1,1,1",
        "b,40,1,40,1",
        "c,100,1,60.0,2.0",
        "d,5,1,5%,3",
    ]
    csv_dir = write_files(
        tmp_path / "csv",
        {"new_quantity_curve.csv": "\n".join([*curve, "e,5,,5,4", "f,1,1,1,3e9"])},
    )
    existing_rows = collect_sorted(
        Inputs(spark, awkward).quantity_curves.filter("curve != 'new'")
    )
    report = queries.list_install(spark, awkward, csv_dir, warehouse_dir=warehouse.root)
    assert collect_sorted(report) == [("quantity_curves", len(existing_rows) + 2, 3)]
    new_rows = [("new", 1, 1, 40, 40), ("new", 1, 2, 60, 100)]
    assert collect_sorted(Inputs(spark, warehouse.root).quantity_curves) == sort_rows(
        existing_rows + new_rows
    )
    reasons = collect_sorted(
        warehouse.table("quantity_curves_rejected").read(), "line_no", "reject_reason"
    )
    assert reasons == [(5, "bad_prob"), (6, "bad_ptype_id"), (7, "bad_quantity")]


@pytest.mark.parametrize(
    "curve",
    ["day_count,prob,running_total\n1,635,1635\n2,1000,1000", "day_count,share\n1,100"],
)
def test_invalid_curve_aborts_entire_install(
    spark, awkward, warehouse, tmp_path, curve
):
    files = {
        "renewal_day_curve.csv": curve,
        "recap_bands.csv": "min_days,max_days,recap_prob\n1,30,2",
    }
    with pytest.raises(ValueError, match="nothing was installed"):
        queries.list_install(
            spark,
            awkward,
            write_files(tmp_path / "csv", files),
            warehouse_dir=warehouse.root,
        )
    assert not Path(warehouse.root).exists()


def test_pricing_load_overwrites_prices_and_quarantines_invalid_rows(
    spark, awkward, warehouse
):
    loaded = queries.pricing_csv_load(spark, awkward, warehouse_dir=warehouse.root)
    assert collect_sorted(
        Inputs(spark, awkward, warehouse.root).pricing
    ) == collect_sorted(loaded.drop("line_no"))
    reason_counts = dict(
        collect_sorted(
            warehouse.table("dim_pricing_rejected")
            .read()
            .groupBy("reject_reason")
            .count()
        )
    )
    assert reason_counts == dict(
        bad_eff_date=5,
        bad_max_qty=1,
        bad_prod_id=1,
        bad_unit_price=4,
        wrong_field_count=1,
    )


def test_synthetic_customers_are_uniform_deterministic_and_valid_csv(
    spark, awkward, warehouse
):
    other_seed_customers = collect_sorted(
        queries.synthetic_customers(
            spark, awkward, seed=7, warehouse_dir=warehouse.root
        )
    )
    stored = queries.synthetic_customers(spark, awkward, warehouse_dir=warehouse.root)
    customers = collect_sorted(stored)
    assert [row[0] for row in customers] == list(range(1, 10_001)) and all(
        row[1] for row in customers
    )
    assert (
        other_seed_customers
        != customers
        == collect_sorted(queries.synthetic_customers(spark, awkward))
    )

    customer_types = [
        entry
        for (entry,) in collect_sorted(
            Inputs(spark, awkward).names.filter("list_name = 'cust_type'"), "entry_id"
        )
    ]
    country_type_counts = Counter(row[2:] for row in customers)
    assert sorted(country_type_counts) == list(product([1, 2, 3], customer_types))
    for count in country_type_counts.values():
        assert_within_five_sigma(count, [1 / len(country_type_counts)] * len(customers))

    csv_texts = [
        Path(uri.removeprefix("file://")).read_text(encoding="utf-8")
        for uri in stored.inputFiles()
    ]
    csv_rows = [
        (int(row["customer_id"]), row["customer_name"])
        for text in csv_texts
        for row in csv.DictReader(text.splitlines())
    ]
    assert sort_rows(csv_rows) == [row[:2] for row in customers]


def test_empty_lookup_lists_produce_null_country_and_type(spark, empty):
    customers = queries.synthetic_customers(spark, empty, count=2)
    assert collect_sorted(customers.drop("customer_name")) == [
        (1, None, None),
        (2, None, None),
    ]
