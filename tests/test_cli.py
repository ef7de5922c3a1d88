"""End-to-end CLI tests, from synthetic reference CSV files to a revenue bridge."""

from datetime import date

import pytest

from termbook import Inputs
from termbook.catalog import QUERIES
from termbook.cli import build_parser, main
from tests.support.compare import collect_sorted
from tests.support.data import write_files

REFERENCE_FILES = {
    "dim_customers.csv": "customer_id,customer_name,country_id,cust_type_id\n1,First,1,1\n2,Second,1,1\n",
    "dim_products.csv": "product_id,product_name,pfamily_id,ptype_id,intro_date\n1,Ledger,1,1,1/1/2020\n",
    "dim_pricing.csv": "prod_id,eff_date,min_qty,max_qty,unit_price\n1,1/1/2020,1,9999,120\n",
    "dim_region.csv": "region_name,region_id\nNorth,1\n",
    "first_sizes.csv": "ptype_id,quantity,size_prob,size_running\n1,5,100,100\n",
    "delays.csv": "days_to_start,start_prob,running_total\n3,100,100\n",
    "recap_bands.csv": "min_days,max_days,recap_prob\n1,30,2\n",
}


def test_loads_reference_data_books_orders_and_reports_revenue(spark, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    csv_dir = write_files(tmp_path / "csv", REFERENCE_FILES)
    file_mappings = "quantity_curves.new=first_sizes.csv quantity_curves.recapture=first_sizes.csv day_curves.start=delays.csv"
    for command in [
        f"list_install --data-dir {warehouse_dir} --csv-dir {csv_dir} --files {file_mappings}",
        f"daily_order_run --data-dir {warehouse_dir} --run-date 2025-01-10 --seed 7",
        f"order_catch_up_run --data-dir {warehouse_dir} --run-date 2025-01-11 --seed 7",
        f"arr_bridge_build --data-dir {warehouse_dir} --output {tmp_path / 'bridge'}",
    ]:
        main([*command.split(), "--warehouse-dir", str(warehouse_dir)])

    assert collect_sorted(Inputs(spark, warehouse_dir).names) == [
        ("region", 1, "North")
    ]
    january_df = spark.read.parquet(str(tmp_path / "bridge")).filter(
        "bridge_category != 'No Change'"
    )
    assert collect_sorted(january_df) == [
        (account, date(2025, 1, 31), 50, 0, 50, "New Customer") for account in (1, 2)
    ]


def test_prints_result_when_output_is_omitted(spark, awkward, capsys):
    main(["new_logo_probability", "--data-dir", awkward, "--as-of", "2020-02-01"])
    assert "months_since_launch" in capsys.readouterr().out


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name in QUERIES:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out and name in parser.format_help()
