"""Load the customer and pricing files with explicit schemas and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, size, struct, when

from termbook.cluster.parallel import run_concurrently
from termbook.functions.csv_text import (
    INTEGER,
    PRICE,
    SEAT_COUNT,
    UNSIGNED_ID,
    parse,
    parse_date,
    trimmed,
)
from termbook.functions.money import AMOUNT
from termbook.sources.csv_folder import has_file, read_file
from termbook.sources.schemas import CUSTOMER_COLUMNS
from termbook.sources.warehouse import Warehouse

CUSTOMER_FILE = "dim_customers_v2.csv"
PRICING_FILE = "dim_pricing.csv"


def get_field(index: int) -> Column:
    return trimmed(get("fields", index))


def first_failed_rule(rules: dict[str, Column]) -> Column:
    return coalesce(
        *(when(is_violated, name) for name, is_violated in rules.items())
    ).alias("reject_reason")


def is_accepted() -> Column:
    return col("reject_reason").isNull()


def keep_last_record_per_key(records: DataFrame, key_columns: list[str]) -> DataFrame:
    """Deduplicate by key, keeping the record with the highest line number."""
    value_columns = [
        name for name in records.columns if name not in (*key_columns, "line_no")
    ]
    return (
        records.groupBy(key_columns)
        .agg(F.max(struct("line_no", *value_columns)).alias("last"))
        .select(*key_columns, "last.*")
    )


def parse_customer_records(
    lines: DataFrame, file_name: str = CUSTOMER_FILE
) -> DataFrame:
    """Parse and validate the customer file, returning each record's raw line, typed fields and any ``reject_reason``."""
    _, records = read_file(lines, file_name)
    typed = records.withColumns(
        {
            "customer_id": parse(get_field(0), INTEGER, "bigint"),
            "customer_name": get_field(1),
            "country_id": parse(get_field(2), INTEGER, "bigint"),
            "cust_type_id": parse(get_field(3), INTEGER, "bigint"),
        }
    )
    rules = {
        "too_many_fields": size("fields") > len(CUSTOMER_COLUMNS),
        "bad_customer_id": col("customer_id").isNull(),
        "bad_country_id": col("country_id").isNull() & get_field(2).isNotNull(),
        "bad_cust_type_id": col("cust_type_id").isNull() & get_field(3).isNotNull(),
    }
    return typed.select("line_no", *CUSTOMER_COLUMNS, first_failed_rule(rules), "line")


def load_customers(
    warehouse: Warehouse, lines: DataFrame, file_name: str = CUSTOMER_FILE
) -> DataFrame:
    """Write the file's accepted and rejected records to separate tables and return their union as stored.

    The customer table is overwritten with the last accepted record per ID, unless the file is missing.
    """
    parsed = parse_customer_records(lines, file_name)
    accepted, rejected = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("dim_customers_v2").replace(
            parsed.filter(is_accepted()).drop("reject_reason", "line")
        ),
        lambda: warehouse.table("dim_customers_v2_rejected").replace(
            parsed.filter(~is_accepted())
        ),
    )
    if has_file(lines, file_name):
        warehouse.customers.replace(keep_last_record_per_key(accepted, ["customer_id"]))
    return accepted.unionByName(rejected.drop("line"), allowMissingColumns=True)


def load_pricing(
    warehouse: Warehouse, lines: DataFrame, file_name: str = PRICING_FILE
) -> DataFrame:
    """Overwrite the pricing table and its quarantine table, and return the stored prices."""
    columns = {
        "prod_id": parse(get_field(0), UNSIGNED_ID, "bigint"),
        "eff_date": parse_date(get_field(1)),
        "min_qty": parse(get_field(2), SEAT_COUNT, "int"),
        "max_qty": parse(get_field(3), SEAT_COUNT, "int"),
        "unit_price": parse(get_field(4), PRICE, AMOUNT),
    }
    rules = {"wrong_field_count": size("fields") != len(columns)}
    rules |= {f"bad_{name}": col(name).isNull() for name in columns}
    _, records = read_file(lines, file_name)
    parsed = records.withColumns(columns).select("*", first_failed_rule(rules))
    accepted = parsed.filter(is_accepted()).select(*columns, "line_no")
    prices = keep_last_record_per_key(
        accepted, ["prod_id", "eff_date", "min_qty"]
    ).select(accepted.columns)
    rejected = parsed.filter(~is_accepted()).select("line_no", "reject_reason", "line")
    stored_prices, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("dim_pricing").replace(prices),
        lambda: warehouse.table("dim_pricing_rejected").replace(rejected),
    )
    return stored_prices
