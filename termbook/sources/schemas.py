"""Explicit schemas for the input tables. Declaring them avoids a Parquet footer scan on every read."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

ORDERS_SCHEMA = (
    "account_id bigint, contract_id bigint, contract_date date, contract_amount decimal(18,2), "
    "product_id bigint, quantity int, start_date date, end_date date"
)
CUSTOMERS_SCHEMA = (
    "customer_id bigint, customer_name string, country_id bigint, cust_type_id bigint"
)
RUN_MARKER_SCHEMA = (
    "last_run_datetime timestamp, last_run_date date, last_gen_date date"
)

INPUT_SCHEMAS = {
    "contract_orders": ORDERS_SCHEMA,
    "dim_customers": CUSTOMERS_SCHEMA,
    "dim_products": "product_id bigint, product_name string, pfamily_id bigint, ptype_id bigint, intro_date date",
    "dim_pricing": "prod_id bigint, eff_date date, min_qty int, max_qty int, unit_price decimal(18,2)",
    "dim_country": (
        "country_id bigint, country_name string, country_3alpha string, country_iso string, "
        "region_id bigint, subregion_id bigint"
    ),
    "dim_names": "list_name string, entry_id bigint, entry_name string",
    "quantity_curves": "curve string, ptype_id bigint, quantity int, prob double, running_total double",
    "day_curves": "curve string, day_count int, prob double, running_total double",
    "recap_bands": "min_days int, max_days int, recap_prob int",
    "new_logos_curve": "ptype_id bigint, months_since_launch int, new_logos_per_month int",
    "run_marker": RUN_MARKER_SCHEMA,
    "csv_lines": "file_name string, line_no bigint, line string",
}


def column_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema string, formatted like those above, into a mapping of column name to type."""
    return dict(column.split() for column in schema.split(", "))


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def small_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids starting Python workers on the executors."""
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(column_types(schema))
    }
    return spark.createDataFrame(pa.table(columns), schema)


ORDER_COLUMNS = list(column_types(ORDERS_SCHEMA))
CUSTOMER_COLUMNS = list(column_types(CUSTOMERS_SCHEMA))

# An order's business columns, excluding its surrogate key.
ORDER_CONTENT_COLUMNS = [name for name in ORDER_COLUMNS if name != "contract_id"]
