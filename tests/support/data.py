"""Helpers for building input tables from Python rows."""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from termbook.sources import schemas

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Order(NamedTuple):
    account_id: int | None
    contract_id: int | None
    contract_date: date
    contract_amount: Decimal | None
    product_id: int
    quantity: int | None
    start_date: date | None
    end_date: date | None


def day(text: str | date | None) -> date | None:
    return date.fromisoformat(text) if isinstance(text, str) else text


def make_order(
    start,
    end,
    *,
    account=1,
    product=1,
    amount="1200",
    seats=1,
    booked=None,
    contract=None,
) -> Order:
    """Build an order. The booking date ``booked`` defaults to the start date."""
    contract_amount = None if amount is None else Decimal(amount)
    return Order(
        account,
        contract,
        day(booked or start),
        contract_amount,
        product,
        seats,
        day(start),
        day(end),
    )


def assign_contract_ids(orders: Iterable[Order]) -> list[Order]:
    """Fill in missing contract IDs by row position, starting at 20001."""
    return [
        row._replace(contract_id=row.contract_id or default_id)
        for default_id, row in enumerate(orders, 20001)
    ]


def csv_lines(files: dict[str, list[str]]) -> list[tuple[str, int, str]]:
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in schemas.column_types(schema).items()
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def create_orders_df(spark: SparkSession, orders: Iterable[Order]) -> DataFrame:
    return create_df(spark, assign_contract_ids(orders), schemas.ORDERS_SCHEMA)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.INPUT_SCHEMAS | tables:
        pq.write_table(
            create_arrow_table(tables.get(name, []), schemas.INPUT_SCHEMAS[name]),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def get_sample_data_dir(scale: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder of the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"], scale))
