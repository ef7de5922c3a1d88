"""Load manually maintained CSV files into the live reference tables used by runs and reports."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substring_index, when

from termbook.functions.csv_text import NUMBER, matches_pattern, parse_date
from termbook.plans.booking.purchases import QUANTITY_CURVES
from termbook.plans.loading.declared import (
    get_field,
    first_failed_rule,
    is_accepted,
    keep_last_record_per_key,
)
from termbook.plans.loading.folder import column_names, is_loadable
from termbook.plans.quality.list_checks import require_valid_curves
from termbook.sources.csv_folder import read_file
from termbook.sources.inputs import Inputs
from termbook.sources.schemas import INPUT_SCHEMAS, column_types, empty_frame

logger = logging.getLogger(__name__)

# Key columns within each dataset, and the discriminator column for tables that hold multiple datasets.
TABLE_KEYS = {
    "dim_customers": ["customer_id"],
    "dim_products": ["product_id"],
    "dim_pricing": ["prod_id", "eff_date", "min_qty"],
    "dim_country": ["country_id"],
    "dim_names": ["entry_id"],
    "quantity_curves": ["ptype_id", "quantity"],
    "day_curves": ["day_count"],
    "recap_bands": ["min_days"],
    "new_logos_curve": ["ptype_id", "months_since_launch"],
}
DISCRIMINATOR_COLUMNS = {
    "dim_names": "list_name",
    "quantity_curves": "curve",
    "day_curves": "curve",
}
NAME_LISTS = ["region", "subregion", "cust_type", "ptype", "pfamily", "channel"]

# Default file name for each target, used unless the caller overrides it.
DEFAULT_FILES = {
    **{
        table: f"{table}.csv"
        for table in TABLE_KEYS
        if table not in DISCRIMINATOR_COLUMNS
    },
    **{f"dim_names.{name}": f"dim_{name}.csv" for name in NAME_LISTS},
    **{
        f"quantity_curves.{curve}": f"{curve}_quantity_curve.csv"
        for curve in QUANTITY_CURVES
    },
    **{
        f"day_curves.{curve}": f"{curve}_day_curve.csv"
        for curve in ("renewal", "start")
    },
}

# Fallback column name patterns. An alias applies only if exactly one header column matches.
_COLUMN_ALIAS_PATTERNS = {
    "prob": r".*_prob",
    "running_total": r".*_running",
    "day_count": r"days_to_.*",
    "entry_id": r".*_id",
    "entry_name": r".*_name",
}
_TYPE_PATTERNS = {"double": NUMBER, "decimal(18,2)": r"[0-9]+(\.[0-9]{1,2})?"}
_INTEGER_PATTERN = r"-?[0-9]+(\.0+)?"


class LoadedReferenceFile(NamedTuple):
    """A file's accepted and rejected records. ``part`` is the discriminator value in a multi-dataset table."""

    table: str
    part: str
    rows: DataFrame
    rejected: DataFrame


def load_list(
    lines: DataFrame, target: str, file_name: str
) -> LoadedReferenceFile | None:
    """Parse a file for ``target`` (a table or ``<table>.<part>``); return None if it is missing, malformed or lacks a column.

    Columns are matched by name, never by position, and extra columns are ignored. Records with a null key
    or an invalid numeric value are rejected. The rest are deduplicated, keeping the last record per key.
    """
    table, _, part = target.partition(".")
    if table not in TABLE_KEYS or bool(part) != (table in DISCRIMINATOR_COLUMNS):
        raise ValueError(f"{target} is no list that can be installed")
    file, records = read_file(lines, file_name)
    if not file or not is_loadable(file, str.lower):
        return None
    types = {
        name: data_type
        for name, data_type in column_types(INPUT_SCHEMAS[table]).items()
        if name != DISCRIMINATOR_COLUMNS.get(table)
    }
    column_indexes = {
        name: _find_column_index(name, column_names(file, str.lower)) for name in types
    }
    if missing_columns := [
        name for name, index in column_indexes.items() if index is None
    ]:
        logger.warning(
            "%s is not loaded: it has no column %s",
            file_name,
            " or ".join(missing_columns),
        )
        return None

    rules = {
        f"bad_{name}": col(name).isNull()
        & (lit(name in TABLE_KEYS[table]) | get_field(column_indexes[name]).isNotNull())
        for name, data_type in types.items()
        if name in TABLE_KEYS[table] or data_type not in ("string", "date")
    }
    typed = records.withColumns(
        {
            name: _parse_value(get_field(column_indexes[name]), data_type)
            for name, data_type in types.items()
        }
    )
    validated = typed.select("*", first_failed_rule(rules))
    rows = keep_last_record_per_key(
        validated.filter(is_accepted()).select("line_no", *types), TABLE_KEYS[table]
    ).select(*types)
    rejected = validated.filter(~is_accepted()).select(
        "file_name", "line_no", "reject_reason", "line"
    )
    return LoadedReferenceFile(
        table,
        part,
        (
            rows.select(lit(part).alias(DISCRIMINATOR_COLUMNS[table]), "*")
            if part
            else rows
        ),
        rejected,
    )


def group_by_table(
    lists: Iterable[LoadedReferenceFile | None],
) -> dict[str, list[LoadedReferenceFile]]:
    grouped = defaultdict(list)
    for loaded in filter(None, lists):
        grouped[loaded.table].append(loaded)
    return dict(grouped)


def install_table(inputs: Inputs, lists: Sequence[LoadedReferenceFile]) -> DataFrame:
    """Overwrite a live table and its quarantine table from ``lists``. A multi-dataset table keeps its other datasets."""
    table, rows = lists[0].table, _union_rows(lists)
    if table in DISCRIMINATOR_COLUMNS:
        is_replaced = col(DISCRIMINATOR_COLUMNS[table]).isin(
            [loaded.part for loaded in lists]
        )
        rows = inputs.read_or_empty(table).filter(~is_replaced).unionByName(rows)
    inputs.warehouse.table(f"{table}_rejected").replace(
        reduce(DataFrame.union, [loaded.rejected for loaded in lists])
    )
    return inputs.warehouse.table(table).replace(rows)


def load_reference_folder(
    inputs: Inputs, lines: DataFrame, file_overrides: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Load the files in ``file_overrides`` and any ``DEFAULT_FILES`` that exist, and return the stored tables.

    No table is overwritten if a file can't be loaded or a curve's probabilities don't sum to 100.
    """
    default_file_names = lines.select("file_name").filter(
        col("file_name").isin(*DEFAULT_FILES.values())
    )
    available_files = {row.file_name for row in default_file_names.distinct().collect()}
    files = {
        target: name
        for target, name in DEFAULT_FILES.items()
        if name in available_files
    } | dict(file_overrides)
    loaded_by_target = {
        target: load_list(lines, target, name) for target, name in files.items()
    }
    if failed_files := [
        files[target] for target, loaded in loaded_by_target.items() if not loaded
    ]:
        raise ValueError(
            f"nothing was installed, as these files can't be loaded: {failed_files}"
        )
    tables = group_by_table(loaded_by_target.values())
    require_valid_curves(
        *(
            (
                _union_rows(tables[name])
                if name in tables
                else empty_frame(inputs.spark, INPUT_SCHEMAS[name])
            )
            for name in ("quantity_curves", "day_curves")
        )
    )
    return {table: install_table(inputs, lists) for table, lists in tables.items()}


def _union_rows(lists: Sequence[LoadedReferenceFile]) -> DataFrame:
    return reduce(DataFrame.union, [loaded.rows for loaded in lists])


def _find_column_index(name: str, header: list[str]) -> int | None:
    matches = (
        [name]
        if name in header
        else [
            column
            for column in header
            if re.fullmatch(_COLUMN_ALIAS_PATTERNS.get(name, ""), column)
        ]
    )
    return header.index(matches[0]) if len(matches) == 1 else None


def _parse_value(text: Column, data_type: str) -> Column:
    if data_type in ("string", "date"):
        return parse_date(text) if data_type == "date" else text
    if data_type in _TYPE_PATTERNS:
        return when(matches_pattern(text, _TYPE_PATTERNS[data_type]), text).try_cast(
            data_type
        )
    return when(
        matches_pattern(text, _INTEGER_PATTERN), substring_index(text, ".", 1)
    ).try_cast(data_type)
