"""Load each CSV file in a folder into its own table, as strings or with inferred types."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, count, get, posexplode, when

from termbook.cluster.parallel import run_concurrently
from termbook.functions.csv_text import (
    INTEGER,
    NUMBER,
    matches_pattern,
    null_if_empty,
    parse_date,
    trimmed,
)
from termbook.sources.csv_folder import CsvFileMetadata, ParsedFolder
from termbook.sources.schemas import small_frame
from termbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CSV_SUFFIX = ".csv"

# One malformed value makes a column fall back to string, so inferred tables are kept separate from live tables.
TYPED_PREFIX = "typed_"

# Date columns by file name. Date types are never inferred.
DATE_COLUMNS = {"dim_products.csv": "intro_date", "dim_pricing.csv": "eff_date"}

UPLOAD_REPORT_SCHEMA = (
    "file_name string, table_name string, loaded boolean, row_count bigint"
)
COLUMN_REPORT_SCHEMA = "file_name string, column_no int, column_name string, column_type string, null_count bigint"


def column_names(
    file: CsvFileMetadata, normalize_case: Callable[[str], str]
) -> list[str]:
    return [
        normalize_case(name.translate(str.maketrans("", "", "'\"")).strip(" "))
        for name in file.header
    ]


def is_loadable(file: CsvFileMetadata, normalize_case: Callable[[str], str]) -> bool:
    """Return whether the file can be loaded as a table, logging any validation errors."""
    names = column_names(file, normalize_case)
    checks = {
        "it has no header": not names,
        "a column has no name": "" in names,
        "a column name is repeated": len(set(names)) < len(names),
        "a record has more fields than the header": file.most_fields > len(names),
    }
    errors = [message for message, failed in checks.items() if failed]
    if errors:
        logger.warning("%s is not loaded: %s", file.name, "; ".join(errors))
    return not errors


def _parse_csv_files(lines: DataFrame) -> ParsedFolder:
    return ParsedFolder(lines.filter(col("file_name").endswith(CSV_SUFFIX)))


def _table_name(file: CsvFileMetadata, normalize_case: Callable[[str], str]) -> str:
    return normalize_case(file.name.removesuffix(CSV_SUFFIX))


def _load_all(
    warehouse: Warehouse,
    files: list[CsvFileMetadata],
    normalize_case: Callable[[str], str],
    load_file: Callable[[CsvFileMetadata], None],
) -> None:
    """Load files concurrently. Files whose names differ only in case share a table and are loaded sequentially."""
    files_by_table = defaultdict(list)
    for file in files:
        files_by_table[_table_name(file, normalize_case)].append(file)

    def load_sequentially(table_files: list[CsvFileMetadata]) -> None:
        for file in table_files:
            load_file(file)

    run_concurrently(
        warehouse.spark,
        *(
            partial(load_sequentially, table_files)
            for table_files in files_by_table.values()
        ),
    )


def upload_as_text(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite one all-string table per file, named in uppercase, and report each file's load status.

    A file that is malformed or can't be written is reported as not loaded and doesn't block the others.
    """
    parsed, row_counts = _parse_csv_files(lines), {}
    files = parsed.files

    def load_file(file: CsvFileMetadata) -> None:
        names = column_names(file, str.upper)
        columns = [
            null_if_empty(get("fields", index)).alias(name)
            for index, name in enumerate(names)
        ]
        try:
            warehouse.table(_table_name(file, str.upper)).replace(
                parsed.records(file).select(columns)
            )
        except Exception:
            logger.exception("%s is not loaded: writing its table failed", file.name)
        else:
            row_counts[file.name] = file.records

    _load_all(
        warehouse,
        [file for file in files if is_loadable(file, str.upper)],
        str.upper,
        load_file,
    )
    report = [
        (
            f.name,
            _table_name(f, str.upper),
            f.name in row_counts,
            row_counts.get(f.name, 0),
        )
        for f in files
    ]
    return small_frame(warehouse.spark, report, UPLOAD_REPORT_SCHEMA)


def _profile_columns(records: DataFrame) -> dict[tuple[str, int], tuple[str, int, int]]:
    """Map (file name, column index) to (narrowest type, non-null count, valid date count), omitting all-null columns."""
    value = col("value")
    inferred_type = (
        when(bool_and(matches_pattern(value, INTEGER)), "bigint")
        .when(bool_and(matches_pattern(value, NUMBER)), "double")
        .otherwise("string")
    )
    profiles = (
        records.select("file_name", posexplode("fields").alias("index", "value"))
        .withColumn("value", trimmed(value))
        .filter(value.isNotNull())
        .groupBy("file_name", "index")
        .agg(inferred_type, count(value), count(parse_date(value)))
    )
    return {
        (name, index): tuple(profile) for name, index, *profile in profiles.collect()
    }


def _cast_field(index: int, data_type: str) -> Column:
    text = trimmed(get("fields", index))
    return parse_date(text) if data_type == "date" else text.cast(data_type)


def load_typed(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite one typed table per well-formed file, named ``typed_<file>`` in lowercase, and report the schemas.

    Types are inferred from all values in a single pass over the folder.
    """
    parsed = _parse_csv_files(lines)
    files = [file for file in parsed.files if is_loadable(file, str.lower)]
    profiles = _profile_columns(parsed.all_records(files))
    report, columns_by_file = [], defaultdict(list)
    for file in files:
        for index, name in enumerate(column_names(file, str.lower)):
            data_type, non_null_count, date_count = profiles.get(
                (file.name, index), ("string", 0, 0)
            )
            if DATE_COLUMNS.get(file.name) == name:
                data_type, non_null_count = "date", date_count
            report.append(
                (file.name, index + 1, name, data_type, file.records - non_null_count)
            )
            columns_by_file[file.name].append(_cast_field(index, data_type).alias(name))

    def load_file(file: CsvFileMetadata) -> None:
        table = warehouse.table(TYPED_PREFIX + _table_name(file, str.lower))
        table.replace(parsed.records(file).select(columns_by_file[file.name]))

    _load_all(warehouse, files, str.lower, load_file)
    return small_frame(warehouse.spark, report, COLUMN_REPORT_SCHEMA)
