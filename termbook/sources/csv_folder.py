"""Read a folder of CSV files as a table of lines: ``file_name``, ``line_no`` and ``line``.

A file's leading byte order mark and any empty or space-only lines are dropped. The first remaining
line is the header and each later line is a record; multiline records are not supported. Records are never
grouped or sorted by file, so one large file is read with the same parallelism as many small ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    ltrim,
    monotonically_increasing_id,
    replace,
    size,
    struct,
    substr,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from termbook.cluster.files import list_folder
from termbook.cluster.scratch import materialize
from termbook.cluster.sizes import broadcast_if_few_rows
from termbook.functions.csv_text import BYTE_ORDER_MARK, split_fields
from termbook.sources.schemas import INPUT_SCHEMAS, small_frame


@dataclass(frozen=True)
class CsvFileMetadata:
    """Metadata for one CSV file. ``most_fields`` is the maximum number of fields on any line."""

    name: str
    header_no: int | None
    header: list[str]
    records: int
    most_fields: int


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a filesystem folder as numbered lines.

    Lines are numbered within each file split and offset by the line counts of the preceding splits,
    so a large file doesn't have to go through a single task.
    """
    split_keys = ["file_name", "split_start"]
    lines = spark.read.text(folder).select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )
    lines = materialize(lines, "lines")
    preceding_splits = (
        Window.partitionBy("file_name")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        lines.groupBy(split_keys)
        .agg(count("*").alias("lines"), F.min("serial").alias("first_serial"))
        .select(
            *split_keys,
            (
                zeroifnull(F.sum("lines").over(preceding_splits))
                + 1
                - col("first_serial")
            ).alias("offset"),
        )
    )
    with_offsets = lines.join(
        broadcast_if_few_rows(materialize(offsets, "offsets")), split_keys
    )
    # Add a blank line 0 per file so that empty files are still listed. The text reader has already stripped the BOM.
    placeholders = small_frame(
        spark,
        [(name, 0, "") for name in list_folder(spark, folder)],
        INPUT_SCHEMAS["csv_lines"],
    )
    return placeholders.union(
        with_offsets.select("file_name", col("serial") + col("offset"), "line")
    )


def _with_file_number(
    lines: DataFrame, line_numbers: Sequence[tuple[str, int | None]], col_name: str
) -> DataFrame:
    """Inner join ``lines`` to the per-file ``line_numbers``, adding each file's number as ``col_name``."""
    per_file = small_frame(
        lines.sparkSession, line_numbers, f"file_name string, {col_name} bigint"
    )
    return lines.join(broadcast_if_few_rows(per_file, len(line_numbers)), "file_name")


def _parse_nonempty_lines(lines: DataFrame) -> tuple[list[str], DataFrame]:
    """Return all file names, and the header and record lines with their parsed ``fields``."""
    first_line_numbers = lines.groupBy("file_name").agg(F.min("line_no")).collect()
    line = col("line")
    has_bom = line.startswith(BYTE_ORDER_MARK) & (col("line_no") == col("opening"))
    parsed_lines = (
        _with_file_number(lines, first_line_numbers, "opening")
        .withColumn("line", when(has_bom, substr(line, lit(2))).otherwise(line))
        .filter(ltrim(line) != "")
        # The explode stops the optimizer from inlining the split into every filter and column that uses a field.
        .select(*lines.columns, explode(array(split_fields(line))).alias("fields"))
    )
    return sorted(name for name, _ in first_line_numbers), parsed_lines


def _collect_file_metadata(
    file_names: Iterable[str], parsed_lines: DataFrame
) -> list[CsvFileMetadata]:
    header = F.min(struct("line_no", "fields"))
    max_fields = F.max(size("fields"))
    file_stats = parsed_lines.groupBy("file_name").agg(
        header["line_no"], header["fields"], count("*") - 1, max_fields
    )
    metadata_by_name = {
        row.file_name: CsvFileMetadata(*row) for row in file_stats.toLocalIterator()
    }
    return [
        metadata_by_name.get(name, CsvFileMetadata(name, None, [], 0, 0))
        for name in file_names
    ]


class ParsedFolder:
    """CSV lines parsed once and materialized, partitioned by file. ``files`` holds the metadata, sorted by name."""

    def __init__(self, lines: DataFrame) -> None:
        file_names, parsed_lines = _parse_nonempty_lines(lines)
        # Hash the file name so that it is always safe to use as a partition folder name.
        self._parsed = materialize(
            parsed_lines.drop("line").withColumn("file", xxhash64("file_name")),
            "records",
            "file",
        )
        self.files = _collect_file_metadata(file_names, self._parsed)

    def records(self, file: CsvFileMetadata) -> DataFrame:
        """Return one file's records with their ``fields``. Other files' partitions are pruned."""
        matches_file = (col("file") == xxhash64(lit(file.name))) & (
            col("file_name") == file.name
        )
        return self._parsed.filter(matches_file & (col("line_no") > file.header_no))

    def all_records(self, files: Sequence[CsvFileMetadata]) -> DataFrame:
        header_line_numbers = [(file.name, file.header_no) for file in files]
        return _with_file_number(self._parsed, header_line_numbers, "header_no").filter(
            col("line_no") > col("header_no")
        )


def has_file(lines: DataFrame, file_name: str) -> bool:
    return not lines.filter(col("file_name") == file_name).isEmpty()


def read_file(
    lines: DataFrame, file_name: str
) -> tuple[CsvFileMetadata | None, DataFrame]:
    """Return a file's metadata and its records with ``line`` and ``fields``, or None and no rows if it is missing."""
    file_names, parsed_lines = _parse_nonempty_lines(
        lines.filter(col("file_name") == file_name)
    )
    file = next(iter(_collect_file_metadata(file_names, parsed_lines)), None)
    return file, parsed_lines.filter(col("line_no") > (file and file.header_no))
