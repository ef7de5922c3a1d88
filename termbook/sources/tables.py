"""Versioned tables with atomic full overwrites.

Spark's overwrite mode deletes the old rows before the new ones exist. To avoid that, every write is a
plain ``DataFrame.write`` to a new version directory under the table's path, and is committed only once
Spark has written its ``_SUCCESS`` marker. Readers see the latest committed version::

    active_pricing/00000001-/
    active_pricing/00000002-/

An optional label after the dash identifies the source of the data and is committed atomically with it.
Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from termbook.cluster import files
from termbook.sources.schemas import empty_frame

_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-(.*)")
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class TableVersion(NamedTuple):
    """A single version directory of a table."""

    number: int
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{quote(self.label, safe='')}"


class Table:
    """A versioned table in which each write is a full overwrite."""

    file_format = "parquet"
    file_options: Mapping[str, str] = {}

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def exists(self) -> bool:
        return self.last_write() is not None

    def last_write(self) -> TableVersion | None:
        return next(filter(self._is_finished, reversed(self._writes())), None)

    def has_applied(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(label) and any(
            version.label == label and self._is_finished(version)
            for version in self._writes()
        )

    def read(self) -> DataFrame:
        """Read the latest committed version. An unwritten table with a declared schema reads as empty."""
        if version := self.last_write():
            return self.spark.read.load(
                f"{self.path}/{version.name}",
                self.file_format,
                self.schema,
                **self.file_options,
            )
        return self._nothing()

    def replace(
        self, df: DataFrame, label: str = "", partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the data read back from storage."""
        path = f"{self.path}/{self._next_write(label).name}"
        self._save(df, path, partition_by)
        stored_df = self.spark.read.load(
            path, self.file_format, df.schema, **self.file_options
        )
        return stored_df.select(df.columns) if partition_by else stored_df

    def create_if_missing(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` if it does not exist yet."""
        if not self.exists():
            self.replace(df)

    def obsolete_paths(self) -> list[str]:
        """Return the paths of superseded versions, for a retention job to expire."""
        latest = self.last_write()
        return [
            f"{self.path}/{version.name}"
            for version in self._writes()
            if latest and version < latest
        ]

    def _nothing(self) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"nothing is stored at {self.path}")
        return empty_frame(self.spark, self.schema)

    def _writes(self) -> list[TableVersion]:
        """List all versions, oldest first, including uncommitted ones."""
        matches = filter(
            None,
            map(
                _FOLDER_NAME_PATTERN.fullmatch, files.list_folder(self.spark, self.path)
            ),
        )
        return sorted(
            TableVersion(int(match[1]), unquote(match[2])) for match in matches
        )

    def _is_finished(self, version: TableVersion) -> bool:
        return files.exists(self.spark, f"{self.path}/{version.name}/_SUCCESS")

    def _next_write(self, label: str) -> TableVersion:
        return TableVersion(
            max((version.number for version in self._writes()), default=0) + 1, label
        )

    def _save(
        self, df: DataFrame, path: str, partition_by: str | None, mode: str = "error"
    ) -> None:
        df.write.option(_SUCCESS_MARKER_CONF, "true").save(
            path, self.file_format, mode, partition_by, **self.file_options
        )


class CsvTable(Table):
    """A table stored as UTF-8 CSV files with a header row."""

    file_format = "csv"
    file_options = {"header": "true", "encoding": "UTF-8", "escape": '"'}
