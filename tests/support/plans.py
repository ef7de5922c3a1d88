"""Helpers for inspecting physical plans and recording a job's reads and writes."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_ancestor_nodes(plan: str, scan: str) -> list[str]:
    """Return the names of a scan's ancestor nodes in the plan, nearest first."""
    nodes = [
        re.match(r"(\W*)(\w*)", line) for line in plan[: plan.index(scan)].splitlines()
    ]
    names = []
    depth = len(nodes[-1][1])
    for indent, name in (node.groups() for node in reversed(nodes)):
        if len(indent) < depth:
            depth = len(indent)
            names.append(name)
    return names


def find_scans(plans: list[str], path: str) -> list[str]:
    """Return the FileScan lines in ``plans`` that contain ``path``."""
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and path in line
    ]


@contextmanager
def recorded_writes() -> Iterator[list[str]]:
    """Record the physical plan of each DataFrame written within the block."""
    plans = []

    def wrap_write(write: Callable[..., None]) -> Callable[..., None]:
        def record_write(writer: DataFrameWriter, *args, **options) -> None:
            plans.append(get_executed_plan(writer._df))
            write(writer, *args, **options)

        return record_write

    with ExitStack() as patches:
        for method in ("save", "parquet"):
            patches.enter_context(
                patch.object(
                    DataFrameWriter,
                    method,
                    wrap_write(getattr(DataFrameWriter, method)),
                )
            )
        yield plans


@contextmanager
def partitions_read(table: str) -> Iterator[list[int]]:
    """Record the partitions of ``table`` read within the block, with one entry per partition per read."""
    partitions = []
    original_parquet = DataFrameReader.parquet

    def record_read(reader: DataFrameReader, *paths: str) -> DataFrame:
        partitions.extend(
            {
                int(match[1])
                for path in paths
                if (match := re.search(rf"/{table}/.*part=(.+)", path))
            }
        )
        return original_parquet(reader, *paths)

    with patch.object(DataFrameReader, "parquet", record_read):
        yield partitions
