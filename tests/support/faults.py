"""Fault injection helpers for interrupting a job's writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import concat, lit, raise_error, rand

FAILURE_MESSAGE = "stopped by the test"


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails any task evaluating one of its rows."""
    return df.filter(raise_error(concat(lit(FAILURE_MESSAGE), rand())).isNull())


@contextmanager
def interrupted_write(
    table: str, number: int = 1, after: bool = False
) -> Iterator[None]:
    """Raise an error during, or just after, the block's ``number``-th write to ``table``."""
    original_save = DataFrameWriter.save
    write_counter = count(1)

    def failing_save(writer: DataFrameWriter, path: str, *args, **options) -> None:
        if f"/{table}/" not in path or next(write_counter) != number:
            return original_save(writer, path, *args, **options)
        original_save(
            writer if after else inject_task_failure(writer._df).write,
            path,
            *args,
            **options,
        )
        raise RuntimeError(FAILURE_MESSAGE)

    with patch.object(DataFrameWriter, "save", failing_save):
        yield


@contextmanager
def stop_at_write(table: str, number: int = 1, after: bool = False) -> Iterator[None]:
    """Inject a write failure and assert that the block raises it."""
    with interrupted_write(table, number, after), pytest.raises(
        Exception, match=FAILURE_MESSAGE
    ):
        yield
