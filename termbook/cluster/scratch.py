"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from termbook.cluster import files
from termbook.cluster.session import CONCURRENT_WRITER_SETTINGS, unless_set

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(f"file://{tempfile.mkdtemp(prefix='termbook-')}")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, which must be configured except in local mode."""
    return f"{_get_checkpoint_dir(spark)}/termbook-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized within the context on exit, so scratch files don't accumulate in loops."""
    folder = scratch_path(spark, "scope")
    with files.folder_for_block(spark, folder):
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | list[str] | None = None
) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back, so they are computed only once.

    This truncates the lineage and gives the planner accurate size statistics. The files are deleted when
    the enclosing ``scratch_scope`` exits, or on application exit if there is no scope.
    """
    spark = rows.sparkSession
    folder = _scope_folder.get()
    if folder is None:
        folder = scratch_path(spark, purpose)
        files.create_temp_folder(spark, folder)
    path = f"{folder}/{purpose}-{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitioned(
    rows: DataFrame, purpose: str, by: str | list[str]
) -> DataFrame:
    """Materialize ``rows`` partitioned on the low-cardinality ``by`` columns to enable partition pruning."""
    with unless_set(rows.sparkSession, CONCURRENT_WRITER_SETTINGS):
        return materialize(rows, purpose, by)
