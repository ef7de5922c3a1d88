"""Distribute code and model files to executors through the cluster's shared folder."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import termbook
from termbook.cluster import files
from termbook.cluster.scratch import scratch_path
from termbook.cluster.session import unless_set

Batches = Iterator[pa.RecordBatch]

# Spark includes the row that crosses this limit in the batch, so leave headroom for most batches to fit in 4 MiB.
BATCH_BYTES = 4_000_000

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file that persists for the application's lifetime, so replacement executors can also fetch it."""
    folder = scratch_path(spark, "file")
    files.create_temp_folder(spark, folder)
    files.write_bytes(spark, f"{folder}/{name}", content)
    return f"{folder}/{name}"


def ship_package(spark: SparkSession) -> None:
    """Make termbook importable on executors even if it is only installed on the driver."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(termbook.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.write(module, module.relative_to(package_dir.parent))
    spark.sparkContext.addPyFile(
        write_shared_file(spark, "termbook-modules.zip", archive.getvalue())
    )
    _contexts_with_package.add(spark.sparkContext)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to about ``BATCH_BYTES`` for jobs run in this context, unless the session sets a size.

    Spark otherwise sends up to 64 MB per batch, and each task holds several copies off-heap, where they can't spill.
    """
    return unless_set(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Python workers are reused across tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()


def arrow_function(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as an Arrow UDF."""
    ship_package(spark)
    return arrow_udf(lambda *columns: func(*columns), return_type)


def chunked_arrow_function(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    split_batch: Callable[[pa.Array], Iterator[pa.Array]],
    return_type: str,
) -> Callable[..., Column]:
    """Create a single-column Arrow UDF for large outputs. ``split_batch`` splits each batch into consecutive chunks.

    Results are streamed back per chunk, so neither Python nor the JVM buffers the output of a whole batch.
    """
    ship_package(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, split_batch(batch))
        release_memory()

    return arrow_udf(process_batches, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must bound the group size."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)
