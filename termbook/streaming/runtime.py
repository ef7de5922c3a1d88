"""Helpers for reading order streams and writing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from termbook.cluster.scratch import materialize, scratch_scope
from termbook.cluster.session import unless_set
from termbook.cluster.sizes import is_within_broadcast_limit
from termbook.operators.joins import join_with_scaled_partitions
from termbook.operators.orders import deduplicate_contracts
from termbook.sources import schemas
from termbook.sources.partitioned import PartitionedTable
from termbook.sources.tables import Table

# State grows with the data, so keep it on executor disk in RocksDB and use changelog
# checkpointing. Values already set on the session take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


def arriving_orders(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet order files as a stream. ``path`` can be a directory, a single file or a file name glob."""
    reader = spark.readStream.schema(schemas.ORDERS_SCHEMA).option(
        "maxFileAge", MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark requires a literal path to be a directory, but a glob can also match a single file.
    parent_dir, _, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent_dir}/{{{basename}}}")


def filter_new_contracts(
    batch_df: DataFrame, table: PartitionedTable, *other_tables: PartitionedTable
) -> DataFrame:
    """Deduplicate a micro-batch by contract and drop contracts that already exist in any of the tables.

    All tables must be partitioned by booking month. Duplicates can arrive years apart, so a streaming
    ``dropDuplicates`` would keep every ID in executor state indefinitely. The tables already store the
    IDs, and because duplicates share a contract date, only the batch's month partitions are read.
    """
    incoming_df = materialize(deduplicate_contracts(batch_df), "arrived")
    month_counts = table.partitions_of(incoming_df)
    join_keys = ["contract_id"]
    if not (
        id_dfs := [
            target.read(month_counts).select(join_keys)
            for target in (table, *other_tables)
            if target.exists()
        ]
    ):
        return incoming_df
    existing_ids_df = reduce(DataFrame.union, id_dfs)
    if not is_within_broadcast_limit(sum(month_counts.values())):
        return join_with_scaled_partitions(
            incoming_df, existing_ids_df.hint("merge"), join_keys, "left_anti"
        ).select(batch_df.columns)
    duplicate_ids_df = existing_ids_df.join(
        broadcast(incoming_df.select(join_keys)), join_keys, "left_semi"
    ).distinct()
    return incoming_df.join(broadcast(duplicate_ids_df), join_keys, "left_anti").select(
        batch_df.columns
    )


def start(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` with each micro-batch and its label.

    The checkpoint is stored in the directory of ``table``, so the two are retained or deleted together.
    On restart, Spark replays the last batch under the same label, and labelled writes skip it.

    If ``trigger_interval`` is set, e.g. '1 minute', the query keeps running. Otherwise it processes
    all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df, f"stream_{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .trigger(**trigger)
    )
    # The query copies the session config on start, so the original values can be restored afterwards.
    with unless_set(stream_df.sparkSession, STATE_STORE_SETTINGS):
        return writer.start()
