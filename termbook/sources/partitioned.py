"""Tables that atomically overwrite selected partitions without reading or writing the others.

This works like Spark's dynamic partition overwrite, but writes to a new folder so that a failure can't leave
a partial update. The folder holds the newly written partitions and a manifest of the retained ones::

    contract_orders/00000001-/part=666/
    contract_orders/00000001-/part=667/
    contract_orders/00000002-/part=667/
    contract_orders/00000002-/_kept       (00000001-/part=666)
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod

from termbook.cluster import files
from termbook.cluster.scratch import materialize
from termbook.cluster.session import CONCURRENT_WRITER_SETTINGS, unless_set
from termbook.cluster.sizes import is_within_broadcast_limit, broadcast_if_few_rows
from termbook.functions.dates import month_number
from termbook.operators.joins import join_null_safe, split_by_bloom_filter
from termbook.sources.schemas import column_types
from termbook.sources.tables import Table

KEY_BUCKETS = 16
NULL_MONTH_PARTITION = -(2**31)

_PARTITION_COLUMN = "part"
_MANIFEST_NAME = "_kept"


def month_partition(date_col: str) -> Column:
    """Return a partition expression on ``month_number``, with a dedicated partition for null dates."""
    return coalesce(month_number(date_col), lit(NULL_MONTH_PARTITION))


def bucket_partition(key: str) -> Column:
    return pmod(F.hash(key), lit(KEY_BUCKETS))


def is_partitioned(table: Table) -> bool:
    write = table.last_write()
    return bool(write) and files.exists(
        table.spark, f"{table.path}/{write.name}/{_MANIFEST_NAME}"
    )


class PartitionFolder(NamedTuple):
    """The folder holding one write's files for one partition. ``name`` is its path relative to the table."""

    name: str

    @property
    def write_number(self) -> int:
        return int(self.name.partition("-")[0])

    @property
    def partition(self) -> int:
        return int(self.name.rpartition("=")[2])


class PartitionedTable(Table):
    """A table partitioned by ``partition``, a low-cardinality integer expression such as a month or bucket.

    With ``expire_own``, folders written by this instance are deleted once one more write completes after the
    write that superseded them. This stops a stream from accumulating old folders, but slow readers can fail.
    Without a schema and a partition expression, the table is read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None,
        partition: Column | None,
        expire_own: bool,
    ) -> None:
        super().__init__(spark, path, schema)
        self.partition = partition
        self.expire_own = expire_own
        self._own: set[PartitionFolder] = set()

    def folders(self) -> list[PartitionFolder]:
        """Return the partition folders in the current version of the table."""
        if not (write := self.last_write()):
            return []
        retained = files.read_text(
            self.spark, f"{self.path}/{write.name}/{_MANIFEST_NAME}"
        ).split()
        return sorted([*map(PartitionFolder, retained), *self._folders_in(write.name)])

    def partitions_of(self, df: DataFrame) -> dict[int, int]:
        """Return the row count of ``df`` per target partition."""
        return dict(df.groupBy(self.partition).count().collect())

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to ``partitions``. Files in other partitions are not listed."""
        return self.read_folders(
            f for f in self.folders() if partitions is None or f.partition in partitions
        )

    def read_folders(self, folders: Iterable[PartitionFolder]) -> DataFrame:
        paths = [f"{self.path}/{folder.name}" for folder in folders]
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*paths) if paths else self._nothing()

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        self._write(df, [], label)
        return self.read()

    def create_if_missing(self, df: DataFrame) -> None:
        if not self.exists():
            self.append(df)

    def append(self, df: DataFrame, label: str = "", gathered: bool = False) -> None:
        """Append ``df``, unless ``label`` has already been applied.

        Set ``gathered`` if each task holds rows for only a few partitions, to write them without a shuffle.
        """
        if gathered:
            self.replace_partitions((), df.limit(0), label, unchanged=df)
        else:
            self.replace_partitions((), df, label)

    def replace_partitions(
        self,
        partitions: Collection[int],
        df: DataFrame,
        label: str = "",
        unchanged: DataFrame | None = None,
    ) -> None:
        """Atomically truncate ``partitions`` and append ``df``, unless ``label`` has already been applied.

        ``unchanged`` holds the rows to retain in these partitions. They are rewritten without a shuffle.
        """
        if not self.has_applied(label):
            self._write(
                df,
                [f for f in self.folders() if f.partition not in partitions],
                label,
                unchanged,
            )

    def obsolete_paths(self) -> list[str]:
        last_write = self.last_write()
        live_folders = set(self.folders())
        older_folders = (
            f
            for write in self._writes()
            if last_write and write < last_write
            for f in self._folders_in(write.name)
        )
        return [
            f"{self.path}/{folder.name}"
            for folder in older_folders
            if folder not in live_folders
        ]

    def _folders_in(self, write_name: str) -> list[PartitionFolder]:
        names = files.list_folder(self.spark, f"{self.path}/{write_name}")
        return [
            PartitionFolder(f"{write_name}/{name}")
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _placed(self, df: DataFrame) -> DataFrame:
        typed = df.select(
            [col(name).cast(dtype) for name, dtype in column_types(self.schema).items()]
        )
        return typed.withColumn(_PARTITION_COLUMN, self.partition)

    def _write(
        self,
        df: DataFrame,
        retained: Sequence[PartitionFolder],
        label: str,
        unchanged: DataFrame | None = None,
    ) -> None:
        if self.partition is None:
            raise ValueError(f"{self.path} is kept by another job")
        previous_folders = self.folders() if self.expire_own else []
        write_name = self._next_write(label).name
        files.write_bytes(
            self.spark,
            f"{self.path}/{write_name}/{_MANIFEST_NAME}",
            "\n".join(f.name for f in retained).encode(),
        )
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        output = self._placed(df).hint("rebalance", _PARTITION_COLUMN)
        if unchanged is not None:
            output = output.union(self._placed(unchanged))
        with unless_set(output.sparkSession, CONCURRENT_WRITER_SETTINGS):
            self._save(output, f"{self.path}/{write_name}", _PARTITION_COLUMN, "append")
        if self.expire_own:
            expired = self._own - {*previous_folders, *retained}
            for folder in expired:
                files.delete_folder(self.spark, f"{self.path}/{folder.name}")
            self._own = self._own - expired | set(self._folders_in(write_name))


class PartitionSplit(NamedTuple):
    """The ``partitions`` for a set of keys, split into rows to rewrite (``taken``) and unchanged rows (``others``).

    If ``exact`` is false, ``taken`` may also contain false positives with other keys.
    """

    partitions: Collection[int]
    taken: DataFrame
    others: DataFrame
    exact: bool = True


class KeyedTable(PartitionedTable):
    """A table with one row per key, matched with null-safe equality. The key determines the partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition: Column,
        expire_own: bool,
    ) -> None:
        super().__init__(spark, path, schema, partition, expire_own)
        self.key = list(key)

    def split_for_update(self, lookup: DataFrame) -> PartitionSplit:
        """Match the keys in ``lookup`` once, for reuse by ``read_keys`` and an ``upsert``, which must be the next write.

        Large key sets use only a Bloom filter. The split is then not ``exact``, so the upsert must write back false positives.
        """
        return self._split(lookup, exact=False)

    def read_keys(self, lookup: DataFrame | PartitionSplit) -> DataFrame:
        """Return the current rows matching the keys of a DataFrame, which is read twice, or a split's ``taken`` rows."""
        return (
            lookup if isinstance(lookup, PartitionSplit) else self._split(lookup)
        ).taken

    def upsert(
        self, df: DataFrame, label: str = "", split: PartitionSplit | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key, unless ``label`` has already been applied.

        Given the ``split`` it was derived from, ``df`` replaces all of ``split.taken`` without a second key lookup.
        """
        self._merge(df, lambda _existing, updates: updates, label, split)

    def add_up(
        self, df: DataFrame, aggregates: Mapping[str, Column], label: str
    ) -> None:
        """Merge ``df``, with any number of rows per key, into the existing rows using each column's aggregate.

        Unlike an upsert, this is not idempotent, so a label is required.
        """
        if not label:
            raise ValueError("rows that are added up need a label")

        def aggregate_by_key(partials: DataFrame) -> DataFrame:
            return partials.groupBy(self.key).agg(
                *(aggregate.alias(name) for name, aggregate in aggregates.items())
            )

        self._merge(
            aggregate_by_key(df),
            lambda existing, updates: aggregate_by_key(existing.unionByName(updates)),
            label,
        )

    def _split(self, df: DataFrame, exact: bool = True) -> PartitionSplit:
        """Split existing rows by whether their key is in ``df``. Unless ``exact``, allow Bloom filter false positives."""
        partition_counts = self.partitions_of(df)
        row_count = sum(partition_counts.values())
        candidates, filtered_out, keys = (
            self.read(partition_counts),
            None,
            broadcast_if_few_rows(df.select(self.key), row_count),
        )
        if not is_within_broadcast_limit(row_count):
            # The same ids recur with many dates, so excluding date columns keeps the Bloom filter selective.
            id_cols = [
                name for name in self.key if column_types(self.schema)[name] != "date"
            ]
            candidates, filtered_out = split_by_bloom_filter(
                candidates, df, id_cols or self.key
            )
            if not exact:
                return PartitionSplit(
                    partition_counts, candidates, filtered_out, exact=False
                )
        matched, unmatched = (
            join_null_safe(candidates, keys, self.key, how)
            for how in ("left_semi", "left_anti")
        )
        return PartitionSplit(
            partition_counts,
            matched,
            unmatched if filtered_out is None else unmatched.unionByName(filtered_out),
        )

    def _merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        label: str,
        split: PartitionSplit | None = None,
    ) -> None:
        if not self.exists():
            self.append(df, label)
        elif not self.has_applied(label):
            if split is None:
                df = materialize(df, "changes")
                split = self._split(df)
            self.replace_partitions(
                split.partitions,
                combine(split.taken, df),
                label,
                unchanged=split.others,
            )
