"""DataFrame helpers for text cleanup, struct expansion, materialization and skewed joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    inline,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from termbook.cluster.scratch import materialize, scratch_scope

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 100
SALTS_PER_PARTITION = 4

_SHUFFLE_CLEANUP_SETTINGS = {
    # Once a DataFrame is materialized, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def sanitize_text(column: str) -> Column:
    """Return the column as text, with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is expanded with a generator, so downstream filters and projections can't make Spark recompute it.
    """
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in rows.select(fields).columns}
    return rows.select(
        *(quoted(name) for name in rows.columns if name.lower() not in field_names),
        fields,
    )


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots in the name are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def store(rows: DataFrame, purpose: str, codec: str = "snappy") -> DataFrame:
    """Materialize a DataFrame to the shared folder and read it back. Its shuffle files are removed immediately."""
    with _override_settings(
        rows.sparkSession,
        _SHUFFLE_CLEANUP_SETTINGS | {"spark.sql.parquet.compression.codec": codec},
    ):
        return materialize(rows, purpose)


@contextmanager
def working_space(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a scratch scope that is cleaned up on exit. Yield a ``store`` function for results that must outlive it."""
    outer_context = copy_context()
    with scratch_scope(spark):
        yield partial(outer_context.run, store)


def join_spread(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join to ``lookup_df`` (one row per key), salting hot keys in proportion to their row counts.

    At most ``MAX_HOT_KEYS`` keys are broadcast; any other key has less than ``1 / MAX_HOT_KEYS`` of the rows.
    ``salt_by`` is a column that distinguishes rows sharing a key. ``counts`` optionally provides a precomputed
    ``count`` per key. The main join is always a sort-merge join: materialized data compresses so well that
    Spark, which estimates size from the files, would otherwise collect millions of rows for a broadcast.
    """
    counts = rows.groupBy(key).count() if counts is None else counts
    max_salts = lit(SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession))
    hot_keys_df = broadcast(
        counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(
            key, least(ceil(col("count") / ROWS_PER_SALT), max_salts).alias("_salts")
        )
    )
    num_salts = coalesce("_salts", lit(1))
    salted_df = rows.join(hot_keys_df, key, "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts").hint("merge"), [key, "_salt"], how)
        .drop("_salt")
    )
