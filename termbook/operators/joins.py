"""Join helpers: lookups, null-safe joins, salting for skewed keys, and range joins as equi-joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from termbook.cluster.sizes import (
    broadcast_if_few_rows,
    broadcast_if_small,
    source_bytes,
    repartition_if_large,
)

LIST_CHUNK_ROWS = 10_000

# A key is hot if it accounts for at least this fraction of all rows.
HOT_KEY_SHARE = 0.01
MAX_HOT_KEYS = round(1 / HOT_KEY_SHARE)
SALTS_PER_PARTITION = 8

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 500_000


def look_up(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, broadcasting the lookup if it is small to avoid shuffling ``df``."""
    return df.join(broadcast_if_small(lookup_df), on, how)


def cross_join_chunked(
    df: DataFrame, values_df: DataFrame, value: Column | str, output_col: str
) -> DataFrame:
    """Cross join ``df`` with chunks of an arbitrarily large ``values_df``, each held in the array ``output_col``.

    Individual row-value pairs are never materialized or shuffled. An empty ``values_df`` produces no rows.
    """
    n_chunks = values_df.count() // LIST_CHUNK_ROWS + 1
    chunk_id = pmod(F.hash(value), lit(n_chunks)).alias("_chunk")
    chunks_df = values_df.groupBy(chunk_id).agg(
        sort_array(collect_list(value)).alias(output_col)
    )
    replicated_df = df.withColumn(
        "_chunk", explode(sequence(lit(0), lit(n_chunks - 1)))
    )
    return look_up(replicated_df, chunks_df, "_chunk", "inner").drop("_chunk")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or 'full' join with null-safe equality, keeping one copy of each key column."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    joined_df = left.join(right.withColumnsRenamed(key_aliases), conditions, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined_df.drop(*key_aliases.values())


def join_with_scaled_partitions(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a partition count that scales with the larger side, keeping task size bounded.

    Spark shuffles ``left`` to match the partitioning of ``right``, or not at all if ``right`` is broadcast.
    It doesn't split these partitions when they are skewed, so use ``join_salted`` for hot keys.
    """
    larger_df = max(left, right, key=source_bytes)
    return left.join(
        repartition_if_large(right, *keys, sized_like=larger_df), list(keys), how
    )


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching every hot key in ``df``, and at most ``MAX_HOT_KEYS`` keys in total."""
    key_hash = xxhash64(*keys)
    return key_hash.isin(
        df.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salt values used for each hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions")) * SALTS_PER_PARTITION


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot: Column,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute their rows across all partitions.

    Only the hot-key rows of ``lookup_df`` are replicated. ``salt_by`` is a column that distinguishes rows of ``df``.
    """
    n_salts = when(is_hot, get_salt_count(df.sparkSession)).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(salt_by), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return join_with_scaled_partitions(
        salted_df, replicated_df, [*keys, "_salt"], how
    ).drop("_salt")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter a large table to the rows whose keys occur in an incremental batch. ``keys_df`` is read twice.

    Each key column's min/max range is pushed down to the scan to skip row groups. If there are
    few keys, they are broadcast and ``df`` is not shuffled.
    """
    keys_df = keys_df.select(*keys)
    n_rows, *key_ranges = keys_df.agg(
        F.count("*"), *(array(F.min(key), F.max(key)) for key in keys)
    ).first()
    for key, (min_value, max_value) in zip(keys, key_ranges):
        df = df.filter(col(key).isNull() | col(key).between(min_value, max_value))
    return join_null_safe(
        df, broadcast_if_few_rows(keys_df.distinct(), n_rows), keys, "left_semi"
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches for ``keys_df``.

    Each key sets one bit of a broadcast bitmap. Possible matches still need an exact join to drop false positives.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    cast_keys_df = keys_df.select(
        [col(key).cast(df.schema[key].dataType) for key in keys]
    )
    bitmap = cast_keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.withColumn("_word", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    might_match = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined_df.filter(might_match).select(df.columns), joined_df.filter(
        ~might_match
    ).select(df.columns)


def join_ranges(
    df: DataFrame,
    ranges: DataFrame,
    value: Column,
    low: Column,
    high: Column,
    bin_fn: Callable[[Column], Column],
    keys: Sequence[str] = (),
    low_included: bool = True,
) -> DataFrame:
    """Left-join each row to the ranges with matching ``keys`` where ``value`` is between ``low`` and ``high``.

    A plain range condition would be planned as a nested loop join. Exploding each range into
    the bins it overlaps allows a hash join with one or two candidates per row.
    ``bin_fn`` must be monotonically non-decreasing and return few distinct values.
    """
    key_aliases = {key: f"_range_{key}" for key in keys}
    binned_ranges = (
        ranges.filter(low <= high)
        .withColumn("_bin", explode(sequence(bin_fn(low), bin_fn(high))))
        .withColumnsRenamed(key_aliases)
    )
    conditions = [
        *(col(key) == col(alias) for key, alias in key_aliases.items()),
        bin_fn(value) == col("_bin"),
        value >= low if low_included else value > low,
        value <= high,
    ]
    return df.join(broadcast_if_small(binned_ranges), conditions, "left").drop(
        "_bin", *key_aliases.values()
    )


def magnitude_bin(count: Column) -> Column:
    """Return the log2 bin of ``count``, so that any integer range overlaps at most 64 bins."""
    return floor(log2(greatest(count, lit(1))))
