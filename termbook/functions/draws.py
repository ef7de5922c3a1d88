"""Deterministic, hash-based random draws.

Each draw is a hash of the seed, a purpose label and the record's key. Unlike ``rand()``,
it doesn't depend on partitioning or row order, so task retries produce the same values
and Catalyst can push filters on a draw down towards the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    isnull,
    lit,
    shiftrightunsigned,
    size,
    try_mod,
    xxhash64,
)

from termbook.settings import RunSettings

_DOUBLE_BITS = 53


def keyed_hash(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return a 64-bit hash of ``keys`` that is independent across seeds and purposes.

    The hash ignores nulls. If more than one key is nullable, pass ``null_safe_keys`` instead.
    """
    return xxhash64(xxhash64(lit(f"{seed}/{purpose}")), *keys)


def null_safe_keys(columns: Sequence[str]) -> list[Column | str]:
    """Return the columns and their null flags, so that (null, 5) and (5, null) hash differently."""
    return [*columns, *map(isnull, columns)]


def random_percent(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return a uniform random value in (0, 100]."""
    bits = shiftrightunsigned(keyed_hash(seed, purpose, *keys), 64 - _DOUBLE_BITS)
    return (bits + 1) * (100 / 2**_DOUBLE_BITS)


def random_percent_for_run(
    settings: RunSettings, purpose: str, *keys: Column | str
) -> Column:
    """Return a uniform random value in (0, 100] that is also independent across run dates."""
    return random_percent(settings.seed, f"{purpose}/{settings.run_date}", *keys)


def in_any_run(
    runs: Sequence[RunSettings], predicate: Callable[[RunSettings], Column]
) -> Column:
    """Check whether ``predicate`` is true for at least one of ``runs``."""
    return reduce(or_, map(predicate, runs))


def uniform_choice(
    options: Column, seed: int, purpose: str, *keys: Column | str
) -> Column:
    """Sample one element uniformly from the ``options`` array, or return null if it is empty."""
    bits = shiftrightunsigned(keyed_hash(seed, purpose, *keys), 1)
    return get(options, try_mod(bits, size(options)).cast("int"))
