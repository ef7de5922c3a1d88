"""Money arithmetic.

Amounts are added and subtracted as decimals, so results don't depend on row order or
partitioning. They are cast to double only once, in the final projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

AMOUNT = "decimal(18,2)"
TOTAL = "decimal(38,2)"
DAYS_PER_YEAR = 365


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def monthly_amount(amount: Column | str) -> Column:
    """Divide an exact contract amount by 12, without rounding."""
    return _to_column(amount).cast("double") / 12


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def total(amount: Column | str) -> Column:
    """Sum amounts exactly as a maximum-precision decimal, returning 0 if there are none."""
    return sum_or_zero(amount).cast(TOTAL)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0. Decimal division would keep only six decimals."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def yearly_amount(unit_price: Column, seats: Column) -> Column:
    """Return the annual price of ``seats``, or null if it overflows the amount type."""
    return (unit_price * seats).try_cast(AMOUNT)


def prorated_amount(unit_price: Column, seats: Column, days: Column) -> Column:
    """Return the price of ``seats`` for ``days``, rounded to cents, or null if it overflows the amount type."""
    return F.round(unit_price * seats * days / DAYS_PER_YEAR, 2).try_cast(AMOUNT)
