"""Calendar arithmetic.

Months are represented as integer offsets from January 1970. A term is active at the month ends
where ``start_date <= month_end < end_date``, which are exactly the months from
``month_number(start_date)`` inclusive to ``month_number(end_date)`` exclusive.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, lit

_FIRST_MONTH_END = date(1970, 1, 31)
_MONTHS_BEFORE_FIRST = _FIRST_MONTH_END.year * 12 + _FIRST_MONTH_END.month


def month_number(day: Column | str) -> Column:
    """Return the month of ``day`` as an offset from January 1970."""
    return F.year(day) * 12 + F.month(day) - _MONTHS_BEFORE_FIRST


def month_number_of(day: date) -> int:
    """Return the ``month_number`` of a Python date."""
    return day.year * 12 + day.month - _MONTHS_BEFORE_FIRST


def month_end(month: Column | str) -> Column:
    """Return the month-end date for a month number. Adding months to a 31st always yields a month end."""
    return add_months(lit(_FIRST_MONTH_END), month)


def one_year_after(day: Column | str) -> Column:
    """Add one year to ``day``; 29 February maps to 28 February."""
    return add_months(day, 12)


def last_closed_month_end(as_of: date) -> date:
    """Return the last day of the month before ``as_of``."""
    return as_of.replace(day=1) - timedelta(days=1)


def month_end_before(closing_date: date, months: int) -> date:
    """Return the last day of the month that is ``months`` months before ``closing_date``."""
    year, month = divmod(closing_date.year * 12 + closing_date.month - months, 12)
    return date(year, month + 1, 1) - timedelta(days=1)


def one_year_before(day: date) -> date:
    """Subtract one year from ``day``; 29 February maps to 28 February."""
    last_day = month_end_before(day, 12)
    return last_day.replace(day=min(day.day, last_day.day))
