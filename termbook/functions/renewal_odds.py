"""Renewal probability adjustments based on position size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from termbook.settings import RunSettings

# Seat counts: inclusive upper bounds of the small and medium bands, and the linear ramp between them.
SMALL_POSITION_SEATS = 10
MEDIUM_POSITION_SEATS = 25
RAMP_START_SEATS = 9
RAMP_LENGTH_SEATS = 15


def _select_by_size_band(
    seats: Column, small: object, medium: object, large: object
) -> Column:
    return (
        when(seats <= SMALL_POSITION_SEATS, small)
        .when(seats <= MEDIUM_POSITION_SEATS, medium)
        .when(seats > MEDIUM_POSITION_SEATS, large)
    )


def size_band(seats: Column) -> Column:
    """Bucket a seat count as 'small', 'medium' or 'large', or return null if ``seats`` is null."""
    return _select_by_size_band(seats, "small", "medium", "large")


def renewal_factor(seats: Column, settings: RunSettings) -> Column:
    """Return the multiplier for the renewal curve, or null if ``seats`` is null.

    Medium positions are linearly interpolated between the base and maximum factors. The ramp isn't
    capped, so the largest medium position slightly exceeds the maximum.
    """
    base_prob = settings.base_renewal_prob
    max_prob = settings.max_renewal_prob
    interpolated_prob = (
        base_prob
        + (max_prob - base_prob) * (seats - RAMP_START_SEATS) / RAMP_LENGTH_SEATS
    )
    return _select_by_size_band(seats, base_prob, interpolated_prob, max_prob)
