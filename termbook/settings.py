"""Parameters of an order run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

DEFAULT_RUN_DATE = date(2025, 8, 8)
DEFAULT_SEED = 42

# A position can renew on its end date and on the 59 days before it.
RENEWAL_WINDOW_DAYS = 60


@dataclass(frozen=True)
class RunSettings:
    """The date, seed and probabilities of one order run.

    Attributes:
        run_date: the date to book orders for.
        seed: random seed; the same seed and history produce the same orders.
        base_renewal_prob: renewal curve multiplier for small positions, 0 to 1.
        max_renewal_prob: renewal curve multiplier for large positions, 0 to 1.
        renewal_upsell_prob: percentage of renewals that add seats.
        renewal_downsell_prob: percentage of renewals that drop seats.
        addon_daily_prob: percentage of active positions that buy more seats on a given day.
        base_recap_prob: multiplier that converts a win-back band's weight to a daily percentage.
        strict_new_logos: book a new logo only when the launch curve calls for one and a customer
            is available. Otherwise every launched product gets one on every run date.
    """

    run_date: date = DEFAULT_RUN_DATE
    seed: int = DEFAULT_SEED
    base_renewal_prob: float = 0.99
    max_renewal_prob: float = 0.9995
    renewal_upsell_prob: float = 12.5
    renewal_downsell_prob: float = 10.0
    addon_daily_prob: float = 0.05
    base_recap_prob: float = 0.01
    strict_new_logos: bool = False

    def __post_init__(self) -> None:
        upper_bounds = {
            "base_renewal_prob": 1,
            "max_renewal_prob": 1,
            "renewal_upsell_prob": 100,
            "renewal_downsell_prob": 100,
            "addon_daily_prob": 100,
            "base_recap_prob": 100,
        }
        for name, upper_bound in upper_bounds.items():
            value = getattr(self, name)
            if not 0 <= value <= upper_bound:
                raise ValueError(
                    f"{name} must lie between 0 and {upper_bound}, got {value}"
                )


DEFAULT_SETTINGS = RunSettings()
