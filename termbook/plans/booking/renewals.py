"""Renewals: which expiring positions renew on the run date, and whether each is an upsell, downsell or flat."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from termbook.functions.draws import random_percent_for_run
from termbook.functions.renewal_odds import renewal_factor
from termbook.functions.terms import POSITION, has_account
from termbook.operators.joins import look_up
from termbook.operators.orders import positions_with_renewals
from termbook.plans.booking.purchases import (
    RENEWAL_DOWN,
    RENEWAL_UP,
    position_purchases,
)
from termbook.settings import RENEWAL_WINDOW_DAYS, RunSettings


def _in_renewal_window(date_col: str, runs: Sequence[RunSettings]) -> Column:
    run_dates = [settings.run_date for settings in runs]
    return col(date_col).between(
        min(run_dates), max(run_dates) + timedelta(days=RENEWAL_WINDOW_DAYS - 1)
    )


def is_relevant(runs: Sequence[RunSettings]) -> Column:
    """Match orders that end in a renewal window, or could be the renewal of one that does."""
    return _in_renewal_window("end_date", runs) | _in_renewal_window("start_date", runs)


def candidates(
    orders: DataFrame, day_curves: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return the unrenewed positions in their renewal window, with the run date's probability in percent."""
    # Orders with a null account also form positions, but can't be linked to a renewal.
    unrenewed = (
        positions_with_renewals(orders.filter(is_relevant([settings])))
        .filter(
            _in_renewal_window("end_date", [settings])
            & ~(col("renewed") & has_account())
        )
        .withColumn("days_to_expiry", datediff("end_date", lit(settings.run_date)) + 1)
    )
    renewal_curve = day_curves.filter(col("curve") == "renewal").select(
        col("day_count").alias("days_to_expiry"),
        col("prob").alias("renewal_prob_curved"),
    )
    probability = col("renewal_prob_curved") * renewal_factor(
        col("active_quantity"), settings
    )
    return look_up(unrenewed, renewal_curve, "days_to_expiry").select(
        *POSITION,
        "active_quantity",
        "days_to_expiry",
        "renewal_prob_curved",
        probability.alias("act_renewal_prob"),
    )


def draw_decisions(
    orders: DataFrame, day_curves: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return every candidate with its two random draws, whether it renews, and if so its ``movement``.

    A single draw determines the movement: low values give an upsell, high values a downsell. A
    single-seat position can't be downsold.
    """
    with_draws = candidates(orders, day_curves, settings).select(
        *POSITION,
        "active_quantity",
        "act_renewal_prob",
        random_percent_for_run(settings, "renewal", *POSITION).alias("renew_draw"),
        random_percent_for_run(settings, "renewal movement", *POSITION).alias(
            "move_draw"
        ),
    )
    is_renewed = coalesce(col("renew_draw") <= col("act_renewal_prob"), lit(False))
    movement_draw = col("move_draw")
    movement = (
        when(movement_draw <= settings.renewal_upsell_prob, "upsell")
        .when(
            (movement_draw >= 100 - settings.renewal_downsell_prob)
            & (col("active_quantity") != 1),
            "downsell",
        )
        .otherwise("flat")
    )
    return with_draws.withColumns(
        {"renewed": is_renewed, "movement": when(is_renewed, movement)}
    )


def purchases(
    orders: DataFrame, day_curves: DataFrame, settings: RunSettings
) -> DataFrame:
    """Generate purchases for the positions that renew on the run date."""
    movement = col("movement")
    curve = when(movement == "upsell", RENEWAL_UP).when(
        movement == "downsell", RENEWAL_DOWN
    )
    return position_purchases(
        draw_decisions(orders, day_curves, settings).filter("renewed"),
        curve,
        settings,
        "renewal",
    )
