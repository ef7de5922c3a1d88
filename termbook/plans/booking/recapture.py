"""Win-backs: reactivation of lapsed subscriptions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit

from termbook.functions.draws import in_any_run, random_percent_for_run
from termbook.functions.terms import SUBSCRIPTION
from termbook.operators.joins import join_ranges, magnitude_bin
from termbook.plans.booking.purchases import RECAPTURE, new_term_purchases
from termbook.settings import RunSettings

_CANDIDATE_KEY = [*SUBSCRIPTION, "min_days"]


def _recapture_probability(weight: Column, settings: RunSettings) -> Column:
    return weight * float(settings.base_recap_prob)


def _is_recaptured(min_days: Column, weight: Column, settings: RunSettings) -> Column:
    """Return whether the subscription is sampled for a win-back in the given band."""
    return random_percent_for_run(
        settings, RECAPTURE, *SUBSCRIPTION, min_days.cast("bigint")
    ) <= _recapture_probability(weight, settings)


def _lapsed_in_bands(
    orders: DataFrame, bands: DataFrame, settings: RunSettings
) -> DataFrame:
    lapsed = (
        orders.groupBy(SUBSCRIPTION)
        .agg(F.max("end_date").alias("last_end"))
        .filter(col("last_end") < settings.run_date)
        .withColumn("days_since_exp", datediff(lit(settings.run_date), "last_end"))
    )
    return join_ranges(
        lapsed,
        bands,
        col("days_since_exp"),
        col("min_days"),
        col("max_days"),
        magnitude_bin,
    )


def candidates(orders: DataFrame, bands: DataFrame, settings: RunSettings) -> DataFrame:
    """Return one row per lapsed subscription and matching band of days since expiry.

    A subscription with no matching band gets one row with a null probability.
    """
    probability = _recapture_probability(col("recap_prob"), settings).alias(
        "act_recap_prob"
    )
    return _lapsed_in_bands(orders, bands, settings).select(
        *_CANDIDATE_KEY, "last_end", "days_since_exp", probability
    )


def is_relevant(bands: DataFrame, runs: Sequence[RunSettings]) -> Column:
    """Match orders whose subscription is sampled in any band. The rest can't be won back, regardless of band."""
    band_rows = (
        bands.filter(col("recap_prob") > 0).select("min_days", "recap_prob").collect()
    )
    predicates = [
        in_any_run(runs, partial(_is_recaptured, lit(min_days), lit(weight)))
        for min_days, weight in band_rows
    ]
    # Unlike chained ORs, greatest() keeps the expression tree flat for any number of bands.
    return greatest(lit(False), *predicates) if predicates else lit(False)


def purchases(orders: DataFrame, bands: DataFrame, settings: RunSettings) -> DataFrame:
    """Generate the run date's win-back purchases. A subscription gets one draw per matching band."""
    recaptured = _lapsed_in_bands(orders, bands, settings).filter(
        _is_recaptured(col("min_days"), col("recap_prob"), settings)
    )
    return new_term_purchases(recaptured, RECAPTURE, settings, _CANDIDATE_KEY)
