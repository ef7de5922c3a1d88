"""K-means segmentation of paying accounts by revenue, product count and tenure."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    stddev_pop,
    when,
)

from termbook.cluster.scratch import materialize
from termbook.functions.money import monthly_amount
from termbook.functions.terms import SUBSCRIPTION, has_account, runs_on

MAX_ITERATIONS = 50

# Convergence tolerance: fitting stops once no centroid moves more than this many standard deviations.
TOLERANCE = 0.01

_ACCOUNTS_PER_PARTITION = 2_000_000
_MIN_PARTITIONS = 8

# Fitted values are rounded to this many decimals to remove floating-point noise caused by task order.
_STABLE_DIGITS = 6


def account_profiles(orders: DataFrame, as_of: date) -> DataFrame:
    """Return revenue, active product count and tenure in days for each paying account on ``as_of``."""
    is_active = runs_on(as_of)
    return (
        orders.filter(has_account())
        .groupBy(SUBSCRIPTION)
        .agg(
            F.sum(when(is_active, col("contract_amount"))).alias("amount"),
            bool_or(is_active).alias("runs"),
            F.min("start_date").alias("first_start"),
        )
        .groupBy("account_id")
        .agg(
            monthly_amount(F.sum("amount")).alias("monthly_arr"),
            count_if("runs").alias("products"),
            datediff(lit(as_of), F.min("first_start")).alias("tenure_days"),
        )
        .filter(col("monthly_arr") > 0)
    )


def _standardise_features(profiles: DataFrame) -> tuple[int, list[Column]]:
    """Return the account count and the features scaled to mean 0 and variance 1, dropping constant features."""
    features = [log1p("monthly_arr"), col("products"), col("tenure_days")]
    moments = (
        array(F.round(avg(x), _STABLE_DIGITS), F.round(stddev_pop(x), _STABLE_DIGITS))
        for x in features
    )
    account_count, *stats = profiles.agg(count("*"), *moments).first()
    return account_count, [
        (x - mean) / stddev for x, (mean, stddev) in zip(features, stats) if stddev
    ]


def segment_accounts(
    orders: DataFrame, as_of: date, num_segments: int, seed: int
) -> DataFrame:
    """Return account profiles with a k-means ``segment``, numbered from 1 in ascending order of revenue."""
    profiles = materialize(account_profiles(orders, as_of), "profiles")
    account_count, features = _standardise_features(profiles)
    if not features:
        return profiles.withColumn("segment", lit(1))

    # K-means initialization is seeded per partition, so partition and sort by id for reproducible results.
    features_df = (
        profiles.repartition(
            max(_MIN_PARTITIONS, account_count // _ACCOUNTS_PER_PARTITION), "account_id"
        )
        .sortWithinPartitions("account_id")
        .select(array_to_vector(array(features)).alias("features"))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    ).fit(features_df)
    centroids = sorted(
        centroid.round(_STABLE_DIGITS).tolist() for centroid in model.clusterCenters()
    )
    distances = array(
        [
            sum((x - coord) ** 2 for x, coord in zip(features, centroid))
            for centroid in centroids
        ]
    )
    nearest = array_position("distances", array_min("distances")).cast("int")
    return profiles.withColumn("distances", distances).select(
        *profiles.columns, nearest.alias("segment")
    )
