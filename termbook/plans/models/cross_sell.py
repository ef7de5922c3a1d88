"""Product affinity analysis and cross-sell recommendations per account."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    inline,
    least,
    lit,
    log,
    posexplode,
    rint,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from termbook.cluster.parallel import run_concurrently
from termbook.cluster.scratch import materialize
from termbook.cluster.sizes import broadcast_if_few_rows
from termbook.functions.money import ratio
from termbook.operators.orders import first_purchases
from termbook.operators.ranking import running_totals

logger = logging.getLogger(__name__)

# Lookback window for counting the first-time buyers behind a product's adoption rate.
RECENT_DAYS = 365

# Additive smoothing: shrinks lift towards 1 as if this many more accounts had bought at random.
LIFT_SMOOTHING = 20

# Scores are quantized to multiples of this, so their sums are exact regardless of summation order.
_SCORE_STEP = 2.0**-20


@dataclass(frozen=True)
class HitMetrics:
    """Count of existing accounts' first purchases since the cutoff, with model and popularity baseline hits."""

    later_purchases: int
    model: int
    popularity: int


class Scorer(NamedTuple):
    """Scoring tables. A product's score is its ``base`` plus the lift ``weight`` from each owned ``product_id``."""

    products: DataFrame
    lifts: DataFrame


def _build_baskets(orders: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Collect each account's first purchase per product into ``purchases``, or ``later`` if on or after ``cutoff``."""
    is_before_cutoff = col("bought_on") < cutoff if cutoff else lit(True)
    return (
        first_purchases(orders)
        .groupBy("account_id")
        .agg(
            collect_list(
                when(is_before_cutoff, struct("product_id", "bought_on"))
            ).alias("purchases"),
            collect_list(when(~is_before_cutoff, col("product_id"))).alias("later"),
        )
        .filter(size("purchases") > 0)
    )


def _pair_counts(baskets: DataFrame) -> DataFrame:
    """Count co-occurrences per product pair, including self-pairs. The ``baskets`` column sums to the basket count.

    Pairs are partially aggregated in the task that explodes them, so only the counts are shuffled.
    """
    return (
        baskets.select("purchases", posexplode("purchases").alias("place", "one"))
        .select("place", "one", posexplode("purchases").alias("other_place", "other"))
        .groupBy(
            col("one.product_id").alias("product_id"),
            col("other.product_id").alias("other_product_id"),
        )
        .agg(
            count("*").alias("accounts"),
            count_if(col("other.bought_on") > col("one.bought_on")).alias(
                "bought_later"
            ),
            count_if(col("place") + col("other_place") == 0).alias("baskets"),
        )
    )


def _join_product_metric(
    pairs: DataFrame, product_metrics: DataFrame, name: str
) -> DataFrame:
    """Join a per-product metric to both sides of each pair, as ``name`` and ``other_<name>``."""
    metrics = broadcast_if_few_rows(product_metrics)
    pairs = pairs.join(metrics.toDF("product_id", name), "product_id")
    return pairs.join(
        metrics.toDF("other_product_id", f"other_{name}"), "other_product_id"
    )


def compute_affinity(orders: DataFrame) -> DataFrame:
    """Compute the co-occurrence count, confidence and lift of every ordered product pair with a common owner."""
    pairs = materialize(_pair_counts(_build_baskets(orders)), "pairs")
    is_self_pair = col("product_id") == col("other_product_id")
    pair_stats = _join_product_metric(
        pairs.filter(~is_self_pair),
        pairs.filter(is_self_pair).select("product_id", "accounts"),
        "owners",
    )
    confidence = ratio("accounts", "owners")
    lift = confidence * ratio(pairs.agg(F.sum("baskets")).scalar(), "other_owners")
    return pair_stats.select(
        "product_id",
        "other_product_id",
        "accounts",
        "bought_later",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def _log_score(factor: Column) -> Column:
    return rint(log(factor) / _SCORE_STEP) * _SCORE_STEP


def _log_lifts(baskets: DataFrame, launched_products: DataFrame) -> DataFrame:
    """Compute the smoothed log lift (observed over expected co-occurrences) of products with a common owner."""
    pairs = _pair_counts(baskets).filter(col("product_id") != col("other_product_id"))
    pairs = materialize(
        _join_product_metric(pairs, launched_products, "intro_date"), "pairs"
    )
    pair_stats = _join_product_metric(
        pairs, pairs.groupBy("product_id").agg(F.sum("accounts")), "pairings"
    )
    expected = col("pairings") * ratio(
        "other_pairings", pairs.agg(F.sum("accounts")).scalar()
    )
    weight = _log_score(
        (col("accounts") + LIFT_SMOOTHING) / (expected + LIFT_SMOOTHING)
    )
    return materialize(
        pair_stats.select("product_id", "other_product_id", weight.alias("weight")),
        "lifts",
    )


def fit(baskets: DataFrame, products: DataFrame, cutoff: date) -> tuple[Scorer, Scorer]:
    """Fit the recommender and the popularity baseline on the baskets as of ``cutoff``.

    The recommender is naive Bayes: the log of a product's recent adoption rate among non-owners,
    plus its log lift with each product that the account owns. Both components remain DataFrames.
    """
    launched_products = products.filter(col("intro_date") < cutoff).select(
        "product_id", "intro_date"
    )
    is_recent = datediff(lit(cutoff), "bought_on") <= RECENT_DAYS
    count_aggs = count("*").alias("owners"), count_if(is_recent).alias("buyers")
    purchase_counts = (
        baskets.select(inline("purchases")).groupBy("product_id").agg(*count_aggs)
    )
    product_stats, lifts, account_count = run_concurrently(
        baskets.sparkSession,
        lambda: materialize(
            launched_products.join(purchase_counts, "product_id", "left").fillna(0),
            "owners",
        ),
        lambda: _log_lifts(baskets, launched_products),
        baskets.count,
    )
    days_on_sale = least(datediff(lit(cutoff), "intro_date"), lit(RECENT_DAYS))
    adoption_rate = (
        (col("buyers") + 1) / days_on_sale / (account_count - col("owners") + 1)
    )
    return (
        Scorer(
            product_stats.select("product_id", _log_score(adoption_rate).alias("base")),
            lifts,
        ),
        Scorer(
            product_stats.select(
                "product_id", col("owners").cast("double").alias("base")
            ),
            lifts.limit(0),
        ),
    )


def recommend(baskets: DataFrame, scorer: Scorer, top_k: int) -> DataFrame:
    """Return the ``top_k`` highest-scoring products that each account hasn't bought. Ties go to the lower id.

    Candidates are the products that co-occur with one the account owns, plus enough of those with the highest
    base scores to fill the list. The cost therefore scales with the lift pairs, not accounts times products.
    """
    ranked = running_totals(
        scorer.products, [desc("base"), asc("product_id")], {"place": lit(1)}
    )
    base_scores = broadcast_if_few_rows(scorer.products)
    owned = baskets.select(
        "account_id", explode("purchases.product_id").alias("product_id")
    )
    lift_candidates = owned.join(broadcast_if_few_rows(scorer.lifts), "product_id")
    ranks = baskets.select(
        "account_id",
        explode(sequence(lit(1), size("purchases") + top_k)).alias("place"),
    )
    base_candidates = ranks.join(
        broadcast_if_few_rows(
            ranked.select("place", "product_id"), scorer.products.count()
        ),
        "place",
    )
    rank_window = Window.partitionBy("account_id").orderBy(desc("score"), "product_id")
    return (
        lift_candidates.select(
            "account_id", col("other_product_id").alias("product_id"), "weight"
        )
        .union(base_candidates.select("account_id", "product_id", lit(0.0)))
        .union(owned.withColumn("weight", lit(float("-inf"))))
        .groupBy("account_id", "product_id")
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") > float("-inf"))
        .join(base_scores, "product_id")
        .withColumn("score", col("base") + col("weight"))
        .select(
            "account_id",
            row_number().over(rank_window).alias("pick_rank"),
            "product_id",
            "score",
        )
        .filter(col("pick_rank") <= top_k)
    )


def backtest(
    orders: DataFrame, products: DataFrame, cutoff: date, top_k: int
) -> tuple[DataFrame, HitMetrics]:
    """Generate recommendations from the data before ``cutoff``, and count hits against later purchases."""
    baskets = materialize(_build_baskets(orders, cutoff), "baskets")
    holdout = baskets.select("account_id", explode("later").alias("product_id"))
    model, baseline = fit(baskets, products, cutoff)
    recommendations, holdout_count, baseline_hits = run_concurrently(
        orders.sparkSession,
        lambda: materialize(recommend(baskets, model, top_k), "picks"),
        holdout.count,
        lambda: recommend(baskets, baseline, top_k)
        .join(holdout, holdout.columns)
        .count(),
    )
    hits = HitMetrics(
        holdout_count,
        recommendations.join(holdout, holdout.columns).count(),
        baseline_hits,
    )
    logger.info(
        "of %d later purchases, %d were recommended; popularity finds %d",
        *vars(hits).values(),
    )
    return recommendations, hits
