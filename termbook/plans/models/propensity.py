"""Renewal propensity model: predicts whether a position will renew, ahead of its renewal window."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    posexplode,
    struct,
    when,
)

from termbook.cluster.scratch import materialize
from termbook.cluster.sizes import repartition_by_size, repartition_if_large
from termbook.functions.terms import POSITION, SUBSCRIPTION, has_account
from termbook.operators.joins import look_up
from termbook.settings import RENEWAL_WINDOW_DAYS

logger = logging.getLogger(__name__)

LEAD_DAYS = RENEWAL_WINDOW_DAYS

COUNT_FEATURES = [
    "seats",
    "orders",
    "own_renewals",
    "own_lapses",
    "account_renewals",
    "account_lapses",
]
CATEGORY_FEATURES = ["product_id", "cust_type_id"]

# Target encoding shrinks a category's renewal rate towards the overall rate, weighted as this many examples.
CATEGORY_SMOOTHING = 20
REGULARISATION = 1e-4

# Convergence tolerance on the gradient of the loss.
TOLERANCE = 1e-4

# Coefficients are rounded to this many decimals to remove floating-point noise caused by task order.
_STABLE_DIGITS = 5
_MAX_LOG_ODDS = 15.0
_SCORE_BINS = 1000


@dataclass(frozen=True)
class EvaluationMetrics:
    """Holdout metrics. The baseline always predicts the renewal rate of the training set."""

    cases: int
    area_under_roc: float | None
    log_loss: float | None
    baseline_log_loss: float | None


def _positions_at_lead_time(orders: DataFrame) -> DataFrame:
    """Return each position's size as of ``LEAD_DAYS`` before expiry, and its first booking and renewal dates."""
    contract_date = col("contract_date")
    is_end = col("edge") == 1
    is_known = is_end & (datediff("day", contract_date) >= LEAD_DAYS)
    term_dates = posexplode(array("start_date", "end_date")).alias("edge", "day")
    boundaries = orders.filter(has_account()).select(
        *SUBSCRIPTION, contract_date, "quantity", term_dates
    )
    return (
        repartition_if_large(boundaries, *SUBSCRIPTION, "day")
        .groupBy(*SUBSCRIPTION, col("day").alias("end_date"))
        .agg(
            count_if(is_known).alias("orders"),
            F.sum(when(is_known, col("quantity"))).alias("seats"),
            F.min(when(is_end, contract_date)).alias("booked_on"),
            F.min(when(~is_end, contract_date)).alias("renewed_on"),
        )
        .filter(col("booked_on").isNotNull())
    )


def build_labeled_examples(
    orders: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Build labels and point-in-time features for expired positions, as known ``LEAD_DAYS`` before expiry.

    Positions booked after that date are excluded. History features count an earlier position once it is both
    booked and expired, as a lapse until its renewal is booked. Positions are unique per account, product and day.
    """
    outcome_date = greatest("end_date", "booked_on")

    def build_event(
        day: Column, is_case: bool = False, renewals: int = 0, lapses: int = 0
    ) -> Column:
        values = {"is_case": is_case, "renewals": renewals, "lapses": lapses}
        return struct(
            day.alias("day"),
            *(lit(value).alias(name) for name, value in values.items()),
        )

    events = array(
        build_event(
            when(col("orders") > 0, date_sub("end_date", LEAD_DAYS)), is_case=True
        ),
        build_event(
            when(~col("renewed") | (col("renewed_on") > outcome_date), outcome_date),
            lapses=1,
        ),
        build_event(
            when(col("renewed_on") > outcome_date, col("renewed_on")),
            renewals=1,
            lapses=-1,
        ),
        build_event(when(col("renewed_on") <= outcome_date, outcome_date), renewals=1),
    )
    history_features = {
        f"{scope}_{metric}": F.sum(metric).over(Window.partitionBy(keys).orderBy("day"))
        for scope, keys in {"own": SUBSCRIPTION, "account": ["account_id"]}.items()
        for metric in ("renewals", "lapses")
    }
    return (
        repartition_by_size(
            _positions_at_lead_time(orders).filter(col("end_date") < as_of),
            "account_id",
        )
        .withColumn("renewed", col("renewed_on").isNotNull())
        .select("*", inline(events))
        .filter(col("day").isNotNull())
        .withColumns(history_features)
        .filter("is_case")
        .join(
            customers.select(col("customer_id").alias("account_id"), "cust_type_id"),
            "account_id",
            "left",
        )
        .select(*POSITION, "renewed", "cust_type_id", *COUNT_FEATURES)
    )


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))


def _with_features(
    df: DataFrame, train_df: DataFrame, overall_rate: float
) -> DataFrame:
    """Add the ``features`` array: log-transformed counts, and categories target-encoded as training log odds."""
    features = [log1p(greatest(name, lit(0))) for name in COUNT_FEATURES]
    smoothed_rate = (count_if("renewed") + CATEGORY_SMOOTHING * overall_rate) / (
        F.count("*") + CATEGORY_SMOOTHING
    )
    for category in CATEGORY_FEATURES:
        rates = materialize(
            train_df.groupBy(category).agg(smoothed_rate.alias(f"{category}_rate")),
            "rates",
        )
        df = look_up(df, rates, category)
        features.append(_log_odds(coalesce(f"{category}_rate", lit(overall_rate))))
    return df.withColumn("features", array(features))


def _fit_log_odds(train_df: DataFrame) -> Column:
    """Fit a logistic regression, and return its log odds as an expression over ``features``."""
    labeled_df = train_df.select(
        col("renewed").cast("double"), array_to_vector(col("features"))
    )
    model = LogisticRegression(regParam=REGULARISATION, tol=TOLERANCE).fit(
        labeled_df.toDF("label", "features")
    )
    weights = model.coefficients.toArray().round(_STABLE_DIGITS).tolist()
    terms = (col("features")[index] * weight for index, weight in enumerate(weights))
    return sum(terms, lit(round(model.intercept, _STABLE_DIGITS)))


def evaluate_scores(predictions: DataFrame, baseline_rate: float) -> EvaluationMetrics:
    """Compute log loss and ROC AUC. The AUC is approximated from a histogram of the scores."""

    def sum_log_loss(score: Column) -> Column:
        return F.sum(-log(when(col("renewed"), score).otherwise(1 - score)))

    bins = predictions.groupBy(floor(col("score") * _SCORE_BINS)).agg(
        count_if("renewed"),
        count_if(~col("renewed")),
        sum_log_loss(col("score")),
        sum_log_loss(lit(baseline_rate)),
    )
    renewals = lapses = concordant_pairs = model_loss = baseline_loss = 0
    for _, bin_renewals, bin_lapses, bin_loss, bin_baseline_loss in sorted(
        bins.collect()
    ):
        concordant_pairs += bin_renewals * (lapses + bin_lapses / 2)
        renewals = renewals + bin_renewals
        lapses = lapses + bin_lapses
        model_loss = model_loss + bin_loss
        baseline_loss = baseline_loss + bin_baseline_loss
    count = renewals + lapses
    if not count:
        return EvaluationMetrics(0, None, None, None)
    auc = concordant_pairs / (renewals * lapses) if renewals and lapses else None
    return EvaluationMetrics(count, auc, model_loss / count, baseline_loss / count)


def backtest(
    orders: DataFrame, customers: DataFrame, cutoff: date, as_of: date
) -> tuple[DataFrame, EvaluationMetrics]:
    """Train on the positions that expired before ``cutoff``, and score those that expired on or after it."""
    examples = materialize(build_labeled_examples(orders, customers, as_of), "cases")
    is_train = col("end_date") < cutoff
    count, renewals = (
        examples.filter(is_train).agg(F.count("*"), count_if("renewed")).first()
    )
    overall_rate = (renewals + 0.5) / (count + 1)
    features_df = _with_features(examples, examples.filter(is_train), overall_rate)
    log_odds = (
        _fit_log_odds(features_df.filter(is_train))
        if 0 < renewals < count
        else _log_odds(lit(overall_rate))
    )
    clipped = least(greatest(log_odds, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS))
    predictions = features_df.filter(~is_train).select(
        *POSITION, "renewed", (1 / (1 + exp(-clipped))).alias("score")
    )
    metrics = evaluate_scores(predictions, overall_rate)
    logger.info("renewal propensity, trained on %d cases: %s", count, metrics)
    return predictions, metrics
