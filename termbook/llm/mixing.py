"""Mix sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    create_map,
    floor,
    inline,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from termbook.llm.support.frames import (
    WORD_PATTERN,
    join_spread,
    quoted,
    store,
    sanitize_text,
)
from termbook.operators.ranking import running_totals

# Each source has only a few numeric fields, so the broadcast hash table is a few megabytes at this limit.
MAX_BROADCAST_SOURCES = 100_000

Weights = Mapping[str | None, float] | Sequence[float]

_DRAW_BITS = 53


def measure_documents(
    docs: DataFrame, seed: int = 0, size: Column | None = None
) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source``, ``size`` and ``lot`` (its sampling hash).

    Targets, trials and plans need only these columns, so they can share a single scan of the text. Sizes and
    hashes are computed as in ``plan_mix``, and other columns are ignored.
    """
    return store(
        docs.select(
            "doc_id",
            "source",
            _document_size(size).alias("size"),
            _sampling_hash(seed).alias("lot"),
        ),
        "measures",
    )


def compute_source_targets(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_rate: float = 3.0,
    size: Column | None = None,
) -> DataFrame:
    """Return one row per source with its ``source_size``, ``weight``, ``target`` and sampling ``rate`` (target / size).

    ``weights`` maps sources to weights, defaulting to 0. A sequence is instead assigned round-robin to the
    sources in code point order, nulls last. The budget, ``share`` times the total size, is allocated by
    weight. Each target is capped at ``max_rate`` times its source size, and the excess is redistributed to
    any sources still below their cap. ``size`` is a document's token count and defaults to its word count.
    ``trial`` identifies the source's sampling trial; it is 0 until ``select_best_trials`` chooses another.
    """
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
        or min(share, max_rate) < 0
    ):
        raise ValueError(
            "there must be weights, and no weight, share or rate may be negative"
        )
    totals = docs.groupBy(col("source").cast("string").alias("source")).agg(
        F.sum(_document_size(size)).alias("source_size")
    )
    sources = _assign_weights(store(totals, "source-sizes"), weights)
    max_target = col("source_size") * float(max_rate)
    target = least(
        col("weight") * _solve_size_per_weight(sources, share, max_target), max_target
    )
    rate = when(
        target > 0, least(target / col("source_size"), lit(float(max_rate)))
    ).otherwise(0.0)
    return sources.select(
        "source",
        "source_size",
        "weight",
        target.alias("target"),
        rate.alias("rate"),
        lit(0).alias("trial"),
    )


def select_best_trials(
    doc_metrics: DataFrame, targets: DataFrame, trials: int
) -> DataFrame:
    """Return ``targets`` for the sources in ``doc_metrics``, each with the ``trial`` closest to its target size.

    Sampling variance can put a source with few documents far from its target, so sampling is run ``trials`` times;
    ties go to the earliest trial. This biases the inclusion probability of a document that makes up much of its
    source. ``doc_metrics`` comes from ``measure_documents``, and the selection is only valid for a mix with the
    same seed. Totals are partially aggregated before the shuffle.
    """
    if trials < 1:
        raise ValueError("there must be at least one trial")
    rate = col("rate")
    size = col("size")
    rates = _materialize_rates(targets)
    sampled_sizes = array(
        *(F.sum(size * _extra_copy(rate, lit(trial))) for trial in range(trials))
    )
    joined = _join_rates(doc_metrics.select(_source_key(), "size", "lot"), rates)
    totals = joined.groupBy("key").agg(
        sampled_sizes.alias("drawn"), (F.sum(size) * (F.max(rate) % 1)).alias("wanted")
    )
    errors = transform("drawn", lambda total: F.abs(total - col("wanted")))
    best_trials = totals.select(
        "key",
        (array_position(errors, array_min(errors)) - 1).cast("int").alias("trial"),
    )
    return (
        targets.drop("trial")
        .withColumn("key", _source_key())
        .join(best_trials, "key")
        .drop("key")
    )


def plan_mix(
    docs: DataFrame,
    targets: DataFrame,
    seed: int = 0,
    size: Column | None = None,
    lot: Column | None = None,
) -> DataFrame:
    """Add ``size``, the number of ``copies``, and ``source_size`` and ``target`` from ``compute_source_targets``.

    Each document gets floor(rate) copies, plus one with probability equal to the fractional part of the rate.
    Sampling hashes the seed, ``doc_id`` and ``text``, so it is deterministic across reruns, retries and duplicate
    rows, each of which is counted. Null sources form one group, and a null text or size counts as 0. Sources with
    size 0 or no target get no copies. Texts are counted in full, and empty input gives empty output. Added columns
    overwrite those of the same name; all others are preserved.

    Output of ``measure_documents`` needs no text column if ``size`` and ``lot`` (the sampling hash) are passed.
    """
    added_cols = ["size", "source_size", "target", "copies"]
    lot = _sampling_hash(seed) if lot is None else lot
    passthrough = struct(
        *(quoted(name) for name in docs.columns if name.lower() not in added_cols)
    )
    rows = docs.select(
        _source_key(),
        passthrough.alias("row"),
        _document_size(size).alias("size"),
        lot.alias("lot"),
    )
    rate = coalesce("rate", lit(0.0))
    copies = floor(rate) + _extra_copy(rate, col("trial"))
    return (
        _join_rates(rows, _materialize_rates(targets))
        .withColumn("copies", copies)
        .select("row.*", *added_cols)
    )


def mix_sources(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Return the mixed corpus: each row of ``docs``, unchanged, repeated as many times as ``plan_mix`` specifies."""
    rows = docs.select(
        "doc_id", "text", "source", struct(*map(quoted, docs.columns)).alias("document")
    )
    return plan_mix(rows, targets, seed).select(
        inline(array_repeat("document", col("copies").cast("int")))
    )


def _source_key() -> Column:
    """Build a null-safe join key by wrapping the source in an array."""
    return array(col("source").cast("string")).alias("key")


def _materialize_rates(targets: DataFrame) -> DataFrame:
    return store(
        targets.select(_source_key(), "source_size", "target", "rate", "trial"),
        "source-rates",
    )


def _join_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    if rates.count() <= MAX_BROADCAST_SOURCES:
        return rows.join(broadcast(rates), "key", "left")
    return join_spread(rows, rates, "key", "lot", "left")


def _extra_copy(rate: Column, trial: Column) -> Column:
    """Return 1 with probability equal to the fractional part of ``rate``, otherwise 0."""
    uniform_sample = (
        shiftrightunsigned(xxhash64("lot", trial), 64 - _DRAW_BITS) / 2.0**_DRAW_BITS
    )
    return (uniform_sample < rate % 1).cast("long")


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text")


def _document_size(size: Column | None) -> Column:
    word_count = regexp_count(sanitize_text("text"), lit(WORD_PATTERN))
    return (word_count if size is None else coalesce(size, lit(0))).cast("long")


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        map_args = [
            lit(arg)
            for name, value in weights.items()
            if name is not None
            for arg in (name, float(value))
        ]
        mapped_weight = try_element_at(
            create_map(*map_args).cast("map<string,double>"), "source"
        )
        weight = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    ranked = running_totals(sources, [asc_nulls_last("source")], {"place": lit(1)})
    weight_array = array(*(lit(float(weight)) for weight in weights))
    return store(
        ranked.withColumn("weight", weight_array[(col("place") - 1) % len(weights)]),
        "source-weights",
    )


def _solve_size_per_weight(
    sources: DataFrame, share: float, max_target: Column
) -> float:
    """Solve for the target size per unit of weight, increasing it until no additional source reaches its cap."""
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= max_target
        total, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_target)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (share * total - (capped_size or 0)) / uncapped_weight)
            <= scale
        ):
            return scale
        scale = next_scale
