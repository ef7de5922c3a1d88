"""Tests for weighted source targets and the resampling used to meet them."""

import math
import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from termbook.llm import mixing, queries
from termbook.llm.mixing import (
    measure_documents,
    mix_sources,
    select_best_trials,
    plan_mix,
    compute_source_targets,
)
from tests.llm.support import (
    make_document,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_within_five_sigma, collect_sorted
from tests.support.plans import get_executed_plan, recorded_writes


def compute_expected_targets(sizes):
    """Compute targets for weights 5, 2 and 1, redistributing the excess until no source exceeds its cap."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped_weights
                if targets[source] > 3 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    counts = {"Z": 10, "a": 700, "b": 3000, "é": 1100, "😀": 90, None: 100}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        make_document(doc_id, "two words", source=source)
        for doc_id, source in enumerate(sources)
    ]
    return with_conflicting_columns(
        create_documents_df(spark, [*rows, make_document(-1, None, source="empty")]),
        "size",
        "rate",
        "copies",
        "draw",
    )


def test_redistributes_excess_from_capped_sources(docs):
    targets = compute_source_targets(docs, (5, 2, 1))
    sizes = dict(collect_sorted(targets, "source", "source_size"))
    assert dict(collect_sorted(targets, "source", "target")) == pytest.approx(
        compute_expected_targets(sizes)
    )
    assert dict(collect_sorted(targets.filter("rate IN (0, 3)"), "source", "rate")) == {
        "Z": 3,
        "empty": 0,
        "😀": 3,
        None: 3,
    }


def test_supports_named_weights_and_custom_size_column(docs):
    targets = compute_source_targets(
        docs, {"a": 3, None: 1, "absent": 9}, share=0.1, size=col("n_chars")
    )
    assert collect_sorted(targets.filter("target > 0"), "source", "target") == [
        ("a", 3375),
        (None, 1125),
    ]
    with pytest.raises(ValueError, match="negative"):
        compute_source_targets(docs, [1, -1])


def test_copy_counts_use_unbiased_stochastic_rounding(docs):
    targets = compute_source_targets(docs, (5, 2, 1))
    plan_rows = collect_sorted(plan_mix(docs, targets), "source", "copies")
    for source, rate in collect_sorted(targets, "source", "rate"):
        extra_copies = [
            copies - math.floor(rate) for name, copies in plan_rows if name == source
        ]
        assert set(extra_copies) <= {0, 1}
        assert_within_five_sigma(sum(extra_copies), [rate % 1] * len(extra_copies))


def test_mix_is_deterministic_per_seed_and_preserves_row_values(docs, monkeypatch):
    targets = compute_source_targets(docs, (5, 2, 1))
    plan_rows = collect_sorted(plan_mix(docs, targets), "doc_id", "copies")
    assert plan_rows != collect_sorted(
        plan_mix(docs, targets, seed=1), "doc_id", "copies"
    )
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    mixed_rows = collect_sorted(mix_sources(docs.repartition(7), targets))
    assert Counter(row[0] for row in mixed_rows) == Counter(dict(plan_rows)) and set(
        mixed_rows
    ) <= set(collect_sorted(docs))


def plan_with_trials(docs, targets, trials):
    return plan_mix(docs, select_best_trials(measure_documents(docs), targets, trials))


def compute_relative_errors(plan_df):
    """Return the relative error between each source's sampled word count and its target."""
    relative_error = F.abs(F.sum(col("size") * col("copies")) / F.max("target") - 1)
    return dict(
        collect_sorted(plan_df.groupBy("source").agg(relative_error.alias("miss")))
    )


def test_best_trial_reduces_sampling_error_for_small_sources(spark):
    sources = ["a", "b", "c", "d", "e", None]
    rows = [
        make_document(
            doc_id, "word " * (1 + doc_id**2 % 401), source=sources[doc_id % 6]
        )
        for doc_id in range(180)
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows), "lot", "trial")
    targets = compute_source_targets(docs, (5, 2, 1))
    plan_df = plan_with_trials(docs, targets, trials=32)
    baseline_errors = compute_relative_errors(plan_mix(docs, targets))
    best_errors = compute_relative_errors(plan_df)
    assert all(best_errors[source] <= baseline_errors[source] for source in sources)
    assert max(best_errors.values()) < 0.05 < max(baseline_errors.values())
    assert plan_df.filter(
        "copies - floor(target / source_size) NOT IN (0, 1)"
    ).isEmpty()
    assert collect_sorted(plan_df) == collect_sorted(
        plan_with_trials(docs.repartition(5), targets, trials=32)
    )


def test_sources_without_target_are_never_sampled(docs):
    plan_df = plan_with_trials(
        docs, compute_source_targets(docs.filter("source = 'a'"), [1]), trials=4
    )
    assert plan_df.count() == docs.count() and set(
        collect_sorted(plan_df.filter("copies != 0"), "source")
    ) == {("a",)}
    with pytest.raises(ValueError, match="trial"):
        plan_with_trials(docs, plan_df, trials=0)


def test_report_scans_text_once_and_matches_mix_output(spark, sample):
    with recorded_writes() as plans:
        report = queries.source_mix(spark, sample)
    assert (
        sum(plan.count("text:string") for plan in [*plans, get_executed_plan(report)])
        == 1
    )
    docs = queries.read_documents(spark, sample)
    mixed_df = mix_sources(
        docs, queries.compute_corpus_targets(measure_documents(docs))
    )
    assert collect_sorted(mixed_df.groupBy("doc_id").count()) == collect_sorted(
        report.filter("copies > 0"), "doc_id", "copies"
    )


def test_report_includes_source_target_and_sampled_sizes(spark, corpus_dir):
    sizes = Counter()
    for row in (rows := queries.read_documents(spark, corpus_dir).collect()):
        sizes[row.source] += len(re.findall(r"[^ \t-\r]+", row.text or ""))
    report = queries.source_mix(spark, corpus_dir).collect()
    targets = compute_expected_targets(sizes)
    assert len(report) == len(rows) and sum(row.size for row in report) == sizes.total()
    for row in report:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in [copies * row.size for copies in range(4)]
