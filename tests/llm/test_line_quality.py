"""Tests for line-level rules, document filtering and the underlying quality metrics."""

import pytest
from pyspark.sql.functions import avg, col

from termbook.catalog import load_reference_sql
from termbook.llm import queries
from termbook.llm.filtering.line_quality import QualityRules, clean_lines, line_fault
from tests.llm.support import (
    generate_text,
    run_sql,
    create_documents_from_texts,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted
from tests.support.plans import get_executed_plan

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Synthetic lines, some intentionally malformed.
LINE_CASES = {
    "A sentence of its own.": None,
    'She asked: "Is it over?"\r': None,
    "これは文です。": None,
    "A paragraph may break off. That is no reason to throw away all that it has said up to this": None,
    "The home of the next search is a sentence.": None,
    "Home | News | Sport | Weather.": "navigation",
    "  [ Sign in ]": "navigation",
    "This site uses cookies.": "boilerplate",
    f"A long paragraph may mention a privacy policy. {'More is said. ' * 15}": None,
    "Chapter one": "punctuation",
    "cheap flights cheap hotels cheap cars best deals last minute offers city breaks": "punctuation",
    "BUY!! THIS!! NOW!!": "punctuation",
}


def test_reports_first_failed_rule_per_line(spark):
    assert (
        dict(
            create_documents_from_texts(spark, LINE_CASES)
            .select("text", line_fault(col("text"), QualityRules()))
            .collect()
        )
        == LINE_CASES
    )


def test_removes_invalid_and_duplicate_lines_preserving_order(spark):
    first, second, third = generate_text(90, 1).split("\n")
    page = "\n".join(
        ["Menu", first, "", second, first, "All rights reserved.", "Footer", third]
    )
    row = clean_lines(
        create_documents_from_texts(spark, [page]), QualityRules(max_repeat_percent=60)
    ).first()
    assert row.clean_text == generate_text(90, 1) and row.kept
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
        row.n_dup_lines,
    ) == (1, 1, 1, 1)


def test_document_thresholds_are_inclusive(spark):
    sentence = " ".join(f"w{i:03d}" for i in range(60)) + "."
    half_repeated = "a b c " * 10 + sentence[150:]
    texts = [
        f"{sentence}\n{'x' * 200}",
        f"{sentence}\n{'x' * 201}",
        sentence[50:],
        sentence[55:],
    ]
    result_df = clean_lines(
        create_documents_from_texts(
            spark, [*texts, half_repeated, f"c {half_repeated}"]
        )
    )
    passed = (False, True)
    too_much_removed = (False, False)
    failed = (True, False)
    expected = [passed, too_much_removed, passed, failed, passed, failed]
    assert [
        row[1:] for row in collect_sorted(result_df, "doc_id", "base_failed", "kept")
    ] == expected


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    row = (
        clean_lines(
            with_conflicting_columns(
                create_documents_from_texts(spark, [None]), "KEPT", "n_words"
            )
        )
        .first()
        .asDict()
    )
    assert (
        row["kept"],
        row["n_words"],
        row["clean_text"],
        row["text"],
        row["a.b"],
    ) == (False, 0, "", None, "extra")
    assert "KEPT" not in row


def test_evaluates_once_per_row_without_python_udfs_or_shuffle(spark, sample):
    plan = get_executed_plan(
        clean_lines(spark.read.parquet(f"{sample}/documents.parquet")).where("kept")
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
    assert plan.count("array_distinct(flatten") == 1


def test_metrics_match_reference_sql(spark, corpus_dir):
    expected = run_sql(
        load_reference_sql(queries.line_quality, "text_measures"), corpus_dir
    )
    assert (
        collect_sorted(queries.line_quality(spark, corpus_dir), *METRIC_COLUMNS)
        == expected
    )


def test_filter_results_match_quality_labels(spark, sample):
    labelled_df = queries.line_quality(spark, sample).join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    pass_rate_df = (
        labelled_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    assert dict(collect_sorted(pass_rate_df)) == pytest.approx({0: 0, 1: 1}, abs=0.02)
