"""Tests for the nearest-neighbour graph index against brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from termbook.catalog import load_reference_sql
from termbook.llm import queries
from termbook.llm.search.neighbours import build_index, search_index
from termbook.llm.search.pruned_graph import GraphSettings, build_graph
from tests.llm.support import run_sql, with_conflicting_columns
from tests.support.compare import collect_sorted

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_pruning_keeps_diverse_edges_and_relaxation_increases_degree():
    angles = np.random.default_rng(7).permutation(200) * 2 * np.pi / 200
    circle = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    strict_degrees, relaxed_degrees = (
        (build_graph(circle, GraphSettings(relaxation=factor)) < 200).sum(axis=1)
        for factor in (1.0, 1.2)
    )
    assert (
        2 <= strict_degrees.min()
        and strict_degrees.mean() < 3 < relaxed_degrees.mean() < 32
    )


@pytest.mark.parametrize("clustered_share", [0, 1 / 3])
def test_recall_is_at_least_90_percent(spark, clustered_share):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(8000, 48))
    vectors[rng.random(len(vectors)) < clustered_share] += 10 * rng.normal(size=48)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )
    index = build_index(vectors_df)
    results = collect_sorted(
        search_index(index, vectors_df.filter("vec_id % 50 = 0"), block_rows=100)
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 8000, 50)
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    assert index.nodes.count() == len(vectors) and len(results) == len(ground_truth)
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    ) >= 0.9 * len(ground_truth)
    assert all(
        score == pytest.approx(unit_vectors[query_id] @ unit_vectors[vec_id], abs=1e-14)
        for query_id, _, vec_id, score in results
    )


def test_breaks_ties_by_smallest_id(spark):
    vectors_df = spark.createDataFrame(
        [(vec_id, [0.3, 0.7, 0.1]) for vec_id in range(600)], VECTORS_SCHEMA
    )
    result_df = search_index(
        build_index(vectors_df), vectors_df.filter("vec_id in (2, 400)")
    )
    assert [vec_id for _, _, vec_id, _ in collect_sorted(result_df)] == [
        0,
        1,
        3,
        4,
        5,
        0,
        1,
        2,
        3,
        4,
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *[(0, [1.0, 0.0])] * 2,
        (1, [3e200, 4e200]),
        (2, [-1.0, 0.0]),
        (2, [0.0, 1e-200]),
        (3, [1.0, 0.0, 0.0]),
    ]
    rows = spark.createDataFrame(
        [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA
    )
    rows = with_conflicting_columns(rows, "shard", "vector", "score")
    result_df = search_index(build_index(rows), rows.filter("vec_id not in (1, 2)"))
    assert collect_sorted(result_df) == [(0, 1, 1, pytest.approx(0.6)), (0, 2, 2, 0.0)]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    result_df = search_index(build_index(empty_df), empty_df)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.count() == 0


def test_report_recall_against_reference_sql(spark, sample):
    expected = run_sql(
        load_reference_sql(queries.nearest_neighbours, "exact_neighbours"),
        sample,
        "embeddings",
    )
    actual_scores = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in collect_sorted(
            queries.nearest_neighbours(spark, sample)
        )
    }
    hits = [
        actual_scores.get((query_id, vec_id)) == pytest.approx(score, abs=1e-12)
        for query_id, _, vec_id, score in expected
    ]
    assert len(actual_scores) == len(expected) and np.mean(hits) >= 0.9
