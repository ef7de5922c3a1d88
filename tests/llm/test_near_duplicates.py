"""Tests for BagMinHash clustering against a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from termbook.llm import queries
from termbook.llm.dedup.bag_minhash import (
    paired_similarities,
    build_shingle_bags,
    compute_signatures,
    similarity_matrix,
)
from termbook.llm.dedup.components import connected_components
from termbook.llm.dedup.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.support import (
    make_document,
    create_documents_df,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import sort_rows, collect_sorted
from tests.support.data import create_df


def count_shingles(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    )


def jaccard_similarity(left, right):
    intersection_size = (left & right).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


def brute_force_clusters(rows):
    bags = [count_shingles(text) for _, text, *_ in rows]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(bags):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    clusters = [{i} for i in range(len(rows))]
    for left, right in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        if (
            right not in clusters[left]
            and jaccard_similarity(bags[left], bags[right]) >= 0.8
        ):
            for i in (merged := clusters[left] | clusters[right]):
                clusters[i] = merged
    member_ids = [
        [rows[i][0] for i in members if rows[i][0] is not None] for members in clusters
    ]
    return sort_rows(
        (row[0], min(doc_ids, default=None), len(members))
        for row, doc_ids, members in zip(rows, member_ids, clusters)
    )


@pytest.fixture(scope="module")
def tangled():
    """Return copies with varying edit counts, a chain of successive edits, shared boilerplate and near-threshold pairs."""
    original = generate_text(150, "original")
    boilerplate = generate_text(90, "notice")
    chain = [generate_text(200, "chain")]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 3, f"step {step}"))
    words = [f"w{i}" for i in range(200)]
    texts = [
        *(replace_random_words(original, 1 + seed % 6, seed) for seed in range(220)),
        *[generate_text(60, "exact")] * 150,
        generate_text(60, "exact").upper().replace(" ", "\t "),
        *chain,
        *(f"{boilerplate} {generate_text(5 + seed % 30, seed)}" for seed in range(120)),
        *(" ".join(words[:size]) for size in (84, 104, 130)),
        *("spam " * size for size in (10, 100, 110)),
        "two words",
        "Two words",
        "two other words",
    ]
    random.Random(3).shuffle(texts)
    return [
        *(make_document(doc_id, text) for doc_id, text in enumerate(texts)),
        *make_edge_case_documents(),
        make_document(950, None),
    ]


@pytest.mark.parametrize("heaviest", [1, 3, 40])
def test_signature_match_rate_approximates_weighted_jaccard(heaviest):
    rng = np.random.default_rng(heaviest)
    elements = np.sort(rng.integers(-(2**63), 2**63, 30))
    weights = rng.integers(0, heaviest + 1, (2, 30))
    left, right = compute_signatures(
        pa.array([np.repeat(elements, counts) for counts in weights]), 20_000
    )
    assert np.mean(left == right) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.015
    )


def test_signatures_are_independent_of_batching():
    bags = build_shingle_bags(
        pa.array(["", "one", generate_text(900, 1), "spam " * 70]), 5
    )
    assert all(
        (
            compute_signatures(bags, 160)[row]
            == compute_signatures(bags[row : row + 1], 160)
        ).all()
        for row in range(4)
    )


def test_similarity_counts_repeated_shingles():
    texts = [
        "a b c d e " * 9,
        "a b c d e " * 7 + "x",
        "A  b\nc d e",
        "averyverylongword",
        "averyverylongwore",
    ]
    expected = np.array(
        [
            [
                jaccard_similarity(count_shingles(left), count_shingles(right))
                for right in texts
            ]
            for left in texts
        ]
    )
    bags = build_shingle_bags(pa.array(texts), 5)
    assert np.array_equal(similarity_matrix(bags, 4), expected[:4])
    assert np.array_equal(
        paired_similarities(bags[:-1], bags[1:]), expected.diagonal(1)
    )


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    path = random.Random(4).sample(range(1000), 300)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(2000, 2500)),
        (7000, 7000),
    ]
    components_df = connected_components(
        create_df(spark, edges, "node bigint, root bigint").repartition(8)
    )
    expected = [
        (node, min(members))
        for members in (path, [*range(2000, 2500), 5000])
        for node in members
    ]
    assert collect_sorted(components_df) == sorted(
        (node, root) for node, root in expected if node != root
    )


@pytest.mark.parametrize("block_shingles", [250_000, 15_000])
def test_clusters_match_brute_force(spark, tangled, block_shingles):
    docs = with_conflicting_columns(
        create_documents_df(spark, tangled), "node", "root", "size", "class_id"
    ).repartition(5)
    assert collect_sorted(
        near_duplicate_classes(docs, Similarity(block_shingles=block_shingles))
    ) == brute_force_clusters(tangled)


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    text = generate_text(100, "kept once")
    rows = [
        make_document(None, text),
        make_document(7, replace_random_words(text, 1, 1)),
        *[make_document(5, text)] * 3,
        *make_edge_case_documents(),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows), "node", "root")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema.simpleString() == docs.schema.simpleString()
    assert collect_sorted(deduplicated_df, *docs.columns[:5]) == sort_rows(
        {make_document(5, text), *make_edge_case_documents()}
    )


def test_report_matches_brute_force(spark, corpus_dir):
    expected = brute_force_clusters(queries.read_documents(spark, corpus_dir).collect())
    assert collect_sorted(queries.near_duplicates(spark, corpus_dir)) == [
        (*row, row[0] == row[1]) for row in expected
    ]
