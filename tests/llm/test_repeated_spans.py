"""Tests for suffix-array deduplication against a brute-force sliding-window lookup."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from termbook.llm import queries
from termbook.llm.dedup import repeated_spans
from termbook.llm.dedup.anchored_pieces import Windows
from termbook.llm.dedup.repeated_spans import remove_repeated_spans
from termbook.llm.dedup.suffix_sort import sort_suffixes
from termbook.llm.support.arrays import get_bytes_and_offsets
from tests.llm.support import (
    make_document,
    create_documents_df,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    create_documents_from_texts,
    with_conflicting_columns,
)
from tests.support.compare import sort_rows, collect_sorted


def brute_force_span_removal(rows, length=50):
    ranked = [
        (float("inf") if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    first_rank_by_window, results = {}, []
    for rank, doc_id, content in sorted(ranked, key=lambda row: row[0]):
        removal_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if (
                first_rank_by_window.setdefault(content[start : start + length], rank)
                < rank
            ):
                removal_mask[start : start + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(content),
                [match.span() for match in re.finditer(b"\1+", removal_mask)],
                retained_bytes,
            )
        )
    return sort_rows(results)


def run_span_removal(docs, **options):
    rows = remove_repeated_spans(docs, **options).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\0\xff", bytes(range(256))])
def test_sort_suffixes_returns_suffix_and_lcp_arrays(alphabet):
    rng = random.Random(1)
    blocks = [bytes(rng.choices(alphabet, k=37)) for _ in range(6)]
    data = b"".join(
        rng.choice(blocks) + bytes(rng.choices(alphabet, k=rng.randrange(3)))
        for _ in range(300)
    )
    suffixes = [data[start : start + 50].ljust(50, b"\0") for start in range(len(data))]
    suffix_array, lcp_array = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(data)), 50
    )

    assert suffix_array.tolist() == sorted(range(len(data)), key=suffixes.__getitem__)
    for previous, current, length in zip(suffix_array, suffix_array[1:], lcp_array[1:]):
        assert suffixes[previous][:length] == suffixes[current][:length]
        assert length == 50 or suffixes[previous][length] != suffixes[current][length]


def test_removes_only_spans_of_at_least_50_bytes_from_later_documents(spark):
    passage = generate_text(30, "shared")[:50]
    texts = [
        f"1{passage}2{passage}",
        f"34{passage}5",
        f"6{passage[:49]}7",
        passage[:25],
        passage[25:],
    ]
    rows = run_span_removal(create_documents_from_texts(spark, texts))
    assert [spans for _, _, spans, _ in rows] == [[], [(2, 52)], [], [], []]
    assert rows[1][3] == b"345"


@pytest.mark.parametrize(
    "length, bucket_pieces, fan_out",
    [(50, 200_000, 1024), (50, 3000, 5), (9, 20_000, 1024)],
)
def test_duplicates_periodic_texts_and_edge_cases_match_brute_force(
    spark, monkeypatch, length, bucket_pieces, fan_out
):
    monkeypatch.setattr(repeated_spans, "FAN_OUT", fan_out)
    rng = random.Random(2)
    original = generate_text(300, "original", "zé")
    boilerplate = generate_text(25, "notice")
    texts = [
        *(replace_random_words(original, seed % 9, seed) for seed in range(30)),
        *(
            f"{generate_text(12, seed)} {boilerplate} {generate_text(12, -seed)}"
            for seed in range(900)
        ),
        *("".join(rng.choices("ab", [12, 1], k=rng.randrange(400))) for _ in range(40)),
        *("x" * size for size in (49, 50, 51, 120)),
        *(f"{seed}{boilerplate * 3}" for seed in range(5)),
        generate_text(70, "no id"),
    ]
    rng.shuffle(texts)
    rows = [
        make_document(1000 + i * 7 % len(texts), text) for i, text in enumerate(texts)
    ] + make_edge_case_documents()
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "rank", "variant", "content", "kept"
    ).repartition(5)
    assert run_span_removal(
        docs, length=length, bucket_pieces=bucket_pieces
    ) == brute_force_span_removal(rows, length)


def test_skewed_anchor_is_distributed_across_routing_keys():
    windows = Windows(50)
    texts = pa.array(
        [
            f"{seed:08d}{'the same words in every text, forty-two!!!'}"
            for seed in range(1000)
        ]
    )
    [(pieces, chunk, positions)] = windows.pieces(*get_bytes_and_offsets(texts))
    assert np.unique(pieces.route, return_counts=True)[1].max() > 300
    redistributed, _ = windows.scatter(
        pieces, chunk, positions, np.ones(len(positions), bool)
    )
    assert len(np.unique(redistributed.route)) == 1000


def test_report_hashes_retained_bytes(spark, corpus_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_span_removal(
            queries.read_documents(spark, corpus_dir).collect()
        )
    ]
    assert collect_sorted(queries.repeated_spans(spark, corpus_dir)) == sort_rows(
        expected
    )
