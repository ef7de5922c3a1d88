"""Tests for byte-level BPE, using the tokenizers library as the reference implementation."""

import hashlib
import json
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from termbook.llm import queries
from termbook.llm.tokens.bpe import (
    Tokenizer,
    decode_ids,
    encode_texts,
    find_frequent_words,
)
from termbook.llm.tokens.lexicon import Transducer, compile_transducer
from termbook.llm.tokens.pretokens import split_words
from termbook.llm.tokens.vocabulary import Vocabulary
from tests.llm.support import create_documents_from_texts, with_conflicting_columns
from tests.support.compare import sort_rows, collect_sorted

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "v",
    "e",
    "ll",
    "a",
    "aa",
    "é",
    "中",
    "😀",
    "1",
    "²",
    "!",
    "\0",
    "<|",
    "<|endoftext|>",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
]


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return tokenizers.Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_path):
    return Vocabulary.from_file(tokenizer_path)


def build_transducer(folder, entries):
    (folder / "lexicon.bin").write_bytes(compile_transducer(entries.items()))
    return Transducer(str(folder / "lexicon.bin"))


def test_character_classes_match_reference(library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}!" for code_point in code_points
    )
    words, _ = split_words(pa.array([text]))
    assert list(map(len, words.to_pylist())) == [
        len(word) for word, _ in library.pre_tokenizer.pre_tokenize_str(text)
    ]


def test_lexicon_lookup_returns_only_exact_matches(tmp_path):
    entries = {
        b"walk": [1],
        b"walking": [1, 9],
        b"wall": [2, 3],
        b"talking": [4, 9],
        b"\xff": [5],
    }
    is_known, ids = build_transducer(tmp_path, entries).look_up(
        pa.array([b"wal", *entries, b"talk", b"walkings", b""])
    )
    assert is_known.tolist() == [False, *[True] * 5, False, False, False]
    assert ids.to_pylist() == list(entries.values())


def test_lexicon_shares_suffixes_with_equal_outputs(tmp_path):
    suffixes = {b"": [], b"ing": [900], b"ed": [901]}
    entries = {
        bytes([stem]) + suffix: [stem, *ids]
        for stem in range(200)
        for suffix, ids in suffixes.items()
    }
    # Seven states: start; after the stem, 'i', 'in' and 'e'; and before and after the end-of-word transition.
    assert build_transducer(tmp_path, entries).start + 1 == 7


@pytest.mark.parametrize("lexicon_size", [0, 40, 100_000])
def test_token_ids_match_reference_for_any_lexicon_size(
    spark, library, vocabulary, lexicon_size
):
    rng = random.Random(lexicon_size)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(3000)
    ]
    texts += [
        None,
        "a" * 5001,
        " " * 777,
        *("".join(rng.choices("abcde", k=size)) for size in (47, 48, 49, 3000)),
    ]
    docs_df = with_conflicting_columns(
        create_documents_from_texts(spark, texts), "token_ids", "decoded"
    )
    tokenizer = Tokenizer.compile(
        spark, vocabulary, find_frequent_words(docs_df, vocabulary, lexicon_size)
    )
    round_trip_df = decode_ids(encode_texts(docs_df, tokenizer), tokenizer)

    assert round_trip_df.columns == docs_df.columns
    for row in round_trip_df.collect():
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")


def test_frequent_words_are_sorted_by_count_then_bytes(spark, vocabulary):
    docs_df = create_documents_from_texts(spark, ["x b a c", "y b a c c", None])
    assert find_frequent_words(docs_df, vocabulary, 2).to_pylist() == [b" c", b" a"]


def test_decoding_arbitrary_ids_matches_reference(spark, library, vocabulary):
    rng = random.Random(5)
    id_lists = [
        rng.choices([*range(300), 50256, 60000], k=rng.randrange(9)) for _ in range(500)
    ]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, 64, -1]]], "token_ids array<int>"
    )
    tokenizer = Tokenizer.compile(spark, vocabulary, pa.array([b"a"]))
    decoded = [row.decoded for row in decode_ids(tokens_df, tokenizer).collect()]
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]


def test_rejects_unsupported_tokenizer_config(tokenizer_path, tmp_path):
    lowercase_config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8")) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lowering.json").write_text(json.dumps(lowercase_config))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(str(tmp_path / "lowering.json"))


def test_round_trip_report_hashes_token_ids_and_decoded_text(
    spark, library, corpus_dir
):
    expected = []
    for row in queries.read_documents(spark, corpus_dir).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted(queries.bpe_round_trip(spark, corpus_dir)) == sort_rows(
        expected
    )
