"""Tests for the keyed permutation and lossless round trips through training shards."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
import tokenizers
from pyspark.errors import PythonException

from termbook.llm import queries
from termbook.llm.tokens.feistel import Permutation
from termbook.llm.tokens.shards import ShardLayout, read_sequences, whole_file
from termbook.llm.tokens.training_order import write_training_order
from tests.llm.support import with_conflicting_columns

TOKENIZED_SCHEMA = "doc_id long, token_ids array<int>"
SMALL_SHARD_OPTIONS = {
    "separator": 0,
    "sequence_length": 16,
    "sequences_per_shard": 300,
}


def read_all_sequences(folder, start_slot=0):
    return [
        sequence
        for batch in read_sequences(str(folder), start_slot, 64)
        for sequence in batch
    ]


def reconstruct_documents(folder):
    """Invert the permutation using only its key, then split the token stream on separators."""
    layout = ShardLayout.load(str(folder))
    sequences = read_all_sequences(folder)
    slots = Permutation(layout.n_sequences, layout.key).forward(
        np.arange(layout.n_sequences)
    )
    stream = [token for slot in slots for token in sequences[slot].tolist()]
    return sorted(
        list(ids)
        for is_sep, ids in groupby(stream, lambda token: token == layout.separator)
        if not is_sep
    )


def read_shard_bytes(folder):
    return [path.read_bytes() for path in sorted(folder.glob("*.bin"))]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    short_docs = [
        (doc_id, [doc_id] * rng.randrange(1, 30)) for doc_id in range(1, 2500)
    ]
    long_doc = (2600, rng.choices(range(1, 65536), k=9000))
    return [
        *short_docs,
        long_doc,
        (None, [2601]),
        (2602, None),
        (2603, []),
        *[(2604, [2604] * 15)] * 2,
        (2604, [2604, None]),
    ]


@pytest.fixture(scope="module")
def written(spark, rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shards")
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, TOKENIZED_SCHEMA), "slot", "lane", "content"
    )
    return (
        folder,
        write_training_order(docs, str(folder), key="first", **SMALL_SHARD_OPTIONS)
        .orderBy("slot")
        .collect(),
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert np.array_equal(np.sort(slots), np.arange(size))
    assert np.array_equal(permutation.backward(slots), np.arange(size))


def test_permutation_is_uncorrelated_on_large_domain_and_checks_bounds():
    indices = np.arange(20_000)
    slots_a, slots_b = (Permutation(10**13, key).forward(indices) for key in "ab")
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, np.roll(slots_a, 1), slots_b]) - np.eye(4)
        ).max()
        < 0.03
    )
    with pytest.raises(ValueError):
        Permutation(5, "a").forward(np.array([5]))


def test_documents_round_trip_through_shards(rows, written):
    assert reconstruct_documents(written[0]) == sorted(
        list(filter(None, ids)) for _, ids in rows if ids
    )


def test_index_matches_shard_contents(written):
    folder, index = written
    shards = read_shard_bytes(folder)
    assert (
        [row.slot for row in index]
        == sorted(row.sequence_id for row in index)
        == list(range(len(index)))
    )
    assert {len(shard) for shard in shards[:-1]} == {300 * 32} and sum(
        map(len, shards)
    ) == 32 * len(index)
    for row in index:
        content = shards[row.shard][row.byte_offset : row.byte_offset + 32]
        assert hashlib.sha256(content).hexdigest() == row.sha256
        assert 2600 in row.doc_ids or set(np.frombuffer(content, "<u2").tolist()) <= {
            0,
            2601,
            *row.doc_ids,
        }
    assert sum(row.n_tokens < 16 for row in index) <= 3


def test_reading_resumes_at_any_slot(written):
    folder, index = written
    for slot in (1, 299, 300, len(index) - 1, len(index), len(index) + 5):
        assert np.array_equal(
            read_all_sequences(folder, slot), read_all_sequences(folder)[slot:]
        )


def test_training_order_depends_only_on_key(
    spark, rows, written, tmp_path, settings_of_session
):
    settings_of_session(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )
    docs = spark.createDataFrame(rows[::-1], TOKENIZED_SCHEMA).repartition(7)
    for key in ("first", "second"):
        write_training_order(docs, str(tmp_path / key), key=key, **SMALL_SHARD_OPTIONS)
    assert (
        spark.read.parquet(f"{tmp_path}/first/index").orderBy("slot").collect()
        == written[1]
    )
    assert (
        read_shard_bytes(written[0])
        == read_shard_bytes(tmp_path / "first")
        != read_shard_bytes(tmp_path / "second")
    )
    assert reconstruct_documents(tmp_path / "second") == reconstruct_documents(
        written[0]
    )


def test_rejects_existing_output_and_token_id_overflow(spark, written, tmp_path):
    docs = spark.createDataFrame([(1, [70_000])], TOKENIZED_SCHEMA)
    with pytest.raises(FileExistsError):
        write_training_order(docs, str(written[0]), key="k", **SMALL_SHARD_OPTIONS)
    with pytest.raises(PythonException, match="2 bytes"):
        write_training_order(
            docs, str(tmp_path / "narrow"), key="k", **SMALL_SHARD_OPTIONS
        )
    write_training_order(
        docs, str(tmp_path / "wide"), key="k", token_bytes=4, **SMALL_SHARD_OPTIONS
    )
    assert reconstruct_documents(tmp_path / "wide") == [[70_000]]


def test_interrupted_write_leaves_no_partial_shard(tmp_path):
    with pytest.raises(InterruptedError), whole_file(f"{tmp_path}/shard.bin") as file:
        file.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "shard.bin").exists()


def test_corpus_shards_match_reference_tokenizer(
    spark, tokenizer_path, corpus_dir, tmp_path
):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    expected = [
        tokenizer.encode(row.text).ids
        for row in queries.read_documents(spark, corpus_dir).collect()
        if row.text
    ]
    index = queries.training_shards(spark, corpus_dir, str(tmp_path)).collect()
    assert reconstruct_documents(tmp_path) == sorted(expected)
    assert sum(row.n_tokens for row in index) == sum(len(ids) + 1 for ids in expected)
