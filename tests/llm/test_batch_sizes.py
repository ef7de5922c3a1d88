"""Tests that a task's off-heap memory usage is bounded regardless of partition size."""

from types import SimpleNamespace

import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql.functions import array_join, array_repeat, col, concat, lit, repeat

import corpus_pipeline
from termbook.llm.tokens import bpe
from tests.support.compare import collect_sorted

NUM_ROWS = 3000
NUM_REPEATS = 1000


@pytest.fixture
def docs(spark):
    """Return a single-partition DataFrame with 15 MB of synthetic text."""
    text = concat(col("id").cast("string"), repeat(lit(" word"), NUM_REPEATS))
    metadata_columns = lit("en").alias("lang"), lit("web").alias("source")
    return spark.range(0, NUM_ROWS, 1, 1).select(
        col("id").alias("doc_id"), text.alias("text"), *metadata_columns
    )


@pytest.mark.parametrize("operator", [bpe.encode_texts, bpe.encode_and_decode])
def test_encodes_batches_in_bounded_chunks(docs, operator):
    def fake_encode(texts):
        return pa.array([[texts.nbytes]] * len(texts), pa.list_(pa.int32()))

    def fake_round_trip(texts):
        return pa.StructArray.from_arrays(
            [fake_encode(texts), texts, texts], ["token_ids", "ids_sha256", "decoded"]
        )

    encoded_df = operator(
        docs, SimpleNamespace(encode=fake_encode, round_trip=fake_round_trip)
    )
    chunk_sizes = [size for (size,) in encoded_df.select(col("token_ids")[0]).collect()]
    assert len(chunk_sizes) == NUM_ROWS and max(chunk_sizes) < 2_200_000


def test_decodes_batches_in_bounded_chunks(docs):
    fake_tokenizer = SimpleNamespace(
        decode=lambda id_lists: pa.array([str(len(id_lists.flatten()))] * len(id_lists))
    )
    decoded_df = bpe.decode_ids(
        docs.select(array_repeat(col("doc_id"), NUM_REPEATS).alias("token_ids")),
        fake_tokenizer,
    )
    chunk_sizes = [int(size) for (size,) in decoded_df.select("decoded").collect()]
    assert len(chunk_sizes) == NUM_ROWS and max(chunk_sizes) < 1_100_000


def test_counts_words_in_bounded_batches(docs, monkeypatch):
    def fake_count_words(batches, special_tokens):
        for batch_index, batch in enumerate(batches):
            yield pa.record_batch(
                {
                    "word": [b"%d %d %d" % (batch_index, len(batch), batch.nbytes)],
                    "count": [2],
                }
            )

    monkeypatch.setattr(bpe, "_count_words", fake_count_words)
    words = bpe.find_frequent_words(
        docs, SimpleNamespace(special_tokens={})
    ).to_pylist()
    _, row_counts, byte_sizes = zip(*(map(int, word.split()) for word in words))
    assert sum(row_counts) == NUM_ROWS and max(byte_sizes) < 4 << 20


def test_tokenize_preserves_row_alignment_across_batches_and_leaves_config_unchanged(
    spark, tokenizer_path, docs
):
    original_settings = dict(spark.conf.getAll)
    tokens_df = corpus_pipeline.tokenize(spark, docs, "unused").filter("round_trips")
    assert spark.conf.getAll == original_settings

    reference_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    suffix_ids = reference_tokenizer.encode(" word" * NUM_REPEATS).ids
    expected = [
        (
            doc_id,
            " ".join(
                map(str, reference_tokenizer.encode(str(doc_id)).ids + suffix_ids)
            ),
        )
        for doc_id in range(NUM_ROWS)
    ]
    ids_as_string = array_join(col("token_ids").cast("array<string>"), " ").alias("ids")
    assert sorted(collect_sorted(tokens_df.select("doc_id", ids_as_string))) == expected
