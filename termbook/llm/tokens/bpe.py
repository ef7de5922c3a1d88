"""Byte-level BPE tokenization: look up frequent words in a compiled lexicon and run exact merges for the rest."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from termbook.llm.support.arrays import list_array, chunk_slices, chunk_texts
from termbook.llm.support.executors import (
    Batches,
    map_batches,
    chunked_arrow_function,
    release_memory,
    write_shared_file,
    limit_arrow_batch_size,
)
from termbook.llm.support.frames import sanitize_text, with_struct_fields
from termbook.llm.tokens.lexicon import MAX_WORD_BYTES, Transducer, compile_transducer
from termbook.llm.tokens.pretokens import split_words
from termbook.llm.tokens.shards import pack_ids
from termbook.llm.tokens.vocabulary import Vocabulary

_CHUNK_BYTES = 2 << 20
_CHUNK_IDS = 1 << 20
_COUNTS_PER_FLUSH = 500_000


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer backed by a broadcast vocabulary and a lexicon file distributed to every executor."""

    vocabulary: Broadcast[Vocabulary]
    lexicon_file: str

    @classmethod
    def compile(
        cls, spark: SparkSession, vocabulary: Vocabulary, words: pa.Array | None = None
    ) -> Tokenizer:
        """Build a tokenizer with a lexicon of ``words``, which defaults to the vocabulary's tokens.

        The choice of words only affects performance, never the token ids.
        """
        words = vocabulary.tokens if words is None else words
        words = words.filter(pc.less_equal(pc.binary_length(words), MAX_WORD_BYTES))
        entries = dict(zip(words.to_pylist(), vocabulary.merge(words).to_pylist()))
        entries |= {
            token: [token_id] for token, token_id in vocabulary.special_tokens.items()
        }
        filename = f"lexicon-{uuid.uuid4().hex}.bin"
        spark.sparkContext.addFile(
            write_shared_file(spark, filename, compile_transducer(entries.items()))
        )
        return cls(spark.sparkContext.broadcast(vocabulary), filename)

    def encode(self, texts: pa.Array) -> pa.Array:
        lexicon = Transducer(SparkFiles.get(self.lexicon_file))
        return pa.concat_arrays(
            [self._encode(chunk, lexicon) for chunk in _split_text_batch(texts)]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(self.vocabulary.value.decode, _split_id_batch(id_lists)))
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        id_lists = self.encode(texts)
        packed = (
            ids
            for chunk in _split_id_batch(id_lists)
            for ids in pack_ids(chunk, 4).to_pylist()
        )
        digests = pa.array([hashlib.sha256(ids).hexdigest() for ids in packed])
        fields = {
            "token_ids": id_lists,
            "ids_sha256": digests,
            "decoded": self.decode(id_lists),
        }
        return pa.record_batch(fields).to_struct_array()

    def _encode(self, texts: pa.Array, lexicon: Transducer) -> pa.Array:
        vocabulary = self.vocabulary.value
        words, word_offsets = split_words(texts, vocabulary.special_tokens)
        words = words.dictionary_encode()
        is_known, known_ids = lexicon.look_up(words.dictionary)
        combined_ids = pa.concat_arrays(
            [known_ids, vocabulary.merge(words.dictionary.filter(~is_known))]
        )
        positions = (
            np.where(
                is_known, np.cumsum(is_known), len(known_ids) + np.cumsum(~is_known)
            )
            - 1
        )
        ids = combined_ids.take(positions).take(words.indices)
        return list_array(ids.values, ids.offsets.to_numpy()[word_offsets])


def find_frequent_words(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 100_000, text: str = "text"
) -> pa.Array:
    """Return the ``limit`` most frequent words that fit in ``MAX_WORD_BYTES`` and occur more than once."""
    count_words = partial(_count_words, special_tokens=list(vocabulary.special_tokens))
    counts_df = map_batches(
        docs.select(sanitize_text(text)), count_words, "word binary, count long"
    )
    totals_df = (
        counts_df.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") > 1)
    )
    with limit_arrow_batch_size(docs.sparkSession):
        return (
            totals_df.orderBy(desc("count"), "word")
            .limit(limit)
            .toArrow()["word"]
            .combine_chunks()
        )


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, text: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column matching the ``tokenizers`` library, without truncation or added special tokens.

    Special tokens that appear literally in a text map to their own ids. Null or empty texts have no ids,
    and words of any length are merged in O(n log n) time. Duplicate rows get identical ids, and empty input
    gives empty output. An existing ``token_ids`` column is replaced; other columns are preserved.
    """
    encode_udf = chunked_arrow_function(
        docs.sparkSession, tokenizer.encode, _split_text_batch, "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(sanitize_text(text)))


def decode_ids(
    df: DataFrame, tokenizer: Tokenizer, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids, including special tokens, into a ``decoded`` column.

    Null lists decode to empty strings, null and unknown ids are skipped, and incomplete UTF-8 sequences
    decode to U+FFFD. An existing ``decoded`` column is replaced; other columns are preserved.
    """
    decode_udf = chunked_arrow_function(
        df.sparkSession, tokenizer.decode, _split_id_batch, "string"
    )
    return df.withColumn("decoded", decode_udf(token_ids))


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, text: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, and add ``ids_sha256``, the hash of the ids as little-endian 32-bit integers.

    Chaining ``encode_texts`` and ``decode_ids`` instead makes Spark re-encode each text for every Python UDF
    that consumes its ids.
    """
    schema = "token_ids array<int>, ids_sha256 string, decoded string"
    round_trip_udf = chunked_arrow_function(
        docs.sparkSession, tokenizer.round_trip, _split_text_batch, schema
    )
    return with_struct_fields(docs, round_trip_udf(sanitize_text(text)))


def _split_text_batch(texts: pa.Array) -> Iterator[pa.Array]:
    return chunk_texts(texts, _CHUNK_BYTES)


def _split_id_batch(id_lists: pa.Array) -> Iterator[pa.Array]:
    counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    return (id_lists[chunk] for chunk in chunk_slices(counts, _CHUNK_IDS))


def _count_words(batches: Batches, special_tokens: list[bytes]) -> Batches:
    """Count words with map-side aggregation, flushing partial counts to bound memory use."""

    def aggregate_counts(partial_counts: list[pa.Array]) -> list[pa.RecordBatch]:
        counts = pa.Table.from_struct_array(pa.chunked_array(partial_counts))
        counts = counts.filter(
            pc.less_equal(pc.binary_length(counts["values"]), MAX_WORD_BYTES)
        )
        sums = counts.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return pa.table(
            {"word": sums["values"], "count": sums["counts_sum"]}
        ).to_batches()

    pending = []
    for batch in batches:
        for texts in _split_text_batch(batch.column(0)):
            pending.append(split_words(texts, special_tokens)[0].value_counts())
            if sum(map(len, pending)) >= _COUNTS_PER_FLUSH:
                yield from aggregate_counts(pending)
                pending = []
                release_memory()
    if pending:
        yield from aggregate_counts(pending)
        pending.clear()
    release_memory()
