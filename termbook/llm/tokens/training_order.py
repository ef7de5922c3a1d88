"""Write token ids to shards, pre-shuffled into training order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from termbook.cluster import files
from termbook.llm.support.arrays import (
    binary_array,
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from termbook.llm.support.executors import Batches, arrow_function, map_batches
from termbook.llm.support.frames import store, with_struct_fields, working_space
from termbook.llm.tokens.feistel import Permutation
from termbook.llm.tokens.shards import ShardLayout, pack_ids, shard_path, whole_file

# Documents are packed in parallel by hash bucket (the "lane" column). Only a bucket's last sequence is padded.
DOCUMENTS_PER_BUCKET = 1024
MAX_BUCKETS = 1 << 17

_SEQUENCE_SCHEMA = (
    "lane int, place long, n_tokens int, doc_ids array<long>, content binary"
)
_INDEX_SCHEMA = "slot long, sequence_id long, shard long, byte_offset long, n_tokens int, doc_ids array<long>, sha256 string"


def write_training_order(
    docs: DataFrame,
    folder: str,
    separator: int,
    key: str,
    token_bytes: int = 2,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    n_waves: int = 2,
) -> DataFrame:
    """Pack the ``token_ids`` of all documents into sequences and write them to shards in an order seeded by ``key``.

    Each document is followed by ``separator``, which is also the padding token. Sequences get contiguous ids,
    and a ``Permutation`` maps each id to a slot; consecutive slots form a shard. The output depends only on the
    documents and arguments, not on the cluster or partitioning, so a retried task writes identical bytes.
    ``folder`` is the URI of a new or empty folder. Read it with ``shards.read_sequences``. Shards are written
    in ``n_waves`` passes, each of which rescans the sequences but writes only its own subset to shuffle files.

    Returns the index, which is also saved in the folder. It has one row per sequence: ``slot``, ``sequence_id``,
    ``shard``, ``byte_offset``, ``n_tokens`` (excluding padding), ``doc_ids`` and the ``sha256`` of its bytes.

    Documents with null or empty ``token_ids`` are dropped, as are null token ids; a null ``doc_id`` is indexed
    as null. Long documents span multiple sequences. Rows are not deduplicated, and ties on ``doc_id`` are
    broken by content. Empty input produces no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    if files.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    with working_space(spark):
        sequences = store(
            _pack_sequences(docs, separator, sequence_length, token_bytes),
            "sequences",
            "zstd",
        )
        with_ids, n_sequences = _assign_sequence_ids(sequences)
        layout = ShardLayout(
            n_sequences,
            sequence_length,
            token_bytes,
            sequences_per_shard,
            separator,
            key,
        )
        permutation = Permutation(n_sequences, key)
        slot_udf = arrow_function(
            spark, lambda ids: pa.array(permutation.forward(ids.to_numpy())), "long"
        )
        with_slots = with_struct_fields(
            with_ids, struct(slot_udf("sequence_id").alias("slot"))
        )
        shard_ids = range(max(layout.n_shards, 1))
        wave_size = -(-len(shard_ids) // n_waves)
        index_dfs = [
            _write_wave(with_slots, shard_ids[i : i + wave_size], folder, layout)
            for i in shard_ids[::wave_size]
        ]
        reduce(DataFrame.union, index_dfs).write.parquet(f"{folder}/index")
    layout.save(folder)
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _pack_sequences(
    docs: DataFrame, separator: int, sequence_length: int, token_bytes: int
) -> DataFrame:
    """Hash documents into buckets and split each bucket into fixed-length sequences."""
    n_buckets = min(docs.count() // DOCUMENTS_PER_BUCKET + 1, MAX_BUCKETS)
    pack_udf = arrow_function(
        docs.sparkSession, partial(pack_ids, token_bytes=token_bytes), "binary"
    )
    bucketed_df = (
        docs.select(col("doc_id").cast("long"), pack_udf("token_ids").alias("content"))
        .withColumn("lane", pmod(F.hash("doc_id", "content"), lit(n_buckets)))
        .repartition("lane")
        .sortWithinPartitions("lane", xxhash64("doc_id"), "doc_id", "content")
    )
    ending = separator.to_bytes(token_bytes, "little")
    return map_batches(
        bucketed_df,
        partial(
            _split_buckets_into_sequences,
            ending=ending,
            stride=sequence_length * token_bytes,
        ),
        _SEQUENCE_SCHEMA,
    )


def _assign_sequence_ids(sequences: DataFrame) -> tuple[DataFrame, int]:
    """Add a contiguous ``sequence_id`` and count the sequences. Collects at most ``MAX_BUCKETS`` bucket sizes."""
    bucket_sizes = sequences.groupBy("lane").count().toArrow().sort_by("lane")
    offsets = lengths_to_offsets(bucket_sizes["count"].to_numpy())
    offsets_df = sequences.sparkSession.createDataFrame(
        pa.table({"lane": bucket_sizes["lane"], "start": offsets[:-1]})
    )
    with_ids = sequences.join(broadcast(offsets_df), "lane").withColumn(
        "sequence_id", col("start") + col("place")
    )
    return with_ids.drop("lane", "start", "place"), int(offsets[-1])


def _write_wave(
    sequences: DataFrame, shard_ids: range, folder: str, layout: ShardLayout
) -> DataFrame:
    """Write one shard per task and return their index. Slots are dense, so range partitioning needs no sampling."""
    sorted_df = (
        sequences.withColumn(
            "shard", call_function("div", col("slot"), lit(layout.sequences_per_shard))
        )
        .filter(col("shard").between(shard_ids[0], shard_ids[-1]))
        .repartitionById(len(shard_ids), (col("shard") - shard_ids[0]).cast("int"))
        .sortWithinPartitions("slot")
    )
    return store(
        map_batches(
            sorted_df,
            partial(_write_shards, folder=folder, layout=layout),
            _INDEX_SCHEMA,
        ),
        "index",
    )


def _group_sorted_batches(
    batches: Batches, column: str
) -> Iterator[tuple[int, Batches]]:
    """Lazily group sorted batches by ``column``, yielding each value with an iterator over its batch slices."""
    slices = (
        (batch[column][start].as_py(), batch.slice(start, length))
        for batch in batches
        for start, length in zip(*find_runs(batch[column].to_numpy()))
    )
    return (
        (value, map(itemgetter(1), group))
        for value, group in groupby(slices, itemgetter(0))
    )


def _split_buckets_into_sequences(
    batches: Batches, ending: bytes, stride: int
) -> Batches:
    for bucket_id, doc_batches in _group_sorted_batches(batches, "lane"):
        sequence_offset = 0
        for chunk, doc_ids, doc_ends in _iter_aligned_chunks(
            doc_batches, ending, stride
        ):
            starts = np.arange(0, len(chunk), stride)
            ends = np.minimum(starts + stride, len(chunk))
            first_docs = np.searchsorted(doc_ends, starts, "right")
            n_docs = np.searchsorted(doc_ends, ends) - first_docs + 1
            padded = chunk + ending * (-len(chunk) % stride // len(ending))
            yield pa.record_batch(
                {
                    "lane": np.full(len(starts), bucket_id, np.int32),
                    "place": sequence_offset + np.arange(len(starts)),
                    "n_tokens": ((ends - starts) // len(ending)).astype(np.int32),
                    "doc_ids": list_array(
                        doc_ids.take(concat_ranges(first_docs, n_docs)),
                        lengths_to_offsets(n_docs),
                    ),
                    "content": binary_array(
                        np.frombuffer(padded, np.uint8), np.append(starts, len(padded))
                    ),
                }
            )
            sequence_offset += len(starts)


def _iter_aligned_chunks(
    batches: Batches, ending: bytes, stride: int
) -> Iterator[tuple[bytes, pa.Array, np.ndarray]]:
    """Yield a bucket's bytes in ``stride``-aligned chunks, then the remainder, with document ids and end offsets."""
    buffer = b""
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.empty(0, np.int64)
    for batch in batches:
        contents = batch["content"].to_pylist()
        sizes = np.fromiter(map(len, contents), np.int64)
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"].filter(sizes > 0)])
        doc_ends = np.append(
            doc_ends, len(buffer) + np.cumsum(sizes[sizes > 0] + len(ending))
        )
        buffer += ending.join([*filter(None, contents), b""])
        chunk_end = len(buffer) - len(buffer) % stride
        yield buffer[:chunk_end], doc_ids, doc_ends
        buffer = buffer[chunk_end:]
        doc_ids = doc_ids.filter(doc_ends > chunk_end)
        doc_ends = doc_ends[doc_ends > chunk_end] - chunk_end
    yield buffer, doc_ids, doc_ends


def _write_shards(batches: Batches, folder: str, layout: ShardLayout) -> Batches:
    for shard_id, shard_batches in _group_sorted_batches(batches, "shard"):
        with whole_file(shard_path(folder, shard_id)) as file:
            for batch in shard_batches:
                content, _ = get_bytes_and_offsets(batch["content"])
                file.write(content)
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name]
                            for name in ("slot", "sequence_id", "shard")
                        },
                        "byte_offset": batch["slot"].to_numpy()
                        % layout.sequences_per_shard
                        * layout.stride,
                        **{name: batch[name] for name in ("n_tokens", "doc_ids")},
                        "sha256": [
                            hashlib.sha256(row).hexdigest()
                            for row in content.reshape(-1, layout.stride)
                        ],
                    }
                )
