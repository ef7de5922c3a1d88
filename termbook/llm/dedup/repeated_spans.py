"""Suffix-array deduplication: remove every span that also occurs in an earlier document.

A suffix array of the whole corpus would not fit on one machine, so texts are split into anchored pieces and
partitioned into buckets by anchor. Each bucket builds two sparse suffix arrays: one over the text after its
anchors and one over the reversed text before them. Two windows are equal if and only if their anchors have
long enough common prefixes in both. Hashes only select anchors and buckets; matches are verified on the bytes.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    pmod,
    xxhash64,
)

from termbook.llm.dedup.anchored_pieces import Windows
from termbook.llm.dedup.suffix_sort import sort_suffixes
from termbook.llm.support.arrays import (
    binary_array,
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    is_run_start,
    lengths_to_row_indices,
    chunk_slices,
    concat_ranges,
    find_runs,
    find_true_runs,
)
from termbook.llm.support.executors import Batches, map_batches, map_groups
from termbook.llm.support.frames import get_shuffle_partitions, store

MAX_HOT_ROUTES = 100_000

# Each flush is split into at most this many payloads, keeping them large enough to compress well.
# Higher bucket counts require multiple shuffle passes.
FAN_OUT = 1024

_PIECES_PER_FLUSH = 250_000
_CHUNK_BYTES = 1 << 20
# Minimum per-batch count for a route to be reported. Rarer routes can't add up to a significant share of all pieces.
_MIN_REPORTED_COUNT = 16
_MAX_RANK = 2**63 - 1

# A mark covers ``count`` windows beginning at ``start``. If ``echo`` is 0, they occur in an earlier document.
# Otherwise it is a back-reference: each equals the window ``echo`` bytes earlier in its text and inherits its status.
_MARK_SCHEMA = pa.schema(
    {
        "rank": "int64",
        "variant": "int64",
        "start": "int32",
        "count": "int32",
        "echo": "int32",
    }
)
_MARK_DTYPE = np.dtype([("start", "<i4"), ("count", "<i4"), ("echo", "<i4")])
_PAYLOAD_SCHEMA = "bucket int, parcel binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_spans(
    docs: DataFrame, length: int = 50, bucket_pieces: int = 200_000
) -> DataFrame:
    """Remove from each text every ``length``-byte substring that also occurs under a smaller ``doc_id``.

    Returns each row's ``doc_id``, ``n_bytes``, the removed ``spans`` as maximal half-open byte ranges, and the
    ``kept`` bytes, which are binary because a span may split a character. Substrings are matched against the
    original input and never cross documents; repeats confined to one document are retained. Each task holds
    about ``bucket_pieces`` pieces.

    Null texts are treated as empty. Rows with the same ID are not deduplicated against each other, and each
    gets its own result. Null IDs compare equal and sort last. Texts of any length are processed in full, in
    bounded chunks. Empty input returns an empty result. Other columns are ignored.
    """
    windows = Windows(length)
    texts = _rank_texts(docs)
    num_pieces, hot_routes = _count_routes(texts, windows, bucket_pieces // 4)
    num_buckets = max(
        num_pieces // bucket_pieces + 1, get_shuffle_partitions(docs.sparkSession)
    )
    payloads = _partition_into_buckets(
        texts.drop("doc_id"), windows, hot_routes, num_buckets, FAN_OUT
    )
    mark_duplicates = partial(_mark_bucket_duplicates, windows=windows)
    marks = store(
        map_groups(
            payloads,
            ["bucket"],
            mark_duplicates,
            "rank long, variant long, marks binary",
        ),
        "marks",
    )
    marks_by_text = marks.groupBy("rank", "variant").agg(
        collect_set("marks").alias("marks")
    )
    marked_texts = texts.join(marks_by_text, ["rank", "variant"], "left").select(
        "doc_id", "content", "marks"
    )
    return map_batches(
        marked_texts, partial(_remove_marked_spans, length=length), _RESULT_SCHEMA
    )


def _rank_texts(docs: DataFrame) -> DataFrame:
    """Key each text by (``rank``, ``variant``). The variant is 0 when IDs are unique, to reduce shuffle size."""
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(col("doc_id").cast("long"), lit(_MAX_RANK)).alias("rank"),
        coalesce(col("text").cast("string"), lit("")).cast("binary").alias("content"),
    )
    ids_are_unique = texts.groupBy("rank").count().filter(col("count") > 1).isEmpty()
    return texts.withColumn(
        "variant", lit(0).cast("long") if ids_are_unique else xxhash64("content")
    )


def _count_routes(
    texts: DataFrame, windows: Windows, hot_threshold: int
) -> tuple[int, np.ndarray]:
    """Return the total piece count and the sorted hot routes (partition keys frequent enough to cause skew)."""

    def count_per_batch(batches: Batches) -> Batches:
        for batch in batches:
            routes = [
                pieces.route
                for pieces, _, _ in windows.pieces(
                    *get_bytes_and_offsets(batch["content"])
                )
            ]
            routes, counts = np.unique(
                np.concatenate([np.empty(0, np.int64), *routes]), return_counts=True
            )
            is_frequent = counts >= _MIN_REPORTED_COUNT
            # The null route holds the total across all routes.
            reported_routes = pa.array(
                [None, *routes[is_frequent].tolist()], pa.int64()
            )
            yield pa.record_batch(
                {
                    "route": reported_routes,
                    "pieces": np.append(counts.sum(), counts[is_frequent]),
                }
            )

    top_routes = (
        map_batches(texts.select("content"), count_per_batch, "route long, pieces long")
        .groupBy("route")
        .agg(F.sum("pieces").alias("pieces"))
        .filter(col("route").isNull() | (col("pieces") >= hot_threshold))
        .orderBy(desc("pieces"), asc_nulls_first("route"))
        .limit(MAX_HOT_ROUTES + 1)
        .toArrow()
    )
    return sum(top_routes["pieces"][:1].to_pylist()), np.sort(
        top_routes["route"].drop_null().to_numpy()
    )


def _partition_into_buckets(
    texts: DataFrame,
    windows: Windows,
    hot_routes: np.ndarray,
    num_buckets: int,
    fan_out: int,
) -> DataFrame:
    """Serialize pieces into payloads by bucket. Before the final pass, each ``bucket`` covers ``width`` buckets."""
    hot_routes_bc, width = texts.sparkSession.sparkContext.broadcast(hot_routes), 1
    while width * fan_out < num_buckets:
        width *= fan_out

    def partition_texts(batches: Batches, width: int) -> Batches:
        return _build_payloads(
            _split_into_pieces(batches, windows, hot_routes_bc.value, num_buckets),
            width,
            num_buckets,
        )

    def repartition_payloads(batches: Batches, width: int) -> Batches:
        return _build_payloads(
            (part for batch in batches for part in _deserialize_batches(batch)),
            width,
            num_buckets,
        )

    payloads = map_batches(
        texts, partial(partition_texts, width=width), _PAYLOAD_SCHEMA
    )
    while width > 1:
        salts = get_shuffle_partitions(texts.sparkSession) * width // num_buckets + 1
        grouped = payloads.repartition(
            "bucket", pmod(F.hash("parcel"), lit(salts))
        ).sortWithinPartitions("bucket")
        width //= fan_out
        payloads = map_batches(
            grouped, partial(repartition_payloads, width=width), _PAYLOAD_SCHEMA
        )
    return payloads


def _split_into_pieces(
    batches: Batches, windows: Windows, hot_routes: np.ndarray, num_buckets: int
) -> Batches:
    for batch in batches:
        for pieces, chunk, positions in windows.pieces(
            *get_bytes_and_offsets(batch["content"])
        ):
            if len(hot_routes):
                is_hot = (
                    hot_routes[np.searchsorted(hot_routes, pieces.route, "right") - 1]
                    == pieces.route
                )
                pieces, positions = windows.scatter(pieces, chunk, positions, is_hot)
            yield pa.record_batch(
                {
                    "rank": batch["rank"].take(pieces.row),
                    "variant": batch["variant"].take(pieces.row),
                    "start": pieces.start.astype(np.int32),
                    "anchor": pieces.anchor.astype(
                        np.min_scalar_type(windows.anchor_places)
                    ),
                    "count": pieces.count.astype(
                        np.min_scalar_type(windows.anchor_places)
                    ),
                    "bucket": (pieces.route % num_buckets).astype(np.int32),
                    "content": windows.contents(pieces, chunk, positions),
                }
            )


def _build_payloads(batches: Batches, width: int, num_buckets: int) -> Batches:
    """Serialize pieces by bucket, about ``_PIECES_PER_FLUSH`` at a time. Marks can be sent to any bucket."""

    def build_marks_payload(marks: pa.RecordBatch) -> pa.RecordBatch:
        payload = _serialize_batch(marks)
        return pa.record_batch(
            {
                "bucket": np.int32([zlib.crc32(payload) % num_buckets // width]),
                "parcel": [payload],
            }
        )

    def flush(pending: list[pa.RecordBatch]) -> Batches:
        pieces = pa.concat_batches(pending)
        pending.clear()
        should_send, marks = _deduplicate_pieces(pieces)
        yield build_marks_payload(marks)
        bucket = pieces["bucket"].to_numpy() // width
        send_indices = np.flatnonzero(should_send)
        send_indices = send_indices[np.argsort(bucket[send_indices], kind="stable")]
        pieces = (pieces if width > 1 else pieces.drop_columns("bucket")).take(
            send_indices
        )
        starts, counts = find_runs(bucket[send_indices])
        payloads = [
            _serialize_batch(pieces.slice(start, count))
            for start, count in zip(starts, counts)
        ]
        yield pa.record_batch(
            {"bucket": bucket[send_indices[starts]], "parcel": payloads}
        )

    pending, pending_rows = [], 0
    for batch in batches:
        if _is_marks_batch(batch):
            yield build_marks_payload(batch)
            continue
        pending.append(batch)
        if (pending_rows := pending_rows + len(batch)) >= _PIECES_PER_FLUSH:
            yield from flush(pending)
            pending_rows = 0
    if pending_rows:
        yield from flush(pending)


def _deduplicate_pieces(pieces: pa.RecordBatch) -> tuple[np.ndarray, pa.RecordBatch]:
    """Deduplicate pieces map-side, so only the first occurrence in each lowest-ranked text is shuffled."""
    rank, variant, start = (
        pieces[name].to_numpy() for name in ("rank", "variant", "start")
    )
    content_ids = pieces["content"].dictionary_encode().indices.to_numpy()
    is_duplicate = _has_lower_rank(content_ids, rank)
    tied = np.flatnonzero(
        ~is_duplicate & (np.bincount(content_ids[~is_duplicate])[content_ids] > 1)
    )
    tied = tied[np.lexsort((start[tied], variant[tied], content_ids[tied]))]
    repeats = np.flatnonzero(~is_run_start(content_ids[tied], variant[tied]))
    backref = np.zeros(len(pieces), np.int32)
    backref[tied[repeats]] = start[tied[repeats]] - start[tied[repeats - 1]]
    should_send = ~is_duplicate
    should_send[tied[repeats]] = False
    marks = pa.record_batch(
        [rank, variant, start, pieces["count"].cast(pa.int32()), backref], _MARK_SCHEMA
    )
    return should_send, _merge_marks_by_text(marks.filter(is_duplicate | (backref > 0)))


def _has_lower_rank(groups: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    min_ranks = np.full(groups.max(initial=0) + 1, _MAX_RANK)
    np.minimum.at(min_ranks, groups, ranks)
    return ranks > min_ranks[groups]


def _merge_marks_by_text(marks: pa.RecordBatch) -> pa.RecordBatch:
    """Merge contiguous marks, then pack consecutive marks for the same text into one row."""
    rank, variant, start, count, backref = (
        column.to_numpy() for column in marks.columns
    )
    is_new_run = is_run_start(rank, variant, backref)
    is_new_run[1:] |= start[1:] != (start + count)[:-1]
    run_idx = np.flatnonzero(is_new_run)
    counts = np.diff(lengths_to_offsets(count)[np.append(run_idx, len(count))])
    runs = np.rec.fromarrays([start[run_idx], counts, backref[run_idx]], _MARK_DTYPE)
    text_idx = np.flatnonzero(is_run_start(rank[run_idx], variant[run_idx]))
    packed = binary_array(
        np.frombuffer(runs.tobytes(), np.uint8),
        np.append(text_idx, len(run_idx)) * runs.itemsize,
    )
    return pa.record_batch(
        {
            "rank": rank[run_idx[text_idx]],
            "variant": variant[run_idx[text_idx]],
            "marks": packed,
        }
    )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batches(parcels: pa.RecordBatch | pa.Table) -> Batches:
    for payload in parcels["parcel"]:
        yield from pa.ipc.open_stream(
            payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def _is_marks_batch(batch: pa.RecordBatch) -> bool:
    return "marks" in batch.schema.names


def _mark_bucket_duplicates(parcels: pa.Table, windows: Windows) -> pa.Table:
    marks, pieces = [], []
    for batch in _deserialize_batches(parcels):
        (marks if _is_marks_batch(batch) else pieces).append(batch)
    if pieces:
        pieces = pa.concat_batches(pieces)
        marks.append(_merge_marks_by_text(_mark_repeated_windows(pieces, windows)))
    return pa.Table.from_batches(marks)


class _SuffixArray:
    """Sparse suffix array that groups the suffixes at ``starts`` by common prefix."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, depth: int) -> None:
        order, self.common = sort_suffixes(data, starts, depth)
        self.places = np.empty_like(order)
        self.places[order] = np.arange(len(order))
        self.longest_match = np.maximum(self.common, np.roll(self.common, -1))[
            self.places
        ]

    def intervals(self, suffixes: np.ndarray, depth: int) -> np.ndarray:
        """Return an LCP interval ID per suffix. Suffixes that share their first ``depth`` bytes get the same ID."""
        return np.cumsum(self.common < depth, dtype=np.int32)[
            self.places[suffixes]
        ].astype(np.int64)


def _mark_repeated_windows(pieces: pa.RecordBatch, windows: Windows) -> pa.RecordBatch:
    """Mark the windows in a bucket that also occur in a lower-ranked text."""
    data, offsets = get_bytes_and_offsets(pieces["content"])
    anchor, count = (
        pieces[name].to_numpy().astype(np.int32) for name in ("anchor", "count")
    )
    forward = _SuffixArray(data, offsets[:-1] + anchor, windows.length)
    matched = np.flatnonzero(forward.longest_match >= windows.length - anchor)
    anchor, count, pieces = (
        anchor[matched],
        count[matched],
        pieces.drop_columns("content").take(matched),
    )
    backward = _SuffixArray(
        data[::-1], len(data) - offsets[matched] - anchor - windows.gram, windows.length
    )

    # A window starting ``lead`` bytes before its anchor n-gram must match those bytes backward and the rest forward.
    min_lead = np.maximum(
        anchor - count + 1, windows.length - forward.longest_match[matched]
    )
    max_lead = np.minimum(anchor, backward.longest_match - windows.gram)
    rank = pieces["rank"].to_numpy()
    is_repeated = np.zeros((len(matched), windows.anchor_places + 1), bool)
    for lead in range(windows.anchor_places):
        active = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
        fwd_ids = forward.intervals(matched[active], windows.length - lead)
        _, window_ids = np.unique(
            fwd_ids << 32 | backward.intervals(active, windows.gram + lead),
            return_inverse=True,
        )
        is_repeated[active, anchor[active] - lead] = _has_lower_rank(
            window_ids, rank[active]
        )

    run_starts, run_ends = find_true_runs(is_repeated.ravel())
    piece_idx, window_idx = np.divmod(run_starts, is_repeated.shape[1])
    start = pieces["start"].to_numpy()[piece_idx] + window_idx
    mark_columns = (
        column.astype(np.int32)
        for column in (start, run_ends - run_starts, np.zeros(len(piece_idx)))
    )
    return pa.record_batch(
        [rank[piece_idx], pieces["variant"].take(piece_idx), *mark_columns],
        _MARK_SCHEMA,
    )


def _remove_marked_spans(batches: Batches, length: int) -> Batches:
    for batch in batches:
        for chunk_slice in chunk_slices(
            np.diff(get_bytes_and_offsets(batch["content"])[1]), _CHUNK_BYTES
        ):
            texts = batch[chunk_slice]
            data, offsets = get_bytes_and_offsets(texts["content"])
            starts, ends = _marks_to_spans(texts["marks"], offsets, length)
            rows = np.searchsorted(offsets, starts, "right") - 1
            span_offsets = np.searchsorted(starts, offsets)
            spans = pa.StructArray.from_arrays(
                [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
            )
            segment_lengths = np.diff(
                np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
            )
            keep_mask = np.repeat(
                np.arange(len(segment_lengths)) % 2 == 0, segment_lengths
            )
            yield pa.record_batch(
                {
                    "doc_id": texts["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "spans": list_array(spans, span_offsets),
                    "kept": binary_array(
                        data[keep_mask],
                        offsets - lengths_to_offsets(ends - starts)[span_offsets],
                    ),
                }
            )


def _marks_to_spans(
    marks: pa.Array, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the spans covered by marked windows in the concatenated text bytes."""
    packed, bounds = get_bytes_and_offsets(marks.flatten())
    records = np.frombuffer(packed.tobytes(), _MARK_DTYPE)
    rows = np.repeat(
        lengths_to_row_indices(marks.value_lengths().fill_null(0).to_numpy()),
        np.diff(bounds) // records.itemsize,
    )
    start = offsets[rows] + records["start"]
    count = records["count"]
    backref = records["echo"]

    is_repeated = np.zeros(offsets[-1], bool)
    is_repeated[concat_ranges(start[backref == 0], count[backref == 0])] = True
    backref_positions = concat_ranges(start[backref > 0], count[backref > 0])
    source = np.arange(offsets[-1], dtype=np.int32)
    source[backref_positions] = backref_positions - np.repeat(
        backref[backref > 0], count[backref > 0]
    )
    while not np.array_equal(
        source[backref_positions], resolved := source[source[backref_positions]]
    ):
        source[backref_positions] = resolved
    is_repeated[backref_positions] |= is_repeated[resolved]

    starts, ends = find_true_runs(is_repeated)
    ends = ends + length - 1
    is_span_start = is_run_start(np.searchsorted(offsets, starts, "right"))
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]
