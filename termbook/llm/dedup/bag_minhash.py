"""Bags of word shingles, their BagMinHash signatures (Ertl, 2018), and exact weighted Jaccard similarity.

A bag is a multiset, stored as a sorted list of 64-bit shingle hashes including duplicates. The weighted Jaccard
similarity of two bags is the sum of the per-shingle minimum counts divided by the sum of the maximum counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termbook.llm.support.arrays import (
    GOLDEN_RATIO_64,
    get_bytes_and_offsets,
    sliding_uint64,
    list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
    find_true_runs,
    get_values_and_offsets,
)

# Times are fixed-point integers, so sums of inter-arrival times are reproducible across machines.
_FIXED_POINT_SCALE = float(2**44)
_MAX_INT64 = np.iinfo(np.int64).max
_COLUMNS_PER_PRODUCT = 2048


def build_shingle_bags(texts: pa.Array, width: int) -> pa.Array:
    """Build a bag of shingles of ``width`` lowercased words for each text.

    A text with fewer words yields a single shingle; a text with no words yields an empty bag.
    """
    hashes, word_counts = _word_hashes(*get_bytes_and_offsets(pc.utf8_lower(texts)))
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hashes
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : step + len(rolling_hashes)]

    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], sizes)]).view(
        np.int64
    )
    offsets = lengths_to_offsets(sizes)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    return list_array(shingles, offsets)


def _word_hashes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the hash of each word and the word count per text."""
    data = np.insert(data, offsets[1:], ord(" "))
    starts, ends = find_true_runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )
    chunks = sliding_uint64(data)

    def hash_chunks(
        word_idx: np.ndarray | slice, byte_offsets: np.ndarray
    ) -> np.ndarray:
        positions = starts[word_idx] + byte_offsets
        unused_bits = 8 * np.maximum(8 - (ends[word_idx] - positions), 0)
        return mix64(
            (chunks[positions] << unused_bits.view(np.uint64))
            + (ends[word_idx] - positions).view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(slice(None), np.zeros(1, np.int64))
    long_word_idx = np.flatnonzero(ends - starts > 8)
    extra_chunk_counts = (ends[long_word_idx] - starts[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_chunk_counts)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(word_idx, 8 * concat_ranges(1, extra_chunk_counts)),
    )
    return hashes, np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))


def compute_signatures(bags: pa.Array, num_hashes: int) -> np.ndarray:
    """Compute a BagMinHash signature with ``num_hashes`` components for each bag.

    Two bags match in each component independently, with probability equal to their similarity.

    An element of weight w covers weight levels 1 to w. Each level is a Poisson process of rate 1 whose points are
    assigned to random components, and each component keeps its earliest arrival time. Levels are simulated
    hierarchically rather than individually: each octave (1, 2, 3-4, 5-8, ...) is one process with the combined rate
    of its levels, and a point's level is chosen by random bisection. A process stops once its time reaches the
    largest component of its bag's signature.
    """
    shingles, offsets = get_values_and_offsets(bags)
    row_idx = lengths_to_row_indices(np.diff(offsets))
    run_starts, weights = find_runs(row_idx, shingles)
    _, extra_octaves = np.frexp(weights - 1)
    repeated_idx = np.flatnonzero(extra_octaves)
    element_idx = np.concatenate(
        [
            np.arange(len(run_starts)),
            np.repeat(repeated_idx, extra_octaves[repeated_idx]),
        ]
    )
    octave = np.concatenate(
        [
            np.zeros(len(run_starts), np.int64),
            concat_ranges(1, extra_octaves[repeated_idx]),
        ]
    )

    levels_below = (1 << octave) >> 1
    levels = np.maximum(levels_below, 1)[:, None]
    covered_levels = (weights[element_idx] - levels_below)[:, None]
    seeds = (
        shingles[run_starts[element_idx], None].view(np.uint64)
        ^ mix64(octave.view(np.uint64))[:, None]
    )
    bag_idx = row_idx[run_starts[element_idx]]
    elapsed = np.zeros((len(element_idx), 1), np.int64)

    signatures = np.full((len(bags), num_hashes), _MAX_INT64)
    num_draws = 0
    while len(bag_idx):
        # Draw larger batches of points as fewer processes remain active.
        draw_idx = np.arange(
            num_draws + 1, num_draws + num_draws // 2 + 2, dtype=np.uint64
        )
        bits = mix64(seeds + draw_idx * GOLDEN_RATIO_64)
        interarrival_times = np.log(((bits >> 11).view(np.int64) + 1) * 2.0**-53) * (
            -_FIXED_POINT_SCALE / levels
        )
        times = elapsed + np.cumsum(interarrival_times.astype(np.int64), axis=1)
        bits = mix64(bits)
        is_covered = (bits.view(np.int64) & (levels - 1)) < covered_levels
        component_idx = ((bits >> 32) * np.uint64(num_hashes) >> 32).view(
            np.int64
        ) + num_hashes * bag_idx[:, None]
        np.minimum.at(
            signatures.ravel(),
            component_idx.ravel(),
            np.where(is_covered, times, _MAX_INT64).ravel(),
        )
        active = np.flatnonzero(times[:, -1] < signatures.max(axis=1)[bag_idx])
        seeds = seeds[active]
        levels = levels[active]
        covered_levels = covered_levels[active]
        bag_idx = bag_idx[active]
        elapsed = times[active, -1:]
        num_draws += len(draw_idx)
    return signatures


def compute_band_keys(bags: pa.Array, num_bands: int, rows_per_band: int) -> pa.Array:
    """Compute each bag's LSH keys, one hash per band of ``rows_per_band`` signature components."""
    signatures = (
        compute_signatures(bags, num_bands * rows_per_band)
        .view(np.uint64)
        .reshape(len(bags), num_bands, rows_per_band)
    )
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = mix64(keys * GOLDEN_RATIO_64 + signatures[:, :, row])
    return list_array(keys.view(np.int64).ravel(), np.arange(len(bags) + 1) * num_bands)


def _bags_to_sets(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Make duplicate shingles unique by adding their occurrence index, so set overlap equals multiset overlap."""
    shingles, offsets = get_values_and_offsets(bags)
    _, counts = find_runs(lengths_to_row_indices(np.diff(offsets)), shingles)
    return shingles + concat_ranges(0, counts), offsets


def paired_similarities(left_bags: pa.Array, right_bags: pa.Array) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of each row-aligned pair of bags."""
    (left, left_offsets), (right, right_offsets) = _bags_to_sets(
        left_bags
    ), _bags_to_sets(right_bags)
    pairs = zip(
        np.split(left, left_offsets[1:-1]), np.split(right, right_offsets[1:-1])
    )
    intersection_sizes = np.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
    )
    return intersection_sizes / (
        np.diff(left_offsets) + np.diff(right_offsets) - intersection_sizes
    )


def similarity_matrix(bags: pa.Array, num_rows: int) -> np.ndarray:
    """Compute the exact similarity of the first ``num_rows`` bags to all bags by multiplying incidence matrices."""
    items, offsets = _bags_to_sets(bags)
    sizes = np.diff(offsets)
    order = np.argsort(items)
    _, doc_freqs = find_runs(items[order])
    bag_idx = lengths_to_row_indices(sizes)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    column_idx = lengths_to_row_indices(doc_freqs)
    column_starts = lengths_to_offsets(doc_freqs)

    intersection_sizes = np.zeros((num_rows, len(bags)))
    for start in range(0, len(doc_freqs), _COLUMNS_PER_PRODUCT):
        end = min(start + _COLUMNS_PER_PRODUCT, len(doc_freqs))
        entries = slice(column_starts[start], column_starts[end])
        incidence = np.zeros((len(bags), end - start), np.float32)
        incidence[bag_idx[entries], column_idx[entries] - start] = 1
        intersection_sizes += incidence[:num_rows] @ incidence.T
    np.fill_diagonal(intersection_sizes, sizes[:num_rows])
    return intersection_sizes / (sizes[:num_rows, None] + sizes - intersection_sizes)
