"""A robust-pruned directed graph over the unit vectors of one shard (Vamana; Subramanya et al., 2019).

A graph is stored as a matrix with one adjacency list per point, padded with the sentinel ``len(points)``.
The metric is cosine distance (1 - cosine similarity). Search and pruning are vectorized, with one matrix
row per query or node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from termbook.llm.support.arrays import concat_ranges, find_runs

_BATCH_SIZE = 256
_EXPANDED_FLAG = np.uint64(1)


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    An edge to c is pruned if a selected neighbour is ``relaxation`` times closer to c in Euclidean distance.
    """

    degree: int = 32
    build_beam: int = 48
    relaxation: float = 1.2


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build the graph in two passes: insert points in order with doubling batch sizes, then reinsert them all.

    A point's candidate neighbours are the nodes expanded by a greedy search for it. Those that survive
    pruning get a reverse edge. Adjacency lists may exceed the degree by 50% before they are pruned again.
    """
    sentinel = len(points)
    edges = np.full((sentinel + 1, settings.degree * 3 // 2 + 1), sentinel, np.int32)
    for first_pass in (True, False):
        start = 1 if first_pass else 0
        while start < sentinel:
            batch = np.arange(
                start,
                min(
                    start + min(start if first_pass else _BATCH_SIZE, _BATCH_SIZE),
                    sentinel,
                ),
            )
            _, expanded = _search(
                points,
                edges,
                points[batch],
                settings.build_beam,
                start if first_pass else sentinel,
            )
            _prune(points, edges, batch, np.hstack([expanded, edges[batch]]), settings)
            _add_reverse_edges(points, edges, batch, settings)
            start += len(batch)
    over_degree = np.flatnonzero(edges[:, settings.degree] != sentinel)
    _prune(points, edges, over_degree, edges[over_degree], settings)
    return edges[:sentinel, : settings.degree]


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return the ``width`` nearest visited points for each query, sorted by ascending distance."""
    edges = np.vstack([edges, np.full_like(edges[:1], len(points))])
    return _search(points, edges, queries, width, len(points))[0]


def _search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    width: int,
    num_inserted: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each beam's nearest unexpanded point until none remain. Return the beams and the expanded points.

    The first points serve as entry points. Using several avoids trapping every search in one dense cluster.
    For fast sorting, each beam entry packs the distance, point id and expanded flag into one integer.
    """
    sentinel = len(points)
    empty_entry = (
        _pack_beam_entries(np.array([np.inf], np.float32), np.array([sentinel]))[0]
        | _EXPANDED_FLAG
    )
    beams = np.full((len(queries), width), empty_entry)
    visited = np.zeros((len(queries), sentinel + 1), bool)
    visited[:, sentinel] = True
    active, expanded = np.arange(len(queries)), []
    frontier = np.tile(np.arange(min(num_inserted, edges.shape[1])), (len(queries), 1))
    while len(active):
        row, column = np.nonzero(~visited[active[:, None], frontier])
        query, point = active[row], frontier[row, column]
        visited[query, point] = True
        new_entries = np.full(frontier.shape, empty_entry)
        new_entries[row, column] = _pack_beam_entries(
            1 - np.einsum("ij,ij->i", queries[query], points[point]), point
        )
        merged = np.sort(np.hstack([beams[active], new_entries]), axis=1)[:, :width]

        nearest_idx = np.arange(len(active)), (merged & _EXPANDED_FLAG).argmin(axis=1)
        nearest = merged[nearest_idx]
        merged[nearest_idx] |= _EXPANDED_FLAG
        beams[active] = merged
        has_unexpanded = nearest & _EXPANDED_FLAG == 0
        active = active[has_unexpanded]
        expanded.append(np.full(len(queries), sentinel, np.int32))
        expanded[-1][active] = _unpack_point_ids(nearest[has_unexpanded])
        frontier = edges[expanded[-1][active]]
    return _unpack_point_ids(beams), np.column_stack(expanded)


def _pack_beam_entries(distances: np.ndarray, point_ids: np.ndarray) -> np.ndarray:
    return (
        np.abs(distances).view(np.uint32).astype(np.uint64) << 32
        | point_ids.astype(np.uint64) << 1
    )


def _unpack_point_ids(entries: np.ndarray) -> np.ndarray:
    return (entries.astype(np.uint32) >> 1).astype(np.int32)


def _prune(
    points: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> None:
    """Replace each node's edges, in place, with a diverse subset of its candidates."""
    for start in range(0, len(nodes), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        selected = _select_diverse_neighbours(
            points, nodes[batch], candidates[batch], settings
        )
        edges[nodes[batch]] = len(points)
        edges[nodes[batch], : settings.degree] = selected


def _select_diverse_neighbours(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select unoccluded candidates nearest first, then those within the ``relaxation`` threshold.

    A candidate is occluded if it is at least as close to a selected neighbour as to the node itself.
    """
    sentinel = len(points)
    rows = np.arange(len(nodes))
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = sentinel
    candidates[candidates == nodes[:, None]] = sentinel
    distances = 1 - np.einsum(
        "icj,ij->ic", points.take(candidates, axis=0, mode="clip"), points[nodes]
    )
    distances[candidates == sentinel] = np.inf
    order = np.argsort(distances, axis=1, kind="stable")[
        :, : (candidates != sentinel).sum(axis=1).max(initial=1)
    ]
    candidates = np.take_along_axis(candidates, order, 1)
    distances = np.take_along_axis(distances, order, 1)
    vectors = points.take(candidates, axis=0, mode="clip")
    pairwise_distances = np.maximum(
        1 - vectors @ vectors.transpose(0, 2, 1), np.finfo(np.float32).eps
    )

    # A candidate's squared distance to the node, divided by its squared distance to the closest selected neighbour.
    occlusion = np.where(candidates == sentinel, np.float32(np.inf), np.float32(0))
    selected = np.full((len(nodes), settings.degree), sentinel, np.int32)
    threshold = settings.relaxation**2
    for slot in range(settings.degree):
        best_idx = (
            (occlusion >= 1).view(np.uint8) + (occlusion >= threshold).view(np.uint8)
        ).argmin(axis=1)
        selected[:, slot] = np.where(
            occlusion[rows, best_idx] < threshold, candidates[rows, best_idx], sentinel
        )
        np.maximum(
            occlusion, distances / pairwise_distances[rows, best_idx], out=occlusion
        )
        occlusion[rows, best_idx] = np.inf
    return selected


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, batch: np.ndarray, settings: GraphSettings
) -> None:
    """Add the reverse of each outgoing edge of ``batch``, and prune adjacency lists that exceed capacity."""
    sentinel, capacity = len(points), edges.shape[1]
    row, column = np.nonzero(edges[batch] != sentinel)
    source = batch[row]
    target = edges[batch[row], column]
    missing = np.flatnonzero((edges[target] != source[:, None]).all(axis=1))
    missing = missing[np.argsort(target[missing], kind="stable")]
    run_starts, counts = find_runs(target[missing])
    nodes = target[missing][run_starts]
    degrees = (edges[nodes] != sentinel).sum(axis=1)

    adjacency = np.hstack(
        [edges[nodes], np.full((len(nodes), counts.max(initial=0)), sentinel, np.int32)]
    )
    adjacency[
        np.repeat(np.arange(len(nodes)), counts), concat_ranges(degrees, counts)
    ] = source[missing]
    edges[nodes] = adjacency[:, :capacity]
    overflows = degrees + counts > capacity
    _prune(points, edges, nodes[overflows], adjacency[overflows], settings)
