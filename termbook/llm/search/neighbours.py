"""Approximate nearest neighbours by cosine similarity, using beam search over one pruned graph per shard."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from termbook.llm.search.pruned_graph import GraphSettings, beam_search, build_graph
from termbook.llm.support.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    get_values_and_offsets,
)
from termbook.llm.support.executors import map_groups, ship_package
from termbook.llm.support.frames import store

MIN_SHARDS = 4

_NODE_SCHEMA = "shard int, dimension int, node int, vec_ids array<long>, vector array<double>, edges array<int>"
_HIT_SCHEMA = pa.schema({"query_id": "int64", "vec_id": "int64", "score": "float64"})
_QUERIES_PER_SEARCH = 256


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index. ``nodes`` has one row per distinct vector in each shard, with its ids and edges."""

    nodes: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    shard_rows: int = 4096,
    settings: GraphSettings = GraphSettings(),
) -> GraphIndex:
    """Build an index over ``vec_id`` and ``embedding``, with about ``shard_rows`` rows per shard.

    Rows are hash-partitioned, so clustered or duplicate vectors don't cause shard skew. Identical vectors
    in a shard share a node, and duplicate rows are dropped. Rows are skipped if the id is null, or if the
    vector is null, empty, all zeros, or contains a null or non-finite value. Empty input gives an empty
    index. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors).distinct()
    num_shards = max(-(-vectors.count() // shard_rows), MIN_SHARDS)
    sharded_df = valid_df.withColumn(
        "shard", pmod(F.hash("vec_id", "vector"), lit(num_shards))
    )
    # Graph building is expensive relative to input size, so run one task per shard instead of coalescing them.
    partitioned_df = sharded_df.repartitionById(num_shards, col("shard"))
    nodes_df = map_groups(
        partitioned_df,
        ["shard", "dimension"],
        partial(_index_shard, settings=settings),
        _NODE_SCHEMA,
    )
    return GraphIndex(store(nodes_df, "graph-index"), num_shards)


def search_index(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 5,
    beam_width: int = 96,
    block_rows: int = 20_000,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries use the same schema and validation rules as indexed rows, and are sent to every shard in blocks
    of about ``block_rows``. The score is the exact cosine similarity in double precision, with ties broken
    by the smaller id. Results exclude the query's own id and vectors of a different dimension, so there may
    be fewer than ``k``. An id with multiple vectors appears once, with its highest score.
    """
    ship_package(queries.sparkSession)
    num_blocks = queries.count() // block_rows + 1
    shard_queries_df = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("block", pmod(F.hash("vec_id", "vector"), lit(num_blocks)))
        .withColumn("shard", explode(sequence(lit(0), lit(index.shards - 1))))
    )
    nodes_df = index.nodes.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    group_keys = ["shard", "block", "dimension"]

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k, max(beam_width, k + 1))

    cogrouped = nodes_df.groupBy(*group_keys).cogroup(
        shard_queries_df.groupBy(*group_keys)
    )
    hits_df = cogrouped.applyInArrow(search, "query_id long, vec_id long, score double")
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        hits_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_df.select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        size(vector).alias("dimension"),
    )


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return get_values_and_offsets(lists.combine_chunks())[0].reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale each vector by a power of two and return the scaled vectors and their norms.

    This preserves cosine similarity while avoiding overflow and underflow when squaring.
    """
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _normalize_vectors(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return (vectors / norms[:, None]).astype(np.float32)


def _index_shard(rows: pa.Table, settings: GraphSettings) -> pa.Table:
    distinct, inverse = np.unique(
        _lists_to_matrix(rows["vector"]), axis=0, return_inverse=True
    )
    # Graph building needs a random insertion order. The fixed seed keeps task retries deterministic.
    node_ids = np.random.default_rng(0).permutation(len(distinct))
    vectors = distinct[np.argsort(node_ids)]
    row_nodes = node_ids[inverse.ravel()]
    ids = rows["vec_id"].to_numpy()
    return pa.table(
        {
            "shard": rows["shard"][: len(vectors)],
            "dimension": rows["dimension"][: len(vectors)],
            "node": np.arange(len(vectors), dtype=np.int32),
            "vec_ids": list_array(
                ids[np.lexsort((ids, row_nodes))],
                lengths_to_offsets(np.bincount(row_nodes)),
            ),
            "vector": _matrix_to_lists(vectors),
            "edges": _matrix_to_lists(
                build_graph(_normalize_vectors(*_rescale_vectors(vectors)), settings)
            ),
        }
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> pa.Table:
    """Search in single precision, rerank each beam by exact score, and keep the top ``k`` ids per query."""
    if not len(shard) or not len(query_block):
        return _HIT_SCHEMA.empty_table()
    shard = shard.sort_by("node")
    vectors, norms = _rescale_vectors(_lists_to_matrix(shard["vector"]))
    points = _normalize_vectors(vectors, norms)
    edges = _lists_to_matrix(shard["edges"])
    ids, id_offsets = get_values_and_offsets(shard["vec_ids"].combine_chunks())

    def find_top_k(batch: pa.Table) -> pa.Table:
        queries, query_norms = _rescale_vectors(_lists_to_matrix(batch["vector"]))
        beams = beam_search(
            points, edges, _normalize_vectors(queries, query_norms), beam_width
        )
        query_idx, beam_pos = np.nonzero(beams < len(points))
        nodes = beams[query_idx, beam_pos]
        dot_products = [
            (vectors[beam[beam < len(points)]] * query).sum(axis=1)
            for beam, query in zip(beams, queries)
        ]
        scores = np.concatenate(dot_products) / (query_norms[query_idx] * norms[nodes])
        # Ids sharing a vector tie on score, so only the k smallest can rank. Take one extra in case of a self-match.
        counts = np.minimum(np.diff(id_offsets)[nodes], k + 1)
        query_id = np.repeat(batch["vec_id"].to_numpy()[query_idx], counts)
        vec_id = ids[concat_ranges(id_offsets[nodes], counts)]
        hits = pa.table(
            [query_id, vec_id, np.repeat(scores, counts)], _HIT_SCHEMA
        ).filter(query_id != vec_id)
        hits = hits.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
            [("score", "max")]
        )
        hits = hits.rename_columns({"score_max": "score"}).select(_HIT_SCHEMA.names)
        hits = hits.sort_by(
            [
                ("query_id", "ascending"),
                ("score", "descending"),
                ("vec_id", "ascending"),
            ]
        )
        return hits.filter(
            concat_ranges(0, find_runs(hits["query_id"].to_numpy())[1]) < k
        )

    starts = range(0, len(query_block), _QUERIES_PER_SEARCH)
    return pa.concat_tables(
        find_top_k(query_block.slice(start, _QUERIES_PER_SEARCH)) for start in starts
    )
