"""Near-duplicate detection using BagMinHash, LSH banding and multiset similarity checks on candidate pairs.

Two texts are connected if they share a band and meet the similarity threshold. Each connected component
is a duplicate class. All connections are found without enumerating every pair in an LSH bucket:

1. Identical texts are deduplicated into one *node*, identified by the text hash.
2. Each node is compared with the *hub* (minimum node ID) of each of its buckets. This resolves most buckets.
3. In buckets that still contain multiple classes, nodes with too many exclusive shingles to reach the
   threshold are pruned. This resolves buckets caused by shared boilerplate.
4. The remaining nodes are compared in bounded-size tiles, skipping pairs within the bucket's largest class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from termbook.llm.dedup.bag_minhash import (
    compute_band_keys,
    paired_similarities,
    build_shingle_bags,
    similarity_matrix,
)
from termbook.llm.dedup.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
)
from termbook.llm.support.arrays import chunk_slices, chunk_texts
from termbook.llm.support.executors import (
    Batches,
    arrow_function,
    map_batches,
    map_groups,
)
from termbook.llm.support.frames import (
    join_spread,
    quoted,
    store,
    sanitize_text,
    working_space,
)

_CHUNK_BYTES = 1 << 18
_SIGNATURE_COST_BYTES = 1024
_CHUNK_SHINGLES = 1 << 17
# Fixed overhead added to each node's shingle count when sizing tiles, which also bounds the nodes per block.
_NODE_WEIGHT = 500


@dataclass(frozen=True)
class Similarity:
    """Similarity and LSH settings. The default bands miss a pair at the threshold about 3 times in a million."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_shingles: int = 250_000

    def bags(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(self._bag_portions(texts)))

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count (``size``) and LSH ``buckets``, one per band."""
        banding = self.bands, self.band_rows
        chunks = (
            [bags.value_lengths(), compute_band_keys(bags, *banding)]
            for bags in self._bag_portions(texts)
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(chunk, ["size", "buckets"]) for chunk in chunks]
        )

    def similar_pairs(self, batches: Batches) -> Batches:
        for batch in batches:
            sizes = (
                batch["bag"].value_lengths().to_numpy()
                + batch["hub_bag"].value_lengths().to_numpy()
            )
            chunks = (
                batch[chunk_slice]
                for chunk_slice in chunk_slices(sizes, _CHUNK_SHINGLES)
            )
            similarities = np.concatenate(
                [
                    paired_similarities(chunk["bag"], chunk["hub_bag"])
                    for chunk in chunks
                ]
            )
            yield build_star_edges(
                *(
                    batch[col].to_numpy()[similarities >= self.threshold]
                    for col in ("node", "hub")
                )
            )

    def links_in_tile(self, tile: pa.Table) -> pa.Table:
        """Compare the lower block against the whole tile and return at most one edge per node."""
        tile = tile.sort_by("block")
        blocks = tile["block"].to_numpy()
        roots = tile["root"].to_numpy()
        similarities = similarity_matrix(
            tile["bag"].combine_chunks(), int((blocks == blocks[0]).sum())
        )
        src, dst = np.nonzero(
            (similarities >= self.threshold)
            & (roots[: len(similarities), None] != roots)
        )
        return pa.Table.from_batches([build_star_edges(roots[src], roots[dst])])

    def _bag_portions(self, texts: pa.Array) -> Iterator[pa.Array]:
        for chunk in chunk_texts(texts, _CHUNK_BYTES, _SIGNATURE_COST_BYTES):
            yield build_shingle_bags(chunk, self.shingle_words)


def near_duplicate_classes(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id`` with the minimum ID (``class_id``) and row count (``class_size``) of its class.

    Full texts are compared as multisets of lowercase word shingles; a text shorter than the shingle length
    forms a single shingle. The threshold is inclusive. Null texts and texts without words are grouped only
    by their own ID. Duplicate rows and IDs each get a result based on their own text. ``class_id`` is null
    only if every ID in the class is null. Empty input returns an empty result. Other columns are ignored.
    """
    with working_space(docs.sparkSession) as store_result:
        members = _assign_classes(docs, similarity)
        classes = members.groupBy("root").agg(
            F.min("doc_id").alias("class_id"), count("*").alias("class_size")
        )
        labelled = join_spread(members, classes, "root", "doc_id")
        return store_result(
            labelled.select("doc_id", "class_id", "class_size"), "classes"
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one full row with the minimum ``doc_id`` from each class, as defined by ``near_duplicate_classes``."""
    with working_space(docs.sparkSession) as store_result:
        first_member = F.min(struct(F.col("doc_id").isNull(), "doc_id", "node")).alias(
            "first"
        )
        canonical = _assign_classes(docs, similarity).groupBy("root").agg(first_member)
        canonical_keys = store_result(
            canonical.select(xxhash64("first.doc_id", "first.node").alias("key")),
            "kept",
        )
    rows = docs.select(
        xxhash64("doc_id", _node_id()).alias("key"),
        struct(*map(quoted, docs.columns)).alias("row"),
    )
    return rows.dropDuplicates(["key"]).join(canonical_keys, "key").select("row.*")


def _node_id() -> Column:
    text = sanitize_text("text")
    return when(text.rlike(r"\S"), xxhash64(text)).otherwise(
        xxhash64(lit(" "), "doc_id")
    )


def _assign_classes(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``doc_id``, its ``node``, and the minimum node ID in its class as ``root``."""
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", _node_id().alias("node"), sanitize_text("text").alias("text")
    )
    sketch_udf = arrow_function(
        spark, similarity.sketches, "size int, buckets array<long>"
    )
    sketches = store(
        texts.select("doc_id", "node", inline(array(sketch_udf("text")))), "sketches"
    )
    members = store(_find_candidate_buckets(sketches), "buckets")

    candidates = (
        texts.drop("doc_id")
        .dropDuplicates(["node"])
        .join(members.select("node").distinct(), "node")
    )
    bag_udf = arrow_function(spark, similarity.bags, "array<long>")
    bags = store(candidates.select("node", bag_udf("text").alias("bag")), "bags")

    roots = connected_components(
        store(_build_hub_edges(members, bags, similarity), "hub-links")
    )
    unresolved = store(_find_unresolved_members(members, roots), "unsettled")
    if not unresolved.isEmpty():
        eligible = store(
            _filter_by_similarity_bound(unresolved, bags, similarity.threshold),
            "contenders",
        )
        roots = connected_components(
            roots.union(
                store(_build_tile_edges(eligible, bags, similarity), "tile-links")
            )
        )
    docs_with_roots = join_spread(
        sketches.select("doc_id", "node"), roots, "node", "doc_id", "left"
    )
    return store(
        docs_with_roots.withColumn("root", coalesce("root", "node")), "members"
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members (``node``, ``size``) of each multi-node ``bucket``, with its minimum node ID as ``hub``."""
    nodes = store(
        sketches.filter(F.col("size") > 0).drop("doc_id").dropDuplicates(["node"]),
        "nodes",
    )
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("count")
    )
    candidate_buckets = store(buckets.filter(F.col("count") > 1), "hubs")
    return join_spread(
        members,
        candidate_buckets.drop("count"),
        "bucket",
        "node",
        counts=candidate_buckets,
    )


def _build_hub_edges(
    members: DataFrame, bags: DataFrame, similarity: Similarity
) -> DataFrame:
    # A node has at most one hub per band, so the distinct and the join to bags can share one shuffle by node.
    pairs = (
        members.filter(F.col("node") != F.col("hub"))
        .select("node", "hub")
        .repartition("node")
        .distinct()
    )
    hub_counts = pairs.groupBy("hub").count()
    bag_pairs = join_spread(
        pairs.join(bags, "node"),
        bags.toDF("hub", "hub_bag"),
        "hub",
        "node",
        counts=hub_counts,
    )
    return map_batches(bag_pairs, similarity.similar_pairs, EDGE_SCHEMA)


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the non-hub members of buckets where they span multiple classes, with their minimum size per bucket."""
    non_hubs = (
        members.filter(F.col("node") != F.col("hub"))
        .drop("hub")
        .join(roots, "node", "left")
    )
    non_hubs = store(non_hubs.withColumn("root", coalesce("root", "node")), "rooted")
    is_mixed = (F.min("root") != F.max("root")).alias("is_mixed")
    buckets = non_hubs.groupBy("bucket").agg(
        is_mixed, F.min("size").alias("least_size"), count("*").alias("count")
    )
    mixed_buckets = buckets.filter("is_mixed")
    return join_spread(
        non_hubs,
        mixed_buckets.select("bucket", "least_size"),
        "bucket",
        "node",
        counts=mixed_buckets,
    )


def _filter_by_similarity_bound(
    unresolved: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Keep members whose similarity upper bound meets the threshold, assuming all non-exclusive shingles match."""
    shingles = bags.join(unresolved, "node", "left_semi").select(
        "node", explode("bag").alias("shingle")
    )
    stats = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"),
        F.max("node").alias("last_node"),
        count("*").alias("count"),
    )
    exclusive = (
        stats.filter(F.col("node") == F.col("last_node"))
        .groupBy("node")
        .agg(F.sum("count").alias("private"))
    )
    max_intersection = F.col("size") - coalesce("private", lit(0))
    min_union = F.col("size") + greatest(F.col("least_size") - max_intersection, lit(0))
    candidates = unresolved.join(exclusive, "node", "left").filter(
        max_intersection / min_union >= threshold
    )
    return candidates.select("bucket", "node", "size", "root")


def _build_tile_edges(
    candidates: DataFrame, bags: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find cross-class edges in each bucket's tiles (block pairs). The last blocks hold only the largest class."""
    classes = candidates.groupBy("bucket", "root").agg(
        F.sum(F.col("size") + _NODE_WEIGHT).alias("weight")
    )
    largest_class = F.max(struct("weight", "root"))
    total_weight = F.sum("weight")
    buckets = classes.groupBy("bucket").agg(
        largest_class["root"].alias("largest"),
        ceil(
            (total_weight - largest_class["weight"]) / similarity.block_shingles
        ).alias("minor_blocks"),
        ceil(largest_class["weight"] / similarity.block_shingles).alias("major_blocks"),
    )
    minor_blocks = F.col("minor_blocks")
    major_blocks = F.col("major_blocks")
    is_major = F.col("root") == F.col("largest")
    block = when(is_major, minor_blocks + pmod("node", major_blocks)).otherwise(
        pmod("node", minor_blocks)
    )
    targets = sequence(
        lit(0), when(is_major, minor_blocks).otherwise(minor_blocks + major_blocks) - 1
    )
    tiles = (
        join_spread(candidates, buckets.filter(minor_blocks > 0), "bucket", "node")
        .join(bags, "node")
        # Diagonal tiles aren't needed: each minor block is the lower block of some tile and is self-compared there.
        .select(
            "bucket",
            "root",
            "bag",
            block.alias("block"),
            explode(array_remove(targets, block)).alias("with"),
        )
        .withColumns(
            {"lower": least("block", "with"), "upper": greatest("block", "with")}
        )
    )
    return map_groups(
        tiles, ["bucket", "lower", "upper"], similarity.links_in_tile, EDGE_SCHEMA
    )
