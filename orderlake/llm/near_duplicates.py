"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

Documents that share a band are candidates. Comparing all pairs in a bucket is quadratic in its
size, so the work is reduced in steps that do not change the resulting groups:

1. Deduplicate identical shingle sets into a single node.
2. Compare each node with the first node of each of its buckets. This connects most near
   duplicates, and pairs in the same connected component need no further comparison.
3. Prune a node from an oversized bucket if too few of its shingles occur in other components.
   This removes documents that only share a passage.
4. Compare the remaining members of each bucket in tiles of bounded size. Candidate pairs stay
   local to a tile, which emits only the spanning edges needed to connect its components.

Hot keys (buckets, shingles or shingle sets) are partially aggregated in each task before the
shuffle. They are joined only to tables with one row per key, in joins whose skewed partitions
Spark splits.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from orderlake.llm import arrays, tiles
from orderlake.llm.components import connected_components
from orderlake.llm.frames import (
    KeyFilter,
    map_batches,
    materialize,
    materialize_and_count,
    materialize_with_metrics,
)
from orderlake.llm.minhash import BAND_BYTES, MinHash

BLOCK_NODES = 512
# Long documents are weighted as several nodes of a block to bound memory use per tile.
SHINGLES_PER_WEIGHT_UNIT = 2_048

_BUCKET_KEYS = ["band", "bucket"]
_SKETCH_TYPES = {
    "shingles": "array<long>",
    "n_shingles": "long",
    "fingerprint": "binary",
    "signature": "binary",
}


def find_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Label each row of ``docs`` (doc_id, text) with the lowest doc_id in its duplicate group.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle becomes a single shingle. Returns ``doc_id``, ``n_shingles`` and ``component_id``.

    Rows with null text, no words or a null id are never matched, and a null id gets a null
    component. Duplicate rows are all returned, and texts that share an id share a component.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(
        _compute_sketches(texts, minhash, "n_shingles", "fingerprint", "signature"),
        "sketches",
    )
    sketches = sketches.withColumn(
        "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("fingerprint"))
    )
    nodes = materialize(_deduplicate_shingle_sets(sketches, minhash), "nodes")
    members = _find_candidate_buckets(nodes)
    candidates = KeyFilter.of(members, "node").possible(texts, F.col("doc_id"))
    shingle_sets = materialize(
        _compute_sketches(candidates, minhash, "signature", "shingles"), "sets"
    )
    components = _cluster_bucket_members(
        members, shingle_sets.withColumnRenamed("doc_id", "node"), minhash
    )
    groups = _with_component(nodes.select("fingerprint", "node"), components)
    return sketches.join(groups, "fingerprint", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def remove_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the lowest-id document of each group from `find_duplicate_groups`, with all columns.

    Exact duplicates of that document are dropped. Rows with no words or a null id are all kept.
    """
    duplicates = materialize(
        find_duplicate_groups(docs, minhash)
        .groupBy("doc_id")
        .agg(F.min("component_id").alias("component_id"), F.count("*").alias("rows"))
        .filter((F.col("component_id") < F.col("doc_id")) | (F.col("rows") > 1)),
        "duplicates",
    )
    doc_id = docs["doc_id"].cast("long")
    to_drop = duplicates.filter(F.col("component_id") < F.col("doc_id"))
    key_filter = KeyFilter.of(duplicates, "doc_id")
    retained = key_filter.possible(docs, doc_id).join(
        to_drop, doc_id == to_drop["doc_id"], "anti"
    )
    return key_filter.ruled_out(docs, doc_id).union(
        retained.dropDuplicates(["doc_id", "text"])
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash, *columns: str) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.slice_by_bytes(batch["text"]):
                sketches = minhash.sketch(batch["text"][rows])
                ids = {"doc_id": batch["doc_id"][rows]}
                yield pa.record_batch(ids | {name: sketches[name] for name in columns})

    schema = ", ".join(f"{name} {_SKETCH_TYPES[name]}" for name in columns)
    return map_batches(texts, sketch_batches, f"doc_id long, {schema}")


def _deduplicate_shingle_sets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per ``fingerprint``, with its band ``keys`` and lowest doc_id as ``node``."""
    band_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * BAND_BYTES + 1, BAND_BYTES)
        )
        for band in range(minhash.bands)
    ]
    return (
        sketches.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint", "n_shingles", F.array(*band_keys).alias("keys"))
        .agg(F.min("doc_id").alias("node"))
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of each bucket with multiple nodes, with its lowest node as ``first``."""
    members = nodes.select(
        "node", "n_shingles", F.posexplode("keys").alias(*_BUCKET_KEYS)
    )
    candidate_buckets = materialize(
        members.groupBy(*_BUCKET_KEYS)
        .agg(F.min("node").alias("first"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
        .drop("size"),
        "buckets",
    )
    members = KeyFilter.of(candidate_buckets, "bucket").possible(
        members, F.col("bucket")
    )
    return materialize(members.join(candidate_buckets, _BUCKET_KEYS), "bucket-members")


def _cluster_bucket_members(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute connected components from the verified edges between members of each bucket."""
    star_pairs = members.select(
        F.col("first").alias("left"), F.col("node").alias("right")
    )
    star_pairs = star_pairs.filter(F.col("left") != F.col("right")).distinct()
    edges = materialize(
        _verify_candidate_pairs(
            _prune_candidate_pairs(star_pairs, shingle_sets, minhash),
            shingle_sets,
            minhash,
        ),
        "links",
    )
    components = connected_components(edges)

    unresolved = _find_unresolved_buckets(
        members.withColumn("reach", F.col("n_shingles")), components
    )
    if unresolved.has_crowds:
        unresolved = _find_unresolved_buckets(
            _prune_oversized_buckets(unresolved.members, shingle_sets, minhash),
            components,
        )
    if not unresolved.tile_weight:
        return components
    tile_edges, n_tile_edges = materialize_and_count(
        _find_edges_in_tiles(unresolved, shingle_sets, minhash), "links"
    )
    return connected_components(edges.union(tile_edges)) if n_tile_edges else components


def _join_pair_attributes(
    pairs: DataFrame, shingle_sets: DataFrame, column: str
) -> DataFrame:
    for side in ("right", "left"):
        pairs = pairs.join(
            shingle_sets.select("node", column).toDF(side, f"{side}_{column}"), side
        )
    return pairs


def _prune_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the pairs whose signatures pass the sequential Bayesian test."""

    @F.arrow_udf("boolean")
    def is_candidate(left: pa.Array, right: pa.Array) -> pa.Array:
        rows = np.arange(len(left))
        signatures = minhash.as_matrix(pa.concat_arrays([left, right]))
        return pa.array(
            np.isin(rows, minhash.surviving(signatures, rows, rows + len(rows)))
        )

    signature_pairs = _join_pair_attributes(pairs, shingle_sets, "signature")
    return signature_pairs.filter(
        is_candidate("left_signature", "right_signature")
    ).select("left", "right")


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity meets the threshold."""
    left = F.col("left_shingles")
    right = F.col("right_shingles")
    sizes = [
        F.size(col).cast("long")
        for col in (F.array_intersect(left, right), left, right)
    ]
    verified = _join_pair_attributes(pairs, shingle_sets, "shingles").filter(
        minhash.is_similar(*sizes)
    )
    return verified.select("left", "right")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = nodes.join(components, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


class _UnresolvedBuckets(NamedTuple):
    """The members of buckets that span multiple components, and the total weight of their tiles.

    Each member row has its bucket's ``largest`` component and the total node weights ``inside``
    and ``outside`` that component.
    """

    members: DataFrame
    tile_weight: int | None
    has_crowds: bool | None


def _find_unresolved_buckets(
    members: DataFrame, components: DataFrame
) -> _UnresolvedBuckets:
    members = _with_component(
        members.select(*_BUCKET_KEYS, "node", "n_shingles", "reach"), components
    )
    members = materialize(members, "labelled-members")
    buckets, *metrics = materialize_with_metrics(
        members.groupBy(*_BUCKET_KEYS, "component")
        .agg(F.sum(_node_weight()).alias("count"))
        .groupBy(*_BUCKET_KEYS)
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.max("count").alias("inside"),
            (F.sum("count") - F.max("count")).alias("outside"),
        )
        .filter(F.col("outside") > 0),
        "open-buckets",
        F.sum((F.col("inside") + F.col("outside")) * _block_count("outside")),
        F.max(_is_oversized_bucket()),
    )
    return _UnresolvedBuckets(members.join(buckets, _BUCKET_KEYS), *metrics)


def _node_weight() -> Column:
    return F.ceil(F.col("n_shingles") / SHINGLES_PER_WEIGHT_UNIT)


def _is_oversized_bucket() -> Column:
    return F.col("inside") + F.col("outside") > BLOCK_NODES


def _block_count(size: str) -> Column:
    return F.ceil(F.col(size) / BLOCK_NODES)


def _prune_oversized_buckets(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop members of oversized buckets that cannot match another component in the bucket.

    A member's ``reach`` counts its shingles that also occur in another component of any oversized
    bucket. It is an upper bound on the intersection size with any node of such a component.
    """
    nodes = materialize(
        members.filter(_is_oversized_bucket()).select("node", "component").distinct(),
        "crowds",
    )
    shingle_sets = (
        KeyFilter.of(nodes, "node")
        .possible(shingle_sets, F.col("node"))
        .join(nodes, "node")
    )
    shingles = shingle_sets.withColumn("shingle", F.explode("shingles"))
    shared_shingles = materialize(
        shingles.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("is_shared"))
        .filter("is_shared"),
        "shared-shingles",
    )
    shared_counts = (
        shingles.join(shared_shingles, "shingle", "semi").groupBy("node").count()
    )
    max_overlap = F.when(
        _is_oversized_bucket(), F.least(F.zeroifnull("count"), "n_shingles")
    )
    with_bounds = members.join(shared_counts, "node", "left").withColumn(
        "reach", F.coalesce(max_overlap, "reach")
    )
    return with_bounds.filter(
        minhash.is_similar(F.col("reach"), F.col("n_shingles"), F.col("reach"))
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition oversized buckets into blocks, and assign one tile per block pair to compare.

    Each member is replicated to every tile of its block. The largest component gets its own
    blocks, which are never compared with each other. All other buckets form a single block each.
    """
    n_outer = _block_count("outside")
    n_inner = _block_count("inside")
    node_hash = F.xxhash64("node")
    is_inner = _is_oversized_bucket() & (F.col("component") == F.col("largest"))
    block = F.when(is_inner, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    n_tiles = F.when(_is_oversized_bucket() & ~is_inner, n_outer + n_inner).otherwise(
        n_outer
    )
    return (
        members.withColumns(
            {"block": block, "other": F.explode(F.sequence(F.lit(0), n_tiles - 1))}
        )
        .withColumn(
            "tile", F.xxhash64(*_BUCKET_KEYS, F.sort_array(F.array("block", "other")))
        )
        .select(*tiles.COLUMNS)
    )


def _find_edges_in_tiles(
    unresolved: _UnresolvedBuckets, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find each tile's spanning edges, pruning by signature before joining full shingle sets."""

    def batch_tiles(df: DataFrame, total_weight: int | None) -> GroupedData:
        # Most tiles are small, so batch several into each UDF call.
        n_batches = (total_weight or 0) // (2 * BLOCK_NODES) + 1
        return df.withColumn("call", F.pmod("tile", F.lit(n_batches))).groupBy("call")

    def filter_candidates(rows: pa.Table) -> pa.Table:
        return tiles.filter_candidate_rows(rows, minhash)

    def find_edges(rows: pa.Table) -> pa.Table:
        return tiles.find_spanning_edges(rows, minhash)

    tiled = _assign_tiles(unresolved.members.join(shingle_sets, "node"))
    candidates = batch_tiles(tiled, unresolved.tile_weight).applyInArrow(
        filter_candidates, tiled.schema
    )
    candidates, total_weight = materialize_with_metrics(
        candidates, "hopeful-members", F.sum(_node_weight())
    )
    with_shingles = candidates.join(shingle_sets, ["node", "signature"])
    return batch_tiles(with_shingles, total_weight).applyInArrow(
        find_edges, "left long, right long"
    )
