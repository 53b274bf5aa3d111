"""Distributed connected components using iterative graph contraction."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import splitmix64_mix
from orderlake.llm.frames import map_batches, materialize, materialize_and_count

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with the smallest node reachable from it as its ``component``.

    ``edges`` (left, right) should already be materialized.

    Edges are repartitioned evenly, so high-degree nodes cause no skew. Each task labels its local
    components, and each node takes the lowest-ranked of its candidate labels. Edges that still
    connect two labels carry over to the next level. Levels after the first rank labels in
    pseudorandom order, which keeps the number of levels logarithmic even for long chains.
    """
    labels = edges.select(
        F.col("left").alias("node"), F.col("right").alias("name")
    ).limit(0)
    num_edges, level = edges.count(), 0
    while num_edges:
        num_tasks = ceil(num_edges / edges_per_task)
        partitioned = edges.repartition(num_tasks)
        candidates = map_batches(
            partitioned,
            partial(_contract_edges, level),
            "node long, name long, order long",
        )
        label_map = candidates.groupBy("node").agg(
            F.min_by("name", "order").alias("name")
        )
        label_map = materialize(label_map, "contraction")
        labels = (
            materialize(_relabel_nodes(labels, "name", label_map), "node-names")
            if level
            else label_map
        )
        level += 1
        if num_tasks == 1:
            break
        edges = _relabel_nodes(
            _relabel_nodes(edges, "left", label_map), "right", label_map
        )
        edges = edges.filter(F.col("left") != F.col("right")).distinct()
        edges, num_edges = materialize_and_count(edges, "open-links")
    if level > 1:
        min_nodes = materialize(
            labels.groupBy("name").agg(F.min("node")).toDF("node", "name"),
            "least-nodes",
        )
        labels = materialize(_relabel_nodes(labels, "name", min_nodes), "components")
    return labels.select("node", F.col("name").alias("component"))


def _relabel_nodes(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    joined = df.join(label_map.toDF(column, "new"), column, "left")
    return joined.withColumn(column, F.coalesce("new", column)).select(*df.columns)


def _contract_edges(
    level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.column_stack([batch["left"], batch["right"]]) for batch in batches]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints).astype(np.int64).ravel()
    ranks = (
        splitmix64_mix(endpoints.view(np.uint64) + level).view(np.int64)
        if level
        else endpoints
    )
    ranks, first_idx, inverse = np.unique(ranks, return_index=True, return_inverse=True)

    parent = np.arange(len(ranks))
    edges = inverse.reshape(-1, 2)
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch(
        {
            "node": endpoints[first_idx],
            "name": endpoints[first_idx[parent]],
            "order": ranks,
        }
    )
