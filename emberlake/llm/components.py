"""Connected components of the near-duplicate graph."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.frames import salted_join
from emberlake.operators.graph import connected_components
from emberlake.scratch import materialize, materialize_with_metric

EDGES_PER_TASK = 1_000_000


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest where each node points to its tree's smallest node."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return roots
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents


def _local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if edges:
        nodes, endpoints = np.unique(np.concatenate(edges), return_inverse=True)
        roots = union_edges(np.arange(len(nodes)), *endpoints.reshape(-1, 2).T)
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with its ``component_id``.

    The component id is the smallest reachable node. Each task first contracts a bounded, random
    partition of the edges, so high-degree nodes do not become hot keys. Trees from different tasks
    that share a node are then merged by distributed contraction.
    """
    edges, num_edges = materialize_with_metric(edges.select("a", "b"), F.count("*"))
    partitioned = edges.repartition(
        max(math.ceil(num_edges / edges_per_task), 1), "a", "b"
    )
    trees, num_shared_nodes = materialize_with_metric(
        partitioned.mapInArrow(_local_roots, "node long, root long")
        .groupBy("node")
        .agg(F.min("root").alias("root"), F.collect_set("root").alias("roots")),
        F.count_if(F.size("roots") > 1),
    )
    if not num_shared_nodes:
        return trees.select("node", F.col("root").alias("component_id"))

    root_edges = trees.select(F.col("root").alias("a"), F.explode("roots").alias("b"))
    merged = materialize(
        connected_components(root_edges).withColumnRenamed("node", "root")
    )
    min_roots = merged.groupBy("component").agg(F.min("root").alias("smallest"))
    root_mapping = salted_join(merged, min_roots, "component", "root").select(
        "root", "smallest"
    )
    return salted_join(trees, root_mapping, "root", "node", "left").select(
        "node", F.coalesce("smallest", "root").alias("component_id")
    )
