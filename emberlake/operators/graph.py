"""Graph algorithms implemented with joins and aggregations.

Each iteration is materialized to a scratch table. This truncates the query plan and lets a job
resume from the last completed step after losing an executor.
"""

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.rows import lookup
from emberlake.operators.joins import join_groups
from emberlake.scratch import materialize, materialize_with_metric

_HOPS_PER_TABLE = 4


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Set each ``node``'s ``component`` to the min-hash node among itself and its neighbours."""
    min_hash_endpoint = F.when(
        F.xxhash64(F.lit(seed), "a") <= F.xxhash64(F.lit(seed), "b"), F.col("a")
    ).otherwise(F.col("b"))
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_hash_endpoint.alias("offer")
        )
        .groupBy("node")
        .agg(F.min_by("offer", F.xxhash64(F.lit(seed), "offer")).alias("component"))
    )


def _materialize_distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicates, and return the materialized edges and their count."""
    canonical_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_with_metric(canonical_edges.distinct(), F.count("*"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in edges ``(a, b)`` with a member of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). The graph shrinks by a constant factor per step, so even a long chain takes a
    logarithmic number of steps. High-degree nodes are partially aggregated before any shuffle.
    """
    edges, edge_count = _materialize_distinct_edges(edges)
    contractions = []
    for step in itertools.count():
        representatives = _pick_representatives(edges, step)
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            joined = join_groups(
                edges, representatives.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        edges, edge_count = _materialize_distinct_edges(edges)
        if not edge_count:
            break

    labels = contractions.pop()
    for representatives in reversed(contractions):
        component_mapping = labels.toDF("component", "merged_into")
        labels = join_groups(
            representatives, component_mapping, ["component"], "left"
        ).select("node", F.coalesce("merged_into", "component").alias("component"))
    return labels


def find_roots(edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to each ``(node, parent)`` row, or nulls if it leads to a cycle.

    A root is a parent with no row of its own. Pointer jumping doubles the distance covered in each
    step. Depths are contiguous, so once a step resolves no nodes, all the rest lead to a cycle.
    """
    count_unresolved = F.count_if(~F.col("settled"))
    initial_state = {
        "root": F.col("parent"),
        "depth": F.lit(1).cast("long"),
        "settled": F.lit(False),
    }
    paths, remaining = materialize_with_metric(
        edges.withColumns(initial_state), count_unresolved
    )
    prev_remaining = None
    while remaining and remaining != prev_remaining:
        ancestor_paths = paths.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "settled").alias("onward"),
        )
        extended = (
            paths.filter(~F.col("settled"))
            .join(ancestor_paths, "root", "left")
            .select(
                "node",
                "parent",
                F.coalesce("onward.root", "root").alias("root"),
                (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
                F.coalesce("onward.settled", F.lit(True)).alias("settled"),
            )
        )
        prev_remaining = remaining
        paths, remaining = materialize_with_metric(
            extended.unionByName(paths.filter("settled")), count_unresolved
        )
    result_cols = [
        F.when(F.col("settled"), F.col(name)).alias(name) for name in ("root", "depth")
    ]
    return paths.select("node", "parent", *result_cols)


def _propagate_mass(
    nodes: DataFrame, transitions: DataFrame, num_hops: int
) -> DataFrame:
    """Propagate a unit mass from every node and return the ``mass`` per ``node`` and ``hop``."""
    frontier = nodes.select("node", F.lit(1.0).alias("mass"), F.lit(0).alias("hop"))
    batches, pending = [frontier], []
    for hop in range(1, num_hops + 1):
        frontier = (
            join_groups(
                transitions, frontier.withColumnRenamed("node", "source"), ["source"]
            )
            .groupBy(F.col("target").alias("node"))
            .agg(
                F.sum(F.col("mass") * F.col("share")).alias("mass"),
                F.lit(hop).alias("hop"),
            )
        )
        pending.append(frontier)
        if len(pending) == _HOPS_PER_TABLE or hop == num_hops:
            batches.append(materialize(reduce(DataFrame.unionByName, pending)))
            frontier = batches[-1].filter(F.col("hop") == hop)
            pending = []
    return reduce(DataFrame.unionByName, batches)


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the weighted PageRank ``score`` per ``node`` from edges ``(source, target, weight)``.

    Initial scores are uniform, and dangling nodes distribute their score across all nodes.

    In each iteration, mass that does not follow an edge is teleported uniformly. The scores are
    therefore a weighted sum of a uniform mass propagated over 0, 1, 2, ... hops, with weights
    derived from the constraint that scores sum to 1. This avoids a global aggregate per iteration.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = materialize(
        join_groups(edges, out_weights, ["source"]).select(
            "source",
            "target",
            (F.col("weight") / F.col("outgoing") * damping).alias("share"),
        )
    )
    nodes = transitions.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    node_mass = _propagate_mass(nodes, transitions, iterations)

    mass_by_hop = dict(node_mass.groupBy("hop").agg(F.sum("mass")).collect())
    teleport_weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * mass_by_hop.get(hop, 0.0)
            for hop, weight in enumerate(teleport_weights, start=1)
        )
        teleport_weights.insert(0, (1 - propagated_mass) / mass_by_hop.get(0, 1.0))
    teleport_weight = lookup("hop", dict(enumerate(teleport_weights)))
    return node_mass.groupBy("node").agg(
        F.sum(F.col("mass") * teleport_weight).alias("score")
    )
