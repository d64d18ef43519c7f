"""Near-duplicate detection for embeddings using an inverted multi-index.

Each distinct vector is assigned to its nearest cell and probes nearby cells, where its exact cosine
similarity to the members is computed. Each cell returns link counts and a spanning forest instead
of pairs, and oversized cells are split into tiles of bounded size. Members of a family (a large,
dense cluster) are known to link to each other, so those links are counted directly and members are
only compared with vectors outside the family.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.rows import fingerprint
from emberlake.llm.arrays import counts_to_offsets, counts_to_run_ids, concat_ranges
from emberlake.llm.components import find_connected_components, union_edges
from emberlake.llm.frames import salted_join, share
from emberlake.llm.multi_index import NO_FAMILY, rescale_rows, tune_index, l2_normalize
from emberlake.operators.joins import prepare_lookup
from emberlake.operators.partitions import spread
from emberlake.scratch import materialize, materialize_with_metric

_QUERIES_PER_MEMBER = 16
_QUERY_BATCH_SIZE = 512


def _resize_vectors(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors into rows of length ``dim``, zero-padding short ones and wrapping long ones."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    values = pc.list_flatten(embeddings).to_numpy()
    if (lengths == dim).all():
        return values.reshape(-1, dim)
    flat_indices = counts_to_run_ids(lengths) * dim + concat_ranges(0, lengths) % dim
    return np.bincount(flat_indices, values, len(lengths) * dim).reshape(-1, dim)


def _fit_cell_assignment(
    sample: DataFrame, num_cells: float, threshold: float, recall: float, seed: int
) -> Column:
    """Fit the index and return a column with each ``embedding``'s ``family`` and probed ``cells``.

    The vector's own cell comes first. For any two cells, only one probes the other, so each pair
    of vectors is compared at most once.
    """
    sample_vectors = sample.toArrow()["embedding"]
    dim = pc.mode(pc.list_value_length(sample_vectors))[0]["mode"].as_py()
    index = tune_index(
        l2_normalize(_resize_vectors(sample_vectors, dim)),
        num_cells,
        threshold,
        recall,
        seed,
    )
    broadcast_index = share(sample.sparkSession, index)

    @F.arrow_udf("family long, cells array<long>")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        tuned_index = broadcast_index.value
        vectors = l2_normalize(_resize_vectors(embeddings, dim))
        nearest = tuned_index.grid.nearest_cells(vectors, tuned_index.probes)
        own_cell = nearest[:, :1]
        is_probed = (nearest == own_cell) | (
            (nearest > own_cell) ^ ((nearest + own_cell) % 2 == 1)
        )
        probed_cells = pa.ListArray.from_arrays(
            counts_to_offsets(is_probed.sum(axis=1)), nearest[is_probed]
        )
        has_expected_dim = pc.equal(pc.list_value_length(embeddings), dim)
        families = pc.if_else(
            has_expected_dim, tuned_index.family_of(vectors), NO_FAMILY
        )
        return pa.StructArray.from_arrays([families, probed_cells], ["family", "cells"])

    return assign_cells("embedding")


def _in_tiles(visits: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each row to every ``tile`` of its cell where it is a member (``hosts``) or query.

    A cell's members and queries are split by family and then into shards of bounded size. A tile
    pairs one member shard with one query shard, unless both belong to the same family.
    """
    member_shards = F.ceil(F.count_if("is_member") / tile_rows).alias("members")
    query_shards = F.ceil(F.count("*") / (tile_rows * _QUERIES_PER_MEMBER)).alias(
        "visitors"
    )
    parts_type = "array<struct<family: long, members: long, visitors: long>>"
    default_parts = F.array(F.struct(*map(F.lit, (NO_FAMILY, 1, 1)))).cast(parts_type)
    cell_overrides = (
        visits.groupBy("cell", "family")
        .agg(member_shards, query_shards)
        .groupBy("cell")
        .agg(F.collect_list(F.struct("family", "members", "visitors")).alias("parts"))
        .filter(F.col("parts") != default_parts)
    )

    is_member_side = F.col("hosts")
    family = F.col("family")
    other = F.col("other")
    parts = F.coalesce("parts", default_parts)
    own_part = F.filter(parts, lambda part: part["family"] == family)[0]
    own_shards = F.when(is_member_side, own_part["members"]).otherwise(
        own_part["visitors"]
    )
    other_shards = F.when(is_member_side, other["visitors"]).otherwise(other["members"])
    own_key = [family, F.pmod(F.xxhash64("vec_id"), own_shards)]
    other_key = [other["family"], F.col("other_share")]
    return (
        visits.join(prepare_lookup(cell_overrides), "cell", "left")
        .withColumn(
            "hosts", F.explode(F.array_distinct(F.array(F.lit(False), "is_member")))
        )
        .withColumn("other", F.explode(parts))
        .filter(
            (other_shards > 0) & ((family == NO_FAMILY) | (other["family"] != family))
        )
        .withColumn("other_share", F.explode(F.sequence(F.lit(0), other_shards - 1)))
        .withColumn(
            "tile",
            F.when(is_member_side, F.array(*own_key, *other_key)).otherwise(
                F.array(*other_key, *own_key)
            ),
        )
        .select(*visits.columns, "hosts", "tile")
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and union-find ``root`` of each vector with a link in the tile."""
    ids, copies, is_member = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "is_member")
    )
    is_member_side = tile["hosts"].to_numpy()
    member_indices = np.flatnonzero(is_member_side)
    query_indices = np.flatnonzero(~is_member_side)
    vectors = _resize_vectors(tile["embedding"], tile["width"][0].as_py())
    members = rescale_rows(vectors[member_indices])
    member_norms = np.linalg.norm(members, axis=1)
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
        batch_indices = query_indices[start : start + _QUERY_BATCH_SIZE]
        queries = rescale_rows(vectors[batch_indices])
        similarities = (
            queries
            @ members.T
            / np.outer(np.linalg.norm(queries, axis=1), member_norms)
        )
        rows, columns = np.nonzero(similarities >= threshold)
        left = batch_indices[rows]
        right = member_indices[columns]
        is_new = ~is_member[left] | (ids[left] < ids[right])
        left, right = left[is_new], right[is_new]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = union_edges(roots, left, right)
    return pa.table({"vec_id": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _find_cell_links(indexed: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Apply :func:`_verify_tile` to every tile of every cell."""
    probes = indexed.select("*", F.posexplode("cells").alias("step", "cell")).select(
        "vec_id",
        "embedding",
        "copies",
        "family",
        "cell",
        F.size("embedding").alias("width"),
        (F.col("step") == 0).alias("is_member"),
    )
    keys = ["cell", "width", "tile"]
    tiles = spread(_in_tiles(probes, tile_rows), *keys).groupBy(*keys)
    schema = "vec_id long, links long, root long"
    return tiles.applyInArrow(lambda tile: _verify_tile(tile, threshold), schema)


def _find_family_links(indexed: DataFrame) -> DataFrame:
    """Return within-family link counts and roots, with the same schema as :func:`_verify_tile`.

    The sample size bounds the number of families, so they are safe to broadcast.
    """
    members = indexed.filter(F.col("family") != NO_FAMILY)
    families = members.groupBy("family").agg(
        F.sum("copies").alias("size"), F.min("vec_id").alias("root")
    )
    link_count = (F.col("size") - F.col("copies")).alias("links")
    return members.join(F.broadcast(families), "family").select(
        "vec_id", link_count, "root"
    )


def group_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.95,
    cell_rows: int = 256,
    tile_rows: int = 1024,
    sample_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Group ``(vec_id, embedding)`` rows connected by cosine similarity of at least ``threshold``.

    For each input row, returns ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable
    id) and ``kept`` (whether the row has that id). Pairs below the threshold are never linked and
    identical vectors always are. The index is tuned to achieve ``recall`` for pairs exactly at the
    threshold; recall is higher for more similar pairs. It is fitted on at most ``sample_rows``
    vectors, tuned on as many held-out ones, targets ``cell_rows`` per cell and covers every vector.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Duplicate rows with the same id count once and get the
    same result. Rows with a null id are dropped.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("The threshold and the recall must be in (0, 1]")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    vectors = embeddings.select(F.col("vec_id").cast("long"), "embedding").dropna(
        subset="vec_id"
    )
    vectors = vectors.withColumn("digest", F.when(is_valid, fingerprint(["embedding"])))
    deduped, num_distinct = materialize_with_metric(
        vectors.filter(is_valid)
        .distinct()
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        F.count("*"),
    )

    assignment = F.lit(None).cast("struct<family: long, cells: array<long>>")
    if num_distinct:
        sample_key = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "digest"), 1) / 2.0**63
        )
        total_sample_rows = 2 * sample_rows
        prefiltered = deduped.filter(
            sample_key * num_distinct <= 2 * total_sample_rows + 100
        )
        sample = (
            prefiltered.orderBy(sample_key).limit(total_sample_rows).select("embedding")
        )
        assignment = _fit_cell_assignment(
            sample, num_distinct / cell_rows, threshold, recall, seed
        )
    indexed = materialize(deduped.withColumn("at", assignment)).select("*", "at.*")
    linked = materialize(
        _find_cell_links(indexed, threshold, tile_rows).union(
            _find_family_links(indexed)
        )
    )

    components = find_connected_components(
        linked.select("vec_id", "root").toDF("a", "b")
    )
    results_by_digest = (
        deduped.join(
            linked.groupBy("vec_id").agg(F.sum("links").alias("links")),
            "vec_id",
            "left",
        )
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(vectors, results_by_digest, "digest", "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )
