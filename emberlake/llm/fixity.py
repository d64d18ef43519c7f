"""Audit web archive replicas using Merkle trees.

Records that start in the same offset range are hashed in order into a leaf, and adjacent nodes are
hashed into their parent, up to one root per file. Replicas with matching roots are identical. When
roots differ, the audit traverses only the mismatched branches down to the records.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.operators.joins import prepare_lookup
from emberlake.scratch import materialize, materialize_with_metric


def _int_divide(column: str, divisor: int) -> Column:
    return F.call_function("div", F.col(column), F.lit(divisor))


def _build_parent_level(
    children: DataFrame, position_column: str, fanout: int
) -> DataFrame:
    """Hash each ``parent``'s children in order, with their positions, into a ``node``."""
    child = F.struct(
        position_column,
        F.concat_ws(":", position_column, F.hex("digest")).alias("text"),
    )
    serialized_children = F.array_join(F.sort_array(F.collect_list(child))["text"], ",")
    return (
        children.groupBy("replica", "archive", F.col("parent").alias("node"))
        .agg(F.unhex(F.sha2(serialized_children, 256)).alias("digest"))
        .withColumn("parent", _int_divide("node", fanout))
    )


@dataclass(frozen=True)
class MerkleForest:
    """Hashed ``records`` and their Merkle tree ``levels``, ordered from leaves to roots."""

    records: DataFrame
    levels: tuple[DataFrame, ...]

    def roots(self) -> DataFrame:
        """Return the hex-encoded ``root`` hash for each ``replica`` of each ``archive``."""
        return self.levels[-1].select(
            "replica", "archive", F.lower(F.hex("digest")).alias("root")
        )


def build_forest(
    records: DataFrame, range_bytes: int = 64 * 1024, fanout: int = 32
) -> MerkleForest:
    """Build a Merkle tree per file from the output of :func:`~emberlake.llm.warc.hash_records`.

    Trees are always tall enough for a 2 GiB file, the largest that Spark reads whole, so a root
    does not depend on the other files in the run. A file that is listed twice counts once.
    """
    if range_bytes < 1 or fanout < 2:
        raise ValueError(
            "Expected ranges of at least one byte and a fanout of at least two"
        )
    leaf_records = records.select(
        "replica", "archive", "offset", "length", "record_id", "is_sound", "digest"
    )
    leaf_records, max_offset = materialize_with_metric(
        leaf_records.distinct().withColumn(
            "parent", _int_divide("offset", range_bytes)
        ),
        F.max("offset"),
    )
    levels = [materialize(_build_parent_level(leaf_records, "offset", fanout))]
    while range_bytes * fanout ** (len(levels) - 1) <= max(max_offset or 0, 2**31 - 1):
        levels.append(materialize(_build_parent_level(levels[-1], "node", fanout)))
    return MerkleForest(leaf_records, tuple(levels))


def find_suspect_records(forest: MerkleForest, replicas: Sequence[str]) -> DataFrame:
    """Return the records under leaves that differ between replicas or are missing from some."""
    is_mismatch = (F.count("*") < len(replicas)) | (
        F.min(F.hex("digest")) != F.max(F.hex("digest"))
    )
    is_audited = F.col("replica").isin(*replicas)
    nodes = forest.levels[-1].filter(is_audited)
    for child_level in (*reversed(forest.levels[:-1]), forest.records):
        parents = nodes.groupBy("archive", F.col("node").alias("parent"))
        mismatches = parents.agg(is_mismatch.alias("differs")).filter("differs")
        nodes = child_level.filter(is_audited).join(
            prepare_lookup(mismatches), ["archive", "parent"], "left_semi"
        )
    return nodes


def find_corrupt_records(
    forest: MerkleForest, primary: str, mirrors: Sequence[str]
) -> DataFrame:
    """Return one row for each record that differs between a mirror and the ``primary``.

    The ``finding`` is ``altered`` (different bytes), ``missing``, ``unexpected``, or ``shifted``
    (same bytes at a different offset). Rows also include ``replica``, ``archive``, ``record_id``,
    and the ``offset``, ``length`` and ``is_sound`` of both the mirror and primary records. A false
    ``is_sound`` identifies the corrupt side.

    Records are matched by id, falling back to offset if the id is missing from the other side.
    Records with a null or duplicate id are matched in file order. If a replica lacks a file, each
    of the file's records is reported as missing.
    """
    suspects = materialize(find_suspect_records(forest, sorted({primary, *mirrors})))
    actual = suspects.filter(F.col("replica").isin(*mirrors))
    expected = suspects.filter(F.col("replica") == primary)
    expected = expected.withColumn("replica", F.explode(F.lit(sorted(set(mirrors)))))
    combined = expected.withColumn("is_expected", F.lit(True)).unionByName(
        actual.withColumn("is_expected", F.lit(False))
    )

    def exists_on_both_sides(*keys: str) -> Column:
        key_window = Window.partitionBy("replica", "archive", *keys)
        return F.min("is_expected").over(key_window) != F.max("is_expected").over(
            key_window
        )

    has_id_match = exists_on_both_sides("record_id")
    match_key = F.struct(
        F.when(has_id_match, F.col("record_id")), F.when(~has_id_match, F.col("offset"))
    )
    offset_window = Window.partitionBy(
        "replica", "archive", "identity", "is_expected"
    ).orderBy("offset")
    record = F.struct("offset", "length", "is_sound", "record_id", "digest")
    finding = (
        F.when(F.col("found").isNull(), "missing")
        .when(F.col("expected").isNull(), "unexpected")
        .when(F.col("found.digest") == F.col("expected.digest"), "shifted")
        .otherwise("altered")
    )
    detail_columns = ("offset", "length", "is_sound")
    return (
        combined.repartition("replica", "archive")
        .withColumn("is_intact", exists_on_both_sides("offset", "digest"))
        .filter(~F.col("is_intact"))
        .withColumn("identity", match_key)
        .withColumn("repeat", F.row_number().over(offset_window))
        .groupBy("replica", "archive", "identity", "repeat")
        .agg(
            F.min(F.when(F.col("is_expected"), record)).alias("expected"),
            F.min(F.when(~F.col("is_expected"), record)).alias("found"),
        )
        .select(
            "replica",
            "archive",
            finding.alias("finding"),
            F.coalesce("expected.record_id", "found.record_id").alias("record_id"),
            *[F.col("found")[name].alias(name) for name in detail_columns],
            *[
                F.col("expected")[name].alias(f"primary_{name}")
                for name in detail_columns
            ],
        )
    )
