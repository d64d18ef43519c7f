"""Merging complete rows into a snapshot by key, and comparing snapshots."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.rows import fingerprint, join_matching_names
from emberlake.operators.joins import filter_by_keys, estimate_broadcast_row_bytes
from emberlake.scratch import materialize_with_metric


class MergeError(ValueError):
    """The incoming rows cannot be merged into the snapshot."""


def _require_same_columns(first: DataFrame, second: DataFrame) -> None:
    if one_sided := sorted(set(first.columns) ^ set(second.columns)):
        raise MergeError(f"Only one side has the columns {', '.join(one_sided)}")


def union_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    """All rows of both tables, which must have the same column names in any order."""
    _require_same_columns(first, second)
    return first.unionByName(second)


class KeyProfile(NamedTuple):
    """What a merge needs to know about the incoming keys."""

    unique: bool
    size_bytes: int


def profile_keys(incoming: DataFrame, keys: Sequence[str]) -> KeyProfile:
    """Check the incoming keys for repeats and measure them, in one pass."""
    repeated, size = (
        incoming.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .agg(F.count_if(F.col("_rows") > 1), F.sum(estimate_broadcast_row_bytes(keys)))
        .first()
    )
    return KeyProfile(unique=repeated == 0, size_bytes=size or 0)


def materialize_with_key_profile(
    incoming: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, KeyProfile]:
    """Store rows whose keys are distinct by construction, and measure the keys on the way."""
    stored, size = materialize_with_metric(
        incoming, F.sum(estimate_broadcast_row_bytes(keys))
    )
    return stored, KeyProfile(unique=True, size_bytes=size or 0)


def exclude_incoming_keys(
    snapshot: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    profile: KeyProfile | None = None,
) -> DataFrame:
    """The snapshot rows whose key is not among the incoming ones.

    Keys that were measured to fit are broadcast, so that a large snapshot is never shuffled for
    the sake of a modest batch. Beyond that size, a filter spares most untouched rows the shuffle.
    """
    incoming_keys = incoming.select(*keys)
    if profile:
        return filter_by_keys(snapshot, incoming_keys, profile.size_bytes, "left_anti")
    return snapshot.join(incoming_keys, list(keys), "left_anti").select(
        *snapshot.columns
    )


def upsert(
    snapshot: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Each incoming row replaces the whole snapshot row with its key, or is inserted.

    Nulls overwrite values and nothing is deleted. Repeated incoming keys are refused, since no
    copy could be said to win. Passing their ``profile`` saves a pass over the incoming rows.
    """
    _require_same_columns(snapshot, incoming)
    profile = profile or profile_keys(incoming, keys)
    if not profile.unique:
        raise MergeError(f"Incoming rows repeat values of {', '.join(keys)}")
    return union_by_name(
        exclude_incoming_keys(snapshot, incoming, keys, profile), incoming
    )


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for each key that differs between two snapshots.

    ``change_type`` is inserted, updated or deleted. ``changed_columns`` names the differences of an
    update, joined by commas, and ``old`` and ``new`` hold the two rows as structs. Null equals
    only null, and NaN equals NaN. Digests are compared first, so unchanged rows are not shuffled.
    """
    _require_same_columns(old, new)
    values = [name for name in old.columns if name not in keys]
    changes = ("inserted", "updated", "deleted")
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .otherwise("updated")
    )
    key_bytes = [
        F.when(F.col("change_type") == change, estimate_broadcast_row_bytes(keys))
        for change in changes
    ]
    differing, sizes = materialize_with_metric(
        old.select(*keys, fingerprint(values).alias("old"))
        .join(new.select(*keys, fingerprint(values).alias("new")), list(keys), "full")
        .filter(~F.equal_null("old", "new"))
        .select(*keys, change_type.alias("change_type")),
        F.array(*map(F.sum, key_bytes)),
    )

    def rows_of(snapshot: DataFrame, name: str, change: str) -> DataFrame:
        listed = differing.filter(F.col("change_type") == change).select(*keys)
        found = filter_by_keys(
            snapshot, listed, sizes[changes.index(change)] or 0, "left_semi"
        )
        row = F.struct(*values).alias(name)
        return found.select(*keys, F.lit(change).alias("change_type"), row)

    changed = join_matching_names(
        {name: ~F.equal_null(f"old.{name}", f"new.{name}") for name in values}
    )
    # Inserts and deletions stay out of the join, so only the columns that are read of them move.
    return (
        rows_of(old, "old", "updated")
        .join(rows_of(new, "new", "updated").drop("change_type"), list(keys))
        .select(*keys, "change_type", changed.alias("changed_columns"), "old", "new")
        .unionByName(rows_of(new, "new", "inserted"), allowMissingColumns=True)
        .unionByName(rows_of(old, "old", "deleted"), allowMissingColumns=True)
    )
