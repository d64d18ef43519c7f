"""Incremental refresh of the Gold resolution table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.incidents import KEY
from emberlake.operators.joins import join_groups
from emberlake.operators.upsert import exclude_incoming_keys
from emberlake.plans.gold import (
    RESOLUTION_GRAIN,
    RESOLUTION_INPUTS,
    daily_resolution,
    resolved_incidents,
)
from emberlake.scratch import materialize
from emberlake.sources.versioned import VersionedTable


def restate_resolution(
    resolution: DataFrame, silver: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return ``resolution`` updated to reflect upserting the enriched ``changes`` into ``silver``.

    Medians cannot be updated incrementally, so the old and new groups of each changed incident are
    recomputed from their rows and marked ``restated``. All other groups are unchanged.
    """
    changes = changes.select(KEY, *RESOLUTION_INPUTS)
    existing = resolved_incidents(silver.select(KEY, *RESOLUTION_INPUTS))
    incoming = resolved_incidents(changes)
    replaced = existing.join(changes, KEY, "left_semi")
    affected_groups = materialize(
        incoming.unionByName(replaced).select(*RESOLUTION_GRAIN).distinct()
    )

    group_rows = join_groups(existing, affected_groups, RESOLUTION_GRAIN, "left_semi")
    restated = daily_resolution(
        exclude_incoming_keys(group_rows, changes, [KEY]).unionByName(incoming)
    )
    unchanged = join_groups(resolution, affected_groups, RESOLUTION_GRAIN, "left_anti")
    return unchanged.withColumn("restated", F.lit(False)).unionByName(
        restated.withColumn("restated", F.lit(True))
    )


def publish_restated(
    table_path: str, silver: DataFrame, changes: DataFrame
) -> DataFrame:
    """Apply :func:`restate_resolution` to a published table, and return its new version."""
    table = VersionedTable(silver.sparkSession, table_path)
    old_version = table.current()
    staged_version = table.stage(
        restate_resolution(table.read(old_version), silver, changes)
    )
    return table.read(table.switch_to(staged_version, old_version))
