"""Versioned tables with fault injection for the recovery drills."""

from pyspark.sql import SparkSession

from emberlake.sources.versioned import Lineage, Publication, Version, VersionedTable


class SimulatedCrash(RuntimeError):
    """Raised to simulate a job crash."""


def _crash_once(crash_points: set[str], ids: set[str]) -> None:
    if triggered := crash_points & ids:
        crash_points -= triggered
        raise SimulatedCrash(*triggered)


class CrashingTable(VersionedTable):
    """A table that crashes just ``before`` or ``after`` publishing the given batch or version ids.

    Each id is removed from its set when it triggers, so each crash happens only once.
    """

    def __init__(
        self, spark: SparkSession, path: str, before: set[str], after: set[str]
    ):
        super().__init__(spark, path)
        self.before, self.after = before, after

    def switch_to(
        self,
        version: Version,
        replacing: Publication | None,
        lineage: Lineage | None = None,
    ) -> Publication:
        ids = {version.version_id, *(lineage.contained if lineage else ())}
        _crash_once(self.before, ids)
        publication = super().switch_to(version, replacing, lineage)
        _crash_once(self.after, ids)
        return publication


class PublishFailingTable(VersionedTable):
    """A table that always crashes just before publishing."""

    def switch_to(
        self,
        version: Version,
        replacing: Publication | None,
        lineage: Lineage | None = None,
    ) -> Publication:
        raise SimulatedCrash(version.version_id)
