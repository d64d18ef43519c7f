"""Write-audit-publish for Parquet tables, so readers only ever see a validated version.

::

    <table>/versions/<version id>/     immutable Parquet directories
    <table>/publications/<n>.json      one record per publication; the latest is current

Creating the next publication record is the commit, and the only step visible to readers. The record
also stores the version's lineage, so a batch is published and recorded atomically.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberlake.sources.names import is_safe_name, require_safe_name
from emberlake.sources.storage import Folder

# Validates the rows of a staged version and raises to block publication.
Audit = Callable[[DataFrame], None]


class NotPublishedError(LookupError):
    """The table has no current version."""


class CorruptTableError(RuntimeError):
    """A publication record is unreadable or references a version that is not in the table."""


class VersionExistsError(FileExistsError):
    """The version id already exists. Versions are never overwritten."""


class AuditError(RuntimeError):
    """The written row count does not match the expected count."""


class WriteConflictError(RuntimeError):
    """A concurrent writer published after this writer read the table."""


@dataclass(frozen=True)
class Version:
    """Metadata for a written and validated table version."""

    version_id: str
    row_count: int
    schema: dict


@dataclass(frozen=True)
class Lineage:
    """The inputs that a version was built from.

    A derived table sets ``source_version``. A table that ingests batches lists, in order, the
    batches it contains and all batches ever recorded, including any that were later withdrawn.
    ``base_sequence`` identifies the publication that the contained batches were merged into.
    """

    source_version: str | None = None
    base_sequence: int | None = None
    contained: list[str] = field(default_factory=list)
    recorded: list[str] = field(default_factory=list)
    withdrawn: list[str] = field(default_factory=list)

    def __post_init__(self):
        for batch_ids in (self.contained, self.recorded, self.withdrawn):
            if not isinstance(batch_ids, list) or not all(map(is_safe_name, batch_ids)):
                raise ValueError(f"{batch_ids!r} is not a list of safe batch ids")

    @property
    def lost(self) -> list[str]:
        """The ids of batches removed by a table overwrite, in their original order."""
        accounted_for = {*self.contained, *self.withdrawn}
        return [batch_id for batch_id in self.recorded if batch_id not in accounted_for]


@dataclass(frozen=True)
class Publication(Version):
    """A published version, either current or historical."""

    sequence: int
    published_at: str
    lineage: Lineage


def get_lineage(publication: Publication | None) -> Lineage:
    """Return a publication's lineage, or an empty lineage if the table was never published."""
    return publication.lineage if publication else Lineage()


def lineage_after_merge(base: Publication | None, batch_ids: Sequence[str]) -> Lineage:
    """Return the lineage that results from merging batches into ``base``."""
    base_lineage = get_lineage(base)
    return replace(
        base_lineage,
        base_sequence=(
            base.sequence
            if base and not base_lineage.contained
            else base_lineage.base_sequence
        ),
        contained=[*base_lineage.contained, *batch_ids],
        recorded=list(dict.fromkeys([*base_lineage.recorded, *batch_ids])),
    )


def lineage_after_overwrite(
    previous: Publication | None, source_version: str | None = None
) -> Lineage:
    """Return the lineage after fully overwriting ``previous``, keeping only its batch history."""
    return replace(
        get_lineage(previous),
        source_version=source_version,
        base_sequence=None,
        contained=[],
    )


def _record_name(sequence: int) -> str:
    return f"{sequence:012d}.json"


class VersionedTable:
    """A table that changes only by publishing a complete new version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._versions = Folder(spark, f"{path}/versions")
        self._records = Folder(spark, f"{path}/publications")

    def latest(self) -> Publication | None:
        """Return the current publication, or None if the table was never published."""
        record_names = self._records.names()
        return self._publication(record_names[-1]) if record_names else None

    def current(self) -> Publication:
        """Return the current publication, or raise :class:`NotPublishedError` if there is none."""
        publication = self.latest()
        if publication is None:
            raise NotPublishedError(f"Nothing is published in {self.path}")
        return publication

    def publications(self) -> list[Publication]:
        """Return all publications, oldest first."""
        return [self._publication(name) for name in self._records.names()]

    def publication(self, sequence: int) -> Publication:
        """Return the publication with the given 1-based sequence number."""
        return self._publication(_record_name(sequence))

    def location(self, version: Version) -> str:
        """Return the directory that holds a version's Parquet files."""
        return self._versions.path_of(version.version_id)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the given version, or the current version by default."""
        version = version or self.current()
        if not self._versions.contains(version.version_id):
            raise CorruptTableError(f"{self.location(version)} is missing")
        return self._scan(self.location(version), StructType.fromJson(version.schema))

    def stage(
        self,
        rows: DataFrame,
        *,
        expected_rows: int | None = None,
        audit: Audit | None = None,
        version_id: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> Version:
        """Write and validate a new version without publishing it.

        Rows are written to a staging directory, which is discarded if the checks in :meth:`adopt`
        fail. ``expected_rows`` defaults to the row count observed during the write.
        ``partition_by`` lists date or numeric columns that readers can use for partition pruning.
        """
        version_id = self._unused_id(version_id)
        with self._versions.temporary() as staging_dir:
            observation = Observation()
            staged_path = f"{staging_dir}/rows"
            observed_df = rows.observe(observation, F.count("*").alias("rows"))
            observed_df.write.parquet(staged_path, partitionBy=list(partition_by))
            if expected_rows is None:
                expected_rows = observation.get["rows"]
            return self.adopt(
                staged_path,
                rows.schema,
                expected_rows,
                audit=audit,
                version_id=version_id,
            )

    def adopt(
        self,
        staged_path: str,
        schema: StructType,
        expected_rows: int,
        *,
        audit: Audit | None = None,
        version_id: str | None = None,
    ) -> Version:
        """Validate a staged Parquet directory and move it into the table as a new version.

        The directory must be on the table's file system. It is read back and must contain
        ``expected_rows`` rows. ``audit`` then runs on the same rows and may raise.
        """
        version = Version(
            self._unused_id(version_id), expected_rows, schema.jsonValue()
        )
        staged_df = self._scan(staged_path, schema)
        if (actual_rows := staged_df.count()) != expected_rows:
            raise AuditError(
                f"A candidate for {self.path} has {actual_rows} rows, not {expected_rows}"
            )
        if audit:
            audit(staged_df)
        self._versions.move_in(staged_path, version.version_id)
        return version

    def switch_to(
        self,
        version: Version,
        expected_current: Publication | None,
        lineage: Lineage | None = None,
    ) -> Publication:
        """Publish a staged version if ``expected_current`` is still the current publication.

        Without a ``lineage``, the version is treated as a full overwrite. On failure, it stays in
        storage unpublished and readers are unaffected.
        """
        publication = Publication(
            version.version_id,
            version.row_count,
            version.schema,
            sequence=expected_current.sequence + 1 if expected_current else 1,
            published_at=datetime.now(UTC).isoformat(),
            lineage=lineage or lineage_after_overwrite(expected_current),
        )
        record = json.dumps(asdict(publication)) + "\n"
        try:
            self._records.write_text(_record_name(publication.sequence), record)
        except FileExistsError as error:
            raise WriteConflictError(
                f"{self.path} was published by another writer"
            ) from error
        return publication

    def publish(
        self, rows: DataFrame, source_version: str | None = None, **options
    ) -> Publication:
        """Stage and publish the rows as a full overwrite, passing ``options`` to :meth:`stage`."""
        previous = self.latest()
        lineage = lineage_after_overwrite(previous, source_version)
        return self.switch_to(self.stage(rows, **options), previous, lineage)

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(path)
        # Restore the column order, since Spark moves partition columns to the end.
        return df if df.columns == schema.names else df.select(*schema.names)

    def _unused_id(self, requested_id: str | None) -> str:
        if requested_id is None:
            return f"{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid4().hex[:12]}"
        if self._versions.contains(require_safe_name(requested_id, "version id")):
            raise VersionExistsError(
                f"{self.path} already has a version {requested_id}"
            )
        return requested_id

    def _publication(self, name: str) -> Publication:
        path = self._records.path_of(name)
        try:
            record = dict(json.loads(self._records.read_text(name)))
            if "lineage" not in record:
                # Legacy records predate lineage tracking and have a single list of batch ids.
                record["lineage"] = dict.fromkeys(
                    ("contained", "recorded"), record.pop("batch_ids")
                )
            publication = Publication(
                **record | {"lineage": Lineage(**record["lineage"])}
            )
        except (ValueError, TypeError, KeyError, Py4JJavaError) as error:
            raise CorruptTableError(
                f"{path} is not a readable publication record"
            ) from error
        if not is_safe_name(publication.version_id):
            raise CorruptTableError(f"{path} names a version outside the table")
        return publication
