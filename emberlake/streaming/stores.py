"""Idempotent, append-only streaming sinks. Each micro-batch writes its own rows exactly once."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from emberlake.operators.ranking import first_per_group
from emberlake.sources.batch_store import BatchStore
from emberlake.sources.storage import Folder

MICRO_BATCH = "micro_batch"


class AppendLog:
    """An append-only log of the rows written by each micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, path)
        self._store = BatchStore(spark, path, StructField(MICRO_BATCH, LongType()))

    def write(self, micro_batch_id: int, df: DataFrame) -> None:
        """Append a micro-batch unless a previous attempt already wrote it.

        A skipped micro-batch is still evaluated, because evaluation commits the streaming state.
        """
        if not self._store.write(micro_batch_id, df.select(*self.schema.names)):
            df.write.format("noop").mode("append").save()

    def micro_batches(self) -> list[int]:
        """Return the ids of the written micro-batches in ascending order."""
        return sorted(map(int, self._store.batches()))

    def entries(self, micro_batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given micro-batches (all by default), including the ``micro_batch`` column."""
        return self._store.read(self.schema, micro_batch_ids)

    def stream(self) -> DataFrame:
        """Read the log as a stream, keeping the rows of each written micro-batch together."""
        reader = self._store.spark.readStream.schema(self.schema)
        return reader.parquet(self._folder.create(), recursiveFileLookup=True)

    def read(self) -> DataFrame:
        """Read all rows in the log."""
        return self.entries().drop(MICRO_BATCH)


class ChangeLog(AppendLog):
    """A sink for update-mode streams. Each micro-batch appends rows for the keys it changed.

    A full snapshot is also written every ``snapshot_every`` micro-batches, so a read needs only the
    latest snapshot and the changes since then, regardless of how long the stream has run.
    """

    snapshot_every = 50

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, f"{path}/changes", schema)
        self.keys = keys
        self._snapshots = AppendLog(spark, f"{path}/snapshots", self.schema)

    def write(self, micro_batch_id: int, df: DataFrame) -> None:
        """Append the changes from a micro-batch, and write a snapshot if one is due."""
        super().write(micro_batch_id, df)
        if (micro_batch_id + 1) % self.snapshot_every == 0:
            self._snapshots.write(micro_batch_id, self.read())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_ids = self._snapshots.micro_batches()[-1:]
        last_snapshot_id = max(snapshot_ids, default=-1)
        change_ids = [
            change_id
            for change_id in self.micro_batches()
            if change_id > last_snapshot_id
        ]
        entries_df = self.entries(change_ids)
        if snapshot_ids:
            entries_df = entries_df.unionByName(self._snapshots.entries(snapshot_ids))
        if len(snapshot_ids + change_ids) > 1:
            entries_df = first_per_group(entries_df, self.keys, [F.desc(MICRO_BATCH)])
        return entries_df.drop(MICRO_BATCH)
