"""A Parquet table partitioned by batch."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from emberlake.sources.control import control_table
from emberlake.sources.names import require_safe_name
from emberlake.sources.storage import Folder

BATCH_ID = StructField("batch_id", StringType())


class BatchStore:
    """Stores each batch in its own partition directory, ``<path>/<key>=<batch>``.

    Partitions are committed atomically and never overwritten, so retries are idempotent and
    batches are isolated from each other.
    """

    def __init__(self, spark: SparkSession, path: str, key: StructField = BATCH_ID):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._key = key

    def _partition(self, batch_id: str | int) -> str:
        return f"{self._key.name}={require_safe_name(str(batch_id), 'batch id')}"

    def batches(self) -> list[str]:
        """List the stored batch IDs."""
        return [name.partition("=")[2] for name in self._folder.names()]

    def write(self, batch_id: str | int, df: DataFrame) -> bool:
        """Write a batch, or return False if its partition already exists."""
        partition = self._partition(batch_id)
        if self._folder.contains(partition):
            return False
        with self._folder.temporary() as staging_dir:
            df.write.mode("append").parquet(staging_dir)
            self._folder.move_in(staging_dir, partition)
        return True

    def write_each(self, df: DataFrame) -> None:
        """Like :meth:`write`, but write every batch in the key column of ``df`` in one pass."""
        with self._folder.temporary() as staging_dir:
            df.write.mode("append").partitionBy(self._key.name).parquet(staging_dir)
            for partition in Folder(self.spark, staging_dir).names():
                if not self._folder.contains(partition):
                    self._folder.move_in(f"{staging_dir}/{partition}", partition)

    def adopt(self, batch_id: str | int, source_dir: str) -> None:
        """Move a Parquet directory on the same file system into the store as a new batch."""
        self._folder.move_in(source_dir, self._partition(batch_id))

    def supersede(self, batch_id: str | int) -> None:
        """Archive a batch's partition under ``_superseded`` so the batch can be written again."""
        partition = self._partition(batch_id)
        if self._folder.contains(partition):
            archive_path = f"_superseded/{batch_id}-{uuid4().hex}"
            self._folder.move_in(self._folder.path_of(partition), archive_path)

    def read(
        self, schema: StructType, batch_ids: Iterable[str | int] | None = None
    ) -> DataFrame:
        """Read the key and ``schema`` columns of ``batch_ids`` (default: all) that exist."""
        stored_ids = self.batches()
        selected_ids = (
            stored_ids
            if batch_ids is None
            else sorted({*map(str, batch_ids)} & {*stored_ids})
        )
        paths = [
            self._folder.path_of(self._partition(batch_id)) for batch_id in selected_ids
        ]
        read_schema = StructType([self._key, *schema.fields])
        if not paths:
            return control_table(self.spark, [], read_schema.toDDL())
        reader = self.spark.read.schema(read_schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).select(*read_schema.names)
