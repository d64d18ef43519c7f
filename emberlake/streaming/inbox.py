"""A landing directory where deliveries arrive atomically and in order."""

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emberlake.sources.csv_files import CsvFormat
from emberlake.sources.deliveries import Delivery
from emberlake.sources.storage import Folder

_DELIVERY = "delivery"


def _with_delivery_id(df: DataFrame) -> DataFrame:
    delivery_id = F.substring_index(_DELIVERY, "-", 1).cast("long")
    return df.withColumn("delivery_id", delivery_id).drop(_DELIVERY)


class Inbox:
    """Stores each delivery in a partition directory named ``delivery=<arrival number>-<batch id>``.

    A delivery is staged elsewhere and renamed into place, and streams read all new files in one
    trigger. Micro-batches therefore contain only complete deliveries, as the uniqueness check
    requires.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def deliveries(self) -> list[Delivery]:
        """Return all deliveries in arrival order, including empty ones."""
        name_parts = (
            name.partition("=")[2].partition("-") for name in self._folder.names()
        )
        return sorted(
            Delivery(int(delivery_id), unquote(batch_id))
            for delivery_id, _, batch_id in name_parts
        )

    def receive(self, batch_id: str, staged_path: str) -> None:
        """Move a fully written directory in as the next delivery, URL-encoding its batch id."""
        next_id = (
            max((delivery.delivery_id for delivery in self.deliveries()), default=0) + 1
        )
        self._folder.move_in(
            staged_path, f"{_DELIVERY}={next_id}-{quote(batch_id, safe='')}"
        )

    def stream_csv(self, csv_format: CsvFormat) -> DataFrame:
        """Stream typed rows from CSV deliveries, adding a ``delivery_id`` column."""
        raw_df = csv_format.cells(
            self.spark.readStream, self._folder.create(), [_DELIVERY]
        )
        return _with_delivery_id(csv_format.typed(raw_df, _DELIVERY))

    def stream_parquet(self, schema: StructType) -> DataFrame:
        """Stream rows from Parquet deliveries, adding a ``delivery_id`` column."""
        read_schema = StructType([*schema.fields, StructField(_DELIVERY, StringType())])
        df = self.spark.readStream.schema(read_schema).parquet(self._folder.create())
        return _with_delivery_id(df)
