"""Continuous ingestion of CSV batches into Bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.plans.batches import BatchIngest
from emberlake.scratch import materialize_with_metric
from emberlake.streaming.inbox import Inbox
from emberlake.streaming.job import StreamJob


class InboxIngest(StreamJob):
    """Ingests deliveries from an :class:`Inbox`, publishing one table version per micro-batch."""

    def __init__(self, ingestor: BatchIngest, source: str, target: str):
        super().__init__(ingestor.spark, source, target)
        self.ingest = ingestor
        self.inbox = Inbox(ingestor.spark, source)

    def stream(self) -> DataFrame:
        return self.inbox.stream_csv(self.ingest.csv)

    def store(self, rows: DataFrame, micro_batch_id: int) -> None:
        # A micro-batch has no size statistics and cannot be pruned. Materialize it to parse once.
        rows, max_delivery_id = materialize_with_metric(
            rows, F.coalesce(F.max("delivery_id"), F.lit(0))
        )
        deliveries = [
            d for d in self.inbox.deliveries() if d.delivery_id <= max_delivery_id
        ]
        self.ingest.ingest_deliveries(deliveries, rows)

    def result(self) -> DataFrame:
        return self.ingest.current_rows()
