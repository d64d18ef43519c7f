"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberlake.scratch import working_tables
from emberlake.session import STATE_STORE_SETTINGS, defaults


class StreamJob(ABC):
    """Streams files from ``source`` and writes its output and checkpoint to ``target``.

    Spark may retry a micro-batch after a failure, so :meth:`store` must be idempotent. A job may
    read the output of an ``upstream`` job.
    """

    output_mode = "append"
    upstream: "StreamJob | None" = None

    def __init__(self, spark: SparkSession, source: str, target: str):
        self.spark = spark
        self.source = str(source)
        self.target = str(target)

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame."""

    @abstractmethod
    def store(self, rows: DataFrame, micro_batch_id: int) -> None:
        """Write the output of one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output written so far."""

    def catch_up(self) -> list[StreamingQuery]:
        """Process all files that arrived since the last run, and return the terminated queries."""
        upstream_queries = self.upstream.catch_up() if self.upstream else []
        query = self._start(availableNow=True)
        query.awaitTermination()
        return [*upstream_queries, query]

    def keep_running(self, trigger_interval: str) -> list[StreamingQuery]:
        """Poll for files at an interval such as ``"1 minute"``, and return the active queries."""
        upstream_queries = (
            self.upstream.keep_running(trigger_interval) if self.upstream else []
        )
        return [*upstream_queries, self._start(processingTime=trigger_interval)]

    def _start(self, **trigger_options) -> StreamingQuery:
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .trigger(**trigger_options)
        )
        with defaults(self.spark, STATE_STORE_SETTINGS):
            return writer.start()

    def _process(self, rows: DataFrame, micro_batch_id: int) -> None:
        with working_tables(self.spark):
            self.store(rows, micro_batch_id)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a micro-batch, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
