"""Streaming jobs for individual incident records, which arrive as Parquet files in any order.

No watermark is set, because late records must never be dropped. State therefore grows with the
data, and is kept in the RocksDB state store.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.rows import fingerprint
from emberlake.functions.times import utc_hour
from emberlake.incidents import COLUMNS, SCHEMA, STANDARD_RULES
from emberlake.operators.rules import (
    ISSUES,
    RuleSet,
    split_tagged,
    tag_issues,
    tagged_schema,
)
from emberlake.streaming.job import StreamJob, cached
from emberlake.streaming.stores import AppendLog, ChangeLog

MAX_MICRO_BATCH_BYTES = 64 * 1024**3


def deduplicate_stream(
    df: DataFrame, output_columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Deduplicate a stream on all columns and return ``output_columns`` of each first occurrence.

    The state store holds fingerprints rather than rows. Spark's stateful deduplication has no
    map-side combine, so each task drops duplicates within each Arrow batch before the shuffle. A
    record resent millions of times then reaches the state store only once per few thousand rows.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = np.column_stack(
                [hash_part.to_numpy() for hash_part in batch["_content"].flatten()]
            )
            _, first_indices = np.unique(digests.view("V16"), return_index=True)
            yield (
                batch if len(first_indices) == len(batch) else batch.take(first_indices)
            )

    fingerprinted_df = df.select(
        *output_columns, fingerprint(df.columns).alias("_content")
    )
    locally_deduped_df = fingerprinted_df.mapInArrow(
        deduplicate_arrow_batches, fingerprinted_df.schema
    )
    return locally_deduped_df.dropDuplicates(["_content"]).drop("_content")


class RecordStreamJob(StreamJob):
    """Base job for incident records. Only row rules apply, as uniqueness needs bounded input."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        rules: RuleSet = STANDARD_RULES,
    ):
        super().__init__(spark, source, target)
        self.rules = rules.row_rules

    def records(self) -> DataFrame:
        """Stream the source records using the declared schema."""
        reader = self.spark.readStream.schema(SCHEMA.struct())
        return reader.option("maxBytesPerTrigger", MAX_MICRO_BATCH_BYTES).parquet(
            self.source
        )

    def is_valid(self) -> Column:
        """Return a predicate that is true for records that pass the row rules."""
        return ~self.rules.rejects


class RuleRoutingJob(RecordStreamJob):
    """Routes each distinct record exactly once to the accepted sink or the quarantine sink."""

    @property
    def accepted(self) -> AppendLog:
        """The sink for valid records."""
        return AppendLog(self.spark, f"{self.target}/accepted", SCHEMA.struct())

    @property
    def quarantine(self) -> AppendLog:
        """The sink for rejected records and their validation issues."""
        return AppendLog(
            self.spark, f"{self.target}/quarantine", tagged_schema(SCHEMA.struct())
        )

    def stream(self) -> DataFrame:
        return tag_issues(deduplicate_stream(self.records()), self.rules)

    def store(self, rows: DataFrame, micro_batch_id: int) -> None:
        with cached(rows) as tagged_df:
            valid_df, rejected_df = split_tagged(tagged_df)
            self.quarantine.write(micro_batch_id, rejected_df)
            self.accepted.write(micro_batch_id, valid_df)

    def result(self) -> DataFrame:
        accepted_df = self.accepted.read().select("*", F.lit("accepted"), F.lit(""))
        rejected_df = self.quarantine.read().select(
            *COLUMNS, F.lit("quarantine"), F.array_join(ISSUES, ",")
        )
        return accepted_df.union(rejected_df).toDF(*COLUMNS, "destination", ISSUES)


class HourlyCountsJob(RecordStreamJob):
    """Aggregates distinct valid reports and their affected users by hour, service and severity."""

    output_mode = "update"

    @property
    def counts(self) -> ChangeLog:
        """The sink for hourly aggregates."""
        return ChangeLog(
            self.spark,
            f"{self.target}/counts",
            "hour_start timestamp, service string, severity string, report_count long, "
            "affected_users long, max_error_rate double",
            keys=["hour_start", "service", "severity"],
        )

    def stream(self) -> DataFrame:
        required_columns = (
            "created_at",
            "service",
            "severity",
            "affected_users",
            "error_rate",
        )
        return (
            deduplicate_stream(self.records().filter(self.is_valid()), required_columns)
            .groupBy(
                utc_hour("created_at").alias("hour_start"),
                F.trim("service").alias("service"),
                "severity",
            )
            .agg(
                F.count("*").alias("report_count"),
                F.coalesce(F.sum("affected_users"), F.lit(0)).alias("affected_users"),
                F.max("error_rate").alias("max_error_rate"),
            )
        )

    def store(self, rows: DataFrame, micro_batch_id: int) -> None:
        self.counts.write(micro_batch_id, rows)

    def result(self) -> DataFrame:
        return self.counts.read()


class RejectRateAlertsJob(RecordStreamJob):
    """Flags 24-hour sliding windows where a source's row-rule reject rate exceeds the threshold.

    Counts are stored for every window, so an alert clears if late records lower the rate enough.
    """

    output_mode = "update"
    window, slide = "24 hours", "6 hours"
    min_records = 5
    max_reject_rate = 1 / 8

    @property
    def windows(self) -> ChangeLog:
        """The sink for counts per source and window."""
        return ChangeLog(
            self.spark,
            f"{self.target}/windows",
            "source_system string, window_start timestamp, total_records long, "
            "rejected_records long, reject_rate double, alerting boolean",
            keys=["source_system", "window_start"],
        )

    def stream(self) -> DataFrame:
        total_count = F.count("*")
        rejected_count = F.count_if(~self.is_valid())
        is_alerting = (total_count >= self.min_records) & (
            rejected_count / total_count > self.max_reject_rate
        )
        return (
            self.records()
            .groupBy("source_system", F.window("ingested_at", self.window, self.slide))
            .agg(
                total_count.alias("total_records"),
                rejected_count.alias("rejected_records"),
                (rejected_count / total_count).alias("reject_rate"),
                is_alerting.alias("alerting"),
            )
            .withColumn("window_start", F.col("window.start"))
        )

    def store(self, rows: DataFrame, micro_batch_id: int) -> None:
        self.windows.write(micro_batch_id, rows)

    def result(self) -> DataFrame:
        return self.windows.read().filter("alerting").drop("alerting")
