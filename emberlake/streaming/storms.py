"""Detect storms: bursts of incidents in one service, sessionized with a 15-minute inactivity gap.

Spark's session windows would shuffle all of a service's records to one task and evict a session
once the watermark passed it. Instead, state is kept per service and time bucket (the ``cell``
column), with buckets as wide as the gap. A micro-batch updates only the buckets that its records
fall in, however late they are, and adjacent buckets are merged into sessions at read time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.times import time_bucket
from emberlake.incidents import KEY, priority
from emberlake.operators.joins import join_counted
from emberlake.operators.sessions import SESSION, assign_session_ids
from emberlake.scratch import materialize
from emberlake.streaming.records import RecordStreamJob, deduplicate_stream
from emberlake.streaming.stores import ChangeLog

_SPAN_COLUMNS = ("first_created_at", "last_created_at")
_BUCKET_KEYS = ("service", "cell")


class IncidentStormsJob(RecordStreamJob):
    """Buckets valid records and reports sessions with ``min_incidents`` or more distinct incidents."""

    output_mode = "update"
    gap = timedelta(minutes=15)
    min_incidents = 3

    @property
    def cells(self) -> ChangeLog:
        """The sink for bucket totals, plus a row with a null ``cell`` per multi-bucket incident."""
        return ChangeLog(
            self.spark,
            f"{self.target}/cells",
            f"service string, cell long, {KEY} string, first_created_at timestamp, "
            "last_created_at timestamp, incidents long, priority int, seen_in array<long>",
            keys=[*_BUCKET_KEYS, KEY],
        )

    def stream(self) -> DataFrame:
        valid_df = self.records().filter(self.is_valid() & F.isnotnull("service"))
        bucketed_df = valid_df.withColumns(
            {"service": F.trim("service"), "cell": time_bucket("created_at", self.gap)}
        )
        events_df = bucketed_df.select(
            *_BUCKET_KEYS, "created_at", priority().alias("priority")
        )
        is_bucket_row = F.col("of_cell")
        incident_buckets_df = (
            deduplicate_stream(bucketed_df.select(*_BUCKET_KEYS, KEY))
            .withColumn("of_cell", F.explode(F.lit([True, False])))
            .select(
                "service",
                F.when(is_bucket_row, F.col("cell")).alias("cell"),
                F.when(is_bucket_row, 1).alias("incidents"),
                F.when(~is_bucket_row, F.col(KEY)).alias(KEY),
                F.when(~is_bucket_row, F.col("cell")).alias("seen_in"),
            )
        )
        return (
            events_df.unionByName(incident_buckets_df, allowMissingColumns=True)
            .groupBy(*_BUCKET_KEYS, KEY)
            .agg(
                F.min("created_at").alias("first_created_at"),
                F.max("created_at").alias("last_created_at"),
                F.count("incidents").alias("incidents"),
                F.min("priority").alias("priority"),
                F.collect_list("seen_in").alias("seen_in"),
            )
        )

    def store(self, rows: DataFrame, micro_batch_id: int) -> None:
        self.cells.write(
            micro_batch_id, rows.filter(F.isnotnull("cell") | (F.size("seen_in") > 1))
        )

    def result(self) -> DataFrame:
        stored_df = self.cells.read()
        bucket_totals_df = stored_df.filter(F.isnotnull("cell")).drop(KEY, "seen_in")
        sessionized_df = materialize(
            assign_session_ids(bucket_totals_df, ["service"], *_SPAN_COLUMNS, self.gap)
        )
        incident_buckets_df = stored_df.select(
            "service", KEY, F.explode("seen_in").alias("cell")
        )
        overcount_corrections_df = (
            join_counted(
                incident_buckets_df,
                sessionized_df,
                _BUCKET_KEYS,
                "incidents",
                "inner",
                KEY,
            )
            .groupBy("service", SESSION, KEY)
            .agg((1 - F.count("*")).alias("incidents"))
        )
        return (
            sessionized_df.unionByName(
                overcount_corrections_df, allowMissingColumns=True
            )
            .groupBy("service", SESSION)
            .agg(
                F.min("first_created_at").alias("first_created_at"),
                F.max("last_created_at").alias("last_created_at"),
                F.sum("incidents").alias("incident_count"),
                F.min("priority").alias("worst_priority"),
            )
            .filter(F.col("incident_count") >= self.min_incidents)
            .drop(SESSION)
        )
