"""Replay stored data through a streaming job to see what it would have produced.

The input is split across two runs. The job stops after the first, and a new instance resumes from
the checkpoint, as it would between scheduled runs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.scratch import scratch_folder
from emberlake.sources.deliveries import Delivery
from emberlake.sources.storage import Folder
from emberlake.streaming.inbox import Inbox
from emberlake.streaming.job import StreamJob

# Builds a job from a Spark session, a source path and a target path.
JobFactory = Callable[[SparkSession, str, str], StreamJob]


def write_partitioned_parquet(df: DataFrame, partition_column: str) -> Folder:
    """Write Parquet partitioned by ``partition_column`` and return its scratch directory."""
    path = scratch_folder(df.sparkSession, "outbox")
    df.write.partitionBy(partition_column).parquet(path)
    return Folder(df.sparkSession, path)


def replay_records(df: DataFrame, job_factory: JobFactory) -> DataFrame:
    """Stream all records through a job, split randomly across two runs to simulate late data."""
    spark = df.sparkSession
    staging_dir = write_partitioned_parquet(
        df.withColumn("wave", (F.rand(seed=0) * 2).cast("int")), "wave"
    )
    source = Folder(spark, scratch_folder(spark, "source"))
    target = scratch_folder(spark, "stream")
    for run_index in range(2):
        source.move_in(staging_dir.make(f"wave={run_index}"), str(run_index))
        job = job_factory(spark, source.path_of("*"), target)
        job.catch_up()
    return job.result()


def replay_deliveries(
    spark: SparkSession,
    staging_dir: Folder,
    deliveries: Sequence[Delivery],
    job_factory: JobFactory,
) -> DataFrame:
    """Replay staged ``delivery_id=<id>`` partitions through a job's inbox in the given order."""
    source = scratch_folder(spark, "inbox")
    target = scratch_folder(spark, "stream")
    inbox = Inbox(spark, source)
    midpoint = len(deliveries) // 2
    for run_deliveries in (deliveries[:midpoint], deliveries[midpoint:]):
        for delivery in run_deliveries:
            inbox.receive(
                delivery.batch_id,
                staging_dir.make(f"delivery_id={delivery.delivery_id}"),
            )
        job = job_factory(spark, source, target)
        job.catch_up()
    return job.result()
