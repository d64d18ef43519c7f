"""Approximate distinct incident counts per source, without rescanning earlier batches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.incidents import KEY

# 2**14 buckets: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14
_SKETCH_SCHEMA = (
    "batch_no int, batch_id string, source_system string, record_count long, ids binary"
)


class IncidentSketches:
    """A table with one HyperLogLog sketch of incident ids for each batch and source."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def add(self, batch_df: DataFrame) -> None:
        """Append sketches for complete batches. Rows must have ``batch_no`` and ``batch_id``."""
        sketches_df = (
            batch_df.filter(F.isnotnull(KEY))
            .groupBy("batch_no", "batch_id", "source_system")
            .agg(
                F.count("*").alias("record_count"),
                F.hll_sketch_agg(F.xxhash64(KEY), SKETCH_PRECISION).alias("ids"),
            )
        )
        sketches_df.write.mode("append").parquet(self.path)

    def estimates(self) -> DataFrame:
        """Estimate per-batch and cumulative distinct ids by source, deduplicating batch retries."""
        cumulative_window = (
            Window.partitionBy("source_system")
            .orderBy("batch_no")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        cumulative_sketch = F.hll_union_agg("ids").over(cumulative_window)
        return (
            self.spark.read.schema(_SKETCH_SCHEMA)
            .parquet(self.path)
            .dropDuplicates(["batch_no", "source_system"])
            .select(
                "batch_id",
                "source_system",
                "record_count",
                F.hll_sketch_estimate("ids").alias("approx_batch_incidents"),
                F.hll_sketch_estimate(cumulative_sketch).alias(
                    "approx_incidents_so_far"
                ),
            )
        )
