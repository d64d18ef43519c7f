"""Input table readers for the predefined corpus queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hand-labeled document's ``domain``: toxic, else clean or noisy by quality."""
    domain = (
        F.when(F.col("toxic") == 1, "toxic")
        .when(F.col("quality") == 1, "clean")
        .when(F.col("quality") == 0, "noisy")
    )
    return read_table(spark, data_dir, "labels").select(
        "doc_id", domain.alias("domain")
    )
