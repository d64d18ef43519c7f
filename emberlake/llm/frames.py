"""DataFrame utilities shared by the corpus operators."""

import gc
import pickle
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.texts import SLICE_BYTES, split_batches
from emberlake.operators.joins import prepare_lookup

_SALT_COLUMN = "_salt"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as that value.

    A plain broadcast would pickle the value's classes by reference only.
    """

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size without requiring this package on the executors."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def trigger_spark_cleanup(spark: SparkSession) -> None:
    """Release the shuffle files, broadcasts and plans of steps that have been materialized.

    Spark only cleans these up after a garbage collection, which it triggers every 30 minutes by
    default.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    spark.sparkContext._jvm.System.gc()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids since results are reported by id."""
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.filter(F.col("doc_id").isNotNull())


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already has a size configured.

    Spark's default-sized text batches are held in several off-heap copies. The setting is not
    restored afterwards because results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to record batches containing a bounded amount of ``text``."""
    use_small_batches(df.sparkSession)
    return df.mapInArrow(lambda batches: map(func, split_batches(batches)), schema)


def _filter_by_id(documents: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    lookup = prepare_lookup(
        doc_ids.select(F.col("doc_id").alias("listed_id")).distinct()
    )
    return documents.join(lookup, F.col("doc_id") == lookup["listed_id"], how)


def semi_join_documents(documents: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return rows whose ``doc_id`` is in ``doc_ids``, broadcasting the ids if there are few."""
    return _filter_by_id(documents, doc_ids, "left_semi")


def anti_join_documents(documents: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows that :func:`semi_join_documents` excludes."""
    return _filter_by_id(documents, doc_ids, "left_anti")


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a lookup table with few rows per key.

    Each key's rows are spread across salt buckets by hashing the ``salt_by`` column. Lookup rows
    are replicated only to the buckets that contain their key.
    """
    salted = df.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df)))
    )
    replicated = salted.select(join_key, _SALT_COLUMN).distinct().join(lookup, join_key)
    return salted.join(replicated, [join_key, _SALT_COLUMN], how).drop(_SALT_COLUMN)
