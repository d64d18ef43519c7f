"""Time-based train/test split, so models are evaluated on future data as they are in production."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.scratch import materialize_with_metric

DAYS_PER_TEST_DAY = 5


def with_data_split(examples: DataFrame) -> DataFrame:
    """Materialize examples and add ``data_split``: test for the latest 20% of days, else train."""
    day = F.unix_date("created_date")
    materialized, days = materialize_with_metric(examples, F.collect_set(day))
    first_test_day = (
        sorted(days)[-math.ceil(len(days) / DAYS_PER_TEST_DAY)] if days else 0
    )
    return materialized.withColumn(
        "data_split", F.when(day >= first_test_day, "test").otherwise("train")
    )


def is_training_row(label_col: str) -> Column:
    """Return a predicate for rows in the train split with a non-null ``label_col``."""
    return (F.col("data_split") == "train") & F.isnotnull(label_col)


def impute_training_means(
    examples: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Fill nulls in numeric ``columns`` with their means over the labelled training rows."""
    means = [F.coalesce(F.avg(name), F.lit(0.0)).alias(name) for name in columns]
    return examples.fillna(
        examples.filter(is_training_row(label_col)).agg(*means).first().asDict()
    )
