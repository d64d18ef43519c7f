"""Subtotals of additive measures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.rows import lookup


def compute_subtotals(
    df: DataFrame, levels: Mapping[str, Sequence[str]], level_col: str
) -> DataFrame:
    """Sum all non-key columns of an aggregated table at each of the named ``levels``.

    ``level_col`` holds the level name, which distinguishes a subtotal from a group with a null key.
    Unlike ``rollup``, a grand total level (no keys) returns one row of zeros for empty input.
    """
    keys = list(dict.fromkeys(key for level in levels.values() for key in level))
    measures = [column for column in df.columns if column not in keys]

    def grouping_id(level: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level
        )

    level_names = {grouping_id(level): label for label, level in levels.items()}
    placeholder_row = df.sparkSession.range(0, 1, 1, 1).select(
        F.lit(False).alias("_is_data")
    )
    return (
        df.withColumn("_is_data", F.lit(True))
        .unionByName(placeholder_row, allowMissingColumns=True)
        .groupingSets([list(level) for level in levels.values()], *keys)
        .agg(
            F.grouping_id().cast("int").alias("_level"),
            F.bool_or("_is_data").alias("_has_data"),
            *[
                F.coalesce(F.sum(measure), F.lit(0)).alias(measure)
                for measure in measures
            ],
        )
        .filter(F.col("_has_data") | (F.col("_level") == grouping_id([])))
        .select(lookup("_level", level_names).alias(level_col), *keys, *measures)
    )
