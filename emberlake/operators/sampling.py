"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.operators.joins import join_groups
from emberlake.operators.ranking import top_k


def hashed_uniform(*columns: Column | str) -> Column:
    """Return a deterministic pseudorandom number in (0, 1), derived by hashing ``columns``."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum without replacement, or all rows if it has fewer.

    Adds ``sample_no`` and ``stratum_size``. Every row, including each duplicate, is equally likely
    to be selected, and the result does not depend on row order or partitioning.

    Each row gets an exponentially distributed arrival time derived from its content hash, and the
    earliest rows are selected. Duplicates are counted rather than numbered: among c copies, the
    i-th follows the previous one after an exponential interarrival time with rate c - i + 1. Only
    the first ``sample_size`` copies are generated, since later ones can never be selected.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    stratum_sizes = row_counts.groupBy(*strata).agg(
        F.sum("_copies").alias("stratum_size")
    )

    def add_interarrival_time(acc: Column, copy_number: Column) -> Column:
        return acc - F.log(hashed_uniform("_content", copy_number)) / (
            F.col("_copies") - copy_number + 1
        )

    arrivals = (
        row_counts.withColumn("_content", F.xxhash64(F.lit(seed), *df.columns))
        .withColumn(
            "_copy",
            F.explode(F.sequence(F.lit(1), F.least("_copies", F.lit(sample_size)))),
        )
        .withColumn(
            "_arrival",
            F.aggregate(
                F.sequence(F.lit(1), "_copy"), F.lit(0.0), add_interarrival_time
            ),
        )
    )
    sampled = top_k(
        arrivals, strata, ["_arrival", *df.columns], sample_size, "sample_no"
    )
    return join_groups(sampled.select(*df.columns, "sample_no"), stratum_sizes, strata)
