"""Split a corpus into shards stratified by source.

Rows are ranked within each source by a seeded hash. Dividing a row's rank by its source's row count
gives a fraction between 0 and 1, and sorting by that fraction interleaves the sources
proportionally. Any contiguous range of the result, including every shard and shard prefix,
therefore matches the corpus's source distribution.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.operators.joins import join_counted
from emberlake.operators.running import add_running_totals
from emberlake.scratch import materialize_with_metric


def _interleave(keys_df: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Return the interleaved ``position`` of each distinct ``key``, and the total row count.

    Both rankings use balanced range partitions, so no task sorts an entire source.
    """
    source_sizes, total_rows = materialize_with_metric(
        keys_df.groupBy("key.source").agg(F.count("*").alias("size")), F.sum("size")
    )
    hashed_df = (
        keys_df.groupBy("key")
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {"source": F.col("key.source"), "draw": F.xxhash64(F.lit(seed), "key")}
        )
    )
    copies = F.col("copies")
    ranked_df = add_running_totals(
        hashed_df, ["source"], ["draw", "key"], {"rank": (F.sum, copies)}
    )
    fractions_df = join_counted(
        ranked_df, source_sizes, ["source"], "size", "inner", "draw"
    ).select(
        "key",
        "copies",
        "draw",
        ((F.col("rank") - copies / 2) / F.col("size")).alias("fraction"),
    )
    ordered_df = add_running_totals(
        fractions_df, [], ["fraction", "draw", "key"], {"reached": (F.sum, copies)}
    )
    return (
        ordered_df.select("key", (F.col("reached") - copies).alias("position")),
        total_rows or 0,
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    source_col: str = "source",
    id_cols: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard row counts differ by at most one. The ordering depends only on ``source_col``, ``id_cols``
    and ``seed``. Only the key columns are sorted; the others, of any size, are shuffled once.

    All rows and columns are preserved, except that existing ``shard`` and ``slot`` columns are
    overwritten. Null sources and ids are treated as ordinary values. Rows with the same source and
    ids get consecutive positions. With fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    key = F.struct(F.col(source_col).alias("source"), F.struct(*id_cols).alias("id"))
    keyed_df = df.select(key.alias("key"), F.struct("*").alias("row"))
    positions_df, total_rows = _interleave(keyed_df.select("key"), seed)

    duplicate_index = F.row_number().over(Window.partitionBy("key").orderBy("key")) - 1
    total_rows = F.lit(max(total_rows, 1)).cast("long")
    shard = F.call_function("div", F.col("position") * num_shards, total_rows)
    shard_start = F.call_function(
        "div", shard * total_rows + (num_shards - 1), F.lit(num_shards)
    )
    sharded_row = (
        F.col("row")
        .withField("shard", shard.cast("int"))
        .withField("slot", F.col("position") - shard_start)
    )
    return (
        positions_df.join(keyed_df, "key")
        .withColumn("position", F.col("position") + duplicate_index)
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
