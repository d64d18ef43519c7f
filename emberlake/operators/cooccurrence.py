"""Co-occurrence counts for item pairs that share more than one basket."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.operators.joins import join_groups, tiled_join
from emberlake.scratch import materialize


def _suffix_columns(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in columns})


def find_cooccurring_pairs(
    df: DataFrame, item_col: str, basket_cols: Sequence[str]
) -> DataFrame:
    """Return the exact set of pairs ``item_a < item_b`` that share at least two baskets.

    ``shared`` counts their common baskets; ``baskets_a`` and ``baskets_b`` are each item's total.

    Candidate pairs are generated by prefix filtering. With baskets ordered by size, the first of
    two shared baskets cannot be either item's largest, so each item's largest basket is excluded
    from the self-join. This avoids exploding a very large basket into pairs. Excluded baskets are
    still counted exactly, using one lookup per candidate pair.
    """
    basket_items = materialize(
        df.select(
            F.col(item_col).alias("item"), F.struct(*basket_cols).alias("basket")
        ).distinct()
    )
    basket_sizes = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    multi_item_baskets = materialize(
        join_groups(basket_items, basket_sizes, ["basket"]).select(
            "item", F.struct("size", "basket").alias("place")
        )
    )
    largest_baskets = multi_item_baskets.groupBy("item").agg(
        F.max("place").alias("largest")
    )
    prefixes = join_groups(multi_item_baskets, largest_baskets, ["item"]).filter(
        F.col("place") < F.col("largest")
    )

    # Only the smaller of a pair's two excluded baskets can contain both items.
    should_probe_a = F.col("largest_b") <= F.col("largest_a")
    candidates = (
        tiled_join(
            _suffix_columns(prefixes, "a", "item", "largest"),
            _suffix_columns(prefixes, "b", "item", "largest"),
            ["place"],
            "item_a",
        )
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy(
            "item_a",
            "item_b",
            F.when(should_probe_a, F.col("item_a"))
            .otherwise(F.col("item_b"))
            .alias("item"),
            F.least("largest_a", "largest_b").alias("place"),
        )
        .agg(F.count("*").alias("meetings"))
    )
    pairs = (
        join_groups(
            candidates,
            multi_item_baskets.withColumn("withheld", F.lit(1)),
            ["item", "place"],
            "left",
        )
        .withColumn("shared", F.col("meetings") + F.coalesce("withheld", F.lit(0)))
        .filter(F.col("shared") > 1)
        .select("item_a", "item_b", "shared")
    )
    basket_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    for side in ("a", "b"):
        pairs = join_groups(
            pairs,
            _suffix_columns(basket_counts, side, "item", "baskets"),
            [f"item_{side}"],
        )
    return pairs
