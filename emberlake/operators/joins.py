"""Equi-joins with size-checked broadcasts and salting for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.operators.partitions import is_auto_broadcastable, spread
from emberlake.scratch import materialize, materialize_with_metric

MAX_BROADCAST_BYTES = 256 * 1024 * 1024
HOT_KEY_ROWS = 100_000
SALT_BUCKET = "_tile"
ROWS_PER_SALT_BUCKET = 256
_HASH_ENTRY_BYTES = 96
_FILTER_WORD_BYTES = 128
_KEYS_PER_FILTER_WORD = 4
_BLOOM_FILTER_KEY_TYPES = {"string", "binary", "int", "bigint", "date", "timestamp"}


def estimate_broadcast_row_bytes(columns: Sequence[str]) -> Column:
    """Conservatively estimate the per-row size of ``columns`` in a broadcast hash table."""
    concatenated = F.concat_ws("", *[F.col(name).cast("string") for name in columns])
    return F.octet_length(concatenated) + 16 * len(columns) + _HASH_ENTRY_BYTES


def broadcast_if_fits(table: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the broadcast limit.

    ``size_bytes`` is the sum of :func:`estimate_broadcast_row_bytes` over the table.
    """
    return F.broadcast(table) if size_bytes <= MAX_BROADCAST_BYTES else table


def _materialize_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_metric(
        table, F.coalesce(F.sum(estimate_broadcast_row_bytes(table.columns)), F.lit(0))
    )


def prepare_lookup(table: DataFrame) -> DataFrame:
    """Materialize and measure the smaller side of a join before the join is planned.

    Adaptive query execution (AQE) only learns the size of one side once the other is already being
    shuffled. Measuring up front lets a small enough table be broadcast, so the other side is never
    shuffled. Larger tables fall back to a shuffle join.
    """
    return (
        table
        if is_auto_broadcastable(table)
        else broadcast_if_fits(*_materialize_with_size(table))
    )


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to per-group aggregates using null-safe key equality.

    The null-safe comparison also affects the plan. A plain join would share a stage with the
    aggregation that produced ``groups``, where AQE can neither measure that side nor split skewed
    partitions. Here each side gets its own shuffle, so ``groups`` is broadcast only if it is small
    at runtime, and otherwise skewed partitions of ``rows`` are split.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return rows.join(groups.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _find_skewed_keys(
    counts: DataFrame, keys: Sequence[str], count: str, tile_rows: int
) -> DataFrame:
    """Return keys with more than ``tile_rows`` rows, with their salt bucket count in ``_tiles``."""
    num_buckets = F.ceil(F.col(count) / tile_rows).alias("_tiles")
    return prepare_lookup(
        counts.filter(F.col(count) > tile_rows).select(*keys, num_buckets)
    )


def _salt(
    left: DataFrame,
    right: DataFrame,
    skewed_keys: DataFrame,
    keys: Sequence[str],
    salt: Column,
) -> tuple[DataFrame, DataFrame]:
    num_buckets = F.coalesce("_tiles", F.lit(1))

    def add_salt_bucket(df: DataFrame, bucket: Column) -> DataFrame:
        return (
            join_groups(df, skewed_keys, keys, "left")
            .withColumn(SALT_BUCKET, bucket)
            .drop("_tiles")
        )

    salted = add_salt_bucket(
        left.withColumn(SALT_BUCKET, salt), F.pmod(SALT_BUCKET, num_buckets)
    )
    return salted, add_salt_bucket(
        right, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )


def join_counted(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    count: str,
    how: str,
    row_id: str | None = None,
) -> DataFrame:
    """Run a skew-aware :func:`join_groups`, using the group sizes in the ``count`` column.

    ``groups`` is measured and broadcast if it fits. Otherwise the skewed keys, of which there can
    only be a few, are salted by ``row_id``, whether or not AQE would split them. Rows without an
    id may be exact duplicates, so they are salted by partition id, which is stable across retries.
    """
    if is_auto_broadcastable(groups):
        return join_groups(rows, groups, keys, how)
    groups, size_bytes = _materialize_with_size(groups)
    if size_bytes <= MAX_BROADCAST_BYTES:
        return join_groups(rows, F.broadcast(groups), keys, how)
    skewed_keys = _find_skewed_keys(groups, keys, count, HOT_KEY_ROWS)
    if how == "left_anti":
        return join_groups(join_groups(rows, skewed_keys, keys, how), groups, keys, how)
    salt = F.xxhash64(row_id) if row_id else F.spark_partition_id()
    salted, replicated = _salt(rows, groups, skewed_keys, keys, salt)
    return join_groups(salted, replicated, [*keys, SALT_BUCKET], how).drop(SALT_BUCKET)


def salt_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_BUCKET`` to both sides to distribute skewed keys across tasks.

    A skewed key's left rows are salted by ``left_id`` into buckets of about ``tile_rows`` rows, and
    its right rows are replicated to every bucket. Each matching pair occurs in exactly one bucket.
    """
    counts = left.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return _salt(
        left,
        right,
        _find_skewed_keys(counts, keys, "_rows", tile_rows),
        keys,
        F.xxhash64(left_id),
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    tile_rows: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run a salted many-to-many inner join that distributes high-fan-out keys across tasks.

    AQE cannot detect this skew, because such keys produce many matches from few input bytes.
    """
    salted, replicated = salt_skewed_keys(left, right, keys, left_id, tile_rows)
    return (
        spread(salted, *keys, SALT_BUCKET)
        .join(replicated, [*keys, SALT_BUCKET])
        .drop(SALT_BUCKET)
    )


def partial_broadcast_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    row_id: str,
    tile_rows: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run an inner join for ``rows`` dominated by a few keys, such as common words in text.

    The rows of ``table`` for the most frequent keys are broadcast, up to a size budget. Only the
    remaining keys are shuffled, using :func:`tiled_join`.
    """
    budget_bytes = MAX_BROADCAST_BYTES // 2
    table, size_bytes = _materialize_with_size(table)
    if size_bytes <= budget_bytes:
        return rows.join(F.broadcast(table), key)
    frequency_levels = rows.groupBy(key).agg(
        F.floor(F.log2(F.count("*"))).alias("_level")
    )
    matched_lookup = materialize(table.join(frequency_levels, key))
    level_sizes = (
        matched_lookup.groupBy("_level")
        .agg(F.sum(estimate_broadcast_row_bytes(table.columns)))
        .collect()
    )
    broadcast_levels = [
        cutoff
        for cutoff, _ in level_sizes
        if sum(size for level, size in level_sizes if level >= cutoff) <= budget_bytes
    ]
    is_common = F.col("_level").isin(broadcast_levels)
    common_lookup, rare_lookup = (
        matched_lookup.filter(condition).drop("_level")
        for condition in (is_common, ~is_common)
    )
    remaining_rows = rows.join(F.broadcast(common_lookup.select(key)), key, "left_anti")
    shuffle_joined = tiled_join(remaining_rows, rare_lookup, [key], row_id, tile_rows)
    return rows.join(F.broadcast(common_lookup), key).unionByName(shuffle_joined)


def _build_bloom_filter(keys_df: DataFrame, words: int) -> tuple[DataFrame, Column]:
    """Return a Bloom filter of at most ``words`` longs and a join condition testing membership.

    Every key in ``keys_df`` satisfies the condition.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    bitmask = F.lit(0)
    for shift in (0, 6, 12):
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(words))
    table = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    return F.broadcast(table), (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, size_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``keys_df`` and definite non-matches, without a shuffle.

    The join key is all columns of ``keys_df``, and ``size_bytes`` is the sum of their
    :func:`estimate_broadcast_row_bytes`. If no broadcastable Bloom filter can be built, every row
    is returned as a possible match.
    """
    words = (
        min(size_bytes // _KEYS_PER_FILTER_WORD, MAX_BROADCAST_BYTES)
        // _FILTER_WORD_BYTES
    )
    is_hash_compatible = rows.select(*keys_df.columns).dtypes == keys_df.dtypes and all(
        dtype in _BLOOM_FILTER_KEY_TYPES for _, dtype in keys_df.dtypes
    )
    if MAX_BROADCAST_BYTES < _FILTER_WORD_BYTES or not is_hash_compatible:
        return rows, rows.limit(0)
    bloom_filter, might_contain = _build_bloom_filter(keys_df, max(words, 1))
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, size_bytes: int, how: str
) -> DataFrame:
    """Filter rows with a ``left_semi`` or ``left_anti`` join on all columns of ``keys_df``.

    ``keys_df`` is broadcast if its size, ``size_bytes``, is within the limit. Otherwise only the
    possible matches from :func:`split_by_bloom_filter` are shuffled for the exact join.
    """
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(keys_df), keys_df.columns, how).select(
            *rows.columns
        )
    candidates, non_matches = split_by_bloom_filter(rows, keys_df, size_bytes)
    filtered = candidates.join(keys_df, keys_df.columns, how).select(*rows.columns)
    return non_matches.union(filtered) if how == "left_anti" else filtered
