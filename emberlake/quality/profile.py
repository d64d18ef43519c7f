"""Single-pass column profiling to help define validation rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from emberlake.functions.numbers import finite_or_null
from emberlake.operators.partitions import task_group

QUANTILES = {"approx_p01": 0.01, "approx_p50": 0.5, "approx_p99": 0.99}

# 2**14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14
# A KLL sketch of this size has a rank error of about 0.03%.
QUANTILE_SKETCH_SIZE = 8_192


def _build_column_sketches(field: StructField) -> Column:
    value = F.col(field.name)
    kll_sketch = F.lit(None).cast("binary")
    if isinstance(field.dataType, NumericType):
        kll_sketch = F.kll_sketch_agg_double(
            finite_or_null(value), QUANTILE_SKETCH_SIZE
        )
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("rows"),
        F.count(value).alias("filled"),
        F.hll_sketch_agg(hashed, SKETCH_PRECISION).alias("values"),
        kll_sketch.alias("numbers"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact null count and approximate distinct count and quantiles.

    Quantiles cover finite numeric values only. Each task keeps one small sketch per metric, so only
    sketches are shuffled. They are merged in two stages: within task groups, then per column.
    """
    sketches = F.array(
        *[_build_column_sketches(field) for field in df.schema.fields]
    ).alias("sketches")
    # A global aggregate returns a row even for empty input, so every column gets a profile.
    partial_aggs = df.groupBy(task_group()).agg(sketches).select("sketches")
    partial_aggs = partial_aggs.union(df.filter(F.lit(False)).agg(sketches))

    kll_sketch = F.kll_merge_agg_double("numbers", QUANTILE_SKETCH_SIZE)
    has_values = F.kll_sketch_get_n_double(kll_sketch) > 0
    quantiles = [
        F.when(
            has_values, F.kll_sketch_get_quantile_double(kll_sketch, F.lit(rank))
        ).alias(name)
        for name, rank in QUANTILES.items()
    ]
    return (
        partial_aggs.select(F.inline("sketches"))
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - F.sum("filled")).alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg("values")).alias("approx_distinct"),
            *quantiles,
        )
    )
