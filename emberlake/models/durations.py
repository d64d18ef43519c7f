"""Predict incident resolution time."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.incidents import KEY
from emberlake.models.features import MEASURES, category_terms, scaled_measures
from emberlake.models.holdout import (
    impute_training_means,
    is_training_row,
    with_data_split,
)
from emberlake.operators.joins import join_counted

CONTEXT_COLUMNS = ("region", "severity", "category", "environment", "source_system")
CONTEXT_BUCKETS = 251

# Prior weight, in incidents, for shrinking each service's mean towards the global mean.
SMOOTHING_INCIDENTS = 20


def _with_service_effect(examples: DataFrame, global_mean: float) -> DataFrame:
    """Target-encode each service as its smoothed offset from the mean; 0 without training rows."""
    residual_sum = F.sum(F.col("label") - global_mean).alias("excess")
    service_stats = examples.withColumn(
        "label", F.when(is_training_row("label"), F.col("label"))
    )
    service_stats = service_stats.groupBy("service").agg(
        residual_sum, F.count("label").alias("taught"), F.count("*").alias("incidents")
    )
    smoothed_effect = F.coalesce("excess", F.lit(0.0)) / (
        F.col("taught") + SMOOTHING_INCIDENTS
    )
    joined_df = join_counted(
        examples, service_stats, ["service"], "incidents", "inner", KEY
    )
    return joined_df.withColumn("service_effect", smoothed_effect)


def estimate_durations(silver: DataFrame) -> DataFrame:
    """Return each incident's ``data_split``, actual duration (if any) and ``predicted_minutes``.

    Fits a ridge regression on ln(1 + minutes), solving the normal equations in one pass.
    Predictions are clipped to the range of the training durations.
    """
    examples = with_data_split(
        silver.withColumns(scaled_measures()).select(
            KEY,
            "created_date",
            *MEASURES,
            category_terms(CONTEXT_COLUMNS).alias("context_terms"),
            "service",
            F.col("incident_duration_minutes").alias("duration_minutes"),
            F.log1p("incident_duration_minutes").alias("label"),
        )
    )
    examples = impute_training_means(examples, MEASURES, "label")
    label_stats = examples.filter(is_training_row("label")).agg(
        F.min("label"), F.avg("label"), F.max("label")
    )
    min_label, mean_label, max_label = label_stats.first()
    prediction = F.lit(min_label).cast("double")
    if min_label != max_label:
        stages = [
            HashingTF(
                inputCol="context_terms",
                outputCol="context",
                numFeatures=CONTEXT_BUCKETS,
            ),
            VectorAssembler(
                inputCols=["context", "service_effect", *MEASURES], outputCol="features"
            ),
            LinearRegression(solver="normal", regParam=0.05),
        ]
        examples = _with_service_effect(examples, mean_label)
        examples = (
            Pipeline(stages=stages)
            .fit(examples.filter(is_training_row("label")))
            .transform(examples)
        )
        prediction = F.least(F.greatest("prediction", prediction), F.lit(max_label))
    return examples.select(
        KEY,
        "data_split",
        "duration_minutes",
        F.expm1(prediction).alias("predicted_minutes"),
    )
