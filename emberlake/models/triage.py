"""Severity, category and resolver team classifiers for enriched incidents.

Each returns one row per incident with its ``data_split``, actual label and prediction.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.text import distinct_words
from emberlake.incidents import KEY
from emberlake.models.features import MEASURES, category_terms, scaled_measures
from emberlake.models.holdout import (
    impute_training_means,
    is_training_row,
    with_data_split,
)
from emberlake.models.naive_bayes import predict_labels
from emberlake.operators.partitions import ensure_parallelism
from emberlake.sources.control import collect_control_rows

ROUTING_COLUMNS = ("service", "category", "severity", "environment")


def _fit_classifier_expression(training: DataFrame) -> Column:
    """Fit a classifier on the measures and return an expression that predicts the ``label`` index.

    Spark's built-in scoring fails to serialise a binary model in a session with observed metrics.
    """
    vectors = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(
        training
    )
    model = LogisticRegression(family="multinomial", maxIter=15, regParam=1e-3).fit(
        vectors
    )
    class_params = zip(
        model.coefficientMatrix.toArray().tolist(), model.interceptVector, strict=True
    )
    scores = [
        sum(F.col(name) * weight for name, weight in zip(MEASURES, weights))
        + float(intercept)
        for weights, intercept in class_params
    ]
    return F.array_position(F.array(*scores), F.greatest(*scores)).cast("int") - 1


def _classify_terms(
    silver: DataFrame, terms: Column, label_col: str, prediction_col: str
) -> DataFrame:
    examples = with_data_split(
        silver.select(KEY, "created_date", label_col, terms.alias("terms"))
    )
    labelled = examples.withColumn(
        "label", F.when(is_training_row(label_col), F.col(label_col))
    )
    predictions = predict_labels(labelled, KEY)
    return predictions.select(
        KEY, "data_split", label_col, F.col("prediction").alias(prediction_col)
    )


def suggest_severity(silver: DataFrame) -> DataFrame:
    """Predict severity from the six measures alone, using multinomial logistic regression."""
    scaled = silver.withColumns(scaled_measures())
    examples = with_data_split(
        scaled.select(KEY, "created_date", "severity", *MEASURES)
    )
    examples = impute_training_means(examples, MEASURES, "severity")
    training = examples.filter(is_training_row("severity"))
    severities = collect_control_rows(
        training.select("severity").distinct(), "severities"
    )
    labels = F.lit(sorted(row[0] for row in severities)).cast("array<string>")
    predicted_index = F.lit(0)
    if len(severities) > 1:
        label_index = F.array_position(labels, F.col("severity")) - 1.0
        predicted_index = _fit_classifier_expression(
            training.withColumn("label", label_index)
        )
    prediction = F.get(labels, predicted_index).alias("predicted_severity")
    return examples.select(KEY, "data_split", "severity", prediction)


def suggest_category(silver: DataFrame) -> DataFrame:
    """Predict the category from the words in the full description."""
    words = distinct_words("description")
    return _classify_terms(
        ensure_parallelism(silver, KEY), words, "category", "predicted_category"
    )


def suggest_team(silver: DataFrame) -> DataFrame:
    """Predict the resolver team from the features available when an incident is opened."""
    terms = category_terms(ROUTING_COLUMNS)
    return _classify_terms(silver, terms, "resolver_team", "predicted_team")
