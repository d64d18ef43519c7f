"""Queries that train and apply models on the valid incidents in a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from emberlake.models.durations import estimate_durations
from emberlake.models.forecast import backtest_last_week
from emberlake.models.retrieval import draft_resolutions, find_similar_resolved
from emberlake.models.telemetry import cluster_signatures, score_outliers
from emberlake.models.topics import discover_topics
from emberlake.models.triage import suggest_category, suggest_severity, suggest_team
from emberlake.tables import InputTables


def _load_silver(spark: SparkSession, folder: str) -> DataFrame:
    return InputTables(spark, folder).enriched_incidents()


def severity_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident's actual severity and the severity predicted from its telemetry."""
    return suggest_severity(_load_silver(spark, folder))


def category_from_description(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident's actual category and the category predicted from its description."""
    return suggest_category(_load_silver(spark, folder))


def resolver_team_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident's actual and predicted resolver team."""
    return suggest_team(_load_silver(spark, folder))


def resolution_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the resolution time of every incident, including open ones."""
    return estimate_durations(_load_silver(spark, folder))


def incident_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual daily incident counts per service for the last week."""
    return backtest_last_week(_load_silver(spark, folder))


def telemetry_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster incidents into six failure signatures based on their telemetry."""
    return cluster_signatures(_load_silver(spark, folder))


def telemetry_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return a multivariate outlier score for each incident's telemetry measures."""
    return score_outliers(_load_silver(spark, folder))


def description_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each incident a topic based on its description."""
    return discover_topics(_load_silver(spark, folder))


def similar_resolved_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three similar resolved incidents for each open one, with their causes and fixes."""
    return find_similar_resolved(_load_silver(spark, folder))


def suggested_resolution_text(spark: SparkSession, folder: str) -> DataFrame:
    """Draft a resolution for each open incident, citing the resolved incidents it is based on."""
    silver = _load_silver(spark, folder)
    return draft_resolutions(silver, find_similar_resolved(silver))
