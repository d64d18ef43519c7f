"""Similarity search over resolved incidents, used to suggest resolutions for open ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.text import normalize_text, is_blank
from emberlake.incidents import KEY, OPEN, RESOLVED, cause
from emberlake.operators.joins import join_groups
from emberlake.operators.neighbours import find_nearest_texts
from emberlake.operators.ranking import first_per_group


def find_similar_resolved(silver: DataFrame, k: int = 3) -> DataFrame:
    """Return each open incident's top ``k`` resolved matches in its service, with resolutions."""
    incidents = silver.filter(
        F.isnotnull("service") & F.col("status").isin(OPEN, RESOLVED)
    )
    matches = find_nearest_texts(
        incidents.withColumn("is_open", F.col("status") == OPEN),
        ["service"],
        text="description",
        identity=KEY,
        is_question="is_open",
        count=k,
    )
    resolutions = incidents.filter(F.col("status") == RESOLVED).select(
        F.col(KEY).alias("match"), "root_cause", "resolution"
    )
    return join_groups(matches, resolutions, ["match"]).select(
        F.col("question").alias(KEY),
        "match_rank",
        F.col("match").alias("match_incident_id"),
        "similarity",
        "root_cause",
        "resolution",
    )


def draft_resolutions(silver: DataFrame, matches: DataFrame) -> DataFrame:
    """Draft a ``suggestion`` for each open incident from its :func:`find_similar_resolved` matches.

    The resolution is chosen by similarity-weighted vote. The draft is purely extractive: it quotes
    that resolution and cites its source incidents so that it can be verified.
    """
    best_match = F.min(
        F.struct(
            -F.col("similarity"),
            "match_incident_id",
            "resolution",
            cause().alias("cause"),
        )
    )
    candidates = (
        matches.filter(~is_blank("resolution"))
        .groupBy(KEY, normalize_text("resolution").alias("fix"))
        .agg(
            F.round(F.sum("similarity"), 9).alias("votes"),
            F.trim(best_match["resolution"]).alias("suggested_resolution"),
            best_match["cause"].alias("likely_root_cause"),
            F.array_join(F.sort_array(F.collect_list("match_incident_id")), ",").alias(
                "based_on"
            ),
            F.max("similarity").alias("best_similarity"),
        )
    )
    top_resolutions = first_per_group(candidates, [KEY], [F.desc("votes"), "fix"]).drop(
        "votes", "fix"
    )
    draft = F.concat_ws(
        " ",
        F.concat(F.lit("Likely cause: "), "likely_root_cause", F.lit(".")),
        F.format_string("What resolved %s: %s.", "based_on", "suggested_resolution"),
    )
    fallback_message = F.lit(
        "No similar resolved incident of this service has a recorded fix."
    )
    return (
        silver.filter(F.col("status") == OPEN)
        .select(KEY, "service")
        .join(top_resolutions, KEY, "left")
        .withColumn(
            "suggestion",
            F.when(F.isnull("based_on"), fallback_message).otherwise(draft),
        )
    )
