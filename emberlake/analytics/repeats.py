"""Detection of duplicate reports of the same event filed under a new incident ID."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.times import micros
from emberlake.incidents import KEY
from emberlake.operators.sessions import with_sessions
from emberlake.operators.similarity import (
    find_earliest_similar,
    prefix_length,
    filter_match_candidates,
    with_shared_words,
)
from emberlake.scratch import materialize

_LOCATION_KEYS = ("service", "region")


def _find_candidate_reports(
    silver: DataFrame, max_gap: timedelta, threshold: Fraction
) -> DataFrame:
    """Return reports that share enough words with other reports close in time."""
    reports = materialize(
        filter_match_candidates(
            silver.select(KEY, *_LOCATION_KEYS, "created_at", "description"),
            _LOCATION_KEYS,
            text="description",
            identity=KEY,
            time=F.unix_micros("created_at"),
            reach=micros(max_gap),
            threshold=threshold,
        )
    )
    sessionized = (
        with_sessions(
            reports,
            _LOCATION_KEYS,
            time="created_at",
            gap=max_gap,
            label="created_at",
            name="burst",
        )
        .filter(F.col("burst.size") > 1)
        .withColumn("burst", F.col("burst.label"))
    )
    return (
        with_shared_words(sessionized, [*_LOCATION_KEYS, "burst"], "description", KEY)
        .filter(prefix_length(threshold) > 0)
        .withColumn("place", F.struct(F.unix_micros("created_at").alias("time"), KEY))
    )


def find_duplicate_reports(
    silver: DataFrame,
    max_gap: timedelta = timedelta(minutes=15),
    threshold: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Return each duplicate incident with its earliest match. There are no false negatives.

    A duplicate has the same service and region, starts at most ``max_gap`` later, and its
    description has a word similarity of at least ``threshold``.
    """
    candidates = materialize(_find_candidate_reports(silver, max_gap, threshold))
    originals = find_earliest_similar(candidates, micros(max_gap), threshold)
    return candidates.join(originals, "place").select(
        KEY,
        *_LOCATION_KEYS,
        F.col(f"earlier.{KEY}").alias("original_incident_id"),
        "similarity",
    )
