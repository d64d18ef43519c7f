"""Failure propagation across incidents and services. Every function takes enriched incidents."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.text import empty_to_null
from emberlake.functions.times import HOUR, time_bucket
from emberlake.incidents import KEY, cause, has_cause
from emberlake.operators.cooccurrence import find_cooccurring_pairs
from emberlake.operators.graph import connected_components, find_roots, pagerank
from emberlake.operators.joins import join_counted, join_groups
from emberlake.operators.sessions import with_sessions
from emberlake.scratch import materialize

# Extract the parent incident ID from a description, and the blamed service from a lowercased cause.
FOLLOW_UP_PATTERN = "Follow-up of (INC-[0-9]+)"
BLAME_PATTERN = "^ *upstream +([^ ]+)"


def assign_cascades(
    silver: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Assign each incident to a cascade, identified by the ID of its earliest incident.

    Incidents in a region are linked if they start within ``max_gap`` and share a service or cause.
    To avoid enumerating these pairs, incidents are sessionized by service and by cause, and each
    incident becomes a single edge between its two sessions.
    """
    incidents = materialize(
        silver.select(
            KEY,
            "created_at",
            empty_to_null("region").alias("region"),
            empty_to_null("service").alias("service"),
            cause().alias("cause"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    for session_key in ("service", "cause"):
        incidents = with_sessions(
            incidents,
            ["region", session_key],
            time="created_at",
            gap=max_gap,
            label="number",
            name=f"by_{session_key}",
        )
    # A singleton session links to no other incident, so its incident contributes no edge.
    service_session_id, cause_session_id = (
        F.when(F.col(f"{session}.size") > 1, F.col(f"{session}.label"))
        for session in ("by_service", "by_cause")
    )
    members = materialize(
        incidents.select(
            KEY,
            "created_at",
            "service",
            F.coalesce(service_session_id, cause_session_id, "number").alias("node"),
            cause_session_id.alias("neighbour"),
        )
    )
    components = connected_components(
        members.select("node", "neighbour").toDF("a", "b")
    )
    assigned = materialize(
        join_groups(members, components, ["node"], "left").select(
            KEY,
            "created_at",
            "service",
            F.coalesce("component", "node").alias("cascade"),
        )
    )
    cascade_stats = assigned.groupBy("cascade").agg(
        F.min(F.struct("created_at", KEY))[KEY].alias("cascade_id"),
        F.count("*").alias("cascade_size"),
        F.count_distinct("service").alias("cascade_services"),
    )
    non_singletons = cascade_stats.filter(F.col("cascade_size") > 1)
    singleton_service_count = F.isnotnull("service").cast("long")
    return join_counted(
        assigned, non_singletons, ["cascade"], "cascade_size", "left", row_id=KEY
    ).select(
        KEY,
        F.coalesce("cascade_id", KEY).alias("cascade_id"),
        F.coalesce("cascade_size", F.lit(1)).alias("cascade_size"),
        F.coalesce("cascade_services", singleton_service_count).alias(
            "cascade_services"
        ),
    )


def _resolve_parent_incidents(incidents: DataFrame) -> DataFrame:
    """Return ``followers``, ``root`` and ``depth`` for each referenced incident (``mention``)."""
    mentions = incidents.groupBy(F.col("mention").alias(KEY)).agg(
        F.count("*").alias("followers")
    )
    parents = materialize(
        incidents.join(mentions, KEY).toDF("node", "parent", "followers")
    )
    edges = parents.join(
        parents.select(F.col("node").alias("parent")), "parent", "left_semi"
    )
    is_root = F.isnull("parent")
    return (
        parents.drop("parent")
        .join(find_roots(edges.select("node", "parent")), "node", "left")
        .select(
            F.col("node").alias("mention"),
            "followers",
            F.when(is_root, F.col("node")).otherwise(F.col("root")).alias("root"),
            F.when(is_root, 0).otherwise(F.col("depth")).alias("depth"),
        )
    )


def trace_follow_up_chains(silver: DataFrame) -> DataFrame:
    """Return each incident's parent, root and depth in its follow-up chain.

    Only referenced incidents are traversed. An incident can have any number of follow-ups, so
    these are joined back once at the end.
    """
    parent_id = empty_to_null(F.regexp_extract("description", FOLLOW_UP_PATTERN, 1))
    incidents = materialize(silver.select(KEY, parent_id.alias("mention")))
    follow_ups = incidents.dropna(subset="mention")
    roots = incidents.filter(F.isnull("mention"))
    is_root = F.isnull("followers")
    return (
        join_counted(
            follow_ups,
            _resolve_parent_incidents(incidents),
            ["mention"],
            "followers",
            "left",
            row_id=KEY,
        )
        .unionByName(roots, allowMissingColumns=True)
        .select(
            KEY,
            F.when(~is_root, F.col("mention")).alias("parent_id"),
            F.when(is_root, F.col(KEY)).otherwise(F.col("root")).alias("root_id"),
            F.when(is_root, 0).otherwise(F.col("depth") + 1).alias("depth"),
            (~is_root & F.isnull("root")).alias("in_loop"),
        )
    )


def rank_services_by_blame(silver: DataFrame, iterations: int = 20) -> DataFrame:
    """Score services with PageRank, using root causes like ``upstream ledger-api`` as edges."""
    edges = materialize(
        silver.groupBy(
            F.lower("service").alias("source"),
            F.regexp_extract(F.lower("root_cause"), BLAME_PATTERN, 1).alias("target"),
        )
        .agg(F.count("*").alias("weight"))
        .filter((F.col("target") != "") & (F.col("source") != ""))
        .filter(F.col("source") != F.col("target"))
    )
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("times_blamed"), F.count("*").alias("blamed_by_services")
    )
    return (
        pagerank(edges, iterations)
        .join(in_degrees, "node", "left")
        .select(
            F.col("node").alias("service"),
            "times_blamed",
            "blamed_by_services",
            "score",
        )
        .fillna(0)
    )


def find_cofailing_services(silver: DataFrame) -> DataFrame:
    """Find service pairs that repeatedly failed in the same region and hour from the same cause."""
    failures = silver.filter(
        F.isnotnull("service") & F.isnotnull("region") & has_cause()
    ).select(
        "service",
        "region",
        cause().alias("cause"),
        time_bucket("created_at", HOUR).alias("hour"),
    )
    union_size = F.col("baskets_a") + F.col("baskets_b") - F.col("shared")
    return find_cooccurring_pairs(
        failures, "service", ["hour", "region", "cause"]
    ).select(
        F.col("item_a").alias("service_a"),
        F.col("item_b").alias("service_b"),
        F.col("shared").alias("shared_occasions"),
        F.col("baskets_a").alias("occasions_a"),
        F.col("baskets_b").alias("occasions_b"),
        (F.col("shared") / union_size).alias("overlap"),
    )
