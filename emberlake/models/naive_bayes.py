"""Multinomial Naive Bayes with counts kept in DataFrames, so terms and labels are not capped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.rows import fingerprint
from emberlake.operators.joins import (
    prepare_lookup,
    partial_broadcast_join,
    join_counted,
)
from emberlake.scratch import materialize

SMOOTHING = 0.1
_TILE_ROWS = 10_000

# Labels are scored in blocks, with one row per block and one column (slot) per label.
_SLOTS = range(8)


def _to_fixed_point(weight: Column) -> Column:
    """Scale by 1e9 and round to a long, so sums do not depend on row order."""
    return F.round(weight * 1e9).cast("long")


def _pivot_by_slot(value: Column, name: str) -> list[Column]:
    return [
        F.max(F.when(F.col("slot") == n, value)).alias(f"{name}_{n}") for n in _SLOTS
    ]


def _compute_term_weights(term_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each ``term``'s weight for the labels it occurs with, in one row per ``block``."""
    return (
        join_counted(term_counts, labels, ["label"], "terms", "inner", "term")
        .groupBy("term", "block")
        .agg(
            *_pivot_by_slot(
                _to_fixed_point(F.log1p(F.col("count") / SMOOTHING)), "weight"
            )
        )
    )


def _compute_base_scores(term_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each label's log prior and per-term baseline score, in one row per ``block``."""
    vocab_size = term_counts.select("term").distinct().count()
    baseline = F.struct(
        "label",
        _to_fixed_point(F.log("examples")).alias("prior"),
        _to_fixed_point(-F.log(F.col("terms") / SMOOTHING + vocab_size)).alias(
            "for_each_term"
        ),
    )
    return labels.groupBy("block").agg(*_pivot_by_slot(baseline, "baseline"))


def _score_candidate(slot: int) -> Column:
    """Return a slot's (negated score, label) struct, or null if no term occurs with the label."""
    baseline = F.col(f"baseline_{slot}")
    weight = F.col(f"weight_{slot}")
    score = baseline["prior"] + F.col("length") * baseline["for_each_term"] + weight
    candidate = F.struct((-score).alias("cost"), baseline["label"].alias("label"))
    return F.when(weight.isNotNull(), candidate)


def predict_labels(examples: DataFrame, row_id: str) -> DataFrame:
    """Train on the distinct ``terms`` of rows with a ``label`` and add a ``prediction`` column.

    Rows with identical terms are scored once, against the labels seen with any of those terms.
    Ties are broken by label order. Rows with no known term fall back to the most frequent label,
    or null if there are no labelled rows.
    """
    training = examples.filter(F.isnotnull("label"))
    terms = F.explode("terms").alias("term")
    term_counts = materialize(
        training.select("label", terms).groupBy("term", "label").count()
    )
    labels = materialize(
        training.groupBy("label")
        .agg(F.count("*").alias("examples"), F.sum(F.size("terms")).alias("terms"))
        .withColumn("number", F.monotonically_increasing_id())
    )
    slot = F.col("number") % len(_SLOTS)
    labels = labels.withColumns({"block": F.col("number") - slot, "slot": slot})
    majority_label = labels.agg(
        F.min(F.struct(-F.col("examples"), "label"))["label"]
    ).first()[0]

    terms_hash = fingerprint(["terms"]).alias("kind")
    term_sets = materialize(examples.groupBy("terms").agg(F.count("*").alias("rows")))
    hashed_term_sets = term_sets.select(
        "*", terms_hash, F.size("terms").alias("length")
    )
    postings = hashed_term_sets.select("kind", "rows", "length", terms)
    predictions = (
        partial_broadcast_join(
            postings,
            _compute_term_weights(term_counts, labels),
            "term",
            "kind",
            _TILE_ROWS,
        )
        .groupBy("kind", "rows", "length", "block")
        .agg(*[F.sum(f"weight_{n}").alias(f"weight_{n}") for n in _SLOTS])
        .join(prepare_lookup(_compute_base_scores(term_counts, labels)), "block")
        .groupBy("kind", "rows")
        .agg(
            F.min(F.least(*map(_score_candidate, _SLOTS)))["label"].alias("prediction")
        )
    )
    return (
        join_counted(
            examples.select("*", terms_hash),
            predictions,
            ["kind"],
            "rows",
            "left",
            row_id,
        )
        .withColumn("prediction", F.coalesce("prediction", F.lit(majority_label)))
        .drop("kind", "rows")
    )
