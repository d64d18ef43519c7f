"""Resample a corpus to target domain weights using soft domain assignments.

A document with ``n`` tokens, posteriors ``p`` and sampling rate ``r`` contributes an expected
``r * n * p[d]`` tokens to domain ``d``. The rates are fitted by projected gradient descent on the
squared error between those totals and their targets. Each step is one aggregation over all
documents that returns only a few values per domain to the driver, using only DataFrame
operations.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.operators.joins import prepare_lookup
from emberlake.scratch import materialize

# A step of 1 never overshoots. Larger steps help when domains overlap or most rates are at a bound.
_STEP_SIZES = (1.0, 1.7, 4.0, 12.0, 50.0, 300.0)
_STEPS_PER_TABLE = 8
_MIN_IMPROVEMENT = 1e-3


@dataclass(frozen=True)
class Mixture:
    """Per-document sampling ``rate``, with target and expected token counts per domain."""

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]


def _domain_totals(
    df: DataFrame, rates: Sequence[Column], n_domains: int
) -> list[list[float]]:
    """Compute expected tokens per domain for each candidate rate column in a single pass."""
    tokens = [
        F.col("choice") * F.col("tokens") * F.col("posterior")[i]
        for i in range(n_domains)
    ]
    totals_by_candidate = dict(
        df.select(
            "tokens",
            "posterior",
            F.posexplode(F.array(*rates)).alias("number", "choice"),
        )
        .groupBy("number")
        .agg(F.array(*map(F.sum, tokens)))
        .collect()
    )
    return [
        totals_by_candidate.get(index, [0.0] * n_domains) for index in range(len(rates))
    ]


def _is_within_tolerance(
    totals: Sequence[float], targets: Sequence[float], tolerance: float
) -> bool:
    return all(
        abs(total - target) <= tolerance * sum(targets)
        for total, target in zip(totals, targets)
    )


def _optimize_rates(
    df: DataFrame,
    available: Sequence[float],
    target_fn: Callable[[Sequence[float]], list[float]],
    min_rate: Column,
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, list[float]]:
    """Optimize the ``rate`` column and return the updated DataFrame and its domain totals.

    Errors are normalized by each domain's available tokens, and gradients by each document's token
    count, so that small domains and short documents converge as fast as the others.
    """

    def compute_errors(totals: Sequence[float]) -> list[float]:
        targets = target_fn(totals)
        return [
            (total - target) / max(tokens, 1.0)
            for total, target, tokens in zip(totals, targets, available)
        ]

    def loss(totals: Sequence[float]) -> float:
        return sum(
            error * error * max(tokens, 1.0)
            for error, tokens in zip(compute_errors(totals), available)
        )

    df = df.withColumn("rate", F.greatest("rate", min_rate))
    (totals,) = _domain_totals(df, [F.col("rate")], len(available))
    for step in range(1, max_steps + 1):
        if _is_within_tolerance(totals, target_fn(totals), tolerance):
            break
        # Floating-point sums depend on row order, so round to keep the rates deterministic.
        gradient = sum(
            F.col("posterior")[i] * round(e, 9)
            for i, e in enumerate(compute_errors(totals))
        )
        candidate_rates = [
            F.least(
                F.greatest(F.col("rate") - step_size * gradient, min_rate),
                F.lit(max_rate),
            )
            for step_size in _STEP_SIZES
        ]
        candidate_totals = _domain_totals(df, candidate_rates, len(available))
        gains = [
            round(1 - loss(candidate) / loss(totals), 9)
            for candidate in candidate_totals
        ]
        if max(gains) < _MIN_IMPROVEMENT:
            break
        best = gains.index(max(gains))
        df, totals = (
            df.withColumn("rate", candidate_rates[best]),
            candidate_totals[best],
        )
        if step % _STEPS_PER_TABLE == 0:
            df = materialize(df)
    return df, totals


def fit_mixture(
    posteriors: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 60,
) -> Mixture:
    """Fit a sampling rate between 0 and ``max_rate`` for each ``(doc_id, tokens, posterior)`` row.

    ``domains`` names the posterior entries, and ``weights`` sets their shares of ``total_tokens``.
    The total defaults to the corpus size, reduced if a domain would need a rate above ``max_rate``.
    Fitting stops when every domain's error is within ``tolerance`` times the total, or when the
    loss stops improving because the targets are infeasible. Compare ``expected`` with ``targets``
    to tell which occurred.

    If a domain limits the total, a document is pinned to ``max_rate`` when that domain is its most
    likely one or its posterior reaches the domain's target share, unless this makes the weights
    infeasible. The total is then derived from the domain's tokens in the pinned documents and in
    the sampled remainder.

    A domain without a weight has a target of 0. The weight of a domain without tokens is
    redistributed proportionally. With no domains or no tokens there is nothing to optimize, and
    every rate is 1. Documents with equal posteriors get equal rates regardless of length. Rows with
    a null in any of the three columns are dropped.
    """
    if (
        max_rate <= 0
        or min(weights.values(), default=-1) < 0
        or not sum(weights.values())
    ):
        raise ValueError(
            "Expected a positive max_rate, and weights of zero or more, not all zero"
        )
    df = materialize(posteriors.select("doc_id", "tokens", "posterior")).dropna()
    (available,) = _domain_totals(df, [F.lit(1.0)], len(domains))
    shares = [
        weights.get(name, 0.0) * (tokens >= 1)
        for name, tokens in zip(domains, available)
    ]
    shares = [share / (sum(shares) or 1.0) for share in shares]
    limiting_domain = None
    if total_tokens is None:
        limits = {
            max_rate * available[i] / share: i
            for i, share in enumerate(shares)
            if share
        }
        total_tokens = min([sum(available), *limits])
        limiting_domain = limits.get(total_tokens)
    targets = [share * total_tokens for share in shares]

    uniform_rate = round(
        min(sum(targets) / sum(available) if any(available) else 1, max_rate), 9
    )
    df = df.withColumn("rate", F.lit(float(uniform_rate)))
    solver_args = float(max_rate), tolerance, max_steps
    if limiting_domain is not None:

        def rescale_targets(totals: Sequence[float]) -> list[float]:
            return [
                share * totals[limiting_domain] / shares[limiting_domain]
                for share in shares
            ]

        pin_threshold = F.least(
            F.array_max("posterior"), F.lit(shares[limiting_domain])
        )
        min_rate = F.when(
            F.col("posterior")[limiting_domain] >= pin_threshold, float(max_rate)
        ).otherwise(0.0)
        pinned_df, totals = _optimize_rates(
            df, available, rescale_targets, min_rate, *solver_args
        )
        if any(totals) and _is_within_tolerance(
            totals, rescale_targets(totals), tolerance
        ):
            return Mixture(
                pinned_df,
                dict(zip(domains, rescale_targets(totals))),
                dict(zip(domains, totals)),
            )

    df, totals = _optimize_rates(
        df, available, lambda _: targets, F.lit(0.0), *solver_args
    )
    return Mixture(df, dict(zip(domains, targets)), dict(zip(domains, totals)))


def sample_copy_count(seed: int = 0) -> Column:
    """Apply unbiased stochastic rounding to ``rate``, using a seeded hash of ``doc_id``."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit("copies"), F.lit(seed), "doc_id"), 32)
        / 2**32
    )
    return F.floor(F.col("rate") + uniform).cast("int")


def resample(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Repeat each row :func:`sample_copy_count` times, preserving all columns.

    Rows without a rate are dropped.
    """
    copy_counts = mixture.rates.select(
        F.col("doc_id").alias("id"), sample_copy_count(seed).alias("copies")
    )
    return (
        documents.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
        .join(prepare_lookup(copy_counts.filter(F.col("copies") > 0)), "id")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )
