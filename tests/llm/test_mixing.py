"""Tests for the domain classifier and sampling rate fitting."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from emberlake.llm.domains import fit_domains
from emberlake.llm.mixing import fit_mixture, resample
from tests.llm.support import make_corpus, random_words, with_clashing_columns
from tests.support import executed_plan, rows, table

DOMAINS = ("code", "law", "math")
WEIGHTS = {"code": 2, "law": 5, "math": 3}


def make_memberships(spark, documents: list[tuple]):
    schema = "doc_id long, tokens long, posterior array<double>"
    return with_clashing_columns(table(spark, documents, schema))


def test_classifier_predicts_held_out_documents_and_handles_edge_cases(spark):
    rng = Random(1)

    def generate_text(domain: str) -> str:
        return " ".join(
            random_words(rng, 30) + [f"{domain}{rng.randrange(6)}" for _ in range(4)]
        )

    texts = [(n, generate_text(DOMAINS[n % 3])) for n in range(400)]
    edge_cases = [
        (400, None),
        (401, ""),
        (402, "Law1, law2"),
        (402, "Law1, law2"),
        (None, "law1"),
    ]
    corpus_df = make_corpus(
        spark, [*texts, *edge_cases, (403, "word " * 200_000 + "math1 math2 math3")]
    )
    labels = [(n, DOMAINS[n % 3]) for n in range(200)] + [
        (0, "code"),
        (1, None),
        (999, "gone"),
    ]
    classifier = fit_domains(
        corpus_df, table(spark, labels, "doc_id long, domain string"), 150, 30
    )
    posteriors_df = classifier.posteriors(corpus_df)
    actual = rows(posteriors_df)
    assert classifier.domains == DOMAINS
    assert (
        np.mean([np.argmax(posterior) == n % 3 for n, _, posterior in actual[200:400]])
        > 0.97
    )
    assert [tokens for _, tokens, _ in actual[400:]] == [0, 0, 6, 200_003]
    assert [np.argmax(posterior) for *_, posterior in actual[402:]] == [1, 2]
    assert [sum(posterior) for *_, posterior in actual] == pytest.approx([1] * 404)
    assert "Python" not in executed_plan(posteriors_df)


def test_sampling_rates_meet_token_targets_with_overlapping_domains(spark):
    rng = np.random.default_rng(2)
    tokens = rng.integers(0, 900, 3000)
    posteriors = rng.dirichlet([1.2, 0.5, 0.3], 3000)
    memberships_df = make_memberships(
        spark, list(zip(range(3000), tokens.tolist(), posteriors.tolist()))
    )
    mixture = fit_mixture(
        memberships_df, DOMAINS, WEIGHTS, total_tokens=500_000, max_rate=3
    )
    rates = np.array([rate for _, rate in rows(mixture.rates, "doc_id", "rate")])
    assert 0 <= rates.min() < 0.01 and 1 < rates.max() <= 3
    assert rates * tokens @ posteriors == pytest.approx(
        [100_000, 250_000, 150_000], abs=50
    )
    assert list(mixture.expected.values()) == pytest.approx(rates * tokens @ posteriors)

    resampled_df = resample(memberships_df, mixture)
    copy_counts = Counter(
        row[0] for row in rows(resampled_df) if set(row[3:]) == {"extra"}
    )
    assert resampled_df.columns == memberships_df.columns
    assert all(abs(copy_counts[doc_id] - rate) < 1 for doc_id, rate in enumerate(rates))
    assert copy_counts.total() == pytest.approx(rates.sum(), rel=0.06)


def test_handles_infeasible_targets_and_edge_case_rows(spark):
    edge_cases = [
        (1, 100, [1.0, 0.0, 0.0]),
        (2, 10, [0.0, 1.0, 0.0]),
        (3, None, None),
        (None, 5, None),
    ]
    memberships_df = make_memberships(spark, edge_cases)
    weights = {"code": 1, "law": 1, "math": 1, "unknown": 1}
    largest_mixture = fit_mixture(memberships_df, DOMAINS, weights, max_rate=1)
    assert largest_mixture.expected == pytest.approx({"code": 10, "law": 10, "math": 0})
    closest_mixture = fit_mixture(
        memberships_df, DOMAINS, weights, total_tokens=100, max_rate=1
    )
    assert rows(closest_mixture.rates, "doc_id", "rate") == [
        (1, pytest.approx(0.5)),
        (2, 1.0),
    ]
    with pytest.raises(ValueError):
        fit_mixture(memberships_df, DOMAINS, {"code": -1})


def test_limiting_domain_is_not_downsampled(spark):
    rng = np.random.default_rng(3)
    primary_domains = np.repeat([0, 1, 2], [300, 70, 30])
    posteriors = [
        rng.dirichlet(0.05 + 10 * np.eye(3)[domain]).tolist()
        for domain in primary_domains
    ]
    memberships_df = make_memberships(
        spark, [(n, 100, posterior) for n, posterior in enumerate(posteriors)]
    )
    mixture = fit_mixture(
        memberships_df, DOMAINS, {"code": 92, "law": 6, "math": 2}, max_rate=1
    )
    assert {rate for _, rate in rows(mixture.rates, "doc_id", "rate")[:300]} == {1.0}
    tokens = np.array(list(mixture.expected.values()))
    assert tokens / tokens.sum() == pytest.approx([0.92, 0.06, 0.02], abs=1e-4)


def test_downsamples_in_domain_documents_when_weights_require_it(spark):
    input_rows = [
        (1, 100, [1.0, 0.0, 0.0]),
        (2, 100, [0.51, 0.0, 0.49]),
        (3, 900, [0.0, 1.0, 0.0]),
    ]
    mixture = fit_mixture(
        make_memberships(spark, input_rows), DOMAINS, {"code": 1, "law": 1}, max_rate=1
    )
    rates = dict(rows(mixture.rates, "doc_id", "rate"))
    assert rates[2] < rates[1] == 1


def test_keeps_all_documents_when_there_are_no_labels(spark):
    corpus_df = make_corpus(spark, [(1, "some words"), (2, None)])
    classifier = fit_domains(corpus_df, table(spark, [], "doc_id long, domain string"))
    mixture = fit_mixture(classifier.posteriors(corpus_df), classifier.domains, WEIGHTS)
    assert rows(resample(corpus_df, mixture)) == rows(corpus_df)
