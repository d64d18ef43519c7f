"""Test Naive Bayes against a pure Python reference and check its plan for shuffles."""

import math
import re
from collections import Counter
from random import Random

import pytest

from emberlake.models import naive_bayes
from emberlake.operators import joins
from tests.support import executed_plan, rows, table


def reference_predictions(examples: list[tuple]) -> list[tuple]:
    train_examples = [(terms, label) for _, terms, label in examples if label]
    class_sizes = Counter(label for _, label in train_examples)
    counts = Counter((term, label) for terms, label in train_examples for term in terms)
    term_totals = Counter(label for _, label in counts.elements())
    vocab_size = len({term for term, _ in counts})
    smoothing = naive_bayes.SMOOTHING

    def score(terms: list[str], label: str) -> float:
        total = term_totals[label] + smoothing * vocab_size
        return class_sizes[label] * math.prod(
            (counts[term, label] + smoothing) / total for term in terms
        )

    def predict(terms: list[str]) -> str:
        candidates = [
            label
            for label in sorted(class_sizes)
            if any(counts[term, label] for term in terms)
        ]
        majority_label = max(sorted(class_sizes), key=class_sizes.get)
        return max(
            candidates, key=lambda label: score(terms, label), default=majority_label
        )

    return [(example_id, predict(terms)) for example_id, terms, _ in examples]


@pytest.mark.parametrize("limit", [50_000, joins.MAX_BROADCAST_BYTES])
def test_common_terms_are_scored_without_a_shuffle(
    spark, large_inputs, monkeypatch, limit
):
    rng = Random(4)
    common_terms = [f"w{n}" for n in range(20)]
    labels = [None, *"abcdefghijk"]
    examples = [
        (n, [*rng.sample(common_terms, 8), f"rare{n // 2}"], rng.choice(labels))
        for n in range(600)
    ]
    examples += [(600, ["unheard"], None), (601, [], None)]
    right_dfs_by_key = {}

    def spy_join_counted(left_df, right_df, join_keys, *args):
        right_dfs_by_key[join_keys[0]] = right_df
        return joins.join_counted(left_df, right_df, join_keys, *args)

    monkeypatch.setattr(naive_bayes, "join_counted", spy_join_counted)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    source_df = table(spark, examples, "id long, terms array<string>, label string")
    assert rows(
        naive_bayes.predict_labels(source_df, "id"), "id", "prediction"
    ) == reference_predictions(examples)
    plan = executed_plan(right_dfs_by_key["kind"])
    assert re.search(r"BroadcastHashJoin \[term#\d+\], \[term#\d+\], Inner", plan)
    assert ("hashpartitioning(term" in plan) == (limit == 50_000)
