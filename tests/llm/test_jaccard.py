"""Tests for the Jaccard similarity join and connected components against brute-force references."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from emberlake.llm import jaccard
from emberlake.llm.components import find_connected_components
from emberlake.llm.jaccard import group_near_duplicates, find_similar_pairs
from tests.llm.support import (
    reference_components,
    make_corpus,
    apply_random_edits,
    random_words,
)
from tests.support import rows, table


def shingles(words: list[str], width: int) -> set[tuple]:
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (1, "0.6")])
def test_near_duplicate_groups_match_brute_force(spark, width, threshold):
    rng = Random(width)
    texts = [random_words(rng, length) for length in (12, 40, 90, 200)]
    for _ in range(300):
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.randrange(4), vocabulary=30)
        )
    texts += [random_words(rng, rng.randint(1, 9), vocabulary=14) for _ in range(100)]
    long_text = random_words(rng, 30_000)
    texts = [*rng.sample(texts, 300), long_text, apply_random_edits(rng, long_text, 50)]
    shingle_sets = [shingles(words, width) for words in texts]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        >= Fraction(threshold) * (len(left) + len(right) - overlap)
    ]
    corpus_df = make_corpus(spark, list(enumerate(map(" ".join, texts))))
    component_ids = reference_components(edges)
    assert rows(group_near_duplicates(corpus_df, width, float(threshold))) == [
        (doc_id, len(shingle_set), component_ids.get(doc_id, doc_id))
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize("fragments", [1, 5])
def test_pair_similarity_is_exact_regardless_of_fragment_count(spark, fragments):
    rng = Random(5)
    word_sets = [
        frozenset(random_words(rng, rng.randint(1, 12), vocabulary=12))
        for _ in range(150)
    ]
    canonical_ids = sorted({word_sets.index(words) for words in word_sets})
    expected = [
        (word_sets.index(words), n, 1.0)
        for n, words in enumerate(word_sets)
        if n not in canonical_ids
    ]
    for a, b in combinations(canonical_ids, 2):
        if (
            similarity := len(word_sets[a] & word_sets[b])
            / len(word_sets[a] | word_sets[b])
        ) >= 0.5:
            expected.append((a, b, similarity))
    corpus_df = make_corpus(spark, list(enumerate(map(" ".join, word_sets))))
    assert rows(find_similar_pairs(corpus_df, 1, 0.5, fragments)) == sorted(expected)


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    words = [f"w{n}" for n in range(23)]
    texts = [
        (1, " ".join(words)),
        (2, "\n".join(words[:20]).upper()),
        (3, " ".join(words[4:])),
    ]
    texts += [
        (4, None),
        (5, " "),
        (6, " "),
        (7, "Hi  you"),
        (7, "Hi  you"),
        (8, "hi you"),
    ]
    texts += [(9, "É"), (10, "é"), (None, "hi you")]
    assert rows(group_near_duplicates(make_corpus(spark, texts), 4, 0.85)) == [
        *[(1, 20, 1), (2, 17, 1), (3, 16, 3), (4, 0, 4), (5, 0, 5), (6, 0, 6)],
        *[(7, 1, 7), (7, 1, 7), (8, 1, 7), (9, 1, 9), (10, 1, 10)],
    ]


def test_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_links_among = jaccard._links_among

    def spy_links_among(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_links_among(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_links_among", spy_links_among)
    rng = Random(3)
    original = random_words(rng, 150)
    cluster = [(n, " ".join(apply_random_edits(rng, original, 1))) for n in range(1500)]
    assert set(
        rows(group_near_duplicates(make_corpus(spark, cluster)), "component_id")
    ) == {(0,)}
    assert sum(pair_counts) < 5 * len(cluster)


@pytest.mark.parametrize("links_per_task", [60, 1000])
def test_finds_chain_and_star_components_regardless_of_partitioning(
    spark, links_per_task
):
    chain = Random(4).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(n, 200) for n in range(100, 150)],
        (300, 301),
        (301, 300),
    ]
    components_df = find_connected_components(
        table(spark, edges, "a long, b long"), links_per_task
    )
    assert dict(rows(components_df)) == reference_components(edges)
