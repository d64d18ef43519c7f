"""Tests for text similarity against a brute-force reference, using synthetic descriptions."""

import re
from collections import defaultdict
from fractions import Fraction
from random import Random

import pytest

from emberlake.analytics.repeats import find_duplicate_reports
from emberlake.functions.text import distinct_words
from emberlake.incidents import KEY
from emberlake.models import queries
from emberlake.models.retrieval import draft_resolutions, find_similar_resolved
from emberlake.operators import similarity
from emberlake.operators.neighbours import find_nearest_texts
from emberlake.scratch import materialize
from emberlake.tables import InputTables
from tests.support import at, make_incident, make_open_incident, rows, silver, table


def words(text: str | None) -> frozenset:
    return frozenset(word.lower() for word in re.findall(r"[^\W_]+", text or ""))


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / (len(left | right) or 1)


def reference_top_matches(texts: list[tuple]) -> list[tuple]:
    """Return the top three matches per query, given (id, key, text, is_query) tuples."""
    corpus = defaultdict(list)
    for doc_id, key, text, is_query in texts:
        if not is_query:
            corpus[key].append((doc_id, words(text)))
    top_matches = []
    for doc_id, key, query in (
        (doc_id, key, words(text)) for doc_id, key, text, is_query in texts if is_query
    ):
        candidates = (
            (match, tokens) for match, tokens in corpus[key] if query & tokens
        )
        scores = sorted(
            (-jaccard(query, tokens), match) for match, tokens in candidates
        )
        top_matches += [
            (doc_id, rank, match, -score)
            for rank, (score, match) in enumerate(scores[:3], 1)
        ]
    return sorted(top_matches)


def search(spark, texts: list[tuple], **options) -> list[tuple]:
    source_df = table(spark, texts, "id string, key string, text string, asks boolean")
    matches_df = find_nearest_texts(
        source_df,
        ["key"],
        text="text",
        identity="id",
        is_question="asks",
        count=3,
        **options,
    )
    return rows(matches_df, "question", "match_rank", "match", "similarity")


def get_sample_texts(spark, sample: str) -> list[tuple]:
    incidents_df = (
        InputTables(spark, sample)
        .enriched_incidents()
        .dropna(subset=["service", "status"])
    )
    return rows(
        incidents_df.select(
            KEY, "service", "description", incidents_df.status == "OPEN"
        )
    )


def test_distinct_words_extracts_unicode_alphanumeric_tokens(spark):
    texts_df = table(
        spark, [(None,), ("?!",), ("Déjà-vu_42, ОШИБКА\n応答 déjà",)], "text string"
    )
    actual = rows(texts_df.select(distinct_words("text")))
    assert actual == [([],), ([],), (["déjà", "vu", "42", "ошибка", "応答"],)]


def test_search_returns_top_three_matches(spark, folder):
    matches_df = queries.similar_resolved_incidents(spark, folder)
    expected = reference_top_matches(get_sample_texts(spark, folder))
    assert (
        rows(matches_df, KEY, "match_rank", "match_incident_id", "similarity")
        == expected
    )


def test_tiling_and_early_stopping_preserve_results_for_hot_key(spark, sample):
    texts = [
        (doc_id, "one", *rest)
        for doc_id, _, *rest in get_sample_texts(spark, sample)[:3000]
    ]
    assert search(
        spark, texts, tile_texts=1000, first_probe=8
    ) == reference_top_matches(texts)


def test_search_finds_rare_match_among_many_duplicates(spark):
    texts = [(f"copy{n}", "one", "disk full again", n % 2 == 0) for n in range(200)]
    texts += [("long", "one", " ".join(f"w{n}" for n in range(500)) + " needle", False)]
    texts += [("rare", "one", "needle", True), ("lonely", "one", "unheard", True)]
    texts += [(f"faint{n}", "one", f"again host{n}", True) for n in range(50)]
    assert search(spark, texts, tile_texts=2) == reference_top_matches(texts)


def test_materialized_rows_grow_linearly_with_templated_reports(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(similarity, "materialize", materialize_spy)
    template = "disk latency above its limit on primary volume of database node in zone a host{}"
    reports = [
        make_incident(1000 + n, description=template.format(n // 2))
        for n in range(1000)
    ]
    actual = rows(
        find_duplicate_reports(silver(spark, *reports)), "original_incident_id"
    )
    assert actual == [("INC-1000",)] * 999
    assert max(df.count() for df in materialized_dfs) < 20 * len(reports)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_finds_all_duplicate_reports_in_dense_burst(spark, threshold):
    rng = Random(6)

    def make_description() -> str:
        vocab_size = rng.choice([1, 6, 12, 150])
        return " ".join(f"w{n}" for n in range(vocab_size) if rng.random() < 0.88)

    reports = sorted(
        (at(rng.randrange(40)), f"INC-{n}", make_description()) for n in range(700)
    )
    expected = []
    for index, (created_at, incident_id, text) in enumerate(reports):
        tokens = words(text)
        recent = (r for r in reports[:index] if created_at - r[0] <= at(15) - at(0))
        scores = (
            (other_id, jaccard(tokens, words(other_text)))
            for _, other_id, other_text in recent
        )
        if first_match := next(
            (match for match in scores if match[1] >= float(threshold)), None
        ):
            expected.append((incident_id, *first_match))
    records = [
        make_incident(0, created_at=t, incident_id=incident_id, description=d)
        for t, incident_id, d in reports
    ]
    duplicates_df = find_duplicate_reports(silver(spark, *records), threshold=threshold)
    assert rows(duplicates_df, KEY, "original_incident_id", "similarity") == sorted(
        expected
    )


def test_draft_suggests_best_supported_resolution(spark):
    history_df = silver(
        spark,
        make_incident(1, description="disk full on node", resolution="Rebooted"),
        make_incident(
            2,
            description="disk full on",
            resolution="Added disk",
            root_cause="Log  growth",
        ),
        make_incident(3, description="disk full", resolution="added  disk"),
        make_open_incident(4, description="Disk full on node"),
        make_open_incident(5, description="unheard of"),
    )
    drafts = dict(
        rows(
            draft_resolutions(history_df, find_similar_resolved(history_df)),
            KEY,
            "suggestion",
        )
    )
    assert (
        drafts["INC-4"]
        == "Likely cause: log growth. What resolved INC-2,INC-3: Added disk."
    )
    assert drafts["INC-5"].startswith("No similar resolved incident")


@pytest.mark.parametrize(("neighbours", "indexed"), [(1_000, 2), (50, 102)])
def test_only_candidate_duplicates_are_indexed(spark, monkeypatch, neighbours, indexed):
    indexed_counts = []

    def shared_words_spy(reports_df, *args):
        indexed_counts.append(reports_df.count())
        return similarity.with_shared_words(reports_df, *args)

    monkeypatch.setattr(
        "emberlake.analytics.repeats.with_shared_words", shared_words_spy
    )
    monkeypatch.setattr(similarity, "_SCREENED_NEIGHBOURS", neighbours)
    distinct_reports = [
        make_incident(n, description=f"disk a{n} b{n} c{n} d{n} e{n}")
        for n in range(101)
    ]
    duplicate = make_incident(
        500, created_at=at(15), description=distinct_reports[7]["description"]
    )
    duplicates_df = find_duplicate_reports(silver(spark, *distinct_reports, duplicate))
    assert rows(duplicates_df, KEY, "original_incident_id") == [("INC-500", "INC-7")]
    assert indexed_counts == [indexed]
