"""Tests for benchmark decontamination, using synthetic benchmark items."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberlake.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    LeakRule,
    align,
    find_leaks,
)
from tests.llm.support import (
    make_corpus,
    apply_random_edits,
    random_words,
    with_clashing_columns,
)
from tests.support import rows, table

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def smith_waterman(item: list, passage: list) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal = prev_row[j] + (MATCH if item_word == passage_word else MISMATCH)
            row.append(max(0, diagonal, prev_row[j + 1] + GAP, row[j] + GAP))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def benchmark(spark, items: list[tuple]):
    return with_clashing_columns(table(spark, items, "item_id long, text string"))


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_score_and_span_match_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == smith_waterman(item, passage)
        == smith_waterman(item, passage[start:end])
    )


def test_leaks_match_brute_force_alignment(spark):
    rng = Random(1)
    template = ["which", "of", "the", "following", "is", "true"]
    items = [template + random_words(rng, rng.randint(18, 40)) for _ in range(12)]
    texts = [
        random_words(rng, 30) + template + random_words(rng, 30) for _ in range(10)
    ]
    for i in range(60):
        leak = apply_random_edits(rng, rng.choice(items), i % 10)
        texts.append(random_words(rng, rng.randrange(40)) + leak + random_words(rng, 5))
    texts += [
        items[0] + items[1] + items[0],
        items[2][12:] + random_words(rng, 9) + items[2][:12],
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := smith_waterman(item, text)) >= LeakRule().needed_score(len(item))
    ]
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    leaks_df = find_leaks(make_corpus(spark, doc_rows), benchmark(spark, item_rows))
    assert rows(leaks_df, "doc_id", "item_id", "score") == expected
    assert {doc_id for doc_id, _, _ in expected} == set(range(10, len(texts)))


@pytest.mark.parametrize("questions", [9, 80])
def test_detects_shared_passage_for_every_question(spark, questions):
    rng = Random(2)
    passage = random_words(rng, 50)
    items = [passage + random_words(rng, 10) for _ in range(questions)]
    copies = [passage, apply_random_edits(rng, passage, 8), items[3]]
    copies += [passage[start : start + 20] for start in range(31)]
    texts = [
        random_words(rng, 5) + copy + random_words(rng, 5)
        for copy in [*copies, passage[:19]]
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := smith_waterman(item, text)) >= LeakRule().needed_score(len(item))
    ]
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    leaks_df = find_leaks(make_corpus(spark, doc_rows), benchmark(spark, item_rows))
    assert len(expected) == len(copies) * questions
    assert rows(leaks_df, "doc_id", "item_id", "score") == expected


def test_detects_common_word_span_in_item_with_rare_words(spark):
    rng = Random(3)
    items = [
        random_words(rng, 30, vocabulary=8) + random_words(rng, 30) for _ in range(30)
    ]
    corpus_df = make_corpus(spark, [(1, " ".join(items[0][:20]))])
    leaks_df = find_leaks(
        corpus_df, benchmark(spark, list(enumerate(map(" ".join, items))))
    )
    assert (1, 0, 20 * MATCH) in rows(leaks_df, "doc_id", "item_id", "score")


def test_handles_edge_case_rows_and_reformatted_leak_at_end_of_long_text(spark):
    item = "Où est la gare, and when does the night train leave?"
    leak = "OÙ EST LA GARE — and “when” does the\nnight train leave"
    prefix = "😀 filler " * 100_000
    texts = [
        (1, f"{prefix}{leak}!"),
        (2, item),
        (2, item),
        (3, None),
        (4, ""),
        (None, item),
        (5, "Yes"),
    ]
    items = [
        (7, item),
        (7, item),
        (8, item),
        (9, None),
        (10, ""),
        (None, item),
        (11, "Yes"),
    ]
    leaks_df = find_leaks(make_corpus(spark, texts), benchmark(spark, items))
    assert rows(leaks_df, "doc_id", "item_id", "start", "end", "similarity") == [
        *[(1, item_id, len(prefix), len(prefix + leak), 1.0) for item_id in (7, 8)],
        *[(2, item_id, 0, len(item) - 1, 1.0) for item_id in (7, 8)],
    ]
