"""Tests for deduplication of content-defined chunks of lines."""

from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from emberlake.llm.blocks import DocumentBlocks
from emberlake.llm.lines import chunk_offsets, remove_repeated_chunks
from emberlake.llm.texts import split_lines
from tests.llm.support import make_corpus, apply_random_edits, random_words
from tests.support import rows


def reference_chunks(lines: list[str], min_lines: int = 2) -> list[tuple[str, ...]]:
    offsets = chunk_offsets(split_lines(pa.array(["\n".join(lines)])), min_lines)
    return [tuple(lines[start:end]) for start, end in pairwise(offsets)]


def reference_deduplicate(documents: list[list[str]]) -> list[str]:
    seen, texts = set(), []
    for lines in documents:
        retained_lines = []
        for chunk in reference_chunks(lines):
            if chunk not in seen or sum(bool(line.strip()) for line in chunk) < 2:
                retained_lines += chunk
            seen.add(chunk)
        texts.append("\n".join(retained_lines))
    return texts


@pytest.mark.parametrize("min_lines", [2, 4])
def test_chunking_is_shift_resistant_and_respects_min_lines(min_lines):
    lines = random_words(Random(1), 3000)
    before = reference_chunks(lines, min_lines)
    after = reference_chunks(["new", *lines], min_lines)
    assert len(set(before) - set(after)) <= 1
    assert min(map(len, before)) == min_lines
    assert len(lines) / len(before) == pytest.approx(2 * min_lines - 1, rel=0.1)


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_removes_only_exact_duplicate_chunks_and_keeps_first(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            DocumentBlocks, "short_hash_mask", lambda self: np.uint64(3 << 62)
        )
    rng = Random(2)
    footer = random_words(rng, 30)
    documents = [
        random_words(rng, n % 5) + apply_random_edits(rng, footer, n % 3)
        for n in range(60)
    ]
    documents += [
        footer * 3,
        random_words(rng, 50_000, vocabulary=20),
        ["", " ", "x"] * 9,
    ]
    texts = list(enumerate(map("\n".join, documents)))
    actual = rows(remove_repeated_chunks(make_corpus(spark, texts)))
    assert [row[1] for row in actual] == reference_deduplicate(documents)
    assert [row[2] for row in actual] == list(map(len, documents))
    assert sum(row[3] for row in actual[:60]) > 0.6 * 60 * len(footer)


@pytest.mark.parametrize("gap", ["\n\n", "\r\n \r\n\t\n"])
def test_removes_entire_duplicate_text_with_blank_lines_between_paragraphs(spark, gap):
    text = gap + gap.join(random_words(Random(3), 200)) + gap
    deduplicated_df = remove_repeated_chunks(
        make_corpus(spark, [(1, text), (2, gap), (3, text), (4, gap)])
    )
    assert rows(deduplicated_df, "doc_id", "text") == [
        (1, text),
        (2, gap),
        (3, ""),
        (4, gap),
    ]


def test_blank_lines_do_not_affect_chunk_boundaries():
    rng = Random(4)
    lines = random_words(rng, 300)
    padded_lines = [part for line in lines for part in [line, *[""] * rng.randrange(3)]]
    assert [
        tuple(filter(None, chunk)) for chunk in reference_chunks(["", *padded_lines])
    ] == reference_chunks(lines)
    assert reference_chunks(["", " ", ""]) == [("", " ", "")]


def test_handles_edge_case_rows(spark):
    texts = [
        (1, "a\nb"),
        (1, "a\nb"),
        (2, "a\nb"),
        (3, None),
        (4, ""),
        (5, "a"),
        (6, "a"),
    ]
    assert rows(
        remove_repeated_chunks(make_corpus(spark, [*texts, (None, "a\nb")]))
    ) == [
        (1, "a\nb", 2, 0, 0),
        (1, "a\nb", 2, 0, 0),
        (2, "", 2, 2, 1),
        (3, None, 0, 0, 0),
        (4, "", 1, 0, 0),
        (5, "a", 1, 0, 0),
        (6, "a", 1, 0, 0),
    ]
