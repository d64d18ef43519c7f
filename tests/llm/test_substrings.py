"""Test substring deduplication against a brute-force reference."""

import re
from random import Random

import pytest

from emberlake.llm.substrings import remove_repeated_passages
from tests.llm.support import make_corpus, apply_random_edits, random_words
from tests.support import executed_plan, records, rows


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def reference_substring_dedup(texts: list[tuple], width: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts):
        words = split(text)
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        duplicate_positions = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(width)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        seen.update(windows)
    return deduplicated


@pytest.mark.parametrize("width", [1, 4, 13])
def test_removes_only_duplicate_passages_at_every_alignment(spark, width):
    rng = Random(width)
    passage = random_words(rng, 40)
    long_doc = random_words(rng, 150_000)
    docs = [
        passage,
        long_doc,
        long_doc[70_000:] + passage,
        ["same"] * 50,
        ["same"] * 14,
    ]
    for start in range(15):
        for length in (width - 1, width, width + 9):
            docs.append(
                random_words(rng, start % 4)
                + passage[start : start + length]
                + random_words(rng, 3)
            )
    docs += [apply_random_edits(rng, passage, 2) for _ in range(30)]
    docs += [random_words(rng, 60, vocabulary=2) for _ in range(30)]
    ids = rng.sample(range(-500, 500), len(docs))
    texts = [
        (doc_id, rng.choice([" ", "\n", " \t"]).join(words))
        for doc_id, words in zip(ids, docs)
    ]

    actual = records(
        remove_repeated_passages(make_corpus(spark, texts), width, block_bytes=200_000)
    )
    assert {
        row["doc_id"]: split(row["text"]) for row in actual
    } == reference_substring_dedup(texts, width)
    assert all(
        row["n_words"] - row["n_removed"] == len(split(row["text"])) for row in actual
    )


def test_handles_edge_case_rows_and_preserves_remaining_whitespace(spark):
    texts = [
        (1, "a b c a b c"),
        (1, "a b c a b c"),
        (2, None),
        (3, ""),
        (None, "x y z"),
    ]
    texts += [(4, " x\ta  b\nc y z\n"), (5, "x y z a b c\n"), (6, "A b c")]
    deduplicated_df = remove_repeated_passages(make_corpus(spark, texts), min_words=3)
    assert rows(
        deduplicated_df, "doc_id", "text", "n_words", "n_removed", "repeats"
    ) == [
        (1, "a b c a b c", 6, 0, []),
        (1, "a b c a b c", 6, 0, []),
        (2, None, 0, 0, []),
        (3, "", 0, 0, []),
        (4, " x\ty z\n", 5, 3, [{"start": 1, "end": 4, "source_id": 1}]),
        (5, "x y z\n", 6, 3, [{"start": 3, "end": 6, "source_id": 1}]),
        (6, "A b c", 3, 0, []),
    ]


def test_three_passes_share_one_file_scan(spark, tmp_path):
    make_corpus(spark, [(1, "a b"), (2, "a b")]).write.parquet(str(tmp_path / "texts"))
    deduplicated_df = remove_repeated_passages(
        spark.read.parquet(str(tmp_path / "texts")), min_words=2
    )
    assert executed_plan(deduplicated_df).count("FileScan") == 1
