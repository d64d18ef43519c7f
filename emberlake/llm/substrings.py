"""Deduplicate passages across documents using fixed-size anchors.

Each text is indexed by non-overlapping anchors of half the minimum match length, so every duplicate
contains a complete anchor from its source text. Every rolling window of that width probes the
index. Each hit is extended to all minimum-length windows that contain it, and the extensions that
also occur in an earlier document are merged into maximal duplicate spans.

Extensions are grouped by 64-bit hash rather than compared pairwise, so the cost per copy stays the
same even for a passage that occurs in a third of the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberlake.llm.arrays import concat_ranges
from emberlake.llm.blocks import BLOCK_BYTES, DocumentBlocks, lookup_aggregates
from emberlake.llm.texts import TextSpans, remove_spans, split_words

_INDEXED, _MET_AGAIN = 1, 2
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "repeats array<struct<start: long, end: long, source_id: long>>"
)


def _merge_marks(marks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    has_duplicates = np.diff(starts, append=len(marks)) > 1
    return np.bitwise_or.reduceat(marks, starts) | has_duplicates * _MET_AGAIN


@dataclass(frozen=True)
class _PassageDeduplicator:
    """Implements the probe, extension and removal passes over a block of documents."""

    min_words: int
    anchor_words: int
    anchor_mask: np.uint64

    def _probe_keys(self, words: TextSpans) -> np.ndarray:
        width = self.anchor_words
        return words.window_hashes(words.windows(width), width) & self.anchor_mask

    def _extensions(self, words: TextSpans, marks: pa.Table) -> np.ndarray:
        """Return the start index of every ``min_words`` window that contains an anchor hit."""
        is_hit = lookup_aggregates(self._probe_keys(words), marks) == (
            _INDEXED | _MET_AGAIN
        )
        hits = words.windows(self.anchor_words)[is_hit]
        contains_hit = np.zeros(len(words.hashes), bool)
        for shift in range(self.min_words - self.anchor_words + 1):
            contains_hit[np.maximum(hits - shift, 0)] = True
        windows = words.windows(self.min_words)
        return windows[contains_hit[windows]]

    def probe(self, documents: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the key of every rolling window, flagging those that are also anchors."""
        words = split_words(documents["text"])
        is_anchor = (
            concat_ranges(0, words.window_counts(self.anchor_words)) % self.anchor_words
            == 0
        )
        return self._probe_keys(words), is_anchor * np.int8(_INDEXED)

    def extend(
        self, documents: pa.Table, marks: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and document id of every extension of an anchor hit."""
        words = split_words(documents["text"])
        window_starts = self._extensions(words, marks)
        ids = documents["doc_id"].to_numpy()
        return (
            words.window_hashes(window_starts, self.min_words),
            ids[words.text_of(window_starts)],
        )

    def cut(
        self, documents: pa.Table, marks: pa.Table, min_doc_ids: pa.Table
    ) -> pa.Table:
        """Merge the extensions found in an earlier document and remove them from the texts."""
        words = split_words(documents["text"])
        window_starts = self._extensions(words, marks)
        source_ids = lookup_aggregates(
            words.window_hashes(window_starts, self.min_words), min_doc_ids
        )
        is_duplicate = (
            source_ids < documents["doc_id"].to_numpy()[words.text_of(window_starts)]
        )
        window_starts = window_starts[is_duplicate]
        source_ids = source_ids[is_duplicate]

        starts, ends = words.merged(window_starts, window_starts + self.min_words)
        doc_indices = words.text_of(starts)
        duplicate_spans = pa.record_batch(
            {
                "start": starts - words.offsets[doc_indices],
                "end": ends - words.offsets[doc_indices],
                "source_id": np.minimum.reduceat(
                    source_ids, np.searchsorted(window_starts, starts)
                ),
            }
        )
        offsets = np.searchsorted(starts, words.offsets)
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "text": remove_spans(documents["text"], words, starts, ends),
                "n_words": words.counts(),
                "n_removed": np.bincount(
                    doc_indices, ends - starts, len(documents)
                ).astype(np.int64),
                "repeats": pa.ListArray.from_arrays(
                    offsets, duplicate_spans.to_struct_array()
                ),
            }
        )


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected in the
    original input, before any removal. Each input row yields ``doc_id``, the remaining ``text``
    with its original whitespace, ``n_words``, ``n_removed`` and ``repeats``. ``repeats`` lists the
    removed spans as zero-based word offsets, end exclusive, each with the earliest document that
    contains part of it.

    Null and empty texts have no words and are returned unchanged. Duplicates within one document
    are preserved, as are duplicate rows with the same id. Rows with a null id are dropped. Task
    memory scales with ``block_bytes`` plus the longest text.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    blocks = DocumentBlocks(documents, block_bytes)
    deduplicator = _PassageDeduplicator(
        min_words, (min_words + 1) // 2, blocks.short_hash_mask()
    )
    marks = blocks.aggregate(deduplicator.probe, _merge_marks)
    min_doc_ids = blocks.aggregate(deduplicator.extend, np.minimum.reduceat, marks)
    return blocks.map(deduplicator.cut, _RESULT_SCHEMA, marks, min_doc_ids)
