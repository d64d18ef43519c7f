"""Deduplicate multi-line passages using content-defined chunking.

A rolling hash is computed over the hashes of the non-blank lines, with chunk boundaries at its
local minima. Boundaries therefore depend only on nearby lines: a shared passage is chunked
identically in every document regardless of its offset, except for its first and last chunks.

Chunks are first counted by hash. Only those with a repeated hash are shuffled in full and compared
byte for byte, so a hash collision never causes a removal.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.arrays import run_sums
from emberlake.llm.blocks import BLOCK_BYTES, DocumentBlocks, lookup_aggregates
from emberlake.llm.texts import TextSpans, remove_spans, split_lines

_RESULT_SCHEMA = "doc_id long, text string, n_lines long, n_removed_lines long, n_removed_chunks long"


def _has_content(lines: TextSpans) -> np.ndarray:
    return np.maximum.reduceat(lines.data, lines.starts) > 0x20


def chunk_offsets(lines: TextSpans, min_lines: int) -> np.ndarray:
    """Return the start line of each chunk, followed by the end of the last chunk.

    Blank lines are not counted: they attach to the previous line, or to the next one at the start
    of a text. Chunks have at least ``min_lines`` lines unless the whole text is shorter, and
    average ``2 * min_lines - 1`` lines.
    """
    line_indices = np.flatnonzero(_has_content(lines))
    non_blank = replace(
        lines,
        starts=lines.starts[line_indices],
        ends=lines.ends[line_indices],
        offsets=np.searchsorted(line_indices, lines.offsets),
        hashes=lines.hashes[line_indices],
    )
    window_starts = non_blank.windows(2)
    hashes = np.zeros(len(line_indices), np.uint64)
    is_local_min = np.zeros(len(line_indices), bool)
    hashes[window_starts + 1] = non_blank.window_hashes(window_starts, 2)
    is_local_min[window_starts + 1] = True
    for distance in range(1, min_lines):
        is_local_min &= (hashes < np.roll(hashes, distance)) & (
            hashes < np.roll(hashes, -distance)
        )
    return np.union1d(line_indices[is_local_min], lines.offsets)


@dataclass(frozen=True)
class _ChunkDeduplicator:
    """The three deduplication passes over a block of documents."""

    min_lines: int
    hash_mask: np.uint64

    def _chunks(self, lines: TextSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start line, end and hash of each chunk with at least two non-blank lines."""
        offsets = chunk_offsets(lines, self.min_lines)
        is_multiline = run_sums(_has_content(lines), offsets) > 1
        starts = offsets[:-1][is_multiline]
        ends = offsets[1:][is_multiline]
        return starts, ends, lines.window_hashes(starts, ends - starts) & self.hash_mask

    def _suspects(
        self, documents: pa.Table, lines: TextSpans, counts: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        """Return the start line, end and location of each chunk with a repeated hash."""
        starts, ends, hashes = self._chunks(lines)
        is_candidate = lookup_aggregates(hashes, counts) > 1
        starts = starts[is_candidate]
        ends = ends[is_candidate]
        doc_indices = lines.text_of(starts)
        locations = documents.select(["block", "doc_id"]).take(doc_indices)
        return (
            starts,
            ends,
            locations.append_column(
                "line", pa.array(starts - lines.offsets[doc_indices])
            ),
        )

    def count(self, documents: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's hash with a count of 1 for aggregation."""
        _, _, hashes = self._chunks(split_lines(documents["text"]))
        return hashes, np.ones(len(hashes), np.int64)

    def quote(self, documents: pa.Table, counts: pa.Table) -> pa.Table:
        """Return the location and bytes of each candidate duplicate chunk."""
        lines = split_lines(documents["text"])
        starts, ends, locations = self._suspects(documents, lines, counts)
        spans = zip(lines.starts[starts], lines.ends[ends - 1])
        contents = [lines.data[start:end].tobytes() for start, end in spans]
        return locations.append_column("content", pa.array(contents, pa.binary()))

    def cut(
        self, documents: pa.Table, counts: pa.Table, originals: pa.Table
    ) -> pa.Table:
        """Remove candidate chunks that are not the first occurrence of their content."""
        lines = split_lines(documents["text"])
        starts, ends, locations = self._suspects(documents, lines, counts)
        original_keys = set(
            zip(originals["doc_id"].to_pylist(), originals["line"].to_pylist())
        )
        candidate_keys = zip(
            locations["doc_id"].to_pylist(), locations["line"].to_pylist()
        )
        is_duplicate = np.array(
            [key not in original_keys for key in candidate_keys], bool
        )
        starts = starts[is_duplicate]
        ends = ends[is_duplicate]
        offsets = np.searchsorted(starts, lines.offsets)
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "text": remove_spans(
                    documents["text"], lines, *lines.merged(starts, ends)
                ),
                "n_lines": pc.if_else(documents["text"].is_null(), 0, lines.counts()),
                "n_removed_lines": run_sums(ends - starts, offsets),
                "n_removed_chunks": np.diff(offsets),
            }
        )


def remove_repeated_chunks(
    documents: DataFrame, min_lines: int = 2, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Deduplicate identical multi-line chunks, keeping the first by ``doc_id`` and then position.

    Text is split on line feeds. A chunk is multi-line if at least two of its lines contain more
    than spaces and ASCII control characters. Returns one row per input row with ``doc_id``, the
    remaining ``text``, ``n_lines``, ``n_removed_lines`` and ``n_removed_chunks``.

    A null text has no lines and an empty text has one; both are left unchanged. Duplicate rows with
    the same id get the same result. Rows with a null id are dropped. Task memory scales with
    ``block_bytes`` plus the size of the longest text.
    """
    if min_lines < 2:
        raise ValueError("min_lines must be at least 2")
    blocks = DocumentBlocks(documents, block_bytes)
    deduplicator = _ChunkDeduplicator(min_lines, blocks.short_hash_mask())
    counts = blocks.aggregate(deduplicator.count, np.add.reduceat)
    originals = (
        blocks.map(
            deduplicator.quote,
            "block int, doc_id long, line long, content binary",
            counts,
        )
        .groupBy("content")
        .agg(F.min(F.struct("doc_id", "line", "block")).alias("first"))
        .select("first.*")
    )
    return blocks.map(deduplicator.cut, _RESULT_SCHEMA, counts, originals)
