"""Task-local construction of the word n-gram (shingle) sets compared by the Jaccard join."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberlake.llm.arrays import (
    changes,
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    run_sums,
)
from emberlake.llm.blocks import lookup_aggregates
from emberlake.llm.texts import Texts, split_words

BITMAP_WORDS = 16
DIGEST_SCHEMA = "doc_id long, size long, digest struct<low: long, high: long>"
PROFILE_SCHEMA = (
    "doc_id long, size long, shared long, typicality double, prefix array<long>, "
    "bitmap array<long>, segments array<array<long>>"
)


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the count per text."""
    words = split_words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts(), width)
    counts = np.maximum(words.window_counts(width), widths > 0)
    hashes = words.window_hashes(
        concat_ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
    )
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = changes(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], run_sums(is_first, offsets)


def _to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts), values)


def _build_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """XOR one bit per shingle, so Hamming distance lower-bounds the symmetric difference size."""
    bitmaps = np.zeros((len(sizes), BITMAP_WORDS), np.uint64)
    word_indices = ((hashes >> 6) % BITMAP_WORDS).astype(np.int64)
    np.bitwise_xor.at(
        bitmaps.ravel(),
        counts_to_run_ids(sizes) * BITMAP_WORDS + word_indices,
        1 << (hashes & 63),
    )
    return _to_list_array(
        bitmaps.ravel().view(np.int64), np.full(len(sizes), BITMAP_WORDS)
    )


@dataclass(frozen=True)
class Shingler:
    """Computes shingle digests, occurrences and join profiles in separate passes over the texts."""

    width: int
    threshold: Fraction
    fragments: int
    count_mask: np.uint64

    def digests(self, documents: pa.RecordBatch) -> pa.RecordBatch:
        """Return the size and 128-bit fingerprint of each document's shingle set."""
        hashes, sizes = shingle_sets(documents["text"], self.width)
        halves = [
            run_sums(part.view(np.int64), counts_to_offsets(sizes))
            for part in (hashes, mix64(hashes))
        ]
        digests = pa.StructArray.from_arrays(halves, ["low", "high"])
        return pa.record_batch(
            {"doc_id": documents["doc_id"], "size": sizes, "digest": digests}
        )

    def _sets(self, documents: pa.Table, selected: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the ids, hashes and set sizes of the selected documents, deduplicated by id."""
        rows = documents.filter(
            pc.is_in(documents["doc_id"], selected["doc_id"].combine_chunks())
        )
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        rows = rows.filter(changes(rows["doc_id"].to_numpy()))
        return rows["doc_id"].to_numpy(), *shingle_sets(rows["text"], self.width)

    def occurrences(
        self, documents: pa.Table, selected: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Emit the selected documents' shingle keys, each with a count of 1 for aggregation."""
        _, hashes, _ = self._sets(documents, selected)
        return hashes & self.count_mask, np.ones(len(hashes), np.int8)

    def profiles(
        self, documents: pa.Table, selected: pa.Table, counts: pa.Table
    ) -> pa.Table:
        """Build a join profile for each set that shares enough shingles to reach the threshold.

        ``shared`` counts the shingles that may occur in another set; the rest are pruned from here
        on. ``prefix`` lists enough of the rarest shingles to guarantee that matching sets share
        one. ``typicality`` is highest for the original text in a group of near duplicates.
        """
        ids, hashes, sizes = self._sets(documents, selected)
        doc_freqs = lookup_aggregates(hashes & self.count_mask, counts)
        n_shared = run_sums(doc_freqs > 1, counts_to_offsets(sizes))
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        is_candidate = n_shared >= min_overlap
        hashes, doc_freqs = (
            column[np.repeat(is_candidate, sizes)] for column in (hashes, doc_freqs)
        )
        ids, sizes, n_shared, min_overlap = (
            column[is_candidate] for column in (ids, sizes, n_shared, min_overlap)
        )
        bitmaps = _build_bitmaps(hashes, sizes)

        hashes, doc_freqs, doc_indices = (
            hashes[doc_freqs > 1],
            doc_freqs[doc_freqs > 1],
            counts_to_run_ids(n_shared),
        )
        prefix_sizes = n_shared - min_overlap + 1
        prefix_indices = np.lexsort((doc_freqs, doc_indices))[
            concat_ranges(counts_to_offsets(n_shared)[:-1], prefix_sizes)
        ]
        log_freq_sums = run_sums(
            np.log(doc_freqs[prefix_indices]), counts_to_offsets(prefix_sizes)
        )
        fragment_ids = ((hashes >> 32) * self.fragments >> 32).astype(np.int64)
        segment_sizes = np.bincount(
            doc_indices * self.fragments + fragment_ids,
            minlength=len(ids) * self.fragments,
        )
        segments = _to_list_array(hashes.view(np.int64), segment_sizes)
        return pa.table(
            {
                "doc_id": ids,
                "size": sizes,
                "shared": n_shared,
                "typicality": log_freq_sums / (sizes - min_overlap + 1),
                "prefix": _to_list_array(
                    hashes[prefix_indices].view(np.int64), prefix_sizes
                ),
                "bitmap": bitmaps,
                "segments": _to_list_array(segments, np.full(len(ids), self.fragments)),
            }
        )
