"""Vectorized tokenization of Arrow text columns into words or lines."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberlake.llm.arrays import (
    byte_hashes,
    changes,
    counts_to_offsets,
    concat_ranges,
    rolling_hashes,
)

SLICE_BYTES = 1536 * 1024

Texts = pa.Array | pa.ChunkedArray


@dataclass(frozen=True)
class TextSpans:
    """Tokens (words or lines) of a batch of texts, indexed consecutively across the batch.

    Token ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at ``data[origins[t]]``, is
    followed by one separator, and contains the tokens from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.offsets)

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given token."""
        return np.searchsorted(self.offsets, token_indices, side="right") - 1

    def window_counts(self, width: int) -> np.ndarray:
        """Count the windows of ``width`` consecutive tokens in each text."""
        return np.maximum(self.counts() - width + 1, 0)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` tokens that fits within one text."""
        return concat_ranges(self.offsets[:-1], self.window_counts(width))

    def window_hashes(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of the ``width`` tokens beginning at each index in ``starts``."""
        return rolling_hashes(self.hashes, starts, starts + width)

    def merged(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge sorted token ranges that overlap or are adjacent within the same text."""
        is_range_start = changes(self.text_of(starts))
        is_range_start[1:] |= starts[1:] > ends[:-1]
        return starts[is_range_start], ends[np.roll(is_range_start, -1)]


def _build_spans(
    data: np.ndarray, origins: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> TextSpans:
    hashes = byte_hashes(
        data.view(np.uint8), starts * data.itemsize, ends * data.itemsize
    )
    return TextSpans(
        data, origins, starts, ends, np.searchsorted(starts, origins), hashes
    )


def _split_on_separators(
    data: np.ndarray, origins: np.ndarray, is_separator: np.ndarray
) -> TextSpans:
    boundaries = np.flatnonzero(np.diff(is_separator, prepend=True))
    return _build_spans(data, origins, boundaries[0::2], boundaries[1::2])


def _encode_texts(texts: Texts) -> np.ndarray:
    return texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def _text_offsets(texts: Iterable[str | bytes]) -> np.ndarray:
    return counts_to_offsets(np.fromiter(map(len, texts), np.int64) + 1)


def _to_utf8_buffer(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    encoded = _encode_texts(texts)
    return np.frombuffer(b"\n".join([*encoded, b" " * 8]), np.uint8), _text_offsets(
        encoded
    )


def code_points(
    texts: Texts, normalize: Callable[[str], str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return all code points, mapped through ``normalize``, and the start offset of each text."""
    strings = [text.decode(errors="replace") for text in _encode_texts(texts)]
    codes = np.frombuffer(" ".join([*strings, "  "]).encode("utf-32-le"), np.uint32)
    lookup = np.zeros(codes.max() + 1, np.uint32)
    lookup[codes] = 1
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [ord(normalize(chr(code))) for code in distinct_codes]
    return lookup.take(codes), _text_offsets(strings)


def split_words(texts: Texts) -> TextSpans:
    """Split UTF-8 bytes on ASCII whitespace, without normalization. Null texts have no words."""
    data, origins = _to_utf8_buffer(texts)
    return _split_on_separators(
        data, origins, (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    )


def split_plain_words(texts: Texts) -> TextSpans:
    """Split texts into lowercase Unicode alphanumeric words, with offsets in code points."""
    data, origins = code_points(
        texts, lambda char: char.lower()[0] if char.isalnum() else " "
    )
    return _split_on_separators(data, origins, data == 0x20)


def split_lines(texts: Texts) -> TextSpans:
    """Split UTF-8 bytes on line feeds. A null or empty text yields one empty line."""
    data, origins = _to_utf8_buffer(texts)
    ends = np.flatnonzero(data == 0x0A)
    return _build_spans(data, origins, np.append(0, ends + 1)[:-1], ends)


def remove_spans(
    texts: Texts, tokens: TextSpans, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the UTF-8 token ranges returned by :meth:`TextSpans.merged`, preserving nulls.

    Each range is removed with its trailing separator, or its leading one if it ends the text.
    """
    text_indices = tokens.text_of(starts)
    is_last = ends == tokens.offsets[text_indices + 1]
    is_first = starts == tokens.offsets[text_indices]
    cut_starts = np.where(
        is_last & ~is_first, tokens.ends[starts - 1], tokens.starts[starts]
    )
    cut_ends = np.where(
        is_last, tokens.ends[ends - 1], tokens.starts.take(ends, mode="clip")
    )
    cut_offsets = np.searchsorted(text_indices, np.arange(len(tokens.origins)))
    data, cleaned_texts = tokens.data.data, []
    for (origin, next_origin), (low, high) in zip(
        pairwise(tokens.origins), pairwise(cut_offsets)
    ):
        keep_ranges = zip(
            [origin, *cut_ends[low:high]], [*cut_starts[low:high], next_origin - 1]
        )
        cleaned_texts.append(b"".join(data[start:end] for start, end in keep_ranges))
    null_mask = texts.is_null().to_numpy(zero_copy_only=False)
    return pa.array(cleaned_texts, pa.binary(), mask=null_mask).view(pa.string())


def iter_slices(texts: Texts) -> Iterator[slice]:
    """Yield row slices with about ``SLICE_BYTES`` of text each, to limit task memory."""
    origins = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    starts = np.flatnonzero(changes(origins // SLICE_BYTES))
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`iter_slices` to its ``text`` column."""
    return (batch[rows] for batch in batches for rows in iter_slices(batch["text"]))
