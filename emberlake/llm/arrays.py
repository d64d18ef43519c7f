"""Shared NumPy helpers for tasks: hashing, ragged ranges and grouping."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of values delimited by ``offsets``, returning zero for empty runs."""
    is_nonempty = offsets[:-1] < offsets[1:]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte slice to 64 bits. ``data`` needs 8 bytes of padding after the last slice."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = uint64_view[offsets] & _BYTE_MASKS.take(remaining_bytes, mode="clip")
        return mix64(blocks ^ (remaining_bytes + 1).view(np.uint64) * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    multiblock_ids = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[multiblock_ids] - 1) // 8
    slice_ids = np.repeat(multiblock_ids, tail_counts)
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_blocks(
        starts[slice_ids] + tail_offsets, lengths[slice_ids] - tail_offsets
    )
    hashes[multiblock_ids] = mix64(
        hashes[multiblock_ids] + run_sums(tail_hashes, counts_to_offsets(tail_counts))
    )
    return hashes


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each slice of ``hashes``, in O(1) per slice via prefix sums."""
    powers = np.full(len(hashes), GOLDEN_RATIO_64, np.uint64).cumprod()
    inverse_powers = np.full(
        len(hashes), pow(GOLDEN_RATIO_64, -1, 1 << 64), np.uint64
    ).cumprod()
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(np.multiply(powers, hashes, out=powers), out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def _sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the sorted hashes.

    Sorting values is several times faster than ``argsort``, so indices are packed into the low
    bits. The second sort runs on nearly sorted hashes and takes linear time.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    nearly_sorted = hashes[order]
    fixup_order = np.argsort(nearly_sorted, kind="stable")
    return order[fixup_order], nearly_sorted[fixup_order]


class HashGroups:
    """Unsigned hashes grouped by value. ``keys`` holds the distinct hashes in ascending order."""

    def __init__(self, hashes: np.ndarray):
        self.order, sorted_hashes = _sort_hashes(hashes)
        self.starts = np.flatnonzero(changes(sorted_hashes))
        self.keys = sorted_hashes[self.starts]

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Scatter per-key values back to every occurrence of each key, in the original order."""
        result = np.empty(len(self.order), values.dtype)
        result[self.order] = np.repeat(
            values, np.diff(self.starts, append=len(self.order))
        )
        return result
