"""Elias-Fano encoding of sorted integers, with in-place reads from any buffer."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from coppice.llm.arrays import sliding_byte_view

_HEADER_WORDS = 3


def encode(values: np.ndarray) -> bytes:
    """Encode n ascending values with maximum u in about n * (2 + log2(u / n)) bits.

    The low bits of each value are bit-packed, and the high bits are stored as unary-coded gaps.
    """
    count = len(values)
    max_value = int(values[-1]) if len(values) else 0
    width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    bit_offsets = np.arange(count) * width
    low_bits = (values & ((1 << width) - 1)).astype(np.uint64)
    shifts = (bit_offsets & 63).astype(np.uint64)
    packed = np.zeros(count * width // 64 + 2, "<u8")
    np.add.at(packed, bit_offsets >> 6, low_bits << shifts)
    np.add.at(
        packed,
        (bit_offsets >> 6) + 1,
        low_bits >> np.uint64(1) >> (np.uint64(63) - shifts),
    )
    unary = np.zeros(((max_value >> width) + count) // 64 * 64 + 64, bool)
    unary[(values >> width) + np.arange(count)] = True
    header = np.array([count, width, len(packed)], "<i8")
    return header.tobytes() + packed.tobytes() + np.packbits(unary).tobytes()


class EliasFano:
    """Vectorized random access and successor search over the output of :func:`encode`.

    The low bits are read in place. The select index over the unary part is built lazily.
    """

    def __init__(self, buffer: np.ndarray) -> None:
        self.count, self._width, n_words = (
            buffer[: 8 * _HEADER_WORDS].view("<i8").tolist()
        )
        low_bytes, self._unary = np.split(buffer[8 * _HEADER_WORDS :], [8 * n_words])
        self._lows = sliding_byte_view(low_bytes, "<i8")

    @cached_property
    def _highs(self) -> np.ndarray:
        set_bits = np.flatnonzero(np.unpackbits(self._unary).view(bool))
        return (set_bits - np.arange(self.count)).astype(np.int32)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        """The start index of each high-bits bucket, followed by two sentinels equal to ``count``."""
        bucket_sizes = np.bincount(self._highs)
        return np.concatenate([[0], np.cumsum(bucket_sizes), [self.count]]).astype(
            np.int32
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._highs[indices].astype(np.int64) << self._width | self._low(indices)

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or ``count`` if there is none."""
        bucket = np.minimum(targets >> self._width, len(self._bucket_starts) - 2)
        left, right = (
            self._bucket_starts[idx].astype(np.int64) for idx in (bucket, bucket + 1)
        )
        low_bits = targets & ((1 << self._width) - 1)
        active = np.flatnonzero(left < right)
        while len(active):
            mid = (left[active] + right[active]) >> 1
            is_below = self._low(mid) < low_bits[active]
            left[active[is_below]] = mid[is_below] + 1
            right[active[~is_below]] = mid[~is_below]
            active = active[left[active] < right[active]]
        return left

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return self._lows[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )
