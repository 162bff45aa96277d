"""Elias-Fano coding of a non-decreasing sequence (Vigna, "Quasi-succinct indices", 2013).

For n values up to u, the lowest floor(log2(u / n)) bits of each are stored verbatim. The high bits
are unary-coded: value i sets bit ``high + i`` of a bit vector. This takes about 2 + log2(u / n)
bits per value. A skip pointer records every 128th set bit, so a lookup needs only a short scan.

Layout, all little-endian: count (uint32), number of low bits (uint8), the skip pointers (uint32
each), the low bits, the unary bit vector. Both bit strings are padded to whole bytes.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = "<IB"
_STRIDE = 128


def _bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    unpacked = np.unpackbits(packed[start // 8 : (stop + 7) // 8], bitorder="little")
    return unpacked[start % 8 :][: stop - start]


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned integers of up to 64 bits."""
    values, count = np.asarray(values, np.uint64), len(values)
    if (values[1:] < values[:-1]).any():
        raise ValueError("the values must not decrease")
    if not count:
        return struct.pack(_HEADER, 0, 0)
    width = max(0, (int(values[-1]) // count).bit_length() - 1)
    low = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    unary = np.zeros(positions[-1] + 1, np.uint8)
    unary[positions] = 1
    return b"".join(
        [
            struct.pack(_HEADER, count, width),
            positions[::_STRIDE].astype("<u4").tobytes(),
            np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
            np.packbits(unary, bitorder="little").tobytes(),
        ]
    )


class EliasFano:
    """Random access to an encoded sequence without decoding it in full."""

    def __init__(self, encoded: bytes):
        self._count, self._width = struct.unpack_from(_HEADER, encoded)
        body = np.frombuffer(encoded, np.uint8)[struct.calcsize(_HEADER) :]
        low_start = 4 * -(-self._count // _STRIDE)
        unary_start = low_start + (self._count * self._width + 7) // 8
        skip_pointers, self._low, self._unary = np.split(body, [low_start, unary_start])
        self._noted = skip_pointers.view("<u4")

    def __len__(self) -> int:
        return self._count

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at positions ``[start, stop)`` as unsigned 64-bit integers."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"no values {start} to {stop} among {self._count}")
        if start == stop:
            return np.zeros(0, np.uint64)
        start_block = start // _STRIDE
        stop_block = -(-stop // _STRIDE)
        first_bit = int(self._noted[start_block])
        last_bit = (
            int(self._noted[stop_block])
            if stop_block < len(self._noted)
            else 8 * len(self._unary)
        )
        set_bits = first_bit + np.flatnonzero(_bits(self._unary, first_bit, last_bit))
        high = set_bits[start % _STRIDE :][: stop - start] - np.arange(start, stop)

        low_bits = _bits(self._low, start * self._width, stop * self._width).astype(
            np.uint64
        )
        low = low_bits.reshape(stop - start, self._width) << np.arange(
            self._width, dtype=np.uint64
        )
        return (high.astype(np.uint64) << np.uint64(self._width)) | low.sum(1)
