"""Elias-Fano coding: store n sorted integers up to u in about 2 + log2(u / n) bits each.

The low bits of each value are stored verbatim. The high part of value i sets bit `high + i` of a
bit vector and is recovered by a select query, which finds the i-th set bit. See Vigna,
"Quasi-Succinct Indices" (WSDM 2013).
"""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

# Sampling interval of the select index, in set bits. Each sample is a 32-bit position.
SELECT_STEP = 256

_HEADER = struct.Struct("<IB")


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of up to a billion unsigned 64-bit integers with random access."""

    count: int
    low_bits: int
    samples: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Compress a non-decreasing sequence."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not decrease")
        mean_gap = int(values.max(initial=0)) // max(len(values), 1)
        low_bits = max(mean_gap.bit_length() - 1, 0)
        positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        highs = np.zeros(positions.max(initial=-1) + 1, bool)
        highs[positions] = True
        value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        lows = np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little")
        samples = positions[::SELECT_STEP].astype("<u4")
        return cls(len(values), low_bits, samples, _pack(lows), _pack(highs))

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        """Deserialize the output of `to_bytes` without decoding any values."""
        count, low_bits = _HEADER.unpack_from(content)
        sizes = [4 * -(-count // SELECT_STEP), -(-count * low_bits // 8)]
        body = np.frombuffer(content, np.uint8)[_HEADER.size :]
        samples, lows, highs = np.split(body, np.cumsum(sizes))
        return cls(count, low_bits, samples.view("<u4"), lows, highs)

    def to_bytes(self) -> bytes:
        """Serialize the count and low-bit width, then the select samples, low bits and high bits."""
        parts = (part.tobytes() for part in (self.samples, self.lows, self.highs))
        return _HEADER.pack(self.count, self.low_bits) + b"".join(parts)

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.values(index, index + 1)[0])

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode the index range [start, stop), at a cost independent of the other values."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(f"no values from {start} to {stop} among {self.count}")
        highs = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        bits = _unpack(self.lows, start * self.low_bits, stop * self.low_bits)
        powers = 1 << np.arange(self.low_bits, dtype=np.uint64)
        return (
            highs << self.low_bits | bits.reshape(stop - start, self.low_bits) @ powers
        )

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Locate the set bits ranked [start, stop) by scanning between the enclosing samples."""
        sample, offset = divmod(start, SELECT_STEP)
        end_sample = -(-stop // SELECT_STEP)
        start_bit = int(self.samples[sample])
        end_bit = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        positions = start_bit + np.flatnonzero(_unpack(self.highs, start_bit, end_bit))
        return positions[offset : offset + stop - start]


def _pack(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    bits = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return bits[start % 8 :][: stop - start]
