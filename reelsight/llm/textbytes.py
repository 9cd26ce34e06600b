"""Arrow text columns as flat byte arrays, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def portions(batches: Iterator[pa.RecordBatch], column: int = 1,
             limit: int = 8_000_000) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in portions of about ``limit`` text bytes (a longer text comes alone).

    Each comes with the bytes of its texts in a row, every text followed by a
    line feed, and where each text's bytes end.  Null texts count as empty.
    Workers outlive their tasks, so Arrow's free memory goes back at the end.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        texts = pc.binary_join_element_wise(texts, pa.scalar("\n", texts.type), pa.scalar("", texts.type))
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row), data[offsets[row]:offsets[end]], offsets[row + 1:end + 1] - offsets[row]
            row = end
    pa.default_memory_pool().release_unused()


# ASCII white space becomes 0, capitals their lower-case letters.
WORD_BYTES = np.array([0 if byte == 32 or 9 <= byte <= 13 else byte + 32 if 65 <= byte <= 90 else max(byte, 1)
                       for byte in range(256)], np.uint8)


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of true values starts and ends."""
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


_POWER = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
KEPT_POWERS = 1 << 20


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rising powers of an odd number and of its inverse."""
    factors = np.array([[_POWER], [pow(_POWER, -1, 1 << 64)]], np.uint64).repeat(size, axis=1)
    factors[:, 0] = 1
    return tuple(np.multiply.accumulate(factors, axis=1))


class RangeHasher:
    """64-bit hashes of any stretches of a byte array, each in constant time.

    A running sum of the bytes' codes times rising powers of an odd number gives
    the sum of every stretch; dividing by the power at its start makes it depend
    on the bytes alone.
    """

    # The powers for up to ``KEPT_POWERS`` places stay in the worker; those for a longer text go with its hasher.
    _kept: tuple[np.ndarray, np.ndarray] | None = None

    def __init__(self, data: np.ndarray):
        if len(data) < KEPT_POWERS:
            RangeHasher._kept = RangeHasher._kept or _powers(KEPT_POWERS)
            powers, self.inverses = RangeHasher._kept
        else:
            powers, self.inverses = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * powers[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits, in place."""
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values
