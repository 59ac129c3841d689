"""Compact sorted integers (Elias-Fano coding) and memory-mapped files of number arrays.

A sorted sequence is split into low bits, stored as they are, and high bits, stored in
unary in one bit vector. This takes about two bits per number more than its low bits and
still gives direct access and search. Running counts of both kinds of high bits are stored
beside them, so that a mapped sequence takes no memory of its own. All operations take
arrays of queries.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs

U = np.uint64
_ONE, _SIX, _63 = U(1), U(6), U(63)


def _locate(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """File system and path of ``uri``. Spark writes ``s3a`` where Arrow writes ``s3``."""
    return arrow_fs.FileSystem.from_uri(f"s3{uri[3:]}" if uri.startswith("s3a://") else uri)


def write_arrays(uri: str, arrays: list[np.ndarray]) -> None:
    """Store arrays of unsigned 64-bit integers in one file, ready to be memory-mapped."""
    system, path = _locate(uri)
    system.create_dir(os.path.dirname(path), recursive=True)
    schema = pa.schema([("words", pa.uint64())])
    with system.open_output_stream(path) as out, pa.ipc.new_file(out, schema) as file:
        for array in arrays:
            file.write_batch(pa.record_batch([pa.array(array.astype(U, copy=False))], schema=schema))


def map_arrays(uri: str) -> list[np.ndarray]:
    """The arrays of a file, mapped into memory rather than read.

    A file of remote storage is first copied to a local file, which is unlinked as soon
    as it is mapped, so nothing is left behind however the process ends.
    """
    system, path = _locate(uri)
    if isinstance(system, arrow_fs.LocalFileSystem):
        file = pa.ipc.open_file(pa.memory_map(path))
    else:
        with tempfile.NamedTemporaryFile() as local:
            arrow_fs.copy_files(path, local.name, source_filesystem=system,
                                destination_filesystem=arrow_fs.LocalFileSystem())
            file = pa.ipc.open_file(pa.memory_map(local.name))
    return [file.get_batch(i).column(0).to_numpy() for i in range(file.num_record_batches)]


def _select(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Position of the ``rank``-th set bit (from 0) of each word."""
    words, rank, at = words.copy(), rank.copy(), np.zeros(len(words), U)
    for width in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(words & U((1 << width) - 1)).astype(np.int64)
        skip = rank >= below
        rank -= np.where(skip, below, 0)
        step = np.where(skip, U(width), U(0))
        words >>= step
        at += step
    return at.astype(np.int64)


class EliasFano:
    """A sorted sequence of unsigned integers below 2^63."""

    #: Number of arrays that :meth:`encode` returns.
    ARRAYS = 5

    def __init__(self, header: np.ndarray, low: np.ndarray, high: np.ndarray, ones: np.ndarray, zeros: np.ndarray):
        self.size, self.width = int(header[0]), int(header[1])
        self.low, self.high = low, high
        self.ones, self.zeros = ones.view(np.int64), zeros.view(np.int64)

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        """Header, low bits and high bits of the sorted ``values``, and the set and clear high bits before each word."""
        values = values.astype(U)
        n, top = len(values), int(values[-1]) + 1 if len(values) else 1
        width = max(0, (top // max(1, n)).bit_length() - 1)
        low = np.zeros(n * width // 64 + 2, U)
        high = np.zeros(((top >> width) + n) // 64 + 2, U)
        if width:
            at = np.arange(n, dtype=U) * U(width)
            part, word, shift = values & U((1 << width) - 1), (at >> _SIX).astype(np.int64), at & _63
            np.bitwise_or.at(low, word, part << shift)
            np.bitwise_or.at(low, word + 1, np.where(shift > 0, part >> ((U(64) - shift) & _63), U(0)))
        at = (values >> U(width)) + np.arange(n, dtype=U)
        np.bitwise_or.at(high, (at >> _SIX).astype(np.int64), _ONE << (at & _63))
        set_bits = np.bitwise_count(high).astype(np.int64)
        ones = np.cumsum(set_bits) - set_bits
        zeros = np.arange(len(high), dtype=np.int64) * 64 - ones
        return [np.array([n, width], U), low, high, ones.view(U), zeros.view(U)]

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(i), U)
        at = i.astype(U) * U(self.width)
        word, shift = (at >> _SIX).astype(np.int64), at & _63
        upper = np.where(shift > 0, self.low[word + 1] << ((U(64) - shift) & _63), U(0))
        return (self.low[word] >> shift | upper) & U((1 << self.width) - 1)

    def _ends(self, high: np.ndarray) -> np.ndarray:
        """Number of elements whose high bits are at most ``high`` (which may be -1)."""
        wanted = np.maximum(high, 0)
        word = np.searchsorted(self.zeros, wanted, "right") - 1
        at = word * 64 + _select(~self.high[word], wanted - self.zeros[word])
        return np.where(high < 0, 0, at - wanted)

    def get(self, i: np.ndarray) -> np.ndarray:
        """Elements number ``i``."""
        word = np.searchsorted(self.ones, i, "right") - 1
        at = word * 64 + _select(self.high[word], i - self.ones[word])
        return (at - i).astype(U) << U(self.width) | self._low(i)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Positions of ``values``, -1 where absent."""
        if not self.size:
            return np.full(len(values), -1)
        high = (values >> U(self.width)).astype(np.int64)
        inside = high < len(self.high) * 64 - self.size - 1
        high = np.where(inside, high, 0)
        first, last = self._ends(high - 1), self._ends(high)
        end, wanted = last.copy(), values & U((1 << self.width) - 1)
        while (open_ := np.flatnonzero(first < last)).size:  # binary search among equal high bits
            middle = (first[open_] + last[open_]) // 2
            less = self._low(middle) < wanted[open_]
            first[open_] = np.where(less, middle + 1, first[open_])
            last[open_] = np.where(less, last[open_], middle)
        hit = inside & (first < end)
        hit[hit] = self._low(first[hit]) == wanted[hit]
        return np.where(hit, first, -1)
