"""Texts inside Arrow tasks: bounded slices, raw bytes, and hashed words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoplake.llm.ragged import bounds, gather

#: Bytes of text that a task works on at a time (one longer text goes alone).
SLICE_BYTES = 2 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str,
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, whatever the texts' lengths."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(False) + 64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(df: DataFrame, column: str, work: Callable[[pa.RecordBatch], pa.RecordBatch],
              schema: str) -> DataFrame:
    """Apply ``work`` to bounded slices of the rows, in Arrow form."""
    return df.mapInArrow(lambda batches: map(work, slices(batches, column)), schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, end to end, and the texts' offsets; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][: len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=4)
def _steps(factor: int, size: int) -> np.ndarray:
    out = np.full(size, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, from two short tables."""
    high = _steps(pow(base, 1 << 16, 1 << 64), 1 << max(4, (n >> 16).bit_length()))[: (n >> 16) + 1]
    return (high[:, None] * _steps(base, 1 << 16)).reshape(-1)[:n] if n > 1 << 16 else _steps(base, 1 << 16)[:n]


class RunHashes:
    """64-bit hashes of any byte ranges of ``data``: equal ranges, equal hashes."""

    def __init__(self, data: np.ndarray) -> None:
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=self.prefix[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = self.prefix[ends] - self.prefix[starts]
        if len(starts):
            low, high = _steps(INVERSE, 1 << 16), pow(INVERSE, 1 << 16, 1 << 64)
            h *= low[starts & 0xFFFF] * _steps(high, 1 << max(4, (len(self.prefix) >> 16).bit_length()))[starts >> 16]
        return mixed(h + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Unmixed hashes of all ranges of ``size`` bytes."""
        h = self.prefix[size:] - self.prefix[:-size]
        return h * powers(INVERSE, len(h))


BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@dataclass
class Words:
    """Words (runs of anything but ASCII white space) of several texts, in order."""

    data: np.ndarray
    offsets: np.ndarray   # of the texts in data
    starts: np.ndarray    # of the words in data
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray    # of the texts in the words
    runs: RunHashes

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.bounds))


def words_of(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    solid = ~BLANK[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    full = np.flatnonzero(np.diff(offsets))
    first[offsets[full]] = solid[offsets[full]]
    last[offsets[full + 1] - 1] = solid[offsets[full + 1] - 1]
    starts, ends, runs = np.flatnonzero(first), np.flatnonzero(last) + 1, RunHashes(data)
    return Words(data, offsets, starts, ends, runs(starts, ends), np.searchsorted(starts, offsets), runs)


def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and the texts' bounds in them."""
    counts = np.maximum(np.diff(words.bounds) - (n - 1), 0)
    first = np.arange(len(words.hashes) - n + 1) if len(words.hashes) >= n else np.zeros(0, np.int64)
    h = np.zeros(len(first), np.uint64)
    for k in range(n):
        h = mixed(h * np.uint64(BASE) + words.hashes[k: k + len(first)])
    return gather(h, words.bounds[:-1], counts), bounds(counts)


class WordCodes(dict):
    """Integer codes of words, worked out once per distinct word and then looked up.

    ``encode(words)`` gives all codes end to end and each word's number of codes.
    The table starts afresh beyond ``most`` words, so its memory is bounded.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 most: int = 400_000) -> None:
        self.encode, self.most = encode, most
        self._restart()

    def _restart(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.codes, self.lengths, self.starts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = at = len(self)
        return at

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all ``words`` end to end, and the number of codes of each."""
        if len(self) > self.most or len(self.codes) > 16 * self.most:
            self._restart()
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            codes, lengths = self.encode(self.new)
            self.starts = np.concatenate([self.starts, bounds(lengths)[:-1] + len(self.codes)])
            self.codes = np.concatenate([self.codes, codes])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.new = []
        lengths = self.lengths[at]
        return gather(self.codes, self.starts[at], lengths), lengths
