"""Numpy helpers for many variable-length runs that lie in one flat array."""

from __future__ import annotations

import numpy as np


def positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Flat positions of all items of the runs, run after run."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs' items, run after run."""
    return values[positions(starts, lengths)]


def bounds(lengths: np.ndarray) -> np.ndarray:
    """Offsets 0, n1, n1+n2, ... of runs laid end to end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each run between neighbouring offsets; 0 for an empty run."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    total = np.concatenate([[0], np.cumsum(values, dtype=kind)])
    return total[offsets[1:]] - total[offsets[:-1]]
