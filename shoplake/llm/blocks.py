"""Compare all members of large groups with each other, in blocks that fit a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def in_block_pairs(members: DataFrame, key: str, blocks: str, spread: str) -> DataFrame:
    """Repeat each member for all pairs of blocks that its own is part of.

    A group of ``blocks`` blocks deals its members out by a hash of ``spread``; every two
    members then meet in just one of the groups (``key``, ``low``, ``high``), where ``own``
    says which block a member belongs to. The rows come grouped and sorted by these keys.
    """
    return (members.withColumn("own", F.pmod(F.xxhash64(spread), F.col(blocks)).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other")
            .repartition(key, "low", "high").sortWithinPartitions(key, "low", "high"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], most: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, of about ``most`` bytes or one group, with the groups' bounds."""
    held: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table), bool)
        new[:1] = True
        for k in keys:
            values = table[k].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    def pieces() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, int(len(batch) * most / 2 / max(1, batch.nbytes)))
            yield from (batch.slice(at, rows) for at in range(0, len(batch), rows))

    size = 0
    for batch in pieces():
        held.append(batch)
        size += batch.nbytes
        if size >= most:
            table = pa.Table.from_batches(held)
            at = starts(table)
            if len(at) > 1:
                yield table.slice(0, at[-1]), at
                table = table.slice(at[-1]).take(np.arange(len(table) - at[-1]))
            held, size = table.to_batches(), table.nbytes
    if held and (table := pa.Table.from_batches(held)).num_rows:
        yield table, np.append(starts(table), len(table))


def joined(links: np.ndarray) -> np.ndarray:
    """Smallest index that each index can reach over a symmetric matrix of links."""
    label = np.arange(len(links))
    while True:
        near = np.where(links, label, len(links)).min(axis=1, initial=len(links))
        new = np.minimum(label, near)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new
