"""Row selection by position: first row per key and occurrence numbers.

Both are written so that a key repeated in a large share of all rows never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per key: the one that is first in ``order_by``.

    A grouped ``min_by`` keyed on the ordering fields: it combines map-side,
    so a key repeated in a third of all rows still reaches the shuffle as one
    row per map task. Null keys form one group; ``order_by`` must identify a
    row within its key.
    """
    rest = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order_by]))
    return (df.groupBy(*keys).agg(first.alias("_first"))
            .select(*keys, *[F.col("_first")[c].alias(c) for c in rest])
            .select(*df.columns))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def number_repeats(df: DataFrame, keys: Sequence[str], file_col: str = "_file",
                   row_col: str = "_row", block_rows: int = 1 << 20) -> DataFrame:
    """Rows whose key occurred earlier, numbered 2, 3, ... in (file, row) order.

    Rows are cut into blocks of at most ``block_rows`` consecutive positions
    of one file. Per key and block only a count travels (combined map-side);
    running sums of those counts give each block's starting number, and rows
    are numbered inside their block. So the widest group any task sorts is
    one block, however many rows a key holds. Keys that occur once are
    dropped before any row is numbered. Adds ``occurrence`` (int).
    """
    block = [file_col, "_block"]
    blocked = df.withColumn("_block", F.floor(F.col(row_col) / F.lit(block_rows)))
    by_key = Window.partitionBy(*keys)
    before = by_key.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocked.groupBy(*keys, *block).agg(F.count("*").alias("_n"))
               .withColumn("_total", F.sum("_n").over(by_key))
               .where(F.col("_total") > 1)
               .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select(*[F.col(c).alias(f"_o{c}") for c in [*keys, *block]], "_before"))
    renamed = offsets.select(*[F.col(f"_o{c}").alias(c) for c in [*keys, *block]], "_before")
    on = _null_safe_on(blocked, renamed, [*keys, *block])
    joined = blocked.join(renamed, on, "inner").select(blocked["*"], renamed["_before"])
    inside = Window.partitionBy(*keys, *block).orderBy(row_col)
    numbered = joined.withColumn(
        "occurrence", (F.col("_before") + F.row_number().over(inside)).cast("int"))
    return numbered.where(F.col("occurrence") > 1).drop("_block", "_before")
