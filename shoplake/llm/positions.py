"""Number all rows of a table in a given order, without bringing them to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Bits of Spark's increasing ids that count the rows within a partition.
ROW_BITS = 33


def numbered(df: DataFrame, order: list[Column], name: str, path: str) -> DataFrame:
    """``df`` with a column ``name``: each row's place in the given order, from 1.

    Rows are dealt out by ranges of the order, sorted within them and written to ``path``. Only
    the sizes of the ranges are then added up. Rows that are equal in the order take
    neighbouring places. ``name`` must be free in ``df``.
    """
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn(name, F.monotonically_increasing_id()).write.parquet(path))
    rows = df.sparkSession.read.parquet(path)
    part = F.shiftright(name, ROW_BITS)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    place = F.col("_before") + F.col(name).bitwiseAND(F.lit((1 << ROW_BITS) - 1)) + 1
    return rows.join(before, part == F.col("_part")).withColumn(name, place).select(*df.columns, name)
