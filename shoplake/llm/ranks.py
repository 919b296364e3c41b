"""Find the k-th largest value of a column without sorting or gathering the rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

BINS = 1024


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The k-th largest non-null finite value; -inf if there are fewer, inf for k < 1.

    Each pass counts the rows in equal bins and goes on within the bin that holds the
    value, until that bin is a single value. Only the counts of the bins reach the driver.
    """
    if k < 1:
        return math.inf
    values = df.select(F.col(column).cast("double").alias("x")).where(F.abs("x") < math.inf)
    while True:
        low, high, n = values.agg(F.min("x"), F.max("x"), F.count("x")).first()
        if n < k:
            return -math.inf
        if low == high:
            return low
        step = (high - low) / BINS
        bin_of = F.least(F.floor((F.col("x") - low) / step), F.lit(BINS - 1)) if step else F.lit(0)
        for b, count in sorted(values.groupBy(bin_of.alias("b")).count().collect(), reverse=True):
            if k <= count:
                break
            k -= count
        if count == n:  # too close together to be parted by bins
            return sorted((r.x for r in values.distinct().collect()), reverse=True)[0]
        values = values.where(bin_of == b)
