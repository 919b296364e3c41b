"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplake.session import new_run_dir


def components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (columns ``a``, ``b``) can reach: ``node``, ``component``.

    Alternates two steps until the edges form stars: every node links its larger neighbours
    to its smallest one, then its smaller neighbours and itself. Both only ever group by a
    node to find a minimum, so a node with very many neighbours is combined before the
    shuffle. Every pass is written to the shared folder, which cuts the lineage. Nodes in no
    edge, or only in edges with themselves or null, are not returned.
    """
    spark, folder, turn = edges.sparkSession, new_run_dir(edges.sparkSession, "components"), 0

    def written(pairs: DataFrame) -> DataFrame:
        nonlocal turn
        turn += 1
        pairs.where("a > b").distinct().write.parquet(f"{folder}/{turn}")
        return spark.read.parquet(f"{folder}/{turn}")

    def to_least(links: DataFrame, least: DataFrame) -> DataFrame:
        return links.join(least, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))

    down = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        down = written(to_least(both.where("b > a"), least).unionByName(down.groupBy("a").agg(F.min("b").alias("b"))))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        down = written(to_least(down, least).unionByName(least.withColumnRenamed("m", "b")))
        roles = (down.select(F.col("a").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("root"))
                 .unionByName(down.select(F.col("b").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("root")))
                 .groupBy("n").agg(F.sum("up").alias("up"), F.max("root").alias("root")))
        if roles.where("up > 1 or (up = 1 and root = 1)").isEmpty():
            return (down.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
