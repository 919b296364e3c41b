"""Find the vectors with the highest inner products, exactly, over buckets of equal length.

An inner product is at most the product of the lengths. Vectors are therefore grouped by
length, and queries meet the longest ones first; the scores found there tell how close to a
query's direction a vector of any other bucket has to lie. Where that leaves a narrow cone,
one coordinate picks the candidates, otherwise their length does. Their products are checked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, functions as F

from shoplake.llm.blocks import whole_groups
from shoplake.session import new_run_dir

BUCKETS = 16
#: Vectors and queries that a task compares at a time.
VECTORS, QUERIES = 10_000, 5_000
#: From this cosine on, one coordinate tells more than the length.
NARROW = 0.5
LAST = np.iinfo(np.int64).max


def whole(vectors: pa.Array, scale: int) -> np.ndarray:
    """The vectors with every component times ``scale`` rounded down, missing ones at the end 0."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy().astype(float) * scale)
    return out


def candidates(vectors: np.ndarray, lengths: np.ndarray, queries: np.ndarray, sizes: np.ndarray,
               least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of queries, each with all vectors whose product with one of them can be ``least``.

    ``vectors`` must come with the longest first; ``lengths`` and ``sizes`` are the lengths of
    vectors and queries.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where(sizes > 0, least / sizes, np.where(least > 0, math.inf, -math.inf)) * (1 - 1e-12)
        cosine = needed / lengths[0] if lengths[0] else np.where(needed > 0, math.inf, -math.inf)
    cone = np.flatnonzero((cosine >= NARROW) & (cosine <= 1))
    wide = np.flatnonzero(cosine < NARROW)
    if len(wide):
        yield wide, np.arange(np.searchsorted(-lengths, -needed[wide].min(), side="right"))
    if not len(cone):
        return
    unit = queries[cone] / sizes[cone, None]
    main = np.abs(unit).argmax(axis=1)
    angle, width = np.arccos(np.clip(unit[np.arange(len(cone)), main], -1, 1)), np.arccos(cosine[cone])
    low, high = np.cos(np.minimum(angle + width, math.pi)) - 1e-9, np.cos(np.maximum(angle - width, 0)) + 1e-9
    for axis in np.unique(main):
        part = vectors[:, axis] / np.maximum(lengths, 1)
        order, mine = np.argsort(part), np.flatnonzero(main == axis)
        first = np.searchsorted(part[order], low[mine].min(), side="left")
        yield cone[mine], order[first: np.searchsorted(part[order], high[mine].max(), side="right")]


def highest(scores: np.ndarray, ids: np.ndarray, least: float, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of at least ``least``, equal ones by the smaller id."""
    if len(scores) > k:
        least = max(least, np.partition(scores, len(scores) - k)[len(scores) - k])
    at = np.flatnonzero(scores >= least)
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def compare(batches: Iterator[pa.RecordBatch], scale: int, k: int) -> Iterator[pa.RecordBatch]:
    """Each query's best vectors within each group of vectors and queries."""
    for table, ends in whole_groups(batches, ["bucket", "block", "part"], 2 << 20):
        rows, ids, lengths = (table[c].to_numpy() for c in ("row", "id", "length"))
        asks, least = table["asks"].to_numpy(), table["least"].to_numpy()
        vectors, out = whole(table["vector"].combine_chunks(), scale), []
        # Whole numbers are exact in float64 up to 2 ** 53, and no part of a sum exceeds the lengths' product.
        if lengths.max(initial=0) ** 2 >= 2**52:
            vectors = vectors.astype(np.int64)
        for a, b in zip(ends[:-1], ends[1:]):
            held, asked = a + np.flatnonzero(~asks[a:b]), a + np.flatnonzero(asks[a:b])
            if not len(held) or not len(asked):
                continue
            held = held[np.argsort(-lengths[held], kind="stable")]
            for mine, near in candidates(vectors[held], lengths[held], vectors[asked], lengths[asked], least[asked]):
                near = held[near]
                products = vectors[asked[mine]] @ vectors[near].T
                for query, scores in zip(asked[mine], products):
                    best = highest(scores, ids[near], least[query], k + 1)
                    best = best[rows[near[best]] != rows[query]][:k]
                    out.append((np.full(len(best), rows[query]), ids[near[best]], scores[best].astype(np.int64)))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                             names=["query", "id", "score"])


def top_products(df: DataFrame, asks: Column, k: int = 10, scale: int = 1024, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """For the rows where ``asks`` holds, the ``k`` other rows with the highest inner products.

    Components are multiplied by ``scale`` and rounded down first, so products are whole numbers
    and exact. Returns ``query_id``, ``rank`` (int, from 1), the id column and ``score``; equal
    scores go by the smaller id, a null id comes last. With fewer than ``k`` other rows, all are
    returned. Vectors that are null or empty, hold null or non-finite components or are longer than
    2 ** 31 after scaling take no part; a shorter vector counts as ending in zeros. Ids are whole
    numbers; every row asks and answers for itself, even if rows share an id.
    """
    spark, folder = df.sparkSession, new_run_dir(df.sparkSession, "inner-products")
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    square = F.aggregate(vector, F.lit(0.0), lambda s, x: s + F.pow(F.floor(x.cast("double") * scale).cast("double"), 2))
    (df.select(F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)).alias("id"),
               vector.alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"),
               F.when(finite & (F.size(vector) > 0), F.sqrt(square)).alias("length"))
     .where(F.col("length") < 2**31).write.parquet(f"{folder}/vectors"))
    rows = spark.read.parquet(f"{folder}/vectors")
    marks = sorted(set(rows.agg(F.percentile_approx("length", [i / BUCKETS for i in range(1, BUCKETS)])).first()[0] or []))
    bucket = sum((F.col("length") < m).cast("int") for m in marks) if marks else F.lit(0)
    rows = rows.withColumn("bucket", bucket)
    sizes = rows.groupBy("bucket").agg(F.ceil(F.count("*") / VECTORS).cast("int"), F.max("length")).collect()
    parts = max(1, -(-rows.where("asks").count() // QUERIES))

    def found_in(buckets: list[Row], queries: DataFrame) -> DataFrame:
        """Best vectors of these buckets (at most ``BUCKETS``), for queries that can score there."""
        places = F.array(*(F.struct(F.lit(b).alias("bucket"), F.lit(n).alias("blocks"), F.lit(top).alias("longest"))
                           for b, n, top in buckets))
        blocks = F.element_at(F.create_map(*(F.lit(x) for b, n, _ in buckets for x in (b, n))), F.col("bucket"))
        held = rows.where(F.col("bucket").isin([b for b, _, _ in buckets])).select(
            "bucket", F.pmod(F.xxhash64("row"), blocks).cast("int").alias("block"),
            F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
            "row", "id", "vector", "length", F.lit(False).alias("asks"), F.lit(-math.inf).alias("least"))
        asked = (queries.select("row", "id", "vector", "length", "least", F.inline(places))
                 .where(F.col("longest") * F.col("length") * (1 + 1e-12) >= F.col("least"))
                 .select("bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                         F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias("part"),
                         "row", "id", "vector", "length", F.lit(True).alias("asks"), "least"))
        return (held.unionByName(asked).repartition("bucket", "block", "part")
                .sortWithinPartitions("bucket", "block", "part")
                .mapInArrow(lambda batches: compare(batches, scale, k), "query long, id long, score long"))

    in_order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    queries = rows.where("asks").drop("asks", "bucket")
    if not sizes:
        return spark.createDataFrame([], f"query_id long, rank int, {id_column} long, score long")
    sizes.sort()
    found_in(sizes[:1], queries.withColumn("least", F.lit(-math.inf))).write.parquet(f"{folder}/longest")
    longest = spark.read.parquet(f"{folder}/longest")
    least = (longest.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") == k)
             .select(F.col("query").alias("row"), F.col("score").cast("double").alias("least")))
    found = longest
    if sizes[1:]:
        found = found.unionByName(found_in(sizes[1:], queries.join(least, "row", "left").fillna(-math.inf, ["least"])))
    best = found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
    asked_by = rows.where("asks").select(F.col("row").alias("query"), F.col("id").alias("query_id"))
    return best.join(asked_by, "query").select(
        F.nullif("query_id", F.lit(LAST)).alias("query_id"), F.col("rank").cast("int").alias("rank"),
        F.nullif("id", F.lit(LAST)).alias(id_column), "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str, every: int = 100) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return top_products(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % every == 0)
