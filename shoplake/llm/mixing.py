"""Mix sources for training: temper their token shares, then deal documents into blocks.

A source's weight is its token share to the power of an exponent between 0 (all sources
alike) and 1 (natural shares). The exponent is the smallest that keeps a limit on how often
any source repeats, or on the mix's entropy. The weights are then realised: each pass over a
source is a new random order, and every block of the result holds each source's share.
Only built-in functions run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shoplake.session import new_run_dir

STEPS = 32


def uniform(*parts: Column) -> Column:
    """A number from 0 up to 1 that follows from the parts alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def tempered_exponent(totals: DataFrame, max_repeats: float | None = None, max_entropy: float | None = None) -> float:
    """Smallest exponent at which no source is read more than ``max_repeats`` times as often as
    the largest, and the weights' entropy (in nats) is at most ``max_entropy``.

    ``totals`` has ``tokens`` per source. Each pass over it tries 31 exponents at once and goes
    on between the last that fails and the first that holds. If none holds, the answer is 1.
    """
    tokens = F.col("tokens").cast("double")
    totals = totals.where("tokens > 0").withColumn("share", tokens / F.lit(totals.agg(F.sum("tokens")).first()[0] or 1))
    low, high = 0.0, 1.0
    while high - low > 1e-7:
        tries = [low + (high - low) * k / STEPS for k in range(0 if low == 0 else 1, STEPS)]
        row = totals.agg(*(x for a in tries for x in (
            F.sum(F.pow("share", F.lit(a))), F.sum(F.pow("share", F.lit(a)) * F.log("share")),
            F.max(F.pow("share", F.lit(a - 1))) / F.min(F.pow("share", F.lit(a - 1)))))).first()
        if row[0] is None:
            return 1.0
        holds = [a for k, a in enumerate(tries)
                 if (max_repeats is None or row[3 * k + 2] <= max_repeats * (1 + 1e-9))
                 and (max_entropy is None or math.log(row[3 * k]) - a * row[3 * k + 1] / row[3 * k] <= max_entropy)]
        if holds and holds[0] == 0:
            return 0.0
        first = holds[0] if holds else high
        low, high = max([a for a in tries if a < first], default=low), first
    return high


def schedule(df: DataFrame, max_repeats: float | None = 2.0, max_entropy: float | None = None,
             budget: int | None = None, block_tokens: int = 1_000_000, part_tokens: int = 2_000_000,
             seed: int = 11) -> DataFrame:
    """Which document comes where in the mix.

    ``df`` has ``doc_id``, ``source`` and ``text``; a token is a run without white space. The
    result has one row each time that a document is used: ``source``, ``doc_id``, ``tokens``,
    ``pass`` (1 for its first use), ``block`` and ``place`` in the block. Without a ``budget``
    of tokens, the mix is as large as it takes to use every document; with one, a source may
    end within a pass, after the document that reaches its quota. Null is a source of its own,
    rows of one source and id go together, and a document without tokens counts as one token, so
    that it has a place like any other. The seed fixes the result.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "mixing")
    n = F.greatest(F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)), F.lit(1))
    (df.groupBy("source", "doc_id").agg(F.sum(n).alias("tokens"))
     .write.parquet(f"{folder}/sizes"))
    sizes = spark.read.parquet(f"{folder}/sizes")
    sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")).write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    exponent = tempered_exponent(totals, max_repeats, max_entropy)
    weight = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    weighed, largest = totals.select(F.sum(weight), F.max(F.col("tokens") / weight)).first()
    scale = (budget / weighed if budget is not None else largest) if weighed else 0.0
    blocks = max(1, math.ceil(scale * (weighed or 0) / block_tokens))
    quotas = totals.select(
        F.col("source").alias("of"), F.col("tokens").alias("total"), F.round(weight * scale).cast("long").alias("quota"),
        F.ceil(F.col("tokens") / part_tokens).alias("parts"))

    rows = (sizes.join(quotas, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .where("quota > 0").withColumn("pass", F.explode(F.sequence(F.lit(1), F.ceil(F.col("quota") / F.col("total")).cast("int"))))
            .withColumn("draw", uniform(F.lit(seed), "pass", "doc_id"))
            .withColumn("part", F.floor(F.col("draw") * F.col("parts"))))
    # Running totals in two steps, so that no source has to pass through one task.
    key = ["source", "pass", "part"]
    before = Window.partitionBy("source", "pass").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*key).agg(F.sum("tokens").alias("n"))
               .select(F.col("source").alias("s"), F.col("pass").alias("p"), F.col("part").alias("q"),
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy(*key).orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("inner", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
              .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("pass") == F.col("p")) & (F.col("part") == F.col("q")))
              .withColumn("at", (F.col("pass") - 1) * F.col("total") + F.col("offset") + F.col("inner"))
              .where("at < quota"))
    block = F.least(F.floor(F.col("at") / F.col("quota") * blocks), F.lit(blocks - 1)).alias("block")
    order = Window.partitionBy("block").orderBy(uniform(F.lit(seed + 1), "pass", "doc_id"), "source", "doc_id", "pass")
    return (placed.select("source", "doc_id", "tokens", "pass", block)
            .withColumn("place", F.row_number().over(order) - 1))


def mixed_documents(df: DataFrame, max_repeats: float = 2.0) -> DataFrame:
    """Documents in the order of the mix, each as often as the mix uses it; columns as before.

    No document is left out; those of small sources come up to ``max_repeats`` times, rounded up.
    """
    plan = schedule(df, max_repeats).select(F.col("source").alias("s"), F.col("doc_id").alias("d"), "block", "place")
    columns = [F.col(f"doc.{c}") for c in df.columns]
    return (df.alias("doc").join(plan.alias("plan"), F.col("doc.doc_id").eqNullSafe(F.col("plan.d"))
                                 & F.col("doc.source").eqNullSafe(F.col("plan.s")))
            .repartitionByRange("plan.block").sortWithinPartitions("plan.block", "plan.place").select(*columns))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix of all documents in which small sources are read up to twice as often as the largest."""
    return schedule(spark.read.parquet(f"{tables_dir}/documents.parquet"))
