"""Choose documents that read like good ones, by importance resampling.

Words and word pairs are hashed into buckets. Two bucket distributions are counted: of
target texts, and of all raw texts. A document's weight is the ratio of its likelihoods
under them; Gumbel noise on the logarithms and a cut at the k-th largest value draw k
documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.llm.ragged import sums
from shoplake.llm.ranks import kth_largest
from shoplake.llm.texts import Words, grams, map_texts, slices, words_of
from shoplake.session import new_run_dir

LEAST = 1 << 15
PART = 1 << 10


def buckets_for(df: DataFrame) -> int:
    """Number of buckets for a corpus, half of them for pairs.

    It grows with the square root of the text's size, about as the number of different words
    does: 32,768 up to 3 GB, and 8 million, which a task can still hold, at 100 TB.
    """
    size = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(LEAST, 1 << round(math.log2(max(size, 1) ** 0.5 * 0.8)))


def buckets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``n`` buckets each word and each pair of neighbours is in (a doubled word is a kind of its own)."""
    pairs, _ = grams(words, 2)
    inner = np.ones(len(words.hashes), bool)
    inner[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
    after = np.flatnonzero(inner)
    pair = np.zeros(len(words.hashes), np.int64)
    pair[after] = pairs % np.uint64(n // 2) + np.uint64(n // 2)
    pair[after[words.hashes[after] == words.hashes[after - 1]]] = n // 2
    return (words.hashes % np.uint64(n // 2)).astype(np.int64), pair


def count_rows(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.int64()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
        names=["part", "counts"])


def bucket_counts(df: DataFrame, n: int) -> np.ndarray:
    """How often each bucket occurs in all texts.

    Every task adds up its own texts first and passes on few rows, each with the counts of
    ``PART`` neighbouring buckets; these are added up part by part.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n, np.int64)
        for batch in slices(batches, "text"):
            single, pair = buckets(words_of(batch["text"]), n)
            for found in (single, pair[pair > 0]):  # a text's first word ends no pair
                total += np.bincount(found, minlength=n)
        yield count_rows({k: t for k, t in enumerate(total.reshape(-1, PART)) if t.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.int64)
        yield count_rows(totals)

    out, schema = np.zeros((n // PART, PART)), "part long, counts binary"
    for part, counts in df.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        out[part] = np.frombuffer(counts, np.int64)
    return out.reshape(-1)


def log_weights(df: DataFrame, target: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Mean log-ratio of target to raw likelihood over each document's words and pairs.

    Returns ``doc_id``, ``n_words`` and ``log_weight`` for every row. The mean, not the sum,
    is taken so that long documents do not win or lose by length alone. A null, empty or
    blank text has no words and weight null.
    """
    size = buckets_for(df)
    wanted, raw = bucket_counts(target, size) + 1, bucket_counts(df, size) + 1
    for part in (slice(0, size // 2), slice(size // 2, size)):
        wanted[part] /= wanted[part].sum()
        raw[part] /= raw[part].sum()
    ratio = np.log(wanted / raw)

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(batch["text"])
        single, pair = buckets(words, size)
        n = np.diff(words.bounds)
        total = sums(ratio[single] + np.where(pair > 0, ratio[pair], 0.0), words.bounds)
        return pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(n), pa.array(total / np.maximum(n, 1), mask=n == 0)],
            names=["id", "n_words", "log_weight"])

    rows = df.select(F.col(id_column).alias("id"), "text")
    kind = rows.schema["id"].dataType.simpleString()
    return map_texts(rows, "text", weigh, f"id {kind}, n_words long, log_weight double").withColumnRenamed("id", id_column)


def resample(weights: DataFrame, share: float, sharpness: float = 50.0, seed: int = 17,
             id_column: str = "doc_id") -> DataFrame:
    """Mark ``share`` of the rows as ``kept``, drawn in proportion to their weights.

    ``weights`` must be cheap to read again (a written table). The weight of a row is
    exp(``sharpness`` * log_weight); a row without a weight is never drawn. Rows tied at the
    cut all stay. The noise depends on the id and the seed alone, so a rerun draws the same.
    """
    uniform = (F.xxhash64(F.lit(seed), F.col(id_column)) / F.lit(2.0**64) + 0.5) * (1 - 2e-16) + 1e-16
    noisy = weights.withColumn("score", F.col("log_weight") * sharpness - F.log(-F.log(uniform)))
    cut = kth_largest(noisy, "score", math.ceil(share * weights.count()))
    return noisy.withColumn("kept", F.coalesce(F.col("score") >= cut, F.lit(False)))


def resampled_documents(spark: SparkSession, tables_dir: str, most_labelled: int = 20_000) -> DataFrame:
    """Draw documents that read like those labelled good and not toxic, as many as the labels call good.

    The target model is fitted on at most ``most_labelled`` labelled documents, chosen by a
    hash of their id; the raw model counts all documents.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = (spark.read.parquet(f"{tables_dir}/labels.parquet").where("doc_id is not null")
              .orderBy(F.xxhash64("doc_id"), "quality", "toxic").limit(most_labelled))
    good = F.broadcast(labels.where("quality = 1 and toxic = 0").select("doc_id"))   # at most most_labelled ids
    share = labels.agg(F.avg((F.coalesce("quality", F.lit(0)) == 1).cast("int"))).first()[0]
    folder = new_run_dir(spark, "resampling")
    log_weights(docs, docs.join(good, "doc_id", "left_semi")).write.parquet(f"{folder}/weights")
    return (resample(spark.read.parquet(f"{folder}/weights"), 1.0 if share is None else share)
            .select("doc_id", "n_words", "log_weight", "score", "kept"))
