"""Choose documents whose words are spread like those of target texts.

Runs of words are hashed by CRC-32 into buckets. An Aho-Corasick automaton over the distinct
words of a slice, each between its delimiters, finds all words in one pass and gives their CRC
and length; the CRC of a run follows from those of its words. Buckets that are commoner in the
target than in the corpus count for a document, others against it; Gumbel noise on these
weights and a cut at a share of the documents draw the sample.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.llm.positions import numbered
from shoplake.llm.ragged import bounds, sums
from shoplake.llm.texts import map_texts, slices, text_bytes
from shoplake.session import new_run_dir

#: Reversed polynomial of CRC-32.
POLYNOMIAL = 0xEDB88320
#: Digits, letters in lower case and everything beyond ASCII; any other byte parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))
PART = 1000


def by_byte(images: np.ndarray) -> np.ndarray:
    """Tables of a bitwise linear map for each byte of its argument, from the images of single bits."""
    value, out = np.arange(256), np.zeros((4, 256), np.uint32)
    for bit in range(32):
        out[bit // 8] ^= np.where(value >> bit % 8 & 1, images[bit], 0).astype(np.uint32)
    return out


def image(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


@lru_cache(maxsize=None)
def followed_by(power: int) -> np.ndarray:
    """What 2 ** ``power`` further zero bytes make of a CRC."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    if power:
        half = followed_by(power - 1)
        return by_byte(image(half, image(half, bits)))
    for _ in range(8):
        bits = bits >> 1 ^ np.where(bits & 1, POLYNOMIAL, 0).astype(np.uint32)
    return by_byte(bits)


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRCs of strings joined in pairs, from those of their parts and the second one's length."""
    for power in range(int(length.max(initial=0)).bit_length()):
        first = np.where(length >> power & 1, image(followed_by(power), first), first)
    return first ^ second


def words_found(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC and length in bytes of every word, and the texts' bounds in the words.

    A line end, which is no word byte, stands as a word of its own behind each text.
    """
    data, offsets = text_bytes(texts)
    raw = data.tobytes().translate(WORD_BYTES)
    raw = b"".join(b" %b \n " % raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()))
    dictionary = ahocorasick.Automaton()
    dictionary.add_word(" \n ", -1)
    for word in set(raw.split()):
        dictionary.add_word(f" {word.decode(errors='surrogateescape')} ", zlib.crc32(word) | len(word) << 32)
    dictionary.make_automaton()
    found = np.fromiter(map(itemgetter(1), dictionary.iter(raw.decode(errors="surrogateescape"))), np.int64)
    ends = np.flatnonzero(found < 0)
    found = found[found >= 0]
    return (found & 0xFFFFFFFF).astype(np.uint32), found >> 32, np.append(0, ends - np.arange(len(ends)))


def run_buckets(crc: np.ndarray, length: np.ndarray, offsets: np.ndarray, longest: int,
                buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to ``longest`` words, text by text, and the texts' bounds in them."""
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    run, found, owner = crc, [crc % buckets], [doc]
    space = np.array([zlib.crc32(b" ")], np.uint32), np.ones(1, np.int64)
    for more in range(1, longest):
        run = joined_crc(joined_crc(run[:-1], *space), crc[more:], length[more:])
        inside = doc[more:] == doc[: len(doc) - more]
        found.append(run[inside] % buckets)
        owner.append(doc[more:][inside])
    order = np.argsort(np.concatenate(owner), kind="stable") if longest > 1 else slice(None)
    counts = np.bincount(np.concatenate(owner), minlength=len(offsets) - 1)
    return np.concatenate(found)[order].astype(np.int32), bounds(counts)


def features(df: DataFrame, longest: int = 1, buckets: int = 10_000, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """For every row ``id``, ``n_words`` and ``buckets``, the bucket of each run of words (array<int>)."""

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        crc, length, offsets = words_found(batch["text"])
        found, at = run_buckets(crc, length, offsets, longest, buckets)
        return pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(found))],
            names=["id", "n_words", "buckets"])

    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_texts(rows, "text", scan, f"id {kind}, n_words long, buckets array<int>")


def bucket_totals(found: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all rows of :func:`features`.

    Every task adds up its own rows and passes on the counts of ``PART`` buckets in a row.
    """
    def rows(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()),
                                           pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                          names=["part", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-buckets // PART) * PART, np.int64)
        for batch in batches:
            total += np.bincount(batch["buckets"].flatten().to_numpy(), minlength=len(total))
        yield rows(dict(enumerate(total.reshape(-1, PART))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.int64)
        yield rows(totals)

    kind, out = "part long, counts binary", np.zeros((-(-buckets // PART), PART), np.int64)
    for part, counts in found.select("buckets").mapInArrow(count, kind).repartition("part").mapInArrow(add, kind).collect():
        out[part] = np.frombuffer(counts, np.int64)
    return out.reshape(-1)[:buckets]


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target to that in the corpus.

    Every bucket counts once more than it occurs, so that none has a share of 0.
    """
    t, s, n = target.astype(float), corpus.astype(float), len(target)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
              buckets: int = 10_000, seed: int = 2024, id_column: str = "doc_id") -> DataFrame:
    """Draw ``percent`` % of the documents that have ``min_words`` words, by how much they read like the target.

    Returns for every row its id, ``n_features``, ``weight`` (the sum of its runs' gains),
    ``score`` (the weight with noise, in thousandths) and ``rank`` (from 1 for the highest
    score, null where not drawn). Equal scores go by the smaller id. A null, empty or wordless text
    has weight 0 and is never drawn. The noise depends on the seed and the id alone (a null id
    counts as an empty one); rows that share an id are ranked one by one. Both tables need a
    column ``text``; the target's other columns are not read.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "target-resampling")
    features(docs, longest, buckets, id_column).write.parquet(f"{folder}/features")
    found = spark.read.parquet(f"{folder}/features")
    wanted = features(target.select(F.lit(0).alias("id"), "text"), longest, buckets, "id")
    gain = gains(bucket_totals(wanted, buckets), bucket_totals(found, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch["buckets"].value_lengths().to_numpy()
            weight = sums(gain[batch["buckets"].flatten().to_numpy()], bounds(n))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_words"], pa.array(n, pa.int64()), pa.array(weight)],
                                             names=["id", "n_words", "n_features", "weight"])

    kind = found.schema["id"].dataType.simpleString()
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256),
                              1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(4294967296.0))))
    (found.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")
     .withColumns({"score": F.col("weight") + noise, "fit": F.col("n_words") >= min_words})
     .write.parquet(f"{folder}/scores"))
    scores = spark.read.parquet(f"{folder}/scores")
    drawn = percent * scores.where("fit").count() // 100
    ranked = numbered(scores, [F.desc("fit"), F.desc("score"), F.asc_nulls_last("id")], "position", f"{folder}/ranked")
    return ranked.select(F.col("id").alias(id_column), "n_features", "weight", "score",
                         F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are spread like those of the benchmark."""
    return resampled(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                     spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
