"""Join documents whose sets of five-word runs are alike (Jaccard similarity).

Texts with equal words form one class and are compared once. MinHash signatures are cut
into bands; classes that share a band's hash are candidates, and candidates are verified
on their full sets of runs. Large buckets are compared in blocks inside tasks: only the
number of links and a spanning star leave a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.llm.blocks import in_block_pairs, joined, whole_groups
from shoplake.llm.components import components
from shoplake.llm.ragged import bounds, gather
from shoplake.llm.texts import BASE, Words, grams, map_texts, mixed, words_of
from shoplake.session import new_run_dir

RUN = 5
BLOCK_ROWS, BLOCK_WORDS = 600, 500_000


def bands_for(similarity: float, recall: float, false_share: float = 0.2) -> tuple[int, int]:
    """Number of bands and rows with the fewest hashes that find ``recall`` of the pairs at
    ``similarity``, and at most ``false_share`` of those at half of it."""
    ways = []
    for rows in range(1, 33):
        p = similarity**rows
        bands = 1 if p >= recall else math.ceil(math.log(1 - recall) / math.log1p(-p))
        if 1 - (1 - (similarity / 2) ** rows) ** bands <= false_share:
            ways.append((bands * rows, bands, rows))
    return min(ways)[1:]


def runs_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's five-word runs (a shorter text is one run), and the texts' bounds."""
    keys, at = grams(words, RUN)
    n = np.diff(words.bounds)
    short = np.flatnonzero((n > 0) & (n < RUN))
    if len(short):
        h = np.zeros(len(short), np.uint64)
        for k in range(RUN - 1):
            has = n[short] > k
            h[has] = mixed(h[has] * np.uint64(BASE) + words.hashes[words.bounds[:-1][short[has]] + k] + np.uint64(1))
        keys = np.insert(keys, at[short], h)
        at = bounds(np.where((n > 0) & (n < RUN), 1, np.diff(at)))
    return keys, at


def signatures(keys: np.ndarray, at: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Hash of each band of each text's MinHash signature; texts without runs get zeros."""
    out = np.zeros((len(at) - 1, bands), np.uint64)
    full = np.flatnonzero(np.diff(at))
    if len(full):
        seeds = mixed(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64) * np.uint64(BASE)).reshape(-1, 2)
        for k, (a, b) in enumerate(seeds):
            least = np.minimum.reduceat((keys ^ a) * (b | np.uint64(1)), at[:-1][full])
            out[full, k // rows] = mixed(out[full, k // rows] * np.uint64(BASE) + least)
    return out


def sketch(df: DataFrame, bands: int, rows: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``text_hash``, ``class`` (fingerprint of the words in order; null without words), ``n_words``, ``bands``."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(batch["text"])
        place = np.arange(len(words.hashes), dtype=np.uint64)
        place -= np.repeat(words.bounds[:-1], np.diff(words.bounds)).astype(np.uint64)
        total = [np.append(np.uint64(0), np.cumsum(mixed(words.hashes + place * np.uint64(s)), dtype=np.uint64))
                 for s in (BASE, 0xC2B2AE3D27D4EB4F)]
        key = np.stack([t[words.bounds[1:]] - t[words.bounds[:-1]] for t in total], axis=1)
        n = np.diff(words.bounds)
        name = [None if not m else k.tobytes() for k, m in zip(key, n)]
        found = signatures(*runs_of(words), bands, rows).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * bands, pa.int32()), pa.array(found.ravel()))
        return pa.RecordBatch.from_arrays([batch["id"], batch["text_hash"], pa.array(name, pa.binary()), pa.array(n), lists],
                                          names=["id", "text_hash", "class", "n_words", "bands"])

    rows_in = df.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    return map_texts(rows_in, "text", work, f"id {rows_in.schema['id'].dataType.simpleString()}, text_hash long, class binary, "
                                            "n_words long, bands array<long>")


def alike(keys: np.ndarray, at: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the texts have a Jaccard similarity of at least ``similarity``, on their full sets of runs."""
    n = len(at) - 1
    doc = np.repeat(np.arange(n), np.diff(at))
    order = np.lexsort((doc, keys))
    keys, doc = keys[order], doc[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1]))
    keys, doc = keys[new], doc[new]
    size = np.bincount(doc, minlength=n)
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    held = np.diff(np.append(start, len(keys)))
    shared = held > 1
    column, doc = np.repeat(np.arange(shared.sum()), held[shared]), gather(doc, start[shared], held[shared])
    common = np.zeros((n, n), np.float32)
    for first in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(column, (first, first + 2048))
        part = np.zeros((n, min(2048, int(shared.sum()) - first)), np.float32)
        part[doc[a:b], column[a:b] - first] = 1
        common += part @ part.T
    return common / np.maximum(size[:, None] + size - common, 1) >= similarity


def links_in_groups(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """For each member of a block pair: how many documents it links to here, and its star's centre."""
    for table, ends in whole_groups(batches, ["bucket", "low", "high"], 2 << 20):
        keys, at = runs_of(words_of(table["text"].combine_chunks()))
        names, copies = table["class"].to_numpy(), table["copies"].to_numpy()
        own, low, high = (table[c].to_numpy() for c in ("own", "low", "high"))
        buckets = table["buckets"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        current = table["bucket"].to_numpy()
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for a, b in zip(ends[:-1], ends[1:]):
            if b - a < 2:
                continue
            _, first = np.unique(names[a:b].astype("S16"), return_index=True)  # rows may repeat
            rows = a + np.sort(first)
            lengths = np.diff(at)[rows]
            link = alike(gather(keys, at[rows], lengths), bounds(lengths), similarity)
            np.fill_diagonal(link, False)
            if low[a] != high[a]:
                link &= own[rows][:, None] != own[rows]
            left = link.copy()  # a pair counts only in the first bucket that it shares
            for k in range(buckets.shape[1]):
                here = buckets[rows, k]
                same = left & (here[:, None] == here) & (here != 0)
                left &= ~same
                link &= ~same | (here == current[a])
            if link.any():
                some = link.any(axis=1)
                out.append((names[rows][some], (link @ copies[rows])[some], names[rows][joined(link)][some]))
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x), t) for x, t in zip(zip(*out), (pa.binary(), pa.int64(), pa.binary()))],
                names=["a", "links", "b"])


def near_duplicates(df: DataFrame, similarity: float = 0.8, recall: float = 0.9995,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that are alike, directly or over others.

    Returns for every row its id, ``group_id`` (smallest id in its group), ``n_links`` (other
    rows at least ``similarity`` alike), ``n_words``, and the text's hash with ``is_first``, which
    is true for one text of each group. Texts are sets of five-word runs; one of fewer than five
    words is a single run of its own, so only copies match it. A null or blank text links with
    nothing. Rows that repeat, ids included, count as copies; ids may be null or stand for several
    texts. At ``recall`` of the pairs just at ``similarity`` are found, and more of those above it.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    bands, rows = bands_for(similarity, recall)
    sketch(df, bands, rows, id_column, text_column).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    place = F.struct(F.col("id").isNull().alias("nameless"), "id", "text_hash")   # an id may stand for several texts
    (sketches.where("class is not null").groupBy("class")
     .agg(F.count("*").alias("copies"), F.min(place).alias("place"), F.first("n_words").alias("n_words"),
          F.first("bands").alias("bands")).write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")

    # A bucket's name is made of its members: the same ones meeting in several bands are one bucket.
    entries = classes.select("class", "n_words", F.posexplode("bands").alias("band", "hash"))
    full = (entries.groupBy("band", "hash").agg(
        F.count("*").alias("n"), F.sum("n_words").alias("words"),
        F.sum(F.xxhash64("class").cast("decimal(20,0)")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "class")).alias("y"))
        .where("n > 1").select("band", "hash", F.xxhash64("n", "x", "y").alias("bucket"), F.ceil(F.greatest(
            F.col("n") / BLOCK_ROWS, F.col("words") / BLOCK_WORDS)).alias("blocks")))
    member = (entries.join(full, ["band", "hash"]).groupBy("class")
              .agg(F.collect_set(F.struct("bucket", "blocks")).alias("in"),
                   F.map_from_entries(F.collect_list(F.struct("band", "bucket"))).alias("at"))
              .withColumn("buckets", F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                                 lambda k: F.coalesce(F.col("at")[k], F.lit(0)))))
    wanted = classes.join(member, "class").select("class", "copies", "place", "in", "buckets")
    texts = df.select(F.col(id_column).alias("doc"), F.xxhash64(text_column).alias("hash"), F.col(text_column).alias("text"))
    members = (wanted.join(texts, F.col("place.id").eqNullSafe(F.col("doc")) & (F.col("place.text_hash") == F.col("hash")))
               .select("class", "copies", "buckets", "text", F.inline("in")))
    (in_block_pairs(members, "bucket", "blocks", "class")
     .mapInArrow(lambda batches: links_in_groups(batches, similarity), "a binary, links long, b binary")
     .write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")

    found = (classes.join(links.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links")), "class", "left")
             .join(components(links.select("a", "b")).withColumnRenamed("node", "class"), "class", "left")
             .withColumn("component", F.coalesce("component", "class")))
    groups = found.groupBy("component").agg(F.min("place").alias("first"))
    found = found.join(groups, "component").select(
        "class", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return sketches.join(found, "class", "left").select(
        F.col("id").alias(id_column), F.coalesce("first.id", "id").alias("group_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_words", "text_hash",
        (F.col("first").isNull() | F.col("first").eqNullSafe(place)).alias("is_first"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents, with each document's number of links."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("text_hash", "is_first")


def keep_first(df: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row of each group of near copies: the one with the smallest ``doc_id`` (a null one is last).

    Rows with the same id and text are copies, of which one stays; a row without words is in
    no group and stays. All columns pass through.
    """
    first = (near_duplicates(df, similarity).where("is_first")
             .select(F.col("doc_id").alias("first"), F.col("text_hash").alias("first_hash")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("first")) & (F.xxhash64("text") == F.col("first_hash"))
    return df.join(first, same, "left_semi").dropDuplicates(["doc_id", "text"])
