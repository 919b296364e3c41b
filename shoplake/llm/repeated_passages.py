"""Cut passages that occur more than once in a corpus, found with suffix arrays.

Only places that can repeat reach a suffix array. Every string of ``length`` bytes contains
an anchor, the half-length string in it with the smallest hash, and equal strings have equal
anchors. Strings with an anchor of their own are unique. The others lie in the context of an
anchor that occurs elsewhere; equal contexts repeat as a whole, and differing contexts of one
anchor are compared byte by byte in the suffix array of a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.llm.blocks import whole_groups
from shoplake.llm.ragged import bounds
from shoplake.llm.suffix_array import common_prefixes, suffix_array
from shoplake.llm.texts import RunHashes, map_texts, text_bytes
from shoplake.session import new_run_dir

#: Contexts of one anchor that go into one shard.
SHARD_ROWS = 2000


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor: text, first and last start (in ``data``), anchor."""
    half, n = length // 2, len(data)
    width, count = length - half + 1, n - length + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 4
    h = RunHashes(data).windows(half)
    low = np.uint64((1 << 32) - 1)  # the same in every slice, so that equal strings get equal anchors
    h = (h & ~low) | np.arange(len(h), dtype=np.uint64)  # among equals, the leftmost is least
    rows = np.full((-(-len(h) // width) + 1, width), ~np.uint64(0))
    rows.ravel()[: len(h)] = h
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:count], ahead[width - 1: width - 1 + count]) & low).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start = np.flatnonzero(text[:count] == text[length - 1:])
    new = np.flatnonzero(np.diff(anchor[start], prepend=-1) | (np.diff(text[start], prepend=-1) != 0))
    last = start[np.append(new[1:], len(start)) - 1] if len(start) else start
    return text[start[new]], start[new], last, anchor[start[new]]


def scan(df: DataFrame, length: int) -> DataFrame:
    """Every anchor of every text: its hash (``key``), and place and hash of its context."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch["text"])
        text, first, last, anchor = anchors(data, offsets, length)
        runs = RunHashes(data)
        columns = [pa.array(x) for x in (
            first - offsets[text], last + length - offsets[text],
            runs(anchor, anchor + length // 2).view(np.int64), runs(first, last + length).view(np.int64))]
        return pa.RecordBatch.from_arrays([batch["id"].take(pa.array(text)), batch["mark"].take(pa.array(text)), *columns],
                                          names=["id", "mark", "start", "end", "key", "context"])

    kind = df.schema["id"].dataType.simpleString()
    return map_texts(df, "text", work, f"id {kind}, mark long, start long, end long, key long, context long")


def compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Starts of strings that occur twice in a shard, as spans. Of an anchor with several shards,
    one start of each different string comes too, with the string's hash, for the other shards."""
    for table, _ in whole_groups(batches, ["key", "shard"], 1 << 20):
        data, ends = text_bytes(table["bytes"].combine_chunks().cast(pa.large_binary()).view(pa.large_string()))
        starts, ends = ends[:-1], ends[1:]
        end_of, row = np.repeat(ends, ends - starts), np.repeat(np.arange(len(table)), ends - starts)
        order = suffix_array(data, end_of)
        same = common_prefixes(data, order, starts, ends) >= length
        twice = np.zeros(len(data), bool)
        twice[order] = same | np.append(same[1:], False)
        at = np.flatnonzero(twice)
        new = np.append(True, (np.diff(at) != 1) | (np.diff(row[at]) != 0))[: len(at)]
        first, last = at[new], at[np.append(np.flatnonzero(new)[1:], len(at)) - 1] if len(at) else at
        only = order[~same]
        only = only[(end_of[only] - only >= length) & (table["shards"].to_numpy()[row[only]] > 1)]
        where = np.concatenate([first, only])
        at_row = pa.array(row[where])
        base = table["start"].to_numpy()[row[where]] - starts[row[where]]
        names = np.concatenate([np.zeros(len(first), np.int64), RunHashes(data)(only, only + length).view(np.int64)])
        yield pa.RecordBatch.from_arrays(
            [table["id"].combine_chunks().take(at_row), table["mark"].combine_chunks().take(at_row), pa.array(where + base),
             pa.array(np.concatenate([last, only]) + length + base), table["key"].combine_chunks().take(at_row),
             pa.array(names, mask=np.arange(len(where)) < len(first))],
            names=["id", "mark", "start", "end", "key", "string"])


def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each text's spans and take them out of its bytes."""
    data, offsets = text_bytes(batch["text"])
    spans = batch["spans"]
    n = np.diff(np.asarray(spans.offsets))
    rows = np.repeat(offsets[:-1], n)
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, spans.flatten().field("start").to_numpy() + rows, 1)
    np.add.at(change, spans.flatten().field("end").to_numpy() + rows, -1)
    gone = np.cumsum(change[:-1]) > 0
    edge = gone.copy()
    edge[1:] &= ~gone[:-1]
    full = offsets[:-1][np.diff(offsets) > 0]
    edge[full] = gone[full]
    close = gone.copy()
    close[:-1] &= ~gone[1:]
    close[offsets[1:][np.diff(offsets) > 0] - 1] = gone[offsets[1:][np.diff(offsets) > 0] - 1]
    first, last = np.flatnonzero(edge), np.flatnonzero(close) + 1
    of = np.searchsorted(first, offsets)
    place = np.repeat(offsets[:-1], np.diff(of))
    removed = pa.ListArray.from_arrays(pa.array(of, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(first - place), pa.array(last - place)], ["start", "end"]))
    left = bounds(np.append(0, np.cumsum(~gone))[offsets[1:]] - np.append(0, np.cumsum(~gone))[offsets[:-1]])
    kept = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[~gone])])
    return pa.RecordBatch.from_arrays([batch["id"], pa.array(np.diff(offsets)), removed, kept],
                                      names=["id", "n_bytes", "removed", "kept"])


def without_repeats(df: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Take out every byte that lies in a string of ``length`` bytes which also starts elsewhere.

    Texts count as UTF-8 bytes, a null text as empty; strings never cross texts, and all are
    judged on the input. Returns for every row its id, ``n_bytes``, ``removed`` (spans of
    bytes, end exclusive, that do not touch) and ``kept`` (the other bytes; a cut may fall
    inside a character). Rows that repeat are copies of each other, and lose what they share.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "repeated-passages")
    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("mark", F.xxhash64("text"))

    def written(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    found = written("anchors", scan(rows, length))
    # Written first: a join straight after the count could not split a frequent key's rows.
    keys = written("keys", found.groupBy("key").agg(
        F.count("*").alias("n"), F.min("context").alias("a"), F.max("context").alias("b"))
        .where("n > 1").select("key", (F.col("a") != F.col("b")).alias("mixed")))
    again = written("again", found.join(keys, "key"))
    mixed = again.where("mixed")
    contexts = written("contexts", mixed.groupBy("key", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "mark", "start", "end")).alias("one")))
    shards = contexts.groupBy("key").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    wanted = (contexts.join(shards, "key").groupBy("one.id", "one.mark")
              .agg(F.collect_list(F.struct("key", "context", "shards", "one.start", "one.end")).alias("parts"))
              .withColumnsRenamed({"id": "of", "mark": "m"}))
    raw = F.col("text").cast("binary")
    parts = (rows.join(wanted, F.col("id").eqNullSafe(F.col("of")) & (F.col("mark") == F.col("m")))
             .select("id", "mark", F.explode(F.transform("parts", lambda p: F.struct(
                 p["key"].alias("key"), p["start"].alias("start"), p["shards"].alias("shards"),
                 F.pmod(p["context"], p["shards"]).alias("shard"),
                 F.substring(raw, p["start"].cast("int") + 1, (p["end"] - p["start"]).cast("int")).alias("bytes")))).alias("p"))
             .select("id", "mark", "p.*").repartition("key", "shard").sortWithinPartitions("key", "shard"))
    kind = rows.schema["id"].dataType.simpleString()
    compared = written("compared", parts.mapInArrow(
        lambda batches: compare(batches, length),
        f"id {kind}, mark long, start long, end long, key long, string long"))
    span = ["id", "mark", "start", "end"]
    across = (compared.where("string is not null").groupBy("key", "string")
              .agg(F.collect_list(F.struct(*span)).alias("all")).where(F.size("all") > 1).select(F.inline("all")))
    spans = (again.where("not mixed").select(span)
             .unionByName(mixed.join(contexts.where("n > 1").select("key", "context"), ["key", "context"]).select(span))
             .unionByName(compared.where("string is null").select(span)).unionByName(across)
             .groupBy("id", "mark").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
             .withColumnsRenamed({"id": "of", "mark": "m"}))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return (map_texts(rows.join(spans, F.col("id").eqNullSafe(F.col("of")) & (F.col("mark") == F.col("m")), "left")
                      .select("id", "text", F.coalesce("spans", none).alias("spans")), "text", cut,
                      f"id {kind}, n_bytes long, removed array<struct<start:bigint,end:bigint>>, kept binary")
            .withColumnRenamed("id", id_column))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages of 400 bytes, as counts and a digest."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
