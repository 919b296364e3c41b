"""Files of token ids in patched frame-of-reference blocks, written and read by Spark tasks.

A file holds blocks of 1,024 ids. Each block keeps its smallest id and the differences to
it, packed at the width that a chosen share of them needs; the few wider ones also stand
in an exception list. Behind the blocks lie the starts of all blocks and the document
index, so that any document can be read without decoding what lies before it.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence

from shoplake.llm.ragged import bounds, gather, sums
from shoplake.llm.texts import WordCodes, slices
from shoplake.session import new_run_dir

BLOCK = 1024
HEAD = struct.Struct("<IBH")        # smallest id, width in bits, number of exceptions
FOOT = struct.Struct("<QQ8s")       # bytes of the block starts and of the document index
MAGIC = b"TOKPFOR1"
LETTERS_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)").fullmatch


def pack(ids: np.ndarray, share: float) -> list[bytes]:
    """Blocks of ``ids`` (the last may be short); ``share`` of a block's values fit its width."""
    rows = np.full(-(-len(ids) // BLOCK) * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    rows[: len(ids)] = ids
    rows = rows.reshape(-1, BLOCK)
    least = rows.min(axis=1, initial=np.iinfo(np.uint32).max)
    rows = rows - least[:, None]
    k = min(BLOCK - 1, int(share * BLOCK))
    widths = np.frexp(np.partition(rows, k, axis=1)[:, k].astype(np.float64))[1]
    out: list[bytes] = [b""] * len(rows)
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        bits = np.unpackbits(rows[at].astype("<u4").view(np.uint8).reshape(-1, BLOCK, 4),
                             axis=2, bitorder="little", count=int(width))
        packed = np.packbits(bits.reshape(len(at), -1), axis=1, bitorder="little")
        high = rows[at].astype(np.uint64) >> np.uint64(width)
        for i, low, rest in zip(at, packed, high):
            where = np.flatnonzero(rest)
            out[i] = (HEAD.pack(least[i], width, len(where)) + low.tobytes()
                      + where.astype("<u2").tobytes() + rest[where].astype("<u4").tobytes())
    return out


def unpack(blocks: list[bytes]) -> np.ndarray:
    """Ids of whole blocks, end to end."""
    heads = [HEAD.unpack_from(b) for b in blocks]
    widths = np.array([h[1] for h in heads], np.int64)
    rows = np.zeros((len(blocks), BLOCK), np.uint32)
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        size = int(width) * BLOCK // 8
        raw = np.frombuffer(b"".join(blocks[i][HEAD.size: HEAD.size + size] for i in at), np.uint8)
        bits = np.zeros((len(at), BLOCK, 32), np.uint8)
        bits[:, :, :width] = np.unpackbits(raw, bitorder="little").reshape(len(at), BLOCK, width)
        rows[at] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    for row, block, (least, width, n) in zip(rows, blocks, heads):
        if n:
            at = HEAD.size + width * BLOCK // 8
            where = np.frombuffer(block, "<u2", n, at)
            row[where] |= np.frombuffer(block, "<u4", n, at + 2 * n) << np.uint32(width)
        row += np.uint32(least)
    return rows.reshape(-1)


def store(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a location as Spark names it."""
    uri = uri.replace("s3a://", "s3://", 1)
    return pyarrow.fs.FileSystem.from_uri("file://" + uri[5:] if uri.startswith("file:/") and
                                          not uri.startswith("file://") else uri)


def file_end(starts: list[int], docs: pa.Table) -> bytes:
    """What follows the blocks: their starts, the document index, and where both lie."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, docs.schema) as writer:
        writer.write_table(docs)
    index, table = np.array(starts, "<u8").tobytes(), sink.getvalue().to_pybytes()
    return index + table + FOOT.pack(len(index), len(table), MAGIC)


class TokenFile:
    """Random access to one file's documents."""

    def __init__(self, uri: str) -> None:
        files, path = store(uri)
        self.file = files.open_input_file(path)
        size = self.file.size()
        index, docs, magic = FOOT.unpack(self.file.read_at(FOOT.size, size - FOOT.size))
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        self.blocks = np.frombuffer(self.file.read_at(index, size - FOOT.size - docs - index), "<u8")
        self.docs = pa.ipc.open_stream(self.file.read_at(docs, size - FOOT.size - docs)).read_all()
        self.starts = bounds(self.docs["n_tokens"].to_numpy())

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file; only their blocks are read."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        ends = self.blocks[start // BLOCK: (stop - 1) // BLOCK + 2].astype(np.int64)
        raw = self.file.read_at(int(ends[-1] - ends[0]), int(ends[0]))
        ids = unpack([raw[a:b] for a, b in zip(ends - ends[0], ends[1:] - ends[0])])
        return ids[start % BLOCK:][: stop - start]


@lru_cache(maxsize=1)
def word_codes(tokenizer: str) -> WordCodes:
    """Ids of words under a tokenizer that drops white space, so that words can be encoded apart.

    Where it also drops letter case, splits marks from letters and has pieces of its own for
    the ends of words, "Word," and "word" share the ids of "word".
    """
    library, bare = Tokenizer.from_str(tokenizer), Tokenizer.from_str(tokenizer)
    bare.normalizer = Sequence([])  # for parts in lower case, which normalising leaves as they are
    suffix = json.loads(tokenizer)["model"].get("end_of_word_suffix")
    ends = np.zeros(library.get_vocab_size(), bool)
    ends[[i for piece, i in library.get_vocab().items() if suffix and piece.endswith(suffix)]] = True

    def encode_whole(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # One call for all words; each id belongs to the word in which its characters start.
        found = library.encode(" ".join(words), add_special_tokens=False)
        starts = bounds(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        word = np.searchsorted(starts, np.array([a for a, _ in found.offsets], np.int64), side="right") - 1
        return np.array(found.ids, np.int32), np.bincount(word, minlength=len(words))

    def encode_parts(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = bare.encode_batch_fast([" ".join(parts[i: i + 1000]) for i in range(0, len(parts), 1000)],
                                       add_special_tokens=False)
        ids = np.concatenate([np.array(f.ids, np.int32) for f in found])
        return ids, np.diff(np.flatnonzero(ends[ids]) + 1, prepend=0)

    known = WordCodes(encode_parts)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [LETTERS_AND_MARKS(w) for w in words]
        simple = np.fromiter((m is not None for m in found), bool, len(words))
        parts = [m.groups() for m in found if m]
        ids, n = known.look_up([p for letters, marks in parts for p in (letters.lower(), marks) if p])
        n = sums(n, bounds(np.array([1 + (marks != "") for _, marks in parts], np.int64)))
        other_ids, other_n = encode_whole([w for w, m in zip(words, found) if not m])
        starts, lengths = np.zeros((2, len(words)), np.int64)
        lengths[simple], lengths[~simple] = n, other_n
        starts[simple], starts[~simple] = bounds(n)[:-1], bounds(other_n)[:-1] + len(ids)
        return gather(np.concatenate([ids, other_ids]), starts, lengths), lengths

    shared = ends.any() and [library.encode(t, add_special_tokens=False).ids for t in ("WORD,", "É.")] == [
        library.encode(t, add_special_tokens=False).ids for t in ("word ,", "é .")]
    return WordCodes(encode if shared else encode_whole)


def write_token_files(df: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text",
                      share: float = 0.9) -> DataFrame:
    """Encode every whole text and write the ids to files in ascending id order.

    The rows are dealt by ranges of the id, so file after file holds ascending ids; each
    task encodes and writes its own file. Each document ends with ``end_id``; a null or
    empty text has that id alone. Null ids come first, and rows that share an id follow
    each other by text. Returns the list of files (``shard``, ``path``, ``n_docs``,
    ``n_tokens``, ``start``), also saved in ``folder``. A task that is repeated writes
    a new file, and only files on the list count. ``share`` of a block's values fit its
    packed width. The tokenizer must drop white space.
    """
    tokenizer = Path(tokenizer_path).read_text("utf-8")
    files = f"{folder}/files"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        codes, shard = word_codes(tokenizer), TaskContext.get().partitionId()
        uri = f"{files}/{shard:06d}-{uuid.uuid4().hex}.tok"
        system, path = store(uri)
        out, keys, counts, starts, at, rest, total = None, [], [], [0], 0, np.zeros(0, np.int32), 0
        for batch in slices(batches, "text"):
            if out is None:
                system.create_dir(path.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(path)
            words = [(t or "").replace("\n", " ").split(" ") for t in batch["text"].to_pylist()]
            words = [[w for w in x if w] for x in words]
            ids, lengths = codes.look_up([w for x in words for w in x])
            n = sums(lengths, bounds(np.array([len(x) for x in words], np.int64)))
            ids = np.concatenate([rest, np.insert(ids, np.cumsum(n), end_id)])
            keys.append(batch["id"])
            counts.append(n + 1)
            total += int(n.sum()) + len(n)
            whole = len(ids) - len(ids) % BLOCK
            for block in pack(ids[:whole], share):
                out.write(block)
                starts.append(at := at + len(block))
            rest = ids[whole:]
        if out is None:
            return
        for block in pack(rest, share):
            out.write(block)
            starts.append(at := at + len(block))
        docs = pa.table({"id": pa.chunked_array(keys), "n_tokens": np.concatenate(counts)})
        out.write(file_end(starts, docs))
        out.close()
        yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [uri], "n_docs": [len(docs)],
                                          "n_tokens": [total]})

    (df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(write, "shard long, path string, n_docs long, n_tokens long")
     .write.parquet(f"{folder}/list"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return (df.sparkSession.read.parquet(f"{folder}/list")
            .withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))))


def read_token_files(listed: DataFrame, id_type: str = "long") -> DataFrame:
    """Documents of listed token files: ``id``, ``start`` (ids of all documents before it)
    and ``tokens`` (its ids as little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                file, first = TokenFile(path), 0
                while first < len(file.docs):
                    last = max(first + 1, int(np.searchsorted(file.starts, file.starts[first] + (1 << 20))) - 1)
                    ends = file.starts[first: last + 1]
                    raw = file.read(int(ends[0]), int(ends[-1])).astype("<u4")
                    offsets = pa.py_buffer(((ends - ends[0]) * 4).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [file.docs["id"].slice(first, last - first).combine_chunks(), pa.array(ends[:-1] + start),
                         pa.Array.from_buffers(pa.binary(), last - first, [None, offsets, pa.py_buffer(raw)])],
                        names=["id", "start", "tokens"])
                    first = last

    return (listed.select("path", "start").repartition(max(1, listed.count()))
            .mapInArrow(read, f"id {id_type}, start long, tokens binary"))


def token_file_documents(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Write all documents to token files, read them back, and report each document's place and checksum."""
    tokenizer = os.path.join(tokenizers_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    listed = write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                               new_run_dir(spark, "token-files"), tokenizer, end_id=2)
    return read_token_files(listed).select(
        F.col("id").alias("doc_id"), "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))
