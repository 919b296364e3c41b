"""Encode texts into SentencePiece ids by merging in vectorised rounds, and decode them.

A BPE model joins, again and again, the neighbouring pair of symbols whose joined piece
has the best score, the leftmost first. Words can be worked on apart where no piece holds
a space after another character. All new words of a slice lie in one flat symbol array;
each round finds every word's best pair and joins it in all words at once.
"""

from __future__ import annotations

import codecs
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.llm.ragged import bounds, gather, sums
from shoplake.llm.texts import WordCodes, map_texts

SPACE = "▁"
NONE = np.iinfo(np.int32).max
#: Longer words are worked on in parts of about this many characters, cut where no piece crosses.
LONG = 256
codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class PieceModel:
    """Vocabulary of a SentencePiece BPE model with byte fallback and no text normalisation."""

    def __init__(self, model: bytes) -> None:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = size = sp.get_piece_size()
        pieces = [sp.id_to_piece(i) for i in range(size)]
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) for i in range(size)]
        ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p or any(c not in ids for c in p) for p in ids):
            raise ValueError("not a model whose words can be encoded apart")
        scores = np.array([sp.get_score(i) for i in range(size)])
        _, rank, same = np.unique(-scores, return_inverse=True, return_counts=True)
        pairs = {(ids[p[:k]], ids[p[k:]]): i for p, i in ids.items() for k in range(1, len(p))
                 if p[:k] in ids and p[k:] in ids}
        left, right, self.joined = (np.array(x, np.int64) for x in
                                    zip(*((a, b, i) for (a, b), i in sorted(pairs.items()))))
        self.pairs, self.rank = left * size + right, rank.astype(np.int32)
        # A piece is joined in several places of a word at once only if no pair that it
        # then forms comes before it, and no other piece ties with it.
        self.alone = same[rank] > 1
        for part in (left, right):
            self.alone[part[rank[self.joined] <= rank[part]]] = True
        self.symbol = -1 - np.arange(0x110000, dtype=np.int32)  # unknown characters: below 0
        for p, i in ids.items():
            if len(p) == 1:
                self.symbol[ord(p)] = i
        self.first_byte = sp.piece_to_id("<0x00>")
        self.pieces, self.chars = pieces, np.array([len(p) for p in pieces])
        self.chars[self.first_byte: self.first_byte + 256] = (np.arange(256) & 0xC0) != 0x80
        texts = [b"" if sp.is_control(i) else " ⁇ ".encode() if sp.is_unknown(i)
                 else bytes([int(p[3:5], 16)]) if sp.is_byte(i) else p.replace(SPACE, " ").encode()
                 for i, p in enumerate(pieces)]
        self.lengths = np.array([len(t) for t in texts])
        self.starts, self.bytes = bounds(self.lengths)[:-1], np.frombuffer(b"".join(texts), np.uint8)
        self.opens_with_space = np.array([p[0] == SPACE for p in pieces])
        self.words = WordCodes(self.merge)

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Piece that each pair of symbols joins into, or -1."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.joined[at], -1)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the number of ids of each."""
        parts = [self.parts(w) if len(w) > 2 * LONG else [w] for w in words]
        ids, lengths = self.merge_parts([p for own in parts for p in own])
        return ids, sums(lengths, bounds(np.array([len(own) for own in parts], np.int64)))

    def parts(self, word: str) -> list[str]:
        """Cut a long word so that its parts' ids, end to end, are its own.

        That holds if at every cut the two pieces beside it, encoded together, stay as they are:
        no join can then be the first to cross a cut. Cuts are tried where a short stretch of the
        word has an edge between pieces; those that fail the test are given up.
        """
        middles, reach = np.arange(LONG, len(word) - LONG // 2, LONG), LONG // 4
        ids, lengths = self.merge_parts([word[x - reach: x + reach] for x in middles])
        ends = [np.cumsum(self.chars[own]) for own in np.split(ids, np.cumsum(lengths)[:-1])]
        cuts = np.array([x - reach + e[np.abs(e - reach).argmin()] for x, e in zip(middles, ends)], np.int64)
        while True:
            edges = [0, *cuts.tolist(), len(word)]
            parts = [word[a:b] for a, b in zip(edges[:-1], edges[1:])]
            ids, lengths = self.merge_parts(parts)
            at = np.cumsum(lengths)[:-1]
            beside = np.stack([ids[at - 1], ids[at]], axis=1)
            holds = ((beside >= self.first_byte) & (beside < self.first_byte + 256)).any(axis=1)   # bytes join nothing
            asked = np.flatnonzero(~holds)
            joined, n = self.merge_parts([self.pieces[a] + self.pieces[b] for a, b in beside[asked].tolist()])
            start = np.cumsum(n) - n
            two = np.flatnonzero(n == 2)
            holds[asked[two]] = (joined[start[two]] == beside[asked[two], 0]) & (joined[start[two] + 1] == beside[asked[two], 1])
            if holds.all():
                return parts
            cuts = cuts[holds]

    def merge_parts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`merge`, with a number of rounds that grows with the longest word."""
        symbols = self.symbol[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        into = np.full(len(symbols), -1)
        into[:-1] = np.where(word[1:] == word[:-1], self.pair(symbols[:-1], symbols[1:]), -1)
        while len(symbols):
            rank = np.where(into >= 0, self.rank[into], NONE)
            start = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank, start)
            best = np.repeat(best, np.diff(np.append(start, len(word))))
            if (over := best == NONE).any():
                done.append((word[over], symbols[over]))
                symbols, word, into, rank, best = (x[~over] for x in (symbols, word, into, rank, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            first = np.diff(word[at], prepend=-1) != 0
            # Of overlapping places (a a a), every other one from the left.
            run = np.flatnonzero(first | (np.diff(at, prepend=-2) != 1))
            turn = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at = at[np.where(self.alone[into[at]], first, turn % 2 == 0)]
            symbols[at] = into[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols, word, into = symbols[keep], word[keep], into[keep]
            for i in (at, at[at > 0] - 1):
                i, after = i, np.minimum(i + 1, len(symbols) - 1)
                into[i] = np.where((word[i] == word[after]) & (after > i),
                                   self.pair(symbols[i], symbols[after]), -1)
        word, symbols = (np.concatenate(x) for x in zip(*done)) if done else (word, symbols)
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        if (strange := np.flatnonzero(symbols < 0)).size:
            raw = [chr(-1 - c).encode() for c in symbols[strange]]
            times = np.ones(len(symbols), np.int64)
            times[strange] = [len(b) for b in raw]
            word, fill = np.repeat(word, times), np.repeat(symbols < 0, times)
            symbols = np.repeat(symbols, times)
            symbols[fill] = np.frombuffer(b"".join(raw), np.uint8).astype(np.int32) + self.first_byte
        return symbols.astype(np.int32), np.bincount(word, minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the texts' offsets in them."""
        split = re.compile(f"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+").findall
        parts = [split(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        ids, lengths = self.words.look_up([w for p in parts for w in p])
        return ids, bounds(sums(lengths, bounds(np.array([len(p) for p in parts], np.int64))))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of the ids between neighbouring offsets; stray bytes become U+FFFD."""
        lengths = self.lengths[ids]
        data, ends = gather(self.bytes, self.starts[ids], lengths), bounds(sums(lengths, offsets))
        shown = np.append(np.flatnonzero(lengths > 0), len(ids))
        first = shown[np.searchsorted(shown, offsets[:-1])]
        cut = (first < offsets[1:]) & np.append(self.opens_with_space[ids], False)[first]
        raw = data.tobytes()
        return pa.array([raw[a + c: b].decode(errors="each_byte")
                         for a, b, c in zip(ends[:-1], ends[1:], cut)], pa.string())


@lru_cache(maxsize=1)
def piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def encode_texts(df: DataFrame, model_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """SentencePiece ids of every whole text, and the text that they decode to.

    Returns one row per row: the id column, ``ids`` (array<int>, without begin or end ids)
    and ``decoded``. A null text counts as an empty one, which has no ids; ids may be null
    or repeat; other columns are not read. The model file is read where the job starts and
    sent with the tasks.
    """
    model = Path(model_path).read_bytes()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces = piece_model(model)
        ids, offsets = pieces.encode([t or "" for t in batch[1].to_pylist()])
        return pa.RecordBatch.from_arrays(
            [batch[0], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
             pieces.decode(ids, offsets)], names=[batch.schema.names[0], "ids", "decoded"])

    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (map_texts(rows, "text", work, f"id {kind}, ids array<int>, decoded string")
            .withColumnRenamed("id", id_column))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Ids and round trip of every document, as digests that can be compared with other encoders."""
    model = os.path.join(tokenizers_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), model)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
