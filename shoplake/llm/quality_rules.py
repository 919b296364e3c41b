"""Keep documents that are mostly content, judged line by line.

Every line with a word gets a few figures (symbols, repetition, shape of its words). A
conditional random field, fitted on labelled documents, marks each line as content or
boilerplate in the light of its neighbours; a document stays if enough of its words lie
in content lines and it passes two plain limits on length and repetition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from shoplake.llm.line_crf import Weights, fit, line_labels, viterbi
from shoplake.llm.ragged import bounds, sums
from shoplake.llm.texts import Words, free_name, grams, map_texts, words_of

VERDICT = T.StructType([T.StructField(n, T.LongType()) for n in
                        ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                       + [T.StructField("base_failed", T.BooleanType()),
                          T.StructField("content_share", T.DoubleType()),
                          T.StructField("kept", T.BooleanType())])
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LETTERS = np.isin(np.arange(256), list(range(65, 91)) + list(range(97, 123))) | (np.arange(256) >= 128)
CAPITALS = np.isin(np.arange(256), range(65, 91))
MIN_WORDS, MAX_REPEATED = 50, 0.5


def again(keys: np.ndarray) -> np.ndarray:
    """For each key, 0 if it stands alone, 1 if it is the first of several, 2 if a later one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), np.int8)
    out[order[:-1][same]] = 1
    out[order[1:][same]] = 2
    return out


def repeated_words(words: Words) -> np.ndarray:
    """Words in a run of three that occurs at least twice in the same text."""
    keys, at = grams(words, 3)
    doc = np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(at))
    found = np.flatnonzero(again(keys ^ (doc * np.uint64(0xD6E8FEB86659FD93))))
    found = found + words.bounds[:-1][doc[found].astype(np.int64)] - at[doc[found].astype(np.int64)]
    out = np.zeros(len(words.starts), bool)
    for k in range(3):
        out[found + k] = True
    return out


def measured(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Figures of each text; features of each line with a word; those lines' bounds by text; words by line."""
    words = words_of(texts)
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 10)
    edges = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
    edges = edges[edges < len(data)]
    first = np.searchsorted(words.starts, edges)
    n_line = np.diff(np.append(first, len(words.starts)))
    edges, first, n_line = edges[n_line > 0], first[n_line > 0], n_line[n_line > 0]
    doc = np.searchsorted(offsets, edges, side="right") - 1
    lines = np.append(first, len(words.starts))
    stop = np.searchsorted(breaks, edges)
    stop = np.minimum(np.append(breaks, len(data))[stop], offsets[doc + 1])
    copies = again(words.runs(edges, stop) ^ (doc.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))
    repeats = repeated_words(words)
    solid = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    chars = solid[words.ends] - solid[words.starts]
    by_text = bounds(np.bincount(doc, minlength=len(texts)))
    figures = {"n_words": np.diff(words.bounds), "word_chars": sums(chars, words.bounds),
               "n_symbols": sums(SYMBOLS[data], offsets), "n_dup_lines": sums(copies == 2, by_text),
               "n_repeat_words": sums(repeats, words.bounds)}
    line_bytes = np.stack([edges, stop], axis=1)

    def count(table: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(table[data]))
        return (total[line_bytes[:, 1]] - total[line_bytes[:, 0]]).astype(float)

    twin = np.zeros(len(words.starts), bool)
    twin[1:] = words.hashes[1:] == words.hashes[:-1]
    letters, length = np.maximum(count(LETTERS), 1), np.maximum(sums(chars, lines), 1)
    features = np.stack([
        np.ones(len(edges)), np.minimum(count(SYMBOLS) / n_line, 1), np.minimum(sums(twin, lines) / n_line, 1),
        sums(repeats, lines) / n_line, (copies > 0).astype(float), count(CAPITALS) / letters,
        1 - np.minimum(letters / length, 1), np.minimum(length / n_line, 20) / 10, np.log1p(n_line) / 4,
    ], axis=1) if len(edges) else np.zeros((0, 9))
    return figures, features, by_text, n_line


def fit_lines(docs: DataFrame, labels: DataFrame, most: int = 4000, most_lines: int = 100) -> Weights:
    """Fit the line model on at most ``most`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); the lines' own labels are worked
    out from it. Of a document with more than ``most_lines`` lines the middle ones are used, so
    the fit's time and memory are bounded. Without labels all weights are 0 and every line
    counts as content.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(most))

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, features, at, _ = measured(batch["text"])
        skip = np.maximum(np.diff(at) - most_lines, 0) // 2
        rows = [features[a: min(a + most_lines, b)].ravel() for a, b in zip(at[:-1] + skip, at[1:])]
        return pa.RecordBatch.from_arrays([batch["quality"].cast(pa.int32()), pa.array(rows, pa.list_(pa.float64()))],
                                          names=["quality", "features"])

    rows = map_texts(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "quality"), "text",
                     measure, "quality int, features array<double>").collect()
    parts = [np.array(r.features).reshape(-1, 9) for r in rows if r.features]
    if not parts:
        return Weights(np.zeros((9, 2)), np.zeros((2, 2)))
    lengths = np.array([len(p) for p in parts])
    labels_of = np.repeat([r.quality for r in rows if r.features], lengths)
    features = np.concatenate(parts)
    return fit(features, line_labels(features, labels_of), bounds(lengths))


def judge(df: DataFrame, weights: Weights, min_content: float = 0.5, text_column: str = "text",
          result: str = "verdict") -> DataFrame:
    """``df`` with a struct column of each text's figures and verdict.

    ``kept`` is false for fewer than 50 words, for more than half of the words in repeated
    runs of three, and where less than ``min_content`` of the words lie in content lines. A
    null, empty or blank text has no words and goes. All other columns pass through; if one
    is named like the result, the result's name gets underscores (it is the last column).
    """

    name = free_name(df, result)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        figures, features, at, n_line = measured(batch[text_column])
        content = sums(n_line * (viterbi(features, at, weights) if weights.emit.any() else 1), at)
        n = figures["n_words"]
        failed = (n < MIN_WORDS) | (figures["n_repeat_words"] > MAX_REPEATED * n)
        share = content / np.maximum(n, 1)
        values = [*figures.values(), failed, share, ~failed & (share >= min_content)]
        verdict = pa.StructArray.from_arrays([pa.array(v) for v in values], VERDICT.fieldNames())
        return pa.RecordBatch.from_arrays([*batch.columns, verdict], names=[*batch.schema.names, name])

    schema = T.StructType([*df.schema.fields, T.StructField(name, VERDICT)])
    return map_texts(df, text_column, work, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures and verdict of every document, with a line model fitted on the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    weights = fit_lines(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judge(docs.select("doc_id", "text"), weights).select(
        "doc_id", *(f"verdict.{n}" for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                             "n_repeat_words", "base_failed", "kept", "content_share")))
