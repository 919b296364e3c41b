"""Cut documents in three and put the middle last, so that a model learns to fill gaps.

A document is a row of units, its lines. The two cuts are drawn as numbers of units; an
indexable skip list leads from there to the code points where the text has to be cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.llm.ragged import bounds
from shoplake.llm.texts import map_texts, text_bytes

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
ENDLESS = 1 << 40


class SkipLists:
    """One indexable skip list per text, all in the same flat arrays.

    A list's nodes are the places before its first unit and after each unit. On the lowest
    lane every node links to the next one; about a quarter of a lane's nodes also stand on
    the lane above. A link carries how many units and how many code points it passes.
    """

    def __init__(self, chars: np.ndarray, offsets: np.ndarray, seed: int = 0) -> None:
        """``chars`` are the code points of all units; texts lie between neighbouring ``offsets``."""
        coin, n = np.random.default_rng(seed), np.diff(offsets)
        last = offsets[1:] + np.arange(len(n))
        heads, inner = last - n, np.ones(len(chars) + len(n), bool)
        inner[last] = False
        units, widths = np.where(inner, 1, ENDLESS), np.zeros(len(inner), np.int64)
        widths[inner] = chars
        self.lanes = [(units, widths, np.arange(len(units)))]
        while len(units) > len(heads):
            up = coin.random(len(units)) < 0.25
            up[heads] = True
            below = np.flatnonzero(up)
            units, widths = np.add.reduceat(units, below), np.add.reduceat(widths, below)
            heads = np.searchsorted(below, heads)
            self.lanes.append((units, widths, below))

    def seek(self, ranks: np.ndarray) -> np.ndarray:
        """Code points before the unit of the given rank, one rank for each text."""
        left, chars, at = ranks.astype(np.int64), np.zeros(len(ranks), np.int64), np.arange(len(ranks))
        for units, widths, below in reversed(self.lanes):
            while (on := units[at] <= left).any():
                left = left - np.where(on, units[at], 0)
                chars = chars + np.where(on, widths[at], 0)
                at = at + on
            at = below[at]
        return chars


def lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each line, its line end included, and the texts' bounds in the lines."""
    data, offsets = text_bytes(texts)
    ends = np.union1d(np.flatnonzero(data == 10) + 1, offsets[1:][np.diff(offsets) > 0])
    before = bounds((data & 0xC0) != 0x80)
    return np.diff(before[np.append(0, ends)]), np.searchsorted(ends, offsets, side="right")


def fill_in_middle(df: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7,
                   marks: tuple[str, str, str] = MARKS, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Rearrange ``rate`` % of the texts for filling in the middle, ``suffix_first`` % of them with the suffix first.

    Returns one row per row: the id column, ``n_units`` (lines), ``form`` (plain, psm or spm),
    ``prefix_chars`` and ``middle_chars`` (code points, null if plain) and ``output``. What is
    drawn depends on the seed and the id alone, so equal ids are treated alike; a null id
    counts as an empty one. A null text counts as empty. Empty texts and texts that hold
    a mark stay as they are, as their parts could not be told apart again.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                     F.unhex(F.sha2(key, 256)).alias("draws"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch["text"].to_pylist()]
        draws = np.frombuffer(b"".join(batch["draws"].to_pylist()), ">u4").reshape(-1, 8).astype(np.int64)
        chars, offsets = lines(batch["text"])
        units, n = SkipLists(chars, offsets), np.diff(offsets)
        cuts = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
        first, second = units.seek(cuts[:, 0]), units.seek(cuts[:, 1])
        plain = (draws[:, 2] % 100 >= rate) | np.array([not t or any(m in t for m in marks) for t in texts], bool)
        forms = np.where(plain, PLAIN, np.where(draws[:, 3] % 100 < suffix_first, SUFFIX_FIRST, PREFIX_FIRST))
        p, s, m = marks
        out = []
        for text, form, a, b in zip(texts, forms, first.tolist(), second.tolist()):
            if form == PREFIX_FIRST:
                text = f"{p}{text[:a]}{s}{text[b:]}{m}{text[a:b]}"
            elif form == SUFFIX_FIRST:
                text = f"{s}{text[b:]}{p}{text[:a]}{m}{text[a:b]}"
            out.append(text)
        return pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(n), pa.array(forms.tolist(), pa.string()), pa.array(first, mask=plain),
             pa.array(second - first, mask=plain), pa.array(out, pa.string())],
            names=["id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    kind = rows.schema["id"].dataType.simpleString()
    return map_texts(rows, "text", work, f"id {kind}, n_units long, form string, prefix_chars long, "
                                         "middle_chars long, output string").withColumnRenamed("id", id_column)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text as it was before :func:`fill_in_middle`; every mark stands in it just once."""
    p, s, m = marks

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    return (F.when(form == PREFIX_FIRST, F.concat(between(p, s), between(m, m), between(s, m)))
            .when(form == SUFFIX_FIRST, F.concat(between(p, m), between(m, m), between(s, p)))
            .otherwise(output))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents rearranged, with digests of the result and of the text restored from it."""
    out = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return out.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
