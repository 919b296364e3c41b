"""Array expressions whose time stays in proportion to the array's length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

BLOCK = 256
#: Characters of a piece in which a long text is cut up.
PIECE = 4096


def worked_out_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """What ``join`` makes of all values before each one, from 0 on, for an array of ints.

    ``join`` must be associative, with 0 changing nothing. An expression can only build a list
    by copying it for each item, so this is done in blocks.
    """
    def ahead(items: Column, first: Column) -> Column:
        none = F.struct(first.alias("at"), F.array().cast("array<int>").alias("seen"))
        return F.aggregate(items, none, lambda s, x: F.struct(
            join(s["at"], x).alias("at"), F.concat(s["seen"], F.array(s["at"])).alias("seen")), lambda s: s["seen"])

    def by_block(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), join))
        pairs = F.arrays_zip(blocks.alias("block"), ahead(totals, F.lit(0)).alias("first"))
        return F.flatten(F.transform(pairs, lambda p: ahead(p["block"], p["first"])))

    return worked_out_once(values, lambda v: worked_out_once(
        F.transform(F.sequence(F.lit(0), (F.size(v) / BLOCK).cast("int")), lambda k: F.slice(v, k * BLOCK + 1, BLOCK)), by_block))


def replace_spans(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with each of its ``spans`` (``start``, ``end``, in order) replaced by ``mask``.

    Overlapping spans are replaced together. Spark counts a string's characters from its start
    each time, so the kept stretches are taken from pieces of the text.
    """
    def cut(pieces: Column, start: Column, end: Column) -> Column:
        parts = F.transform(F.sequence((start / PIECE).cast("int"), ((end - 1) / PIECE).cast("int")), lambda k: F.substring(
            F.get(pieces, k), F.greatest(start - k * PIECE, F.lit(0)) + 1, F.least(end, (k + 1) * PIECE) - F.greatest(start, k * PIECE)))
        return F.when(end > start, F.array_join(parts, "")).otherwise("")

    def join(pieces: Column) -> Column:
        ends = F.transform(spans, lambda s: s["end"])
        kept = F.transform(F.arrays_zip(spans.alias("span"), running(ends, lambda a, b: F.greatest(a, b)).alias("from")), lambda x: F.when(
            x["span"]["start"] >= x["from"], F.concat(cut(pieces, x["from"], x["span"]["start"]), F.lit(mask))).otherwise(""))
        return F.concat(F.array_join(kept, ""), cut(pieces, F.array_max(ends), F.length(text)))

    return worked_out_once(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)), join)
