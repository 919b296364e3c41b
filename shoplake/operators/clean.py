"""Cleaning steps of the load: rename, lookup patch, type conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.contracts import INT, MONEY, PRODUCT_NUMBERS, STRING, TS, TableContract
from shoplake.functions.numbers import to_money, to_whole_int
from shoplake.functions.timestamps import parse_landing_ts


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename listed columns; names absent from ``df`` are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def non_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-null values of one column, compared exactly."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def missing_keys(child: DataFrame, lookup: DataFrame, key: str,
                 lookup_key: str | None = None) -> DataFrame:
    """Distinct non-null child values that equal no lookup value (case-sensitive)."""
    lookup_key = lookup_key or key
    parents = lookup.select(F.col(lookup_key).alias(key))
    return non_null_keys(child, key).join(parents, key, "left_anti")


def patch_lookup(lookup: DataFrame, child: DataFrame, key: str, label: str) -> DataFrame:
    """The lookup plus one fallback row per missing key, labelled with the key itself."""
    fallback = missing_keys(child, lookup, key).select(key, F.col(key).alias(label))
    return lookup.select(key, label).unionByName(fallback)


def conform(df: DataFrame, contract: TableContract, keep: tuple[str, ...] = ()) -> DataFrame:
    """Declared names, order and types of one table.

    Strings are kept as written; ints must be whole numbers (fractions round
    half away from zero, out-of-range becomes null); money becomes
    decimal(10,2); timestamps parse only from exact ``yyyy-MM-dd HH:mm:ss``.
    Columns absent from the input become typed nulls. ``keep`` columns are
    carried through unchanged after the declared ones.
    """
    cols = []
    for c in contract.columns:
        if c.name not in df.columns:
            cols.append(F.lit(None).cast(c.type).alias(c.name))
            continue
        src, src_type = F.col(c.name), dict(df.dtypes)[c.name]
        if c.type == STRING:
            expr = src if src_type == "string" else src.cast("string")
        elif c.type == INT:
            expr = src if src_type == "int" and c.name not in PRODUCT_NUMBERS else to_whole_int(src)
        elif c.type == MONEY:
            expr = to_money(src)
        elif c.type == TS:
            expr = parse_landing_ts(src)
        else:
            expr = src.try_cast(c.type)
        cols.append(expr.alias(c.name))
    return df.select(*cols, *keep)
