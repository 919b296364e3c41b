"""Data-quality checks: unique, not-null, relationships, keys and domains.

Every check is a grouped aggregation or an anti join over pre-aggregated
keys, so a hot key is combined map-side before it reaches a shuffle, and a
child table is reduced to its distinct values before it meets its parent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.contracts import INT, MONEY, PRODUCT_NUMBERS, TableContract
from shoplake.functions.numbers import money_overflow, not_whole_int

CHECK_KINDS = ("primary_key", "foreign_key", "required", "width", "int_range", "money")


def _any(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def repeated_values(df: DataFrame, col: str) -> DataFrame:
    """Non-null values occurring more than once, with ``occurrences``."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 1))


def orphan_values(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-null child values equal to no parent value, with ``child_rows``.

    The child is first reduced to (value, rows), so the anti join sees each
    value once whatever its skew.
    """
    values = (child.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count("*").alias("child_rows")))
    parents = parent.select(F.col(parent_col).alias(col))
    return values.join(parents, col, "left_anti")


def key_groups(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that repeat or have a null part: ``key_parts``, ``occurrences``,
    ``has_null_part``. Null parts compare as equal."""
    has_null = _any([F.col(k).isNull() for k in key])
    return (df.groupBy(*key).agg(F.count("*").alias("occurrences"))
            .withColumn("has_null_part", has_null)
            .where((F.col("occurrences") > 1) | F.col("has_null_part"))
            .select(F.array(*[F.col(k).cast("string") for k in key]).alias("key_parts"),
                    "occurrences", "has_null_part"))


def domain_rules(contract: TableContract, df: DataFrame) -> list[tuple[str, str, Column]]:
    """(column, rule, violating-row condition) for the declared domains of a table.

    Conditions read the values as they arrive, before type conversion, so a
    value that conversion would turn into null is still seen.
    """
    rules = []
    for c in contract.columns:
        if c.name not in df.columns:
            continue
        v = F.col(c.name)
        if contract.is_required(c.name):
            rules.append((c.name, "required", v.isNull()))
        if c.width is not None:
            rules.append((c.name, "width", F.char_length(v.cast("string")) > c.width))
        if c.type == INT and (c.name in PRODUCT_NUMBERS or dict(df.dtypes)[c.name] != "int"):
            rules.append((c.name, "int_range", not_whole_int(v)))
        if c.type == MONEY:
            rules.append((c.name, "money", money_overflow(v)))
    return rules


def domain_counts(contract: TableContract, df: DataFrame) -> DataFrame:
    """Violating rows per (column, rule), zero counts included, in one scan."""
    rules = domain_rules(contract, df)
    if not rules:
        return df.sparkSession.createDataFrame([], "column_name string, rule string, rows bigint")
    counts = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"r{i}").alias("rows"))
        for i, (col, rule, _) in enumerate(rules)]))
    return counts.select(stacked)


def kind_failures(contract: TableContract, df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows violating at least one rule of each check kind: (check_kind, failures).

    One grouped pass over the primary key per table: the group size gives
    the key check, and the same pass sums each row's rule flags, so the
    table is shuffled once (after map-side combining). With one foreign key
    the orphan values already say how many rows hold them. With several, a
    row may break more than one, so rows are flagged by joining the (usually
    tiny) sets of orphan values, which the adaptive planner broadcasts when
    they are small. ``tables`` supplies the parents of foreign keys.
    """
    pk = contract.primary_key
    flagged = df
    fk_flags = []
    single = contract.foreign_keys[0] if len(contract.foreign_keys) == 1 else None
    for i, fk in enumerate(() if single else contract.foreign_keys):
        orphans = (orphan_values(df, fk.column, tables[fk.parent], fk.parent_column)
                   .select(F.col(fk.column).alias(f"_fk{i}"), F.lit(True).alias(f"_fkhit{i}")))
        flagged = flagged.join(orphans, flagged[fk.column] == orphans[f"_fk{i}"], "left")
        fk_flags.append(F.coalesce(F.col(f"_fkhit{i}"), F.lit(False)))

    by_kind: dict[str, list[Column]] = {k: [] for k in CHECK_KINDS}
    for _, rule, cond in domain_rules(contract, df):
        by_kind[rule].append(cond)
    by_kind["foreign_key"] = fk_flags
    kinds = CHECK_KINDS[1:]
    per_key = (flagged.groupBy(*pk)
               .agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(_any(by_kind[k])).alias(k) for k in kinds]))
    key_bad = (F.col("_n") > 1) | _any([F.col(k).isNull() for k in pk])
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(key_bad, F.col("_n")).otherwise(0)), F.lit(0)).alias("primary_key"),
        *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in kinds])
    report = totals.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("check_kind"), F.col(k).cast("bigint").alias("failures"))
        for k in CHECK_KINDS if not (single and k == "foreign_key")])))
    if not single:
        return report
    orphans = orphan_values(df, single.column, tables[single.parent], single.parent_column)
    return report.unionByName(orphans.agg(F.coalesce(F.sum("child_rows"), F.lit(0)).alias("failures"))
                              .select(F.lit("foreign_key").alias("check_kind"), "failures"))


def with_reasons(contract: TableContract, df: DataFrame, tables: dict[str, DataFrame],
                 order_by: Sequence[str]) -> DataFrame:
    """``df`` with ``reasons``: the kinds of rule that each row breaks, in the order of ``CHECK_KINDS``.

    Of rows with the same key (null parts are equal), all but the first in ``order_by`` break the
    primary key. ``tables`` supplies the parents of foreign keys. Only repeated keys and orphan
    values are joined back to the rows: usually few, and however often one occurs, it is one row there.
    """
    key, place = contract.primary_key, F.struct(*order_by)
    repeated = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.min(place).alias("_first"))
                .where(F.col("_n") > 1)
                .select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(key)], "_first"))
    same_key = reduce(lambda a, b: a & b, [df[k].eqNullSafe(repeated[f"_key{i}"]) for i, k in enumerate(key)])
    flagged = df.join(repeated, same_key, "left")
    broken: dict[str, list[Column]] = {k: [] for k in CHECK_KINDS}
    broken["primary_key"] = [F.col("_first").isNotNull() & ~F.col("_first").eqNullSafe(place)]
    for i, fk in enumerate(contract.foreign_keys):
        orphans = (orphan_values(df, fk.column, tables[fk.parent], fk.parent_column)
                   .select(F.col(fk.column).alias(f"_orphan{i}")))
        flagged = flagged.join(orphans, F.col(fk.column) == F.col(f"_orphan{i}"), "left")
        broken["foreign_key"].append(F.col(f"_orphan{i}").isNotNull())
    for _, rule, condition in domain_rules(contract, df):
        broken[rule].append(condition)
    reasons = F.array_compact(F.array(*[F.when(_any(conditions), kind) for kind, conditions in broken.items()]))
    return flagged.select(*df.columns, reasons.alias("reasons"))
