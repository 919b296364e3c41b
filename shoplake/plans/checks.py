"""Constraint and data-test jobs over the landing tables (before cleaning)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.contracts import BY_NAME, DATA_TESTS, MONEY, PRODUCT_NUMBERS, TABLES
from shoplake.operators import quality
from shoplake.plans.prepare import stage
from shoplake.sources.landing import read_landing, read_table

# The six columns the staging models declare unique, and the five declared
# relationships (child table, column, parent table), as the data tests list them.
UNIQUE_COLUMNS = [(t, c) for t, c, test, _ in DATA_TESTS if test == "unique"]
NOT_NULL_COLUMNS = [(t, c) for t, c, test, _ in DATA_TESTS if test == "not_null"]
RELATIONSHIPS = [(t, c, p) for t, c, test, p in DATA_TESTS if test == "relationships"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    df = read_table(spark, tables_dir, f"raw_{name}")
    return df.withColumnsRenamed(BY_NAME[name].renames) if BY_NAME[name].renames else df


def unique_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repeated non-null value of the six unique columns, with its count."""
    return _union([
        quality.repeated_values(_raw(spark, tables_dir, t), c)
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"), "occurrences")
        for t, c in UNIQUE_COLUMNS])


def relationship_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child values of the five declared relationships with no parent row."""
    return _union([
        quality.orphan_values(_raw(spark, tables_dir, t), c, _raw(spark, tables_dir, p), c)
        .select(F.lit(t).alias("child_table"), F.lit(c).alias("column_name"),
                F.col(c).alias("value"), "child_rows")
        for t, c, p in RELATIONSHIPS])


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values of the eight primary keys that repeat or have a null part."""
    return _union([
        quality.key_groups(_raw(spark, tables_dir, t.name), t.primary_key)
        .select(F.lit(t.name).alias("table_name"), "key_parts", "occurrences", "has_null_part")
        for t in TABLES])


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child values of all seven declared foreign keys with no parent key."""
    return _union([
        quality.orphan_values(_raw(spark, tables_dir, t.name), fk.column,
                              _raw(spark, tables_dir, fk.parent), fk.parent_column)
        .select(F.lit(t.name).alias("child_table"), F.lit(fk.column).alias("child_column"),
                F.lit(fk.parent).alias("parent_table"), F.col(fk.column).alias("value"),
                "child_rows")
        for t in TABLES for fk in t.foreign_keys])


def domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows violating required, width, int-range and money rules, per column and rule."""
    return _union([
        quality.domain_counts(t, _raw(spark, tables_dir, t.name))
        .where(F.col("rows") > 0)
        .select(F.lit(t.name).alias("table_name"), "column_name", "rule", "rows")
        for t in TABLES])


def not_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Null rows of each column under a not-null test, zero counts included."""
    parts = []
    for table in dict.fromkeys(t for t, _ in NOT_NULL_COLUMNS):
        cols = [c for t, c in NOT_NULL_COLUMNS if t == table]
        parts.append(tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
                     .select(F.inline(F.array(*[
                         F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.col(c).alias("null_rows")) for c in cols]))))
    return _union(parts)


def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten not-null tests on the landing tables: null rows per column."""
    return not_null_counts({t.name: _raw(spark, tables_dir, t.name) for t in TABLES})


def data_test_report(tables: dict[str, DataFrame], model_prefix: str = "stg_") -> DataFrame:
    """The 21 declared data tests: failures and pass/fail per test.

    unique counts distinct non-null values seen more than once; not_null
    counts null rows; relationships counts child rows whose non-null value
    has no parent.
    """
    parts = []
    nulls = not_null_counts(tables).select(
        "table_name", "column_name", F.lit("not_null").alias("test"),
        F.col("null_rows").alias("failures"))
    parts.append(nulls)
    for t, c in UNIQUE_COLUMNS:
        parts.append(quality.repeated_values(tables[t], c).agg(F.count("*").alias("failures"))
                     .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                             F.lit("unique").alias("test"), "failures"))
    for t, c, p in RELATIONSHIPS:
        parts.append(quality.orphan_values(tables[t], c, tables[p], c)
                     .agg(F.coalesce(F.sum("child_rows"), F.lit(0)).alias("failures"))
                     .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                             F.lit("relationships").alias("test"), "failures"))
    return _union(parts).select(
        F.concat(F.lit(model_prefix), F.col("table_name")).alias("model"), "column_name", "test",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 21 data tests on the landing tables, before any cleaning."""
    return data_test_report({t.name: _raw(spark, tables_dir, t.name) for t in TABLES})


def gate_report(staged: dict[str, DataFrame]) -> DataFrame:
    """Failures per table and check kind (48 rows) over prepared tables."""
    return _union([
        quality.kind_failures(t, staged[t.name], staged)
        .select(F.lit(t.name).alias("table_name"), "check_kind",
                F.col("failures").cast("bigint").alias("failures"),
                (F.col("failures") == 0).alias("passes"))
        for t in TABLES])


def load_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The constraint gate the load runs before writing anything."""
    return gate_report(stage(read_landing(spark, tables_dir)))


# Reference SQL (DuckDB dialect) for the jobs above, over the landing tables.

UNIQUE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"count(*) AS occurrences FROM raw_{t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_COLUMNS)

RELATIONSHIP_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS child_table, '{c}' AS column_name, {c} AS value, count(*) AS child_rows "
    f"FROM raw_{t} x WHERE {c} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM raw_{p} y WHERE y.{c} = x.{c}) GROUP BY {c}"
    for t, c, p in RELATIONSHIPS)

FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS child_table, '{fk.column}' AS child_column, '{fk.parent}' AS parent_table, "
    f"{fk.column} AS value, count(*) AS child_rows FROM raw_{t.name} x "
    f"WHERE {fk.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_{fk.parent} y "
    f"WHERE y.{fk.parent_column} = x.{fk.column}) GROUP BY {fk.column}"
    for t in TABLES for fk in t.foreign_keys)

PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, "
    f"[{', '.join(f'CAST({k} AS VARCHAR)' for k in t.primary_key)}] AS key_parts, "
    f"count(*) AS occurrences, ({' OR '.join(f'{k} IS NULL' for k in t.primary_key)}) AS has_null_part "
    f"FROM raw_{t.name} GROUP BY {', '.join(t.primary_key)} "
    f"HAVING count(*) > 1 OR bool_or({' OR '.join(f'{k} IS NULL' for k in t.primary_key)})"
    for t in TABLES)

NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows "
    f"FROM raw_{t}" for t, c in NOT_NULL_COLUMNS)

def data_tests_sql(table: dict[str, str] | None = None) -> str:
    """The 21 data tests as one DuckDB statement; ``table`` maps a table name
    to the relation holding it (default: the raw landing table)."""
    table = table or {t.name: f"raw_{t.name}" for t in TABLES}
    tests = []
    for t, c, test, p in DATA_TESTS:
        if test == "unique":
            tests.append(f"SELECT 'stg_{t}' AS model, '{c}' AS column_name, 'unique' AS test, "
                         f"(SELECT count(*) FROM (SELECT {c} FROM {table[t]} WHERE {c} IS NOT NULL "
                         f"GROUP BY {c} HAVING count(*) > 1)) AS failures")
        elif test == "not_null":
            tests.append(f"SELECT 'stg_{t}', '{c}', 'not_null', "
                         f"count(*) FILTER (WHERE {c} IS NULL) FROM {table[t]}")
        else:
            tests.append(f"SELECT 'stg_{t}', '{c}', 'relationships', count(*) FROM {table[t]} x "
                         f"WHERE {c} IS NOT NULL AND NOT EXISTS "
                         f"(SELECT 1 FROM {table[p]} y WHERE y.{c} = x.{c})")
    return ("SELECT model, column_name, test, failures, "
            "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (\n"
            + "\nUNION ALL\n".join(tests) + ")")


RAW_QUALITY_REPORT_SQL = data_tests_sql()


def domain_sql_conditions(t, renamed: bool = False) -> list[tuple[str, str, str]]:
    raw = {} if renamed else {new: old for old, new in t.renames.items()}
    out = []
    for c in t.columns:
        src = raw.get(c.name, c.name)
        if t.is_required(c.name):
            out.append((c.name, "required", f"{src} IS NULL"))
        if c.width is not None:
            out.append((c.name, "width", f"length({src}) > {c.width}"))
        if c.name in PRODUCT_NUMBERS:
            out.append((c.name, "int_range",
                        f"{src} IS NOT NULL AND (isnan({src}) OR {src} <> floor({src}) "
                        f"OR {src} < -2147483648 OR {src} > 2147483647)"))
        if c.type == MONEY:
            out.append((c.name, "money", f"{src} IS NOT NULL AND "
                        f"try_cast(CAST({src} AS VARCHAR) AS DECIMAL(10,2)) IS NULL"))
    return out


DOMAIN_VIOLATIONS_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, '{col}' AS column_name, '{rule}' AS rule, "
    f"count(*) FILTER (WHERE {cond}) AS rows FROM raw_{t.name}"
    for t in TABLES for col, rule, cond in domain_sql_conditions(t)) + "\n) WHERE rows > 0"


def _staged_tables_cte() -> str:
    """The staged tables (renamed, patched, deduplicated, values as they arrived)."""
    from shoplake.plans.cleaning import (
        PATCHED_CATEGORY_TRANSLATION_SQL, RENAME_PRODUCT_HEADERS_SQL, REVIEWS_IN_FILE_ORDER_CTE,
    )
    reviews = REVIEWS_IN_FILE_ORDER_CTE.strip().removeprefix("WITH ").strip()
    return (f"WITH {reviews},\n"
            "customers AS (SELECT * FROM raw_customers),\n"
            "sellers AS (SELECT * FROM raw_sellers),\n"
            f"category_translation AS ({PATCHED_CATEGORY_TRANSLATION_SQL}),\n"
            f"products AS ({RENAME_PRODUCT_HEADERS_SQL}),\n"
            "orders AS (SELECT * FROM raw_orders),\n"
            "order_items AS (SELECT * FROM raw_order_items),\n"
            "order_payments AS (SELECT * FROM raw_order_payments),\n"
            "order_reviews AS (SELECT * EXCLUDE (pos, occurrence) FROM numbered WHERE occurrence = 1)\n")


def _gate_sql_rows(t) -> list[str]:
    conds = {"required": [], "width": [], "int_range": [], "money": []}
    for _, rule, cond in domain_sql_conditions(t, renamed=True):
        conds[rule].append(cond)
    fk = [f"({f.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {f.parent} p "
          f"WHERE p.{f.parent_column} = x.{f.column}))" for f in t.foreign_keys]
    keys = ", ".join(t.primary_key)
    null_part = " OR ".join(f"{k} IS NULL" for k in t.primary_key)
    rows = [f"SELECT '{t.name}' AS table_name, 'primary_key' AS check_kind, "
            f"coalesce(sum(n), 0)::BIGINT AS failures FROM (SELECT count(*) AS n, "
            f"bool_or({null_part}) AS np FROM {t.name} GROUP BY {keys}) WHERE n > 1 OR np"]
    for kind, cs in [("foreign_key", fk), ("required", conds["required"]), ("width", conds["width"]),
                     ("int_range", conds["int_range"]), ("money", conds["money"])]:
        cond = " OR ".join(f"({c})" for c in cs) if cs else "false"
        rows.append(f"SELECT '{t.name}', '{kind}', count(*) FILTER (WHERE {cond})::BIGINT "
                    f"FROM {t.name} x")
    return rows


LOAD_GATE_SQL = _staged_tables_cte() + (
    "SELECT table_name, check_kind, failures, failures = 0 AS passes FROM (\n"
    + "\nUNION ALL\n".join(r for t in TABLES for r in _gate_sql_rows(t)) + ")")
