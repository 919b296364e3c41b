"""Every version of the shop's slowly changing tables, kept as deliveries change them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.contracts import BY_NAME
from shoplake.session import new_run_dir
from shoplake.sources.landing import read_table

TRACKED = ("customers", "sellers", "products", "orders")
#: The deliveries' file prefixes, the earliest first.
DELIVERIES = ("raw_", "late_")
NO_COLUMNS = "cast(array() AS array<string>)"


def new_versions(rows: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """The rows that differ from their key's latest version, or whose key is new, as next versions.

    ``rows`` hold each key once. Only versions of keys that they hold are looked at, so a small
    delivery does not move the whole history.
    """
    latest = (versions.join(rows.select(key), key, "left_semi").groupBy(key)
              .agg(F.max_by(F.struct("version", *rows.columns), "version").alias("_latest")))
    differing = [F.when(~rows[c].eqNullSafe(F.col("_latest")[c]), F.lit(c)) for c in rows.columns]
    new = F.col("_latest").isNull()
    return (rows.join(latest, key, "left")
            .select(*(rows[c] for c in rows.columns), (F.coalesce(F.col("_latest.version"), F.lit(0)) + 1).alias("version"),
                    F.when(new, F.expr(NO_COLUMNS)).otherwise(F.array_compact(F.array(*differing))).alias("changed_columns"))
            .where((F.col("version") == 1) | (F.size("changed_columns") > 0)))


def take_in(rows: DataFrame, path: str, key: str, delivery: int) -> None:
    """Add a delivery's new versions to the history at ``path``, in a folder of their own.

    They follow from the earlier deliveries alone, and nothing of those is rewritten. A delivery
    that is taken in again, say after a stopped run, therefore leaves the same history. Deliveries
    are numbered from 1 and come in order.
    """
    spark = rows.sparkSession
    if delivery > 1:
        found = new_versions(rows, spark.read.parquet(path).where(F.col("delivery") < delivery), key)
    else:
        found = rows.select("*", F.lit(1).alias("version"), F.expr(NO_COLUMNS).alias("changed_columns"))
    found.write.mode("overwrite").parquet(f"{path}/delivery={delivery}")


def read_history(spark: SparkSession, path: str, key: str) -> DataFrame:
    """All versions whole, with ``is_current``: whether no later one replaces it.

    Most rows never change, so they are compared with the few replaced ones instead of
    gathering each key's versions.
    """
    versions = spark.read.parquet(path)
    replaced = versions.where("version > 1").select(key, (F.col("version") - 1).alias("version"), F.lit(True).alias("_replaced"))
    return (versions.join(replaced, [key, "version"], "left")
            .withColumn("is_current", F.col("_replaced").isNull()).drop("_replaced"))


def table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in both deliveries of the tracked tables; one row per version, with what it changed."""
    root, out = new_run_dir(spark, "history"), []
    for name in TRACKED:
        key, path = BY_NAME[name].primary_key[0], f"{root}/{name}"
        for number, prefix in enumerate(DELIVERIES, start=1):
            take_in(read_table(spark, tables_dir, f"{prefix}{name}"), path, key, number)
        out.append(read_history(spark, path, key).select(
            F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "version", "delivery", "is_current", "changed_columns"))
    return reduce(DataFrame.unionByName, out)


# Reference SQL (DuckDB dialect) over the landing tables of both deliveries.

def _history_sql(name: str) -> str:
    t = BY_NAME[name]
    key, arrived_as = t.primary_key[0], {new: old for old, new in t.renames.items()}
    differs = {c: f"r.{c} IS DISTINCT FROM l.{c}" for c in (arrived_as.get(c, c) for c in t.column_names)}
    changed = ", ".join(f"CASE WHEN {d} THEN '{c}' END" for c, d in differs.items())
    return f"""
SELECT '{name}' AS table_name, {key} AS key_value, known + 1 AS version, 2 AS delivery, true AS is_current, changed_columns
FROM (SELECT l.{key}, (r.{key} IS NOT NULL)::INTEGER AS known,
             CASE WHEN r.{key} IS NULL THEN [] ELSE list_filter([{changed}], lambda c: c IS NOT NULL) END AS changed_columns
      FROM late_{name} l LEFT JOIN raw_{name} r USING ({key})) WHERE known = 0 OR len(changed_columns) > 0
UNION ALL
SELECT '{name}', {key}, 1, 1, l.{key} IS NULL OR NOT ({" OR ".join(differs.values())}), []
FROM raw_{name} r LEFT JOIN late_{name} l USING ({key})"""


TABLE_HISTORY_SQL = "\nUNION ALL ".join(map(_history_sql, TRACKED))
