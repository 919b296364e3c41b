"""Bringing bronze folders up to date by adding what they lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.contracts import BY_NAME, TABLE_NAMES
from shoplake.plans.lake import Lake, snapshot
from shoplake.plans.load import LOAD_AUDIT_SQL, ParquetTables, load_tables
from shoplake.plans.quarantine import JUDGED_TABLES_CTE, load_sound_rows
from shoplake.session import new_run_dir
from shoplake.sources.lake import write_replacing
from shoplake.sources.landing import read_deliveries, read_landing


def add_new_rows(spark: SparkSession, source: ParquetTables, lake: Lake, work_dir: str, names=TABLE_NAMES) -> DataFrame:
    """Add to each bronze folder the rows of ``source`` whose primary key it lacks.

    Only keys are compared with the folder; the missing ones, usually few, then pick their rows.
    Files already there are never touched, and each new file appears whole. What is missing is
    worked out from the folder itself, so repeating a run that stopped anywhere, even while its
    files were being moved into place, adds just the rest. Returns the rows of each
    folder before, added and after.
    """
    report = []
    for name in names:
        key, rows, folder = list(BY_NAME[name].primary_key), source.read(spark, name), lake.bronze(name)
        there = spark.read.parquet(folder).select(key)
        before = there.count()
        added = write_replacing(rows.select(key).join(there, key, "left_anti"), f"{work_dir}/{name}")
        if added:
            missing = spark.read.parquet(f"{work_dir}/{name}")
            rows.join(missing, key, "left_semi").hint("rebalance").write.mode("append").parquet(folder)
        report.append((name, before, added, spark.read.parquet(folder).count()))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


def incremental_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the first delivery to bronze, load the late one as well, then add only what is new."""
    lake, root = Lake(new_run_dir(spark, "increments")), new_run_dir(spark, "increments")
    load_tables(spark, read_landing(spark, tables_dir), lake.source)
    snapshot(spark, lake)
    load_sound_rows(spark, read_deliveries(spark, tables_dir), lake.source, f"{lake.root}/rejects")
    return add_new_rows(spark, lake.source, lake, f"{root}/missing")


# Reference SQL (DuckDB dialect) over the landing tables of both deliveries.
_LOADED = {name: f"(SELECT count(*) FROM {name}_judged WHERE len(reasons) = 0)" for name in TABLE_NAMES}
INCREMENTAL_SNAPSHOT_SQL = (
    JUDGED_TABLES_CTE + f",\nfirst AS ({LOAD_AUDIT_SQL})\n"
    "SELECT table_name, rows_loaded AS rows_before, rows_after - rows_loaded AS rows_added, rows_after FROM first JOIN ("
    + " UNION ALL ".join(f"SELECT '{name}' AS table_name, {n} AS rows_after" for name, n in _LOADED.items())
    + ") USING (table_name)")
