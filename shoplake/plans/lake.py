"""The lake side of the batch chain: bronze snapshot, catalog, staging views.

``batch_refresh`` runs the whole chain: load the landing tables, snapshot
them to bronze Parquet folders, register each folder as ``curated.<table>``,
publish ``analytics.stg_<table>`` views and run the 21 data tests on them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.contracts import BY_NAME, TABLE_NAMES, TABLES
from shoplake.plans.checks import data_test_report, data_tests_sql
from shoplake.plans.cleaning import CLEANED_TABLES_SQL, cleaned_tables_cte
from shoplake.plans.load import LOAD_AUDIT_SQL, ParquetTables, load_tables
from shoplake.plans.prepare import conform_all, stage
from shoplake.session import new_run_dir
from shoplake.sources.lake import (
    ensure_namespace, register_parquet_table, replace_view, write_replacing,
)
from shoplake.sources.landing import read_landing

LAKE_NAMESPACE = "curated"
STAGING_NAMESPACE = "analytics"
RAW_NAMESPACE = "raw"


@dataclass
class Lake:
    """One lake: its folders under ``root``, and the catalog namespaces of its tables and staging views.

    Lakes that are refreshed at the same time need namespaces of their own.
    """

    root: str
    namespace: str = LAKE_NAMESPACE
    views: str = STAGING_NAMESPACE

    @property
    def source(self) -> ParquetTables:
        return ParquetTables(f"{self.root}/tables")

    def bronze(self, name: str) -> str:
        return f"{self.root}/bronze/{name}"

    def namespace_dir(self, namespace: str) -> str:
        return f"{self.root}/catalog/{namespace}.db"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _counts(frames: dict[str, DataFrame], name_col: str, count_col: str) -> DataFrame:
    return _union([df.agg(F.count(F.lit(1)).alias(count_col))
                   .select(F.lit(name).alias(name_col), count_col)
                   for name, df in frames.items()])


def snapshot(spark: SparkSession, lake: Lake, names=TABLE_NAMES) -> DataFrame:
    """Copy each loaded table unchanged to its own bronze folder, replacing it.

    Rows are rebalanced before the write, so files have a sensible size whatever the sizes
    of those that are read.
    """
    written = [(n, write_replacing(lake.source.read(spark, n).hint("rebalance"), lake.bronze(n))) for n in names]
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


def file_layout(spark: SparkSession, lake: Lake, names=TABLE_NAMES) -> DataFrame:
    """Files, rows and bytes per bronze table, from the files' own metadata.

    Rows are first reduced per file (map-side), then per table, so the
    report costs one scan of each table's row-group metadata and row counts.
    """
    per_file = _union([
        spark.read.parquet(lake.bronze(n))
        .select(F.lit(n).alias("table_name"), F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_size").alias("bytes"))
        .groupBy("table_name", "file").agg(F.count(F.lit(1)).alias("rows"), F.max("bytes").alias("bytes"))
        for n in names])
    return (per_file.groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"),
                 F.sum("bytes").alias("total_bytes"), F.min("bytes").alias("smallest_file_bytes"),
                 F.max("bytes").alias("largest_file_bytes")))


def register_lake(spark: SparkSession, lake: Lake, names=TABLE_NAMES) -> DataFrame:
    """Register each bronze folder as a table in the lake's namespace; row counts by name."""
    ensure_namespace(spark, lake.namespace, lake.namespace_dir(lake.namespace))
    for n in names:
        register_parquet_table(spark, f"{lake.namespace}.{n}", lake.bronze(n))
    return _counts({n: spark.table(f"{lake.namespace}.{n}") for n in names},
                   "table_name", "row_count")


def staging_select(lake: Lake, name: str) -> str:
    """The staging model of one table: its declared columns, in declared order."""
    cols = ", ".join(f"`{c}`" for c in BY_NAME[name].column_names)
    return f"SELECT {cols} FROM {lake.namespace}.{name}"


def publish_views(spark: SparkSession, lake: Lake, names=TABLE_NAMES) -> DataFrame:
    """Create or replace a view ``stg_<table>`` over each lake table."""
    ensure_namespace(spark, lake.views)
    views = {}
    for n in names:
        replace_view(spark, f"{lake.views}.stg_{n}", staging_select(lake, n))
        views[f"stg_{n}"] = spark.table(f"{lake.views}.stg_{n}")
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(v).alias("view_name"),
                           F.lit(len(df.columns)).alias("column_count"), "row_count")
                   for v, df in views.items()])


def staging_tables(spark: SparkSession, lake: Lake, names=TABLE_NAMES) -> dict[str, DataFrame]:
    return {n: spark.table(f"{lake.views}.stg_{n}") for n in names}


def reconcile(spark: SparkSession, lake: Lake) -> DataFrame:
    """Row counts of the loaded source and of the lake tables, side by side.

    One row per table present in either layer; ``matches`` only when both
    are present and equal.
    """
    def present(name: str) -> dict[str, DataFrame]:
        try:
            return {name: lake.source.read(spark, name)}
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}

    def counted(frames: dict[str, DataFrame], column: str) -> DataFrame:
        return (_counts(frames, "table_name", column) if frames
                else spark.createDataFrame([], f"table_name string, {column} bigint"))

    source = counted({k: df for n in TABLE_NAMES for k, df in present(n).items()}, "source_rows")
    lake_rows = counted({t.name: spark.table(f"{lake.namespace}.{t.name}")
                         for t in spark.catalog.listTables(lake.namespace) if not t.isTemporary}, "lake_rows")
    return (source.join(lake_rows, "table_name", "full_outer")
            .select("table_name", "source_rows", "lake_rows",
                    F.coalesce(F.col("source_rows") == F.col("lake_rows"), F.lit(False))
                    .alias("matches")))


def list_schemas(spark: SparkSession, lake: Lake) -> DataFrame:
    """Tables and columns of the loaded source, saved as ``raw.source_schemas``.

    Types come from the written files; nullability from the declared
    contract (primary-key parts and required columns are not nullable).
    """
    rows = []
    for t in TABLES:
        schema = lake.source.read(spark, t.name).schema
        for pos, f in enumerate(schema.fields, start=1):
            rows.append((t.name, f.name, pos, f.dataType.simpleString(),
                         not t.is_required(f.name)))
    listing = spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal_position int, "
              "data_type string, is_nullable boolean")
    ensure_namespace(spark, RAW_NAMESPACE, lake.namespace_dir(RAW_NAMESPACE))
    path = f"{lake.namespace_dir(RAW_NAMESPACE)}/source_schemas"
    write_replacing(listing.coalesce(1), path)
    register_parquet_table(spark, f"{RAW_NAMESPACE}.source_schemas", path)
    return spark.table(f"{RAW_NAMESPACE}.source_schemas")


def refresh(spark: SparkSession, landing: dict[str, DataFrame], lake: Lake) -> DataFrame:
    """The whole batch chain; returns the 21-row data test report.

    If the load's gate fails, it raises before anything is written.
    """
    load_tables(spark, landing, lake.source)
    snapshot(spark, lake)
    register_lake(spark, lake).collect()
    publish_views(spark, lake)
    return data_test_report(staging_tables(spark, lake))


# Jobs over a folder of landing tables. Each builds its lake in a fresh folder
# under the session's shared folder.

def _loaded(spark: SparkSession, tables_dir: str) -> Lake:
    lake = Lake(new_run_dir(spark, "lake"))
    load_tables(spark, read_landing(spark, tables_dir), lake.source)
    return lake


def _published(spark: SparkSession, tables_dir: str) -> Lake:
    lake = _loaded(spark, tables_dir)
    snapshot(spark, lake)
    register_lake(spark, lake).collect()
    publish_views(spark, lake).collect()
    return lake


def bronze_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, then snapshot the eight tables to bronze; rows written per table."""
    return snapshot(spark, _loaded(spark, tables_dir))


def bronze_file_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and snapshot, then report the bronze folders' file counts and sizes."""
    lake = _loaded(spark, tables_dir)
    snapshot(spark, lake)
    return file_layout(spark, lake)


def register_lake_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, snapshot, then register the bronze folders; row counts by table name."""
    lake = _loaded(spark, tables_dir)
    snapshot(spark, lake)
    return register_lake(spark, lake)


def publish_staging_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load through to the staging views; columns and rows per view."""
    lake = _loaded(spark, tables_dir)
    snapshot(spark, lake)
    register_lake(spark, lake).collect()
    return publish_views(spark, lake)


def lake_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and publish, then reconcile source and lake row counts."""
    return reconcile(spark, _published(spark, tables_dir))


def source_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, then list the loaded tables' columns and save the listing."""
    return list_schemas(spark, _loaded(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 21 data tests over the published staging views."""
    return data_test_report(staging_tables(spark, _published(spark, tables_dir)))


def batch_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch chain over fresh folders; the data test report."""
    return refresh(spark, read_landing(spark, tables_dir), Lake(new_run_dir(spark, "refresh")))


def _staging_view(name: str):
    needed = [name, "products"] if name == "category_translation" else [name]

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        bronze = Lake(new_run_dir(spark, "lake")).bronze(name)
        write_replacing(conform_all(stage(read_landing(spark, tables_dir, needed)))[name], bronze)
        return spark.read.parquet(bronze).select(*BY_NAME[name].column_names)
    job.__name__ = f"stg_{name}"
    job.__doc__ = (f"Staging model over a fresh lake copy of {name}: declared columns, unchanged. "
                   "Reads only that table's landing data and leaves the catalog as it is.")
    return job


stg_customers = _staging_view("customers")
stg_sellers = _staging_view("sellers")
stg_category_translation = _staging_view("category_translation")
stg_products = _staging_view("products")
stg_orders = _staging_view("orders")
stg_order_items = _staging_view("order_items")
stg_order_payments = _staging_view("order_payments")
stg_order_reviews = _staging_view("order_reviews")


# Reference SQL (DuckDB dialect) over the landing tables for the jobs above.

BRONZE_SNAPSHOT_SQL = f"SELECT table_name, rows_loaded AS rows_written FROM ({LOAD_AUDIT_SQL})"
REGISTER_LAKE_SQL = f"SELECT table_name, rows_loaded AS row_count FROM ({LOAD_AUDIT_SQL})"
PUBLISH_VIEWS_SQL = (
    "SELECT 'stg_' || table_name AS view_name, CAST(CASE table_name WHEN 'customers' THEN 5 "
    "WHEN 'sellers' THEN 4 WHEN 'category_translation' THEN 2 WHEN 'products' THEN 9 "
    "WHEN 'orders' THEN 8 WHEN 'order_items' THEN 7 WHEN 'order_payments' THEN 5 ELSE 7 END "
    f"AS INTEGER) AS column_count, rows_loaded AS row_count FROM ({LOAD_AUDIT_SQL})")
LAKE_RECONCILE_SQL = (f"SELECT table_name, rows_loaded AS source_rows, rows_loaded AS lake_rows, "
                      f"true AS matches FROM ({LOAD_AUDIT_SQL})")
QUALITY_REPORT_SQL = cleaned_tables_cte() + "\n" + data_tests_sql({n: n for n in TABLE_NAMES})
STAGING_SQL = {f"stg_{name}": sql for name, sql in CLEANED_TABLES_SQL.items()}
