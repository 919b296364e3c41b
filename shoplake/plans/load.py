"""The load: prepare the eight landing tables, gate them, then replace the targets.

Nothing is written unless every table passes every declared constraint;
then each target is replaced, parents before children, and an audit of rows
loaded, duplicates dropped and keys patched is returned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplake.contracts import TABLE_NAMES
from shoplake.operators.clean import rename_columns
from shoplake.plans.checks import gate_report
from shoplake.plans.prepare import conform_all, stage
from shoplake.session import new_run_dir
from shoplake.sources.csv import read_landing_csv
from shoplake.sources.lake import write_replacing
from shoplake.sources.landing import read_landing

AUDIT_SCHEMA = "table_name string, rows_loaded bigint, duplicates_dropped bigint, keys_patched bigint"


class LoadRejected(RuntimeError):
    """The prepared tables violate declared constraints; nothing was written."""

    def __init__(self, failures: list[tuple[str, str, int]]):
        self.failures = failures
        listed = ", ".join(f"{t}.{k}: {n} rows" for t, k, n in failures)
        super().__init__(f"load rejected, nothing written: {listed}")


@dataclass
class ParquetTables:
    """Target tables as Parquet folders ``<root>/<table>``."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def replace_all(self, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Replace every table's contents, parents first; rows written per table."""
        return {name: write_replacing(tables[name], self.path(name)) for name in TABLE_NAMES}

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))


# Staged tables that need a shuffle; they are written once per load and read
# back by both the constraint gate and the final write.
SHUFFLED_STAGES = ("category_translation", "order_reviews")


def check_before_load(staged: dict[str, DataFrame]) -> None:
    """Raise :class:`LoadRejected` if any prepared table violates a constraint.

    The 48-row gate report is the only thing brought to the driver.
    """
    report = gate_report(staged).where(~F.col("passes")).collect()
    if report:
        raise LoadRejected([(r.table_name, r.check_kind, r.failures) for r in report])


def prepare(spark: SparkSession, landing: dict[str, DataFrame], work_dir: str,
            observations: dict[str, Observation], positions: bool = False) -> dict[str, DataFrame]:
    """Stage the landing tables, materialising the shuffled stages under ``work_dir``.

    The deduplicated reviews and the patched lookup are written once as
    Parquet and read back, so the gate and the write do not each repeat
    their shuffles. The other tables are narrow projections of their scans.
    """
    staged = stage(landing, observations, positions)
    for name in SHUFFLED_STAGES:
        path = f"{work_dir}/{name}"
        write_replacing(staged[name], path)
        staged[name] = spark.read.parquet(path)
    return staged


def load_tables(spark: SparkSession, landing: dict[str, DataFrame], target,
                work_dir: str | None = None) -> DataFrame:
    """Gate, conform and write the eight tables to ``target``; return the audit.

    ``target`` is any object with ``replace_all(tables) -> {name: rows}``
    (Parquet folders, a JDBC database). Intermediate stages go to
    ``work_dir`` (default: a fresh folder under the session's shared
    folder). A rerun on the same input leaves the same tables and returns
    the same audit; if any check fails nothing is written to ``target``.
    """
    work_dir = work_dir or new_run_dir(spark, "prepare")
    obs = {"reviews_in": Observation("reviews_in"), "keys_patched": Observation("keys_patched")}
    staged = prepare(spark, landing, work_dir, obs)
    check_before_load(staged)
    written = target.replace_all(conform_all(staged))
    reviews_in = int(obs["reviews_in"].get["rows"])
    patched = int(obs["keys_patched"].get["rows"])
    rows = [(name, written[name],
             reviews_in - written[name] if name == "order_reviews" else 0,
             patched if name == "category_translation" else 0)
            for name in TABLE_NAMES]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


MANIFEST_SCHEMA = "table string, file string, renames map<string,string>"


def read_manifest(spark: SparkSession, manifest_path: str) -> list:
    """Entries (table, file, renames) of a landing manifest, a JSON array."""
    return spark.read.schema(MANIFEST_SCHEMA).json(manifest_path, multiLine=True).collect()


def landing_from_manifest(spark: SparkSession, manifest_path: str) -> dict[str, DataFrame]:
    """Each landing CSV named by the manifest, read as text and renamed."""
    landing = {}
    for entry in read_manifest(spark, manifest_path):
        df = read_landing_csv(spark, entry.file)
        landing[entry.table] = rename_columns(df, dict(entry.renames or {}))
    missing = set(TABLE_NAMES) - set(landing)
    if missing:
        raise ValueError(f"manifest lacks tables: {sorted(missing)}")
    return landing


def load_from_manifest(spark: SparkSession, manifest_path: str, target) -> DataFrame:
    """The load as the shop runs it: CSV landing files listed by a manifest."""
    return load_tables(spark, landing_from_manifest(spark, manifest_path), target)


def load_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landing tables under ``tables_dir`` into fresh Parquet targets."""
    target = ParquetTables(f"{new_run_dir(spark, 'load')}/tables")
    return load_tables(spark, read_landing(spark, tables_dir), target)


# Reference SQL (DuckDB dialect) for the load's audit over the landing tables.
LOAD_AUDIT_SQL = """
WITH missing AS (
  SELECT count(DISTINCT product_category_name) AS n FROM raw_products p
  WHERE product_category_name IS NOT NULL AND NOT EXISTS
    (SELECT 1 FROM raw_category_translation t WHERE t.product_category_name = p.product_category_name))
SELECT 'customers' AS table_name, (SELECT count(*) FROM raw_customers) AS rows_loaded,
       0::BIGINT AS duplicates_dropped, 0::BIGINT AS keys_patched
UNION ALL SELECT 'sellers', (SELECT count(*) FROM raw_sellers), 0, 0
UNION ALL SELECT 'category_translation', (SELECT count(*) FROM raw_category_translation) + n, 0, n
  FROM missing
UNION ALL SELECT 'products', (SELECT count(*) FROM raw_products), 0, 0
UNION ALL SELECT 'orders', (SELECT count(*) FROM raw_orders), 0, 0
UNION ALL SELECT 'order_items', (SELECT count(*) FROM raw_order_items), 0, 0
UNION ALL SELECT 'order_payments', (SELECT count(*) FROM raw_order_payments), 0, 0
UNION ALL SELECT 'order_reviews', count(DISTINCT review_id), count(*) - count(DISTINCT review_id), 0
  FROM raw_order_reviews"""
