"""Loading data that has faults: sound rows are loaded, faulty ones set aside with their reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.contracts import TABLES, TableContract
from shoplake.operators.quality import CHECK_KINDS, with_reasons
from shoplake.plans.checks import domain_sql_conditions
from shoplake.plans.load import ParquetTables, prepare
from shoplake.plans.prepare import POSITION, conform_all
from shoplake.session import new_run_dir
from shoplake.sources.lake import write_replacing
from shoplake.sources.landing import read_deliveries

SOUND, FAULTY = "size(reasons) = 0", "size(reasons) > 0"


def judge_tables(spark: SparkSession, landing: dict[str, DataFrame], work_dir: str) -> dict[str, DataFrame]:
    """All prepared rows with the rules that they break (``reasons``), written to ``work_dir``.

    Parents are judged before their children, and only a parent's sound rows count as
    parents, so the children of a faulty row are faulty as well.
    """
    prepared = prepare(spark, landing, f"{work_dir}/prepared", {}, positions=True)
    judged: dict[str, DataFrame] = {}
    for t in TABLES:
        path = f"{work_dir}/judged/{t.name}"
        sound = {fk.parent: judged[fk.parent].where(SOUND) for fk in t.foreign_keys}
        write_replacing(with_reasons(t, prepared[t.name], sound, POSITION), path)
        judged[t.name] = spark.read.parquet(path)
    return judged


def load_sound_rows(spark: SparkSession, landing: dict[str, DataFrame], target, rejects_dir: str,
                    work_dir: str | None = None) -> DataFrame:
    """Replace the tables of ``target`` by all sound rows; keep the others under ``rejects_dir``.

    ``landing`` must carry row positions (:func:`read_deliveries` or :func:`read_landing`).
    Rejected rows are written whole, as they arrived, with their positions and ``reasons``, to
    one folder a table. Nothing is replaced before all rows are judged. Returns a row for each one set aside:
    ``table_name``, ``key_parts`` and ``reasons``.
    """
    judged = judge_tables(spark, landing, work_dir or new_run_dir(spark, "quarantine"))
    target.replace_all(conform_all({name: df.where(SOUND) for name, df in judged.items()}))
    listed = []
    for t in TABLES:
        path = f"{rejects_dir}/{t.name}"
        write_replacing(judged[t.name].where(FAULTY).hint("rebalance"), path)
        listed.append(spark.read.parquet(path).select(
            F.lit(t.name).alias("table_name"),
            F.array(*[F.col(k).cast("string") for k in t.primary_key]).alias("key_parts"), "reasons"))
    return reduce(DataFrame.unionByName, listed)


def quarantine_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the first and the late delivery together; the rows that had to be set aside, and why."""
    root = new_run_dir(spark, "quarantine")
    return load_sound_rows(spark, read_deliveries(spark, tables_dir), ParquetTables(f"{root}/tables"),
                           f"{root}/rejects", f"{root}/work")


# Reference SQL (DuckDB dialect) over the landing tables of both deliveries.

def _judged_sql(t: TableContract) -> str:
    """CTEs of one table: its prepared rows in order of delivery (``_all``), and their broken rules."""
    if t.name == "category_translation":
        rows = """SELECT 0 AS d, row_number() OVER () AS p, * FROM raw_category_translation
            UNION ALL SELECT DISTINCT 1, 0, product_category_name, product_category_name FROM
              (SELECT product_category_name FROM raw_products UNION ALL SELECT product_category_name FROM late_products)
            WHERE product_category_name NOT IN (SELECT product_category_name FROM raw_category_translation)"""
    else:
        rows = (f"SELECT 0 AS d, row_number() OVER () AS p, * FROM raw_{t.name} "
                f"UNION ALL SELECT 1, row_number() OVER (), * FROM late_{t.name}")
    if t.name == "order_reviews":
        rows = f"SELECT * FROM ({rows}) QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY d, p) = 1"
    broken = {kind: [] for kind in CHECK_KINDS}
    broken["primary_key"] = [f"row_number() OVER (PARTITION BY {', '.join(t.primary_key)} ORDER BY d, p) > 1"]
    broken["foreign_key"] = [f"({fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT {fk.parent_column} "
                             f"FROM {fk.parent}_judged WHERE len(reasons) = 0))" for fk in t.foreign_keys]
    for _, rule, condition in domain_sql_conditions(t):
        broken[rule].append(f"({condition})")
    cases = ", ".join(f"CASE WHEN {' OR '.join(c)} THEN '{kind}' END" for kind, c in broken.items() if c)
    return (f"{t.name}_all AS ({rows}),\n{t.name}_judged AS MATERIALIZED "
            f"(SELECT *, list_filter([{cases}], lambda r: r IS NOT NULL) AS reasons FROM {t.name}_all)")


JUDGED_TABLES_CTE = "WITH " + ",\n".join(map(_judged_sql, TABLES))
QUARANTINE_LOAD_SQL = JUDGED_TABLES_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t.name}' AS table_name, [{', '.join(f'CAST({k} AS VARCHAR)' for k in t.primary_key)}] AS key_parts, "
    f"reasons FROM {t.name}_judged WHERE len(reasons) > 0" for t in TABLES)
