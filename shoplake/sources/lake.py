"""The Parquet lake: table folders, catalog namespaces and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_replacing(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet to ``path``, replacing the folder's contents.

    Returns the rows written, counted by an observation on the write itself
    (no second pass). Files follow the input partitioning; after a shuffle,
    adaptive execution coalesces small partitions, so files are not tiny.
    """
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create a catalog namespace if absent, optionally at a given folder."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{where}")


def register_parquet_table(spark: SparkSession, name: str, path: str, schema: StructType | None = None) -> None:
    """Point catalog table ``name`` at the Parquet files under ``path``.

    An earlier entry of that name is replaced. The table is external, so
    replacing or dropping the entry never touches the files. Without a ``schema``
    it has the columns of one of its files.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def replace_view(spark: SparkSession, name: str, select_sql: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
