"""The shop's landing tables as Parquet files, one per table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.contracts import TABLE_NAMES, TABLES

CLICK_MESSAGES = "click_messages"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landing table by name (e.g. ``raw_orders``, ``click_messages``)."""
    return spark.read.parquet(table_path(root, name))


def read_landing(spark: SparkSession, root: str, names: Collection[str] = TABLE_NAMES) -> dict[str, DataFrame]:
    """The raw landing tables (all eight, or those named), keyed by target table name, parents first.

    Each frame carries ``_file`` and ``_row`` (path and row position within
    the file) so that "first row in file order" is well defined downstream.
    """
    out = {}
    for t in TABLES:
        if t.name not in names:
            continue
        df = read_table(spark, root, t.raw_name)
        out[t.name] = df.select("*", df["_metadata.file_path"].alias("_file"),
                                df["_metadata.row_index"].alias("_row"))
    return out


def read_deliveries(spark: SparkSession, root: str, prefixes: Collection[str] = ("raw_", "late_")) -> dict[str, DataFrame]:
    """The landing tables of several deliveries, each table's rows together, as :func:`read_landing` gives them.

    ``prefixes`` name the deliveries' files, the earliest first. The category lookup comes only with the first.
    ``_file`` starts with the delivery's number, so that it sorts by delivery, then by path.
    """
    out: dict[str, DataFrame] = {}
    for k, prefix in enumerate(prefixes):
        for name in TABLE_NAMES:
            if k and name == "category_translation":
                continue
            df = read_table(spark, root, f"{prefix}{name}")
            df = df.select("*", F.concat(F.lit(f"{k:04d} "), df["_metadata.file_path"]).alias("_file"),
                           df["_metadata.row_index"].alias("_row"))
            out[name] = out[name].unionByName(df) if k else df
    return out


def read_click_messages(spark: SparkSession, root: str) -> DataFrame:
    """The raw click topic records."""
    return read_table(spark, root, CLICK_MESSAGES)
