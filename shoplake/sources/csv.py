"""Landing CSV files: headed, UTF-8 (a byte-order mark is allowed), quoted free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Field values that stand for null in the shop's exports (case-sensitive).
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")


def read_landing_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                     null_tokens: Sequence[str] = NULL_TOKENS, line_end: str = "\r\n") -> DataFrame:
    """Read headed CSV files under ``path`` as strings, null tokens as null.

    Adds ``_file`` and ``_row`` (path, and a number that grows along the file), which define
    "first row in file order" for deduplication. ``line_end`` ends a record; naming it keeps
    line breaks inside quoted fields as they are. Nothing is trimmed; blank lines are skipped;
    a header other than ``columns``, or a record with the wrong number of fields, fails the read.
    """
    options = {"header": True, "multiLine": True, "escape": '"', "lineSep": line_end, "mode": "FAILFAST",
               "maxCharsPerColumn": -1, "enforceSchema": False, "columnPruning": False}
    if columns is None:
        columns = spark.read.csv(path, **{k: v for k, v in options.items() if k in (
            "header", "multiLine", "escape", "lineSep", "maxCharsPerColumn")}).columns
    schema = ", ".join(f"`{c}` string" for c in columns)
    rows = (spark.read.schema(schema).options(**options).format("csv").load(path)
            .select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_row")))
    return rows.select(*[F.when(~F.col(c).isin(*null_tokens), F.col(c)).alias(c) for c in columns], "_file", "_row")
