"""Replacing all shop tables at one stroke, with every earlier release kept.

Each release lies in its own partition ``release=<n>`` of every table's folder. A log of
switches names the release that readers see. The views that they read look it up there, so
one new line in the log moves all eight tables at once, forwards or back.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.contracts import BY_NAME, TABLE_NAMES
from shoplake.plans.load import LOAD_AUDIT_SQL, load_tables
from shoplake.plans.quarantine import JUDGED_TABLES_CTE, load_sound_rows
from shoplake.session import new_run_dir
from shoplake.sources.lake import ensure_namespace, replace_view, write_replacing
from shoplake.sources.landing import read_deliveries, read_landing

SWITCHES = "turn int, release int"


@dataclass
class Releases:
    """The releases under ``root``, read by name in the catalog's ``namespace``.

    One writer at a time may write or switch; any number may read.
    """

    spark: SparkSession
    root: str
    namespace: str = "shop"

    @property
    def log(self) -> str:
        return f"{self.root}/switches"

    def folder(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def switches(self) -> DataFrame:
        return self.spark.read.schema(SWITCHES).parquet(self.log)

    def begin(self) -> None:
        """Make an empty log of switches, where there is none yet."""
        self.spark.createDataFrame([], SWITCHES).write.mode("ignore").parquet(self.log)

    def next(self) -> ReleaseTables:
        """Where to write the next release. A stopped load leaves readers alone, and its repeat starts here again."""
        return ReleaseTables(self, 1 + (self.switches().agg(F.max("release")).first()[0] or 0))

    def read(self, release: int, name: str) -> DataFrame:
        """One table of any release, whether readers see it now or not."""
        return self.spark.read.parquet(f"{self.folder(name)}/release={release}")

    def switch(self, release: int) -> None:
        """Show readers all tables of ``release`` from now on: one file with one row appears in the log."""
        for name in TABLE_NAMES:
            self.read(release, name)   # fails if the release lacks a table
        turn = 1 + (self.switches().agg(F.max("turn")).first()[0] or 0)
        self.spark.createDataFrame([(turn, release)], SWITCHES).coalesce(1).write.mode("append").parquet(self.log)
        if turn == 1:
            self._publish()

    def _publish(self) -> None:
        ensure_namespace(self.spark, self.namespace)
        current = f"(SELECT max_by(release, turn) FROM parquet.`{self.log}`)"
        for name in TABLE_NAMES:
            columns = ", ".join(BY_NAME[name].column_names)
            replace_view(self.spark, f"{self.namespace}.{name}",
                         f"SELECT {columns} FROM parquet.`{self.folder(name)}` WHERE release = {current}")

    def listing(self) -> DataFrame:
        """Rows of each table in each release that was ever shown, and whether readers see it now."""
        shown = self.switches().groupBy("release").agg(F.max("turn").alias("turn")).orderBy("turn").collect()
        counts = [self.read(r.release, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(r.release).alias("release"), F.lit(name).alias("table_name"), "row_count",
            F.lit(r is shown[-1]).alias("is_current")) for r in shown for name in TABLE_NAMES]
        return reduce(DataFrame.unionByName, counts)


@dataclass
class ReleaseTables:
    """The tables of one release as the target of a load."""

    releases: Releases
    release: int

    def replace_all(self, tables: dict[str, DataFrame]) -> dict[str, int]:
        return {name: write_replacing(tables[name], f"{self.releases.folder(name)}/release={self.release}")
                for name in TABLE_NAMES}


def release_switch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release the first delivery, then both deliveries' sound rows; rows per release and table."""
    root = new_run_dir(spark, "releases")
    releases = Releases(spark, root)
    releases.begin()
    first = releases.next()
    load_tables(spark, read_landing(spark, tables_dir), first)
    releases.switch(first.release)
    second = releases.next()
    load_sound_rows(spark, read_deliveries(spark, tables_dir), second, f"{root}/rejects")
    releases.switch(second.release)
    return releases.listing()


# Reference SQL (DuckDB dialect) over the landing tables of both deliveries.
RELEASE_SWITCH_SQL = (
    JUDGED_TABLES_CTE + "\nSELECT 1::INTEGER AS release, table_name, rows_loaded AS row_count, false AS is_current "
    f"FROM ({LOAD_AUDIT_SQL})" + "".join(
        f"\nUNION ALL SELECT 2, '{name}', count(*), true FROM {name}_judged WHERE len(reasons) = 0" for name in TABLE_NAMES))
