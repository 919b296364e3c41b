"""Loading faulty deliveries, adding new rows to bronze and switching releases."""

from __future__ import annotations

import os

import pytest
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shoplake.contracts import BY_NAME, TABLE_NAMES
from shoplake.plans import increments, quarantine, releases
from shoplake.plans.checks import gate_report
from shoplake.plans.lake import Lake, snapshot
from shoplake.plans.load import ParquetTables, load_tables
from shoplake.plans.prepare import conform_all, stage
from shoplake.plans.quarantine import load_sound_rows
from shoplake.session import new_run_dir
from shoplake.sources.landing import read_deliveries, read_landing
from tests.compare import assert_same, spark_rows


def test_rows_set_aside_match_reference_sql(spark, sf_dir, duck):
    assert assert_same(quarantine.quarantine_load(spark, sf_dir), duck, quarantine.QUARANTINE_LOAD_SQL) > 20


def test_rows_set_aside_match_reference_sql_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same(quarantine.quarantine_load(spark, odd_dir), duck_odd, quarantine.QUARANTINE_LOAD_SQL)


def test_loaded_and_rejected_rows_are_the_prepared_ones(spark, data_small):
    root = new_run_dir(spark, "both-parts")
    target, landing = ParquetTables(f"{root}/tables"), read_deliveries(spark, data_small)
    first = spark_rows(load_sound_rows(spark, landing, target, f"{root}/rejects"))
    for name, df in conform_all(stage(landing)).items():
        loaded, rejected = target.read(spark, name), spark.read.parquet(f"{root}/rejects/{name}")
        assert loaded.dtypes == df.dtypes
        assert spark_rows(loaded.unionByName(conform_all({name: rejected})[name]))[1] == spark_rows(df)[1]
    assert gate_report({n: target.read(spark, n) for n in TABLE_NAMES}).where("not passes").collect() == []
    tables = {n: spark_rows(target.read(spark, n)) for n in TABLE_NAMES}
    assert spark_rows(load_sound_rows(spark, landing, target, f"{root}/rejects")) == first
    assert {n: spark_rows(target.read(spark, n)) for n in TABLE_NAMES} == tables


def test_children_follow_a_rejected_parent(spark, data_small):
    # made-up fault for the test: one customer with orders gets a state of three letters
    landing = read_landing(spark, data_small)
    order = (landing["orders"].join(landing["order_items"].select("order_id"), "order_id", "left_semi")
             .orderBy("order_id").first())
    wrong = F.when(F.col("customer_id") == order.customer_id, "ABC").otherwise(F.col("customer_state"))
    landing["customers"] = landing["customers"].withColumn("customer_state", wrong)
    root = new_run_dir(spark, "chain")
    found = load_sound_rows(spark, landing, ParquetTables(f"{root}/tables"), f"{root}/rejects").collect()
    reasons = {(r.table_name, r.key_parts[0]): r.reasons for r in found}
    assert reasons[("customers", order.customer_id)] == ["width"]
    assert reasons[("orders", order.order_id)] == ["foreign_key"]
    assert reasons[("order_items", order.order_id)] == ["foreign_key"]
    for child in ("order_items", "order_payments", "order_reviews"):
        expected = landing[child].where(F.col("order_id") == order.order_id)
        expected = expected.select("review_id").distinct() if child == "order_reviews" else expected
        assert sum(r.table_name == child for r in found) == expected.count()


def test_new_rows_match_reference_sql(spark, sf_dir, duck):
    assert_same(increments.incremental_snapshot(spark, sf_dir), duck, increments.INCREMENTAL_SNAPSHOT_SQL)


def files(folder: str) -> dict[str, float]:
    return {e.name: e.stat().st_mtime_ns for e in os.scandir(folder.replace("file:", "")) if e.name.endswith(".parquet")}


def test_a_stopped_addition_is_completed(spark, data_small):
    root = new_run_dir(spark, "stopped")
    lake = Lake(root)
    load_tables(spark, read_landing(spark, data_small), lake.source)
    snapshot(spark, lake)
    old = {n: files(lake.bronze(n)) for n in TABLE_NAMES}
    load_sound_rows(spark, read_deliveries(spark, data_small), lake.source, f"{root}/rejects")
    # what a run leaves that is killed after some tables, while it moves the next one's files into place
    increments.add_new_rows(spark, lake.source, lake, f"{root}/a", TABLE_NAMES[:3])
    orders = lake.source.read(spark, "orders")
    new = orders.join(spark.read.parquet(lake.bronze("orders")), "order_id", "left_anti").orderBy("order_id")
    new.limit(3).coalesce(1).write.mode("append").parquet(lake.bronze("orders"))
    report = {r.table_name: r for r in increments.add_new_rows(spark, lake.source, lake, f"{root}/b").collect()}
    assert [report[n].rows_added for n in TABLE_NAMES[:3]] == [0, 0, 0] and report["orders"].rows_added > 0
    for n in TABLE_NAMES:
        now = files(lake.bronze(n))
        assert old[n].items() <= now.items() and len(now) <= len(old[n]) + 3
        bronze = spark.read.parquet(lake.bronze(n))
        assert bronze.dtypes == lake.source.read(spark, n).dtypes
        assert spark_rows(bronze) == spark_rows(lake.source.read(spark, n))
    done = {n: files(lake.bronze(n)) for n in TABLE_NAMES}
    again = increments.add_new_rows(spark, lake.source, lake, f"{root}/c").collect()
    assert all(r.rows_added == 0 and r.rows_before == r.rows_after for r in again)
    assert {n: files(lake.bronze(n)) for n in TABLE_NAMES} == done


def test_releases_match_reference_sql(spark, sf_dir, duck):
    assert_same(releases.release_switch(spark, sf_dir), duck, releases.RELEASE_SWITCH_SQL)


def test_readers_see_one_release_at_a_time(spark, data_small):
    store = releases.Releases(spark, new_run_dir(spark, "switching"), "shop_of_test")
    landing = conform_all(stage(read_landing(spark, data_small)))
    seen = {n: spark.createDataFrame([], landing[n].schema) for n in TABLE_NAMES}

    def rows() -> list[int]:
        return [spark.table(f"shop_of_test.{n}").count() for n in TABLE_NAMES]

    store.begin()
    full, empty = store.next(), [0] * len(TABLE_NAMES)
    full.replace_all(landing)
    store.switch(full.release)
    sizes = rows()
    assert min(sizes) > 0 and spark.table("shop_of_test.orders").dtypes == landing["orders"].dtypes
    # a load that stops after five tables
    stopped = store.next()
    for n in TABLE_NAMES[:5]:
        landing[n].limit(1).write.parquet(f"{store.folder(n)}/release={stopped.release}")
    assert rows() == sizes
    with pytest.raises(AnalysisException):
        store.switch(stopped.release)
    assert rows() == sizes
    again = store.next()
    assert again.release == stopped.release == 2
    again.replace_all(seen)
    assert rows() == sizes
    store.switch(2)
    assert rows() == empty
    store.switch(1)
    assert rows() == sizes and store.read(2, "orders").count() == 0 and store.next().release == 3
    assert {(r.release, r.is_current) for r in store.listing().collect()} == {(1, True), (2, False)}
