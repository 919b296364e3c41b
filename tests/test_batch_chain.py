"""The load and the lake chain: audits, read-backs and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.contracts import TABLE_NAMES, TABLES
from shoplake.plans import lake, load
from shoplake.plans.load import LoadRejected, ParquetTables, load_tables
from shoplake.session import new_run_dir
from shoplake.sources.landing import read_landing
from tests.compare import assert_same, spark_rows

CASES = [
    (load.load_dataset, load.LOAD_AUDIT_SQL),
    (lake.bronze_snapshot, lake.BRONZE_SNAPSHOT_SQL),
    (lake.register_lake_tables, lake.REGISTER_LAKE_SQL),
    (lake.publish_staging_views, lake.PUBLISH_VIEWS_SQL),
    (lake.lake_reconcile, lake.LAKE_RECONCILE_SQL),
    (lake.quality_report, lake.QUALITY_REPORT_SQL),
    (lake.batch_refresh, lake.QUALITY_REPORT_SQL),
    (lake.stg_orders, lake.STAGING_SQL["stg_orders"]),
    (lake.stg_order_reviews, lake.STAGING_SQL["stg_order_reviews"]),
    (lake.stg_category_translation, lake.STAGING_SQL["stg_category_translation"]),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_all_staging_views_match(spark, sf_dir, duck):
    for name in TABLE_NAMES:
        assert_same(getattr(lake, f"stg_{name}")(spark, sf_dir), duck, lake.STAGING_SQL[f"stg_{name}"])


def test_rerun_leaves_the_same_tables(spark, sf_dir):
    landing = read_landing(spark, sf_dir)
    target = ParquetTables(f"{new_run_dir(spark, 'rerun')}/tables")
    first = spark_rows(load_tables(spark, landing, target))
    snap = {n: spark_rows(target.read(spark, n))[1] for n in TABLE_NAMES}
    second = spark_rows(load_tables(spark, landing, target))
    assert first == second
    assert snap == {n: spark_rows(target.read(spark, n))[1] for n in TABLE_NAMES}


def test_violation_rejects_the_load_and_writes_nothing(spark, sf_dir):
    landing = read_landing(spark, sf_dir)
    # made-up defect for the test: a state code three letters long
    landing["customers"] = landing["customers"].withColumn(
        "customer_state", F.when(F.col("customer_id") == F.lit(
            landing["customers"].first().customer_id), F.lit("ABC")).otherwise(F.col("customer_state")))
    root = new_run_dir(spark, "rejected")
    with pytest.raises(LoadRejected) as err:
        load_tables(spark, landing, ParquetTables(root))
    assert ("customers", "width", 1) in err.value.failures
    import os
    assert not os.path.exists(root.replace("file:", ""))


def test_source_schemas_lists_declared_columns(spark, sf_dir):
    rows = lake.source_schemas(spark, sf_dir).collect()
    assert len(rows) == 47
    declared = {(t.name, c.name): c.type for t in TABLES for c in t.columns}
    assert {(r.table_name, r.column_name): r.data_type for r in rows} == declared
    not_null = {(r.table_name, r.column_name) for r in rows if not r.is_nullable}
    assert ("customers", "customer_unique_id") in not_null
    assert ("order_items", "order_item_id") in not_null
    assert ("orders", "order_status") not in not_null
    assert spark.table("raw.source_schemas").count() == 47


def test_bronze_file_layout_reports_every_row_and_few_files(spark, sf_dir):
    audit = {r.table_name: r.rows_loaded for r in load.load_dataset(spark, sf_dir).collect()}
    layout = {r.table_name: r for r in lake.bronze_file_layout(spark, sf_dir).collect()}
    assert set(layout) == set(TABLE_NAMES)
    for name, r in layout.items():
        assert r.rows == audit[name]
        assert r.files <= 8 and r.smallest_file_bytes > 0


def test_lakes_with_their_own_namespaces_do_not_mix(spark, sf_dir):
    landing, root = read_landing(spark, sf_dir), new_run_dir(spark, "two-lakes")
    first, second = (lake.Lake(f"{root}/{n}", f"{n}_tables", f"{n}_views") for n in ("first", "second"))
    lake.refresh(spark, landing, first)
    one_seller = landing["order_items"].first().seller_id
    items = landing["order_items"].where(F.col("seller_id") == one_seller)
    lake.refresh(spark, landing | {"order_items": items}, second)
    left, right = (lake.staging_tables(spark, x)["order_items"].count() for x in (first, second))
    assert (left, right) == (landing["order_items"].count(), items.count()) and left > right
