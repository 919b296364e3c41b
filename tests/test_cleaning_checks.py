"""Cleaning and check jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from shoplake.plans import checks, cleaning
from tests.compare import assert_same

CASES = [
    (cleaning.rename_product_headers, cleaning.RENAME_PRODUCT_HEADERS_SQL),
    (cleaning.conform_products, cleaning.CONFORM_PRODUCTS_SQL),
    (cleaning.conform_orders, cleaning.CONFORM_ORDERS_SQL),
    (cleaning.conform_order_items, cleaning.CONFORM_ORDER_ITEMS_SQL),
    (cleaning.conform_order_payments, cleaning.CONFORM_ORDER_PAYMENTS_SQL),
    (cleaning.conform_order_reviews, cleaning.CONFORM_ORDER_REVIEWS_SQL),
    (cleaning.dropped_duplicate_reviews, cleaning.DROPPED_DUPLICATE_REVIEWS_SQL),
    (cleaning.category_keys_in_use, cleaning.CATEGORY_KEYS_IN_USE_SQL),
    (cleaning.missing_categories, cleaning.MISSING_CATEGORIES_SQL),
    (cleaning.patched_category_translation, cleaning.PATCHED_CATEGORY_TRANSLATION_SQL),
    (cleaning.timestamp_parse_failures, cleaning.TIMESTAMP_PARSE_FAILURES_SQL),
    (checks.unique_violations, checks.UNIQUE_VIOLATIONS_SQL),
    (checks.relationship_violations, checks.RELATIONSHIP_VIOLATIONS_SQL),
    (checks.foreign_key_violations, checks.FOREIGN_KEY_VIOLATIONS_SQL),
    (checks.primary_key_violations, checks.PRIMARY_KEY_VIOLATIONS_SQL),
    (checks.not_null_violations, checks.NOT_NULL_VIOLATIONS_SQL),
    (checks.domain_violations, checks.DOMAIN_VIOLATIONS_SQL),
    (checks.load_gate, checks.LOAD_GATE_SQL),
    (checks.raw_quality_report, checks.RAW_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_two_raw_tests_fail_and_gate_passes_after_repair(spark, sf_dir):
    failing = {(r.model, r.test) for r in
               checks.raw_quality_report(spark, sf_dir).where("status = 'fail'").collect()}
    assert failing == {("stg_order_reviews", "unique"), ("stg_products", "relationships")}
    gate = checks.load_gate(spark, sf_dir).collect()
    assert len(gate) == 48 and all(r.passes for r in gate)


def test_gate_matches_reference_sql_with_planted_violations(spark):
    import os

    import duckdb
    from pyspark.sql import functions as F

    from shoplake.contracts import TABLES
    from shoplake.session import new_run_dir
    from shoplake.sources.landing import read_table

    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = new_run_dir(spark, "planted").replace("file:", "")
    raw = {t.raw_name: read_table(spark, small, t.raw_name) for t in TABLES}
    # made-up violations for the test: a repeated customer id with a 3-letter state,
    # an item pointing at unknown parents with an amount too large, a fractional size
    c = raw["raw_customers"].limit(1)
    raw["raw_customers"] = raw["raw_customers"].unionByName(c.withColumn("customer_state", F.lit("ABC")))
    i = raw["raw_order_items"].limit(1)
    raw["raw_order_items"] = raw["raw_order_items"].unionByName(
        i.withColumn("order_item_id", F.lit(999)).withColumn("product_id", F.lit("p" * 32))
        .withColumn("seller_id", F.lit("s" * 32)).withColumn("price", F.lit(1e9)))
    p = raw["raw_products"].limit(1)
    raw["raw_products"] = raw["raw_products"].unionByName(
        p.withColumn("product_id", F.lit("q" * 32)).withColumn("product_name_lenght", F.lit(2.5)))
    con = duckdb.connect()
    for name, df in raw.items():
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet/*.parquet')")
    got = checks.load_gate(spark, root)
    assert_same(got, con, checks.LOAD_GATE_SQL)
    failing = {(r.table_name, r.check_kind) for r in got.where("not passes").collect()}
    assert {("customers", "primary_key"), ("customers", "width"), ("order_items", "foreign_key"),
            ("order_items", "money"), ("products", "int_range")} <= failing
