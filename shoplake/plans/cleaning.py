"""Cleaning jobs: each step of the load on its own, over the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.contracts import (
    ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, ORDERS, PRODUCT_RENAMES, PRODUCTS, TIMESTAMP_COLUMNS,
)
from shoplake.functions.timestamps import landing_ts_unparseable
from shoplake.operators.clean import conform, missing_keys, non_null_keys, rename_columns
from shoplake.operators.rows import number_repeats
from shoplake.plans.prepare import LOOKUP_KEY, LOOKUP_LABEL, POSITION, dedup_reviews, fallback_rows
from shoplake.sources.landing import read_landing, read_table


def rename_product_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with the two misspelt headers corrected, nothing else touched."""
    return rename_columns(read_table(spark, tables_dir, "raw_products"), PRODUCT_RENAMES)


def conform_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with declared names and whole-number int columns."""
    return conform(rename_product_headers(spark, tables_dir), PRODUCTS)


def conform_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with the five timestamp texts parsed (unparseable text becomes null)."""
    return conform(read_table(spark, tables_dir, "raw_orders"), ORDERS)


def conform_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items with a parsed shipping limit and money as decimal(10,2)."""
    return conform(read_table(spark, tables_dir, "raw_order_items"), ORDER_ITEMS)


def conform_order_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with payment values as decimal(10,2)."""
    return conform(read_table(spark, tables_dir, "raw_order_payments"), ORDER_PAYMENTS)


def conform_order_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First review per review id in file order, with both dates parsed."""
    reviews = read_landing(spark, tables_dir)["order_reviews"]
    return conform(dedup_reviews(reviews), ORDER_REVIEWS)


def category_keys_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null category names that products use."""
    return non_null_keys(read_table(spark, tables_dir, "raw_products"), LOOKUP_KEY)


def missing_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories products use that the lookup lacks (exact, case-sensitive)."""
    return missing_keys(read_table(spark, tables_dir, "raw_products"),
                        read_table(spark, tables_dir, "raw_category_translation"), LOOKUP_KEY)


def patched_category_translation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup plus one fallback row per missing category."""
    lookup = read_table(spark, tables_dir, "raw_category_translation").select(LOOKUP_KEY, LOOKUP_LABEL)
    return lookup.unionByName(fallback_rows(read_table(spark, tables_dir, "raw_products"), lookup))


def dropped_duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows the load drops because an earlier row has the same review id."""
    reviews = read_landing(spark, tables_dir)["order_reviews"]
    cols = [c for c in reviews.columns if c not in POSITION]
    return (number_repeats(reviews, ["review_id"])
            .select("review_id", "occurrence", *[c for c in cols if c != "review_id"]))


def timestamp_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per timestamp column: non-null texts and how many the load turns to null."""
    parts = []
    for table in dict.fromkeys(t for t, _ in TIMESTAMP_COLUMNS):
        cols = [c for t, c in TIMESTAMP_COLUMNS if t == table]
        df = read_table(spark, tables_dir, f"raw_{table}")
        counts = df.agg(*[F.count(c).alias(f"n_{c}") for c in cols],
                        *[F.count_if(landing_ts_unparseable(F.col(c))).alias(f"x_{c}") for c in cols])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"n_{c}").alias("non_null_rows"), F.col(f"x_{c}").alias("nulled_rows"))
            for c in cols]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) for the jobs above, over the landing tables.

_TS_SHAPE = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def _parsed_ts_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, {_TS_SHAPE}) "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END AS {col}")


def _money_sql(col: str) -> str:
    return f"try_cast(CAST({col} AS VARCHAR) AS DECIMAL(10,2)) AS {col}"


def _int_sql(expr: str, name: str) -> str:
    return f"try_cast(round({expr}) AS INTEGER) AS {name}"


RENAME_PRODUCT_HEADERS_SQL = """
SELECT product_id, product_category_name, product_name_lenght AS product_name_length,
       product_description_lenght AS product_description_length, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM raw_products"""

CONFORM_PRODUCTS_SQL = "SELECT product_id, product_category_name, " + ", ".join(
    [_int_sql("product_name_lenght", "product_name_length"),
     _int_sql("product_description_lenght", "product_description_length")]
    + [_int_sql(c, c) for c in ("product_photos_qty", "product_weight_g", "product_length_cm",
                                "product_height_cm", "product_width_cm")]) + " FROM raw_products"

CONFORM_ORDERS_SQL = "SELECT order_id, customer_id, order_status, " + ", ".join(
    _parsed_ts_sql(c) for c in ("order_purchase_timestamp", "order_approved_at",
                                "order_delivered_carrier_date", "order_delivered_customer_date",
                                "order_estimated_delivery_date")) + " FROM raw_orders"

CONFORM_ORDER_ITEMS_SQL = (
    "SELECT order_id, order_item_id, product_id, seller_id, "
    + ", ".join([_parsed_ts_sql("shipping_limit_date"), _money_sql("price"),
                 _money_sql("freight_value")]) + " FROM raw_order_items")

CONFORM_ORDER_PAYMENTS_SQL = (
    "SELECT order_id, payment_sequential, payment_type, payment_installments, "
    + _money_sql("payment_value") + " FROM raw_order_payments")

REVIEWS_IN_FILE_ORDER_CTE = """
WITH positioned AS (SELECT *, row_number() OVER () AS pos FROM raw_order_reviews),
numbered AS (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS occurrence
             FROM positioned)
"""

CONFORM_ORDER_REVIEWS_SQL = REVIEWS_IN_FILE_ORDER_CTE + (
    "SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, "
    + ", ".join([_parsed_ts_sql("review_creation_date"), _parsed_ts_sql("review_answer_timestamp")])
    + " FROM numbered WHERE occurrence = 1")

DROPPED_DUPLICATE_REVIEWS_SQL = REVIEWS_IN_FILE_ORDER_CTE + """
SELECT review_id, occurrence::INTEGER AS occurrence, order_id, review_score, review_comment_title,
       review_comment_message, review_creation_date, review_answer_timestamp
FROM numbered WHERE occurrence > 1"""

CATEGORY_KEYS_IN_USE_SQL = """
SELECT DISTINCT product_category_name FROM raw_products WHERE product_category_name IS NOT NULL"""

MISSING_CATEGORIES_SQL = """
SELECT DISTINCT product_category_name FROM raw_products p
WHERE product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_category_translation t
                  WHERE t.product_category_name = p.product_category_name)"""

PATCHED_CATEGORY_TRANSLATION_SQL = """
SELECT product_category_name, product_category_name_english FROM raw_category_translation
UNION ALL
SELECT product_category_name, product_category_name FROM (""" + MISSING_CATEGORIES_SQL + ")"

TIMESTAMP_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null_rows, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT (regexp_full_match({c}, {_TS_SHAPE}) "
    f"AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS nulled_rows FROM raw_{t}"
    for t, c in TIMESTAMP_COLUMNS)

# The cleaned tables as the load writes them, one statement per table.
CLEANED_TABLES_SQL = {
    "customers": "SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, "
                 "customer_state FROM raw_customers",
    "sellers": "SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM raw_sellers",
    "category_translation": PATCHED_CATEGORY_TRANSLATION_SQL,
    "products": CONFORM_PRODUCTS_SQL,
    "orders": CONFORM_ORDERS_SQL,
    "order_items": CONFORM_ORDER_ITEMS_SQL,
    "order_payments": CONFORM_ORDER_PAYMENTS_SQL,
    "order_reviews": CONFORM_ORDER_REVIEWS_SQL,
}


def cleaned_tables_cte() -> str:
    """A WITH clause defining every cleaned table under its own name."""
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in CLEANED_TABLES_SQL.items())
