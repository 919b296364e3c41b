"""Marts for analysts: orders with all that belongs to them, and the way from a view to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import sessions
from shoplake.operators.quality import key_groups
from shoplake.operators.rows import first_per_key
from shoplake.plans.clickstream import BOT_SESSIONS_SQL, DECODED_CLICK_EVENTS_CTE, decode_click_events
from shoplake.plans.cleaning import CLEANED_TABLES_SQL, PATCHED_CATEGORY_TRANSLATION_SQL
from shoplake.plans.lake import STAGING_NAMESPACE
from shoplake.plans.prepare import conform_all, stage
from shoplake.session import new_run_dir
from shoplake.sources.lake import ensure_namespace, register_parquet_table, write_replacing
from shoplake.sources.landing import read_landing

SUM = "decimal(20,2)"


def orders_with_parts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per order with its customer and with figures of its items, payments and reviews.

    Items, payments and reviews are each reduced to a row per order before they are joined, so
    that they cannot multiply each other, and an order with very many of them is combined before
    the shuffle.
    """
    def total(column: str):
        return F.sum(column).cast(SUM)

    items = tables["order_items"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"), total("price").alias("items_value"),
        total("freight_value").alias("freight_value"))
    payments = tables["order_payments"].groupBy("order_id").agg(total("payment_value").alias("paid_value"))
    reviews = tables["order_reviews"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("review_score").alias("review_score"))
    customers = tables["customers"].select("customer_id", "customer_unique_id", "customer_state")
    joined = (tables["orders"].join(customers, "customer_id", "left").join(items, "order_id", "left")
              .join(payments, "order_id", "left").join(reviews, "order_id", "left"))

    def or_none(*columns: str):
        return [F.coalesce(c, F.lit(0).cast(joined.schema[c].dataType)).alias(c) for c in columns]

    return joined.select(
        "order_id", "customer_unique_id", "customer_state", "order_status", "order_purchase_timestamp",
        *or_none("item_count", "items_value", "freight_value", "paid_value", "review_count"), "review_score",
        F.datediff("order_delivered_customer_date", "order_estimated_delivery_date").alias("days_late"))


def publish_mart(spark: SparkSession, mart: DataFrame, name: str, key: str, path: str) -> DataFrame:
    """Write ``mart`` to ``path`` and register it, unless its key repeats or is null somewhere."""
    write_replacing(mart.hint("rebalance"), path)
    if not key_groups(spark.read.parquet(path), [key]).isEmpty():
        raise ValueError(f"{name} not published: {key} repeats or is null")
    ensure_namespace(spark, STAGING_NAMESPACE)
    register_parquet_table(spark, f"{STAGING_NAMESPACE}.{name}", path)
    return spark.table(f"{STAGING_NAMESPACE}.{name}")


def order_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order mart of the landing tables, published as ``analytics.order_mart``."""
    names = ("customers", "orders", "order_items", "order_payments", "order_reviews")
    tables = conform_all(stage(read_landing(spark, tables_dir, names)))
    return publish_mart(spark, orders_with_parts(tables), "order_mart", "order_id",
                        f"{new_run_dir(spark, 'order-mart')}/order_mart")


#: Clicks that count in the funnel, with the columns that count them.
STEPS = {"page_view": "page_views", "add_to_cart": "cart_adds", "remove_from_cart": "cart_removals",
         "checkout": "checkouts"}


def funnel(clicks: DataFrame, products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Clicks by step, sessions and buying sessions per product category.

    ``clicks`` has ``session_id``, ``event_type`` and ``product_id``. They are counted by session and
    product, then by session and category, then by category. Each step combines rows before it
    shuffles them, and none has to hold a category's sessions in one place.
    """
    steps = [F.count_if(F.col("event_type") == kind).alias(name) for kind, name in STEPS.items()]
    by_product = clicks.where(F.col("event_type").isin(*STEPS)).groupBy("session_id", "product_id").agg(*steps)
    category = products.select("product_id", "product_category_name")
    by_session = (by_product.join(category, "product_id", "left").groupBy("product_category_name", "session_id")
                  .agg(*[F.sum(n).alias(n) for n in STEPS.values()]))
    totals = by_session.groupBy("product_category_name").agg(
        *[F.sum(n).alias(n) for n in STEPS.values()], F.count("session_id").alias("sessions"),
        F.count_if(F.col("checkouts") > 0).alias("buying_sessions"))
    return totals.join(lookup, "product_category_name", "left").select(
        "product_category_name", "product_category_name_english", *STEPS.values(), "sessions", "buying_sessions")


def category_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The funnel of all clicks, each counted once, without the sessions that look like bots.

    The clicks are needed twice, to find bots and to count, so they are decoded once and
    written to the run folder.
    """
    path = f"{new_run_dir(spark, 'funnel')}/clicks"
    (decode_click_events(spark, tables_dir)
     .select("arrival", "partition", "offset", "event_id", "event_time", "session_id", "event_type", "product_id")
     .write.parquet(path))
    clicks = spark.read.parquet(path)
    bots = sessions.bot_sessions(sessions.session_counts(clicks)).select("session_id")
    once = (first_per_key(clicks.where("event_id is not null"), ["event_id"], sessions.ARRIVAL_ORDER)
            .unionByName(clicks.where("event_id is null")))
    tables = stage(read_landing(spark, tables_dir, ("products", "category_translation")))
    return funnel(once.join(bots, "session_id", "left_anti"), tables["products"], tables["category_translation"])


# Reference SQL (DuckDB dialect) over the landing tables.

ORDER_MART_SQL = f"""
WITH orders AS ({CLEANED_TABLES_SQL['orders']}),
items AS (SELECT order_id, count(*) AS n, sum(price) AS price, sum(freight_value) AS freight
          FROM ({CLEANED_TABLES_SQL['order_items']}) GROUP BY order_id),
payments AS (SELECT order_id, sum(payment_value) AS paid FROM ({CLEANED_TABLES_SQL['order_payments']}) GROUP BY order_id),
reviews AS (SELECT order_id, count(*) AS n, avg(review_score) AS score
            FROM ({CLEANED_TABLES_SQL['order_reviews']}) GROUP BY order_id)
SELECT o.order_id, c.customer_unique_id, c.customer_state, o.order_status, o.order_purchase_timestamp,
       coalesce(i.n, 0) AS item_count, coalesce(i.price, 0)::DECIMAL(20,2) AS items_value,
       coalesce(i.freight, 0)::DECIMAL(20,2) AS freight_value, coalesce(p.paid, 0)::DECIMAL(20,2) AS paid_value,
       coalesce(r.n, 0) AS review_count, r.score AS review_score,
       datediff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE)::INTEGER AS days_late
FROM orders o LEFT JOIN raw_customers c USING (customer_id) LEFT JOIN items i USING (order_id)
LEFT JOIN payments p USING (order_id) LEFT JOIN reviews r USING (order_id)"""

CATEGORY_FUNNEL_SQL = f"""
WITH bots AS ({BOT_SESSIONS_SQL}),
once AS ({DECODED_CLICK_EVENTS_CTE} SELECT * FROM windowed QUALIFY event_id IS NULL
         OR row_number() OVER (PARTITION BY event_id ORDER BY arrival, "partition", "offset") = 1),
lookup AS ({PATCHED_CATEGORY_TRANSLATION_SQL})
SELECT p.product_category_name, any_value(l.product_category_name_english) AS product_category_name_english,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (WHERE event_type = 'remove_from_cart') AS cart_removals,
       count(*) FILTER (WHERE event_type = 'checkout') AS checkouts, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (WHERE event_type = 'checkout') AS buying_sessions
FROM once LEFT JOIN raw_products p USING (product_id) LEFT JOIN lookup l USING (product_category_name)
WHERE event_type IN ('page_view', 'add_to_cart', 'remove_from_cart', 'checkout')
  AND session_id NOT IN (SELECT session_id FROM bots)
GROUP BY p.product_category_name"""
