"""Customers and clicks for analysts, without personal data."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.masking import Tokens, ip_network
from shoplake.plans.clickstream import DECODED_CLICK_EVENTS_CTE, decode_click_events
from shoplake.plans.lake import STAGING_NAMESPACE
from shoplake.session import new_run_dir
from shoplake.sources.lake import ensure_namespace, register_parquet_table, write_replacing
from shoplake.sources.landing import read_table

#: Environment variable that holds the secret behind the tokens.
SECRET = "SHOPLAKE_MASKING_SECRET"


def masked_customers(customers: DataFrame, tokens: Tokens) -> DataFrame:
    """Tokens of customer and person, and the state; nothing else leaves the table."""
    return customers.select(tokens.of(F.col("customer_id")).alias("customer_token"),
                            tokens.of(F.col("customer_unique_id")).alias("person_token"), "customer_state")


def masked_clicks(clicks: DataFrame, tokens: Tokens) -> DataFrame:
    """Decoded clicks with the customer as a token and the address as its network.

    Browser names and search texts, which can give a person away, are left out.
    """
    return clicks.select("partition", "offset", "event_time", "event_type", "session_id", "product_id",
                         ip_network(F.col("ip_address")).alias("ip_network"),
                         tokens.of(F.col("customer_id")).alias("customer_token"))


def publish_masked(spark: SparkSession, customers: DataFrame, clicks: DataFrame, secret: str, root: str,
                   namespace: str = STAGING_NAMESPACE) -> tuple[DataFrame, DataFrame]:
    """Write both masked tables under ``root`` and register them in the analysts' namespace."""
    tokens = Tokens(spark, secret)
    ensure_namespace(spark, namespace)
    out = []
    for name, df in (("masked_customers", masked_customers(customers, tokens)), ("masked_clicks", masked_clicks(clicks, tokens))):
        write_replacing(df.hint("rebalance"), f"{root}/{name}")
        register_parquet_table(spark, f"{namespace}.{name}", f"{root}/{name}")
        out.append(spark.read.parquet(f"{root}/{name}"))
    return out[0], out[1]


def masked_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published clicks, each with its customer's person token and state.

    The secret comes from ``SHOPLAKE_MASKING_SECRET``. Without it, a random one is used for this
    run and forgotten, so that its tokens match no other run's.
    """
    secret = os.environ.get(SECRET) or secrets.token_hex(32)
    customers, clicks = publish_masked(spark, read_table(spark, tables_dir, "raw_customers"),
                                       decode_click_events(spark, tables_dir), secret, new_run_dir(spark, "masked"))
    return clicks.join(customers, "customer_token", "left").select(
        "partition", "offset", "event_time", "event_type", "session_id", "product_id", "ip_network",
        "customer_token", "person_token", "customer_state")


# Reference SQL (DuckDB dialect) over the landing tables, with ids in place of tokens.
MASKED_CLICKS_SQL = DECODED_CLICK_EVENTS_CTE + r"""
SELECT "partition", "offset", event_time, event_type, session_id, product_id,
       CASE WHEN regexp_full_match(ip_address, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
             AND list_max(list_transform(string_split(ip_address, '.'), lambda n: n::INTEGER)) <= 255
            THEN regexp_replace(ip_address, '[0-9]+$', '0') END AS ip_network,
       customer_id, customer_unique_id, customer_state
FROM windowed LEFT JOIN raw_customers USING (customer_id)"""
