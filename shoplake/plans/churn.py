"""How likely each buyer is to stop buying, learned from how earlier buyers went on."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.cleaning import CLEANED_TABLES_SQL
from shoplake.plans.prepare import conform_all, stage
from shoplake.session import new_run_dir
from shoplake.sources.landing import read_landing

#: Days without an order after which a buyer counts as lost.
SILENCE = 180
#: Buyers' worth of the general rate that each group's own rate is blended with.
PRIOR = 50
#: Buyers with more orders, or a longer pause (in half powers of 2), are not told apart.
MOST_ORDERS, LONGEST = 4, 24


def buyers_at(orders: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """State of every buyer on each date by which it had bought: ``orders``, ``pause`` and ``churned``.

    ``orders`` has ``customer_unique_id`` and ``day``. ``pause`` counts the days since the last
    order before the date; ``churned`` says whether none followed within ``SILENCE`` days. One
    pass reduces each buyer's orders to a few counters before the shuffle.
    """
    def on(date: dt.date) -> Column:
        at, day = F.lit(date), F.col("day")
        return F.struct(at.alias("as_of"), F.count_if(day < at).alias("orders"),
                        F.datediff(at, F.max(F.when(day < at, day))).alias("pause"),
                        (F.count_if((day >= at) & (day < F.date_add(at, SILENCE))) == 0).alias("churned"))

    return (orders.groupBy("customer_unique_id").agg(F.array(*map(on, dates)).alias("states"))
            .select("customer_unique_id", F.inline("states")).where("orders > 0"))


def scored(buyers: DataFrame) -> DataFrame:
    """Add ``churn_score`` from the buyers of ``SILENCE`` days earlier, whose outcome was known by then.

    Buyers are alike if they have as many orders and paused about as long (in half
    powers of 2). Their score is the share of such earlier buyers that churned, blended with
    that of all; with no earlier buyers it is one half.
    """
    alike = [F.least("orders", F.lit(MOST_ORDERS)).alias("many"),
             F.least(F.floor(2 * F.log2(F.col("pause"))), F.lit(LONGEST)).alias("long")]
    buyers = buyers.select("*", *alike)
    lost = F.count_if("churned")
    earlier = buyers.withColumn("as_of", F.date_add("as_of", SILENCE))
    general = earlier.groupBy("as_of").agg(((lost + 1) / (F.count("*") + 2)).alias("rate"))
    groups = earlier.groupBy("as_of", "many", "long").agg(lost.alias("lost"), F.count("*").alias("n"))
    rate = F.coalesce("rate", F.lit(0.5))
    score = (F.coalesce("lost", F.lit(0)) + PRIOR * rate) / (F.coalesce("n", F.lit(0)) + PRIOR)
    return (buyers.join(general, "as_of", "left").join(groups, ["as_of", "many", "long"], "left")
            .withColumn("churn_score", score))


def churn_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all buyers for the day after the latest order, and for ``SILENCE`` days before with the outcome."""
    tables = conform_all(stage(read_landing(spark, tables_dir, ("customers", "orders"))))
    days = tables["orders"].select("customer_id", F.to_date("order_purchase_timestamp").alias("day")).where("day is not null")
    orders = days.join(tables["customers"].select("customer_id", "customer_unique_id"), "customer_id")
    latest = orders.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    today = latest + dt.timedelta(1)
    dates = [today - dt.timedelta(SILENCE * k) for k in (2, 1, 0)]
    path = f"{new_run_dir(spark, 'churn')}/buyers"
    buyers_at(orders, dates).write.parquet(path)
    return scored(spark.read.parquet(path)).where(F.col("as_of") > dates[0]).select(
        "as_of", "customer_unique_id", F.when(F.col("as_of") < today, F.col("churned")).alias("churned"), "churn_score")


# Reference SQL (DuckDB dialect) over the landing tables: who is scored, and what became of them.
CHURNED_SQL = f"""
WITH days AS (SELECT customer_unique_id, order_purchase_timestamp::DATE AS day
              FROM ({CLEANED_TABLES_SQL['orders']}) JOIN raw_customers USING (customer_id)
              WHERE order_purchase_timestamp IS NOT NULL),
today AS (SELECT max(day) + 1 AS today FROM days)
SELECT as_of, customer_unique_id,
       CASE WHEN as_of < today THEN count(*) FILTER (WHERE day >= as_of AND day < as_of + {SILENCE}) = 0 END AS churned
FROM days, today, (SELECT today AS as_of FROM today UNION ALL SELECT today - {SILENCE} FROM today)
GROUP BY as_of, today, customer_unique_id HAVING min(day) < as_of"""
