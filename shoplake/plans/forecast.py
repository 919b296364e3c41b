"""Weekly demand per product category: history, back-test and forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.cleaning import CLEANED_TABLES_SQL
from shoplake.plans.prepare import conform_all, stage
from shoplake.sources.landing import read_landing

#: Weeks after which an old week counts half as much as a new one.
HALF_LIFE = 26.0
WEEKS = 4


def week_of(time: Column) -> Column:
    return F.date_trunc("week", time).cast("date")


def weekly_units(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Item lines sold per ``product_category_name`` and ``week`` (its Monday).

    Lines are counted by product and week before the products' categories are joined.
    """
    sold = orders.where("order_purchase_timestamp is not null").select(
        "order_id", week_of(F.col("order_purchase_timestamp")).alias("week"))
    by_product = items.join(sold, "order_id").groupBy("product_id", "week").agg(F.count(F.lit(1)).alias("units"))
    return (by_product.join(products.select("product_id", "product_category_name"), "product_id", "left")
            .groupBy("product_category_name", "week").agg(F.sum("units").alias("units")))


def forecast(units: DataFrame, first: Column, last: Column, half_life: float = HALF_LIFE) -> DataFrame:
    """Forecasts per category for the last ``WEEKS`` full weeks and for as many from the latest one on.

    ``first`` and ``last`` are the Mondays of the earliest and latest purchase; full weeks lie
    between them. A forecast is the mean of the full weeks before it, a week without sales
    counting 0, and each older week a little less. The full weeks that are forecast
    themselves are left out of theirs. ``actual_units`` is null for the later weeks.
    """
    def mean_before(end: Column) -> Column:
        age = F.datediff(end, "week") / 7
        known = F.when((F.col("week") > first) & (F.col("week") < end), F.col("units") * F.pow(F.lit(0.5), age / half_life))
        weeks = F.datediff(end, first) / 7 - 1   # ages 1 to this: the sum of a geometric series
        step = 0.5 ** (1 / half_life)
        return F.when(weeks > 0, F.coalesce(F.sum(known), F.lit(0.0)) * (1 - step) / (step * (1 - F.pow(F.lit(step), weeks))))

    past = [F.date_sub(last, 7 * k) for k in range(WEEKS, 0, -1)]
    found = units.groupBy("product_category_name").agg(
        mean_before(past[0]).alias("tested"), mean_before(last).alias("ahead"),
        *[F.coalesce(F.sum(F.when(F.col("week") == w, F.col("units"))), F.lit(0)).alias(f"actual{i}")
          for i, w in enumerate(past)])
    rows = [F.struct(w.alias("week_start"), F.coalesce("tested", F.lit(0.0)).alias("forecast_units"),
                     F.col(f"actual{i}").alias("actual_units")) for i, w in enumerate(past)]
    rows += [F.struct(F.date_add(last, 7 * k).alias("week_start"), F.coalesce("ahead", F.lit(0.0)).alias("forecast_units"),
                      F.lit(None).cast("long").alias("actual_units")) for k in range(WEEKS)]
    return (found.select("product_category_name", F.inline(F.array(*rows)))
            .where(F.col("actual_units").isNull() | (F.col("week_start") > first)))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per category and week: four known weeks with their forecasts, and four weeks to come."""
    tables = conform_all(stage(read_landing(spark, tables_dir, ("orders", "order_items", "products"))))
    week = week_of(F.col("order_purchase_timestamp"))
    first, last = tables["orders"].agg(F.min(week), F.max(week)).first()
    units = weekly_units(tables["orders"], tables["order_items"], tables["products"])
    return forecast(units, F.lit(first).cast("date"), F.lit(last).cast("date"))


# Reference SQL (DuckDB dialect) over the landing tables: units per category and week.
WEEKLY_UNITS_SQL = f"""
SELECT product_category_name, date_trunc('week', order_purchase_timestamp)::DATE AS week, count(*) AS units
FROM ({CLEANED_TABLES_SQL['order_items']}) JOIN ({CLEANED_TABLES_SQL['orders']}) USING (order_id)
LEFT JOIN raw_products USING (product_id) WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL"""
