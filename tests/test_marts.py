"""Order mart, funnel and demand forecast."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.plans import forecast, marts
from tests.compare import assert_same, duck_rows


@pytest.mark.parametrize("job,sql", [(marts.order_mart, marts.ORDER_MART_SQL),
                                     (marts.category_funnel, marts.CATEGORY_FUNNEL_SQL)])
def test_matches_reference_sql(spark, sf_dir, duck, odd_dir, duck_odd, job, sql):
    assert assert_same(job(spark, sf_dir), duck, sql) > 0
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_parts_of_an_order_do_not_multiply(spark):
    money, time = Decimal("10.00"), dt.datetime(2025, 1, 31)
    tables = {
        "customers": spark.createDataFrame([("c", "person", "SP")], "customer_id string, customer_unique_id string, customer_state string"),
        "orders": spark.createDataFrame(
            [("many", "c", "delivered", time, time, time + dt.timedelta(1.5)), ("bare", "x", None, None, None, None)],
            "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
            "order_estimated_delivery_date timestamp_ntz, order_delivered_customer_date timestamp_ntz"),
        "order_items": spark.createDataFrame([("many", money, None)] * 3, "order_id string, price decimal(10,2), freight_value decimal(10,2)"),
        "order_payments": spark.createDataFrame([("many", money)] * 2, "order_id string, payment_value decimal(10,2)"),
        "order_reviews": spark.createDataFrame([("many", 5), ("many", 2), ("many", None), ("many", 1)], "order_id string, review_score int")}
    rows = {r.order_id: tuple(r)[1:] for r in marts.orders_with_parts(tables).collect()}
    assert rows["many"] == ("person", "SP", "delivered", time, 3, Decimal(30), Decimal(0), Decimal(20), 4, 8 / 3, 1)
    assert rows["bare"] == (None, None, None, None, 0, Decimal(0), Decimal(0), Decimal(0), 0, None, None)


def test_a_mart_with_repeated_keys_is_not_published(spark, tmp_path):
    with pytest.raises(ValueError):
        marts.publish_mart(spark, spark.createDataFrame([("a",), ("a",)], "k string"), "twice", "k", f"{tmp_path}/mart")


def test_weekly_units_match_reference_sql(spark, sf_dir, duck):
    from shoplake.plans.prepare import conform_all, stage
    from shoplake.sources.landing import read_landing

    tables = conform_all(stage(read_landing(spark, sf_dir, ("orders", "order_items", "products"))))
    assert_same(forecast.weekly_units(tables["orders"], tables["order_items"], tables["products"]), duck, forecast.WEEKLY_UNITS_SQL)


def test_forecast_beats_or_nears_the_plain_mean(spark, sf_dir, duck):
    units, weeks = collections.defaultdict(int), set()
    for category, week, n in duck_rows(duck, forecast.WEEKLY_UNITS_SQL)[1]:
        units[category, week] = n
        weeks.add(week)
    first, last, week = min(weeks), max(weeks), dt.timedelta(7)
    rows = forecast.demand_forecast(spark, sf_dir).collect()
    categories = {c for c, _ in units}
    assert len(rows) == 8 * len(categories)
    assert {r.week_start for r in rows} == {last + week * k for k in range(-4, 4)}
    known = [r for r in rows if r.actual_units is not None]
    assert all(r.actual_units == units[r.product_category_name, r.week_start] for r in known)
    assert {r.week_start for r in known} == {last - week * k for k in range(1, 5)}
    past = [first + week * k for k in range(1, (last - first) // week - 4)]
    mean = {c: sum(units[c, w] for w in past) / len(past) for c in categories}
    ours = sum((r.forecast_units - r.actual_units) ** 2 for r in known)
    assert ours <= 1.1 * sum((mean[r.product_category_name] - r.actual_units) ** 2 for r in known)


def test_forecasts_use_only_earlier_full_weeks(spark):
    monday = dt.date(2025, 1, 6)
    weeks = [monday + dt.timedelta(7 * k) for k in range(12)]

    def run(units, last=weeks[-1]):
        rows = spark.createDataFrame([("a", w, n) for w, n in zip(weeks, units)], "product_category_name string, week date, units long")
        found = forecast.forecast(rows, F.lit(monday), F.lit(last)).orderBy("week_start").collect()
        return [r.forecast_units for r in found]

    steady = run([99] + [5] * 10 + [77])   # the first and the last week are not full
    assert steady == pytest.approx([5.0] * 8)
    changed = run([99] + [5] * 6 + [50] * 4 + [77])
    assert changed[:4] == pytest.approx([5.0] * 4) and min(changed[4:]) > 20
    assert run([3], monday) == [0.0] * 4   # no full week at all
