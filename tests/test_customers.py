"""Version history, masked tables and churn scores."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import re

import pytest
from pyspark.sql import functions as F

from shoplake.functions.masking import Tokens, ip_network
from shoplake.plans import churn, history, masked
from tests.compare import assert_same, duck_rows, spark_rows


def test_history_matches_reference_sql(spark, sf_dir, duck, odd_dir, duck_odd):
    assert assert_same(history.table_history(spark, sf_dir), duck, history.TABLE_HISTORY_SQL) > 0
    assert_same(history.table_history(spark, odd_dir), duck_odd, history.TABLE_HISTORY_SQL)


def test_versions_over_several_deliveries(spark, tmp_path):
    path, nan = f"{tmp_path}/h", float("nan")
    deliveries = [[("a", 1.0, None), ("b", nan, "x"), ("c", 3.0, "y")], [("a", 1.0, "new"), ("b", nan, "x"), ("A", 1.0, None)],
                  [], [("a", 2.0, None), ("c", 3.0, "y")]]
    for turn in (1, 2):   # the second time nothing may be added
        for number, rows in enumerate(deliveries, start=1):
            if turn == 1 or number == len(deliveries):
                history.take_in(spark.createDataFrame(rows, "k string, x double, version_note string"), path, "k", number)
        found = history.read_history(spark, path, "k").select("k", "version", "delivery", "x", "is_current", "changed_columns")
        rows = sorted(tuple(r) for r in found.collect() if r.k != "b")
        assert rows == [("A", 1, 2, 1.0, True, []), ("a", 1, 1, 1.0, False, []), ("a", 2, 2, 1.0, False, ["version_note"]),
                        ("a", 3, 4, 2.0, True, ["x", "version_note"]), ("c", 1, 1, 3.0, True, [])]
        assert found.where("k = 'b'").count() == 1


def test_masked_lake_matches_reference_sql(spark, data_small, duck_small, monkeypatch):
    # the secret is made up for the test
    monkeypatch.setenv(masked.SECRET, "a made-up secret")
    names, rows = duck_rows(duck_small, masked.MASKED_CLICKS_SQL)

    def token(value):
        return value and hmac.new(b"a made-up secret", value.encode(), hashlib.sha256).hexdigest()

    expected = {r[:2]: (*r[:7], token(r[7]), token(r[8]), r[9]) for r in rows}
    found = masked.masked_lake(spark, data_small)
    assert {tuple(r)[:2]: tuple(r) for r in spark_rows(found)[1]} == expected and len(expected) == len(rows)
    assert {"masked_customers", "masked_clicks"} <= {t.name for t in spark.catalog.listTables("analytics")}
    assert spark.table("analytics.masked_customers").columns == ["customer_token", "person_token", "customer_state"]


@pytest.mark.parametrize("secret", ["k", "ü" * 32, "long " * 40])
def test_tokens_are_keyed_digests_and_hide_their_key(spark, secret):
    df = spark.createDataFrame([("a",), ("é",), ("",), (None,)], "id string").select("id", Tokens(spark, secret).of(F.col("id")).alias("token"))
    assert {r.id: r.token for r in df.collect()} == {
        i: i if i is None else hmac.new(secret.encode(), i.encode(), hashlib.sha256).hexdigest() for i in ("a", "é", "", None)}
    key = secret.encode() if len(secret.encode()) <= 64 else hashlib.sha256(secret.encode()).digest()
    # without the numbers that Spark gives to columns and steps, in which a short key turns up by chance
    plan = re.sub(r"#\d+|plan_id=\d+", "", df._jdf.queryExecution().toString().lower())
    assert bytes(b ^ 0x36 for b in key).hex() not in plan and bytes(b ^ 0x5C for b in key).hex() not in plan


def test_networks_of_addresses(spark):
    cases = {"192.0.2.77": "192.0.2.0", "255.255.255.255": "255.255.255.0", "1.2.3": None, "256.1.1.1": None, "1.2.3.4\n": None,
             " 1.2.3.4": None, "1.2.3.4.5": None, "::1": None, "": None, None: None}
    df = spark.createDataFrame([(c,) for c in cases], "ip string").select("ip", ip_network(F.col("ip")).alias("net"))
    assert dict(df.collect()) == cases


def test_churn_scores_are_complete_and_no_worse_than_the_known_share(spark, sf_dir, duck, odd_dir, duck_odd):
    for folder, con in ((sf_dir, duck), (odd_dir, duck_odd)):
        found = churn.churn_scores(spark, folder)
        rows = found.collect()
        assert_same(found.drop("churn_score"), con, churn.CHURNED_SQL)
        assert all(0 <= r.churn_score <= 1 for r in rows)
        known = [r for r in rows if r.churned is not None]
        share = sum(r.churned for r in known) / len(known)
        if min(share, 1 - share) * len(known) >= 10:
            assert sum((r.churn_score - r.churned) ** 2 for r in known) <= 1.1 * sum((share - r.churned) ** 2 for r in known)


def test_churn_scores_learn_only_from_the_past(spark):
    start = dt.date(2024, 1, 1)
    # regular buyers order every 60 days, the others once
    rows = [(f"r{i}", start + dt.timedelta(i + 60 * k)) for i in range(60) for k in range(12)]
    rows += [(f"s{i}", start + dt.timedelta(i % 50 * 10)) for i in range(200)]
    dates = [start + dt.timedelta(d) for d in (300, 480)]

    def score(rows):
        orders = spark.createDataFrame(rows, "customer_unique_id string, day date")
        return {r.customer_unique_id: r.churn_score for r in churn.scored(churn.buyers_at(orders, dates)).where(F.col("as_of") == dates[1]).collect()}

    full = score(rows)
    assert max(s for b, s in full.items() if b[0] == "r") < min(s for b, s in full.items() if b[0] == "s")
    assert score([r for r in rows if r[1] < dates[1]]) == full
    assert set(score([("one", dates[1] - dt.timedelta(1))]).values()) == {0.5}
