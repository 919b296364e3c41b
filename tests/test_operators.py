"""Hand-sized cases for the building blocks, each with a failing input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.contracts import CUSTOMERS, ORDER_ITEMS, PRODUCTS
from shoplake.functions.numbers import to_money, to_whole_int
from shoplake.functions.timestamps import parse_landing_ts
from shoplake.operators import quality
from shoplake.operators.clean import missing_keys, patch_lookup, rename_columns
from shoplake.operators.rows import first_per_key, number_repeats
from shoplake.operators.sessions import gap_sessions

T0 = dt.datetime(2025, 11, 1)


def test_timestamp_parsing_is_strict(spark):
    texts = ["2018-01-02 03:04:05", "2018-01-02", "2018-02-30 00:00:00", "x", None,
             "2018-01-02T03:04:05", "2018-1-02 03:04:05", " 2018-01-02 03:04:05", ""]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_landing_ts(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2018, 1, 2, 3, 4, 5)
    assert got[1:] == [None] * (len(texts) - 1)


def test_numbers(spark):
    row = spark.createDataFrame([(40.0, 2.5, -2.5, 1.005, 99999999.995, 3e9)],
                                "a double, b double, c double, m double, big double, huge double") \
        .select(to_whole_int(F.col("a")), to_whole_int(F.col("b")), to_whole_int(F.col("c")),
                to_money(F.col("m")), to_money(F.col("big")), to_whole_int(F.col("huge"))).first()
    assert tuple(row) == (40, 3, -3, Decimal("1.01"), None, None)


def test_missing_keys_and_patch(spark):
    child = spark.createDataFrame([("a",), ("b",), ("b",), (None,), ("A",)], "k string")
    lookup = spark.createDataFrame([("a", "A")], "k string, label string")
    assert sorted(r.k for r in missing_keys(child, lookup, "k").collect()) == ["A", "b"]
    patched = patch_lookup(lookup, child, "k", "label")
    assert sorted(map(tuple, patched.collect())) == [("A", "A"), ("a", "A"), ("b", "b")]
    again = patch_lookup(patched, child, "k", "label")
    assert again.count() == patched.count()


def test_rename_ignores_absent_names(spark):
    df = spark.createDataFrame([(1.0,)], "product_name_lenght double")
    once = rename_columns(df, PRODUCTS.renames)
    assert once.columns == ["product_name_length"]
    assert rename_columns(once, PRODUCTS.renames).columns == ["product_name_length"]


def test_first_per_key_and_repeats_in_file_order(spark):
    rows = [("r1", "o2", "f1", 0), ("r2", "o3", "f1", 1), ("r1", "o1", "f1", 2),
            ("r1", "o9", "f0", 5), ("r3", "o4", "f2", 0)]
    df = spark.createDataFrame(rows, "review_id string, order_id string, _file string, _row bigint")
    first = {r.review_id: r.order_id for r in first_per_key(df, ["review_id"], ["_file", "_row"]).collect()}
    assert first == {"r1": "o9", "r2": "o3", "r3": "o4"}
    for block in (1, 2, 1 << 20):
        rep = number_repeats(df, ["review_id"], block_rows=block).collect()
        assert sorted((r.order_id, r.occurrence) for r in rep) == [("o1", 3), ("o2", 2)], block


def test_repeats_of_a_hot_key_across_many_blocks(spark):
    n = 50
    df = spark.createDataFrame([("hot", f"f{i % 3}", i, i) for i in range(n)],
                               "k string, _file string, _row bigint, v int")
    rep = number_repeats(df, ["k"], block_rows=4).collect()
    order = sorted(range(n), key=lambda i: (f"f{i % 3}", i))
    expected = {v: pos + 1 for pos, v in enumerate(order) if pos > 0}
    assert {r.v: r.occurrence for r in rep} == expected


def test_unique_not_null_and_relationships(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "c string")
    assert [tuple(r) for r in quality.repeated_values(df, "c").collect()] == [("a", 2)]
    assert df.where(F.col("c").isNull()).count() == 2
    child = spark.createDataFrame([("a",), ("z",), ("z",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    assert [tuple(r) for r in quality.orphan_values(child, "k", parent, "k").collect()] == [("z", 2)]


def test_primary_key_groups(spark):
    df = spark.createDataFrame([("o1", 1), ("o1", 2), ("o1", 2), ("o2", None)],
                               "order_id string, order_item_id int")
    got = sorted((tuple(r.key_parts), r.occurrences, r.has_null_part)
                 for r in quality.key_groups(df, ["order_id", "order_item_id"]).collect())
    assert got == [(("o1", "2"), 2, False), (("o2", None), 1, True)]


def test_domain_rules_and_gate_kinds(spark):
    customers = spark.createDataFrame(
        [("c1", "u1", "01310", "city", "SP"), ("c2", None, "01310", "city", "ABC"),
         ("c2", "u3", None, "x" * 101, "RJ")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string")
    counts = {(r.column_name, r.rule): r.rows for r in quality.domain_counts(CUSTOMERS, customers).collect()}
    assert counts[("customer_unique_id", "required")] == 1
    assert counts[("customer_state", "width")] == 1
    assert counts[("customer_city", "width")] == 1
    kinds = {r.check_kind: r.failures for r in
             quality.kind_failures(CUSTOMERS, customers, {"customers": customers}).collect()}
    assert kinds == {"primary_key": 2, "foreign_key": 0, "required": 1, "width": 2,
                     "int_range": 0, "money": 0}


def test_gate_counts_rows_with_several_foreign_key_misses_once(spark):
    items = spark.createDataFrame(
        [("o1", 1, "p1", "s1", None, 100000000.0, 1.0), ("o9", 1, "p9", "s9", None, 1.0, 0.0),
         ("o1", 2, "p1", "s1", None, 1.0, 0.0)],
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date string, price double, freight_value double")
    parents = {"orders": spark.createDataFrame([("o1",)], "order_id string"),
               "products": spark.createDataFrame([("p1",)], "product_id string"),
               "sellers": spark.createDataFrame([("s1",)], "seller_id string")}
    kinds = {r.check_kind: r.failures for r in
             quality.kind_failures(ORDER_ITEMS, items, parents).collect()}
    assert kinds["foreign_key"] == 1 and kinds["money"] == 1 and kinds["primary_key"] == 0


def _brute_gap(times, gap):
    pieces, current = [], [times[0]]
    for t in times[1:]:
        if t - current[-1] >= gap:
            pieces.append(current)
            current = []
        current.append(t)
    pieces.append(current)
    return [(p[0], p[-1] + gap, len(p)) for p in pieces]


def test_gap_sessions_across_bucket_edges(spark):
    gap = dt.timedelta(minutes=30)
    # made-up activity: a chain of events 20 minutes apart over many buckets,
    # a pause of exactly the gap, then a burst and a lone late event
    secs = [i * 1200 for i in range(10)] + [9 * 1200 + 1800 + i for i in range(5)] + [99999]
    times = sorted(T0 + dt.timedelta(seconds=s) for s in secs)
    df = spark.createDataFrame([("s", t) for t in times] + [("s", times[3])],
                               "session_id string, event_time timestamp")
    got = sorted((r.session_start, r.session_end, r.event_count)
                 for r in gap_sessions(df, "30 minutes", bucket_s=60).collect())
    expected = _brute_gap(sorted(times + [times[3]]), gap)
    assert got == expected


def test_search_event_encodes_only_its_own_keys(spark):
    import json

    from shoplake.functions.events import encode_event

    # made-up event for the test: a search that also carries a product and a quantity
    row = spark.createDataFrame(
        [("e1", "search", "c1", "s1", dt.datetime(2025, 11, 1, 0, 0, 1), "ua", "10.0.0.1",
          "p1", "café ☕", 2)],
        "event_id string, event_type string, customer_id string, session_id string, "
        "event_time timestamp, user_agent string, ip_address string, product_id string, "
        "search_query string, quantity int").select(encode_event().alias("v")).first()
    body = json.loads(row.v)
    assert body["search_query"] == "café ☕"
    assert "product_id" not in body and "quantity" not in body
    assert body["timestamp"] == "2025-11-01T00:00:01.000000+00:00"
