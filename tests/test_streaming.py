"""Streaming jobs: edge cases on small hand-made messages, and stream = batch."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from shoplake.operators.sessions import session_summary
from shoplake.plans import clickstream, streams
from shoplake.plans.clickstream import valid_events
from shoplake.session import new_run_dir
from shoplake.sources.stream import MESSAGE_SCHEMA, read_message_files
from shoplake.streaming.late_rows import LateAwareSessionizer, late_by_window
from shoplake.streaming.sessionizer import Sessionizer
from tests.compare import assert_same, spark_rows

T0 = dt.datetime(2025, 11, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def event(session, seconds, etype="page_view", event_id=None, **extra):
    ts = T0 + dt.timedelta(seconds=seconds)
    body = {"event_id": event_id or f"{session}-{seconds}", "event_type": etype,
            "customer_id": "c1", "session_id": session, "timestamp": ts.isoformat(),
            "user_agent": "ua", "ip_address": "10.0.0.1", **extra}
    return json.dumps(body)


def messages(spark, values, start_offset=0, arrival_s=0.0):
    rows = [("clickstream-events", 0, start_offset + i, T0 + dt.timedelta(seconds=arrival_s + i), v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


# Made-up click messages for the tests: sessions a..e and some broken records.
EDGE_BATCHES = [
    [event("a", s) for s in (1, 2, 3, 4, 5)]                         # 5 events: normal
    + [event("b", s) for s in (31, 32, 33, 34, 35, 36)]              # 6 events: flagged
    + [event("c", 29.999999), event("c", 30)],                       # boundary: two windows
    [event("d", s) for s in (56, 57, 58, 59)] + [event("d", s) for s in (60, 61, 62, 63)]
    + [event("e", 100, "checkout", "dup"), event("e", 100, "checkout", "dup")]
    + [event("e", 99, "search", "x2"), event("e", 99, "add_to_cart", "x1")]
    + ['{oops', '{"event_type": "search", "timestamp": "2025-11-01T00:00:00+00:00"}',
       '{"session_id": "z", "timestamp": "2025-11-01T00:00:00+00:00"}', "", "ping", "[]"],
]


def write_batches(spark, folder, batches):
    offset = 0
    for values in batches:
        messages(spark, values, offset, offset).write.mode("append").parquet(folder)
        offset += len(values)


@pytest.fixture()
def edge_job(spark):
    root = new_run_dir(spark, "edge")
    incoming = f"{root}/incoming"
    job = streams.sessionizer_in(spark, root)
    for i, batch in enumerate(EDGE_BATCHES):
        write_batches(spark, incoming, [batch]) if i == 0 else \
            messages(spark, batch, 100, 100).write.mode("append").parquet(incoming)
        job.run_available(read_message_files(spark, incoming))   # stop, then restart
    job.flush(read_message_files(spark, incoming))
    return job, incoming


def test_edge_cases(spark, edge_job):
    job, _ = edge_job
    got = {(r.session_id, r.window_start.second + 60 * r.window_start.minute): r
           for r in job.summaries().collect()}
    assert got[("a", 0)].event_count == 5 and got[("a", 0)].status == "normal"
    assert got[("b", 30)].event_count == 6 and got[("b", 30)].status == "SUSPICIOUS (bot-like)"
    assert got[("c", 0)].event_count == 1 and got[("c", 30)].event_count == 1
    assert got[("d", 30)].event_count == 4 and got[("d", 60)].event_count == 4
    assert got[("d", 30)].status == got[("d", 60)].status == "normal"
    assert got[("e", 90)].event_count == 4
    assert got[("e", 90)].event_types == ["add_to_cart", "search", "checkout", "checkout"]
    assert len(got) == 7
    reasons = sorted(r.reason for r in job.rejects().collect())
    assert reasons == ["malformed"] * 4 + ["missing_event_type", "missing_session_id"]


def test_stream_equals_batch_on_edge_cases(spark, edge_job):
    job, incoming = edge_job
    batch = session_summary(valid_events(spark.read.parquet(incoming)))
    assert spark_rows(job.summaries()) == spark_rows(batch)


def test_strict_mode_stops_on_a_bad_message(spark):
    root = new_run_dir(spark, "strict")
    # made-up messages for the test: one event and one deliberately cut-off record
    messages(spark, [event("a", 1), "{oops"]).write.parquet(f"{root}/incoming")
    job = Sessionizer(spark, f"{root}/s", f"{root}/r", f"{root}/c", f"{root}/ctl",
                      delay="1 hour", strict=True)
    with pytest.raises(Exception):
        job.run_available(read_message_files(spark, f"{root}/incoming"))


def test_sessionizer_stream_matches_batch_sql(spark, sf_dir, duck):
    assert_same(streams.clickstream_sessionizer_stream(spark, sf_dir), duck,
                clickstream.SESSION_SUMMARY_SQL)


def test_session_records_match_batch_sql(spark, sf_dir, duck):
    records = streams.session_record_stream(spark, sf_dir)
    assert records.columns[0] == "value"
    assert_same(records.drop("value"), duck,
                f"SELECT session_id, event_count, event_types, status FROM ({clickstream.SESSION_SUMMARY_SQL})")


def test_session_records_survive_restarts(spark):
    root = new_run_dir(spark, "records")
    job = streams.sessionizer_in(spark, root, as_records=True)
    # made-up messages for the test: equal summaries in two windows, quotes and other odd letters
    batches = [[event("a", 1), event('é "日本"\n🎈', 2, "search")], [event("a", 31)], ["{oops"], [event("a", 61, "checkout")]]
    for k, batch in enumerate(batches):
        messages(spark, batch, 10 * k, 10 * k).write.mode("append").parquet(f"{root}/in")
        job.run_available(read_message_files(spark, f"{root}/in"))   # stop, then restart
    job.flush(read_message_files(spark, f"{root}/in"))
    got = sorted(job.records().collect())
    assert all(json.loads(r.value) == {k: v for k, v in r.asDict().items() if k != "value"} for r in got)
    assert sorted((r.session_id, r.event_count, *r.event_types) for r in got) == sorted(
        [("a", 1, "page_view"), ("a", 1, "page_view"), ("a", 1, "checkout"), ('é "日本"\n🎈', 1, "search")])
    assert all(set(json.loads(r.value)) == {"session_id", "event_count", "event_types", "status"} for r in got)
    assert job.rejects().count() == 1


def test_republish_equals_publish_and_keeps_event_shape(spark, sf_dir):
    streamed = spark_rows(streams.republish_click_stream(spark, sf_dir))[1]
    batch = spark_rows(clickstream.publish_click_events(spark, sf_dir))[1]
    assert [(p, o, json.loads(v)) for p, o, v in streamed] == \
        [(p, o, json.loads(v)) for p, o, v in batch]
    decoded = {(r.partition, r.offset): r for r in clickstream.decode_click_events(spark, sf_dir).collect()}
    for p, o, v in batch:
        body, src = json.loads(v), decoded[(p, o)]
        assert ("product_id" in body) == (src.event_type in {"page_view", "add_to_cart",
                                                             "remove_from_cart", "checkout"}
                                          and src.product_id is not None)
        assert ("search_query" in body) == (src.event_type == "search" and src.search_query is not None)
        assert ("quantity" in body) == (src.event_type in {"add_to_cart", "checkout"}
                                        and src.quantity is not None)
        assert body["timestamp"].endswith("+00:00") and len(body["timestamp"]) == 32
        assert dt.datetime.fromisoformat(body["timestamp"]) == \
            src.event_time.replace(tzinfo=dt.timezone.utc)
        if "search_query" in body:
            assert body["search_query"] == src.search_query


def test_encoded_summaries_parse_back(spark, sf_dir):
    enc = {(r.session_id, r.window_start): json.loads(r.value)
           for r in clickstream.encode_session_summaries(spark, sf_dir).collect()}
    for r in clickstream.session_summary(spark, sf_dir).collect():
        assert enc[(r.session_id, r.window_start)] == {
            "session_id": r.session_id, "event_count": r.event_count,
            "event_types": list(r.event_types), "status": r.status}


def test_late_rows_and_summaries_hold_every_event_once(spark):
    # made-up messages for the test, one batch each; the job is stopped and restarted after every one
    batches = [[event("a", s) for s in (1, 2)] + ["{oops"], [event("b", 100)], [event("a", 3), event("c", 95), event("a", 3)],
               [event("d", 1000)], [event("a", 999, "search"), event("b", 90), event("a", 29)], [event("e", 2000)]]
    root = new_run_dir(spark, "late")
    job = streams.sessionizer_in(spark, root, "10 seconds", kind=LateAwareSessionizer)
    for k, batch in enumerate(batches):
        messages(spark, batch, 10 * k, 10 * k).coalesce(1).write.mode("append").parquet(f"{root}/in")
        job.run_available(read_message_files(spark, f"{root}/in"))
    job.flush(read_message_files(spark, f"{root}/in"))
    events = valid_events(spark.read.parquet(f"{root}/in"))
    late = job.late()
    assert sorted((r.session_id, r.offset) for r in late.collect()) == [("a", 20), ("a", 22), ("a", 42), ("b", 41)]
    on_time = events.join(late.select("partition", "offset"), ["partition", "offset"], "left_anti")
    assert spark_rows(job.summaries()) == spark_rows(session_summary(on_time))
    assert job.rejects().count() == 1
    counts = {r.window_start.minute * 60 + r.window_start.second: tuple(r)[1:] for r in late_by_window(late).collect()}
    assert counts == {0: (3, 1, 12.0), 90: (1, 1, 41.0 - 120)}


def test_late_rows_come_with_either_state_store(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before, package = spark.conf.get(key), "org.apache.spark.sql.execution.streaming.state"
    spark.conf.set(key, f"{package}.HDFSBackedStateStoreProvider")   # Spark's default
    try:
        root = new_run_dir(spark, "late-default")
        job = streams.sessionizer_in(spark, root, "10 seconds", kind=LateAwareSessionizer)
        # made-up messages for the test; the last event comes twice, and its window is closed
        for k, batch in enumerate([[event("a", 1), event("b", 100)], [event("a", 3), event("b", 101)]]):
            messages(spark, batch + batch[:k], 10 * k, 10 * k).write.mode("append").parquet(f"{root}/in")
            job.run_available(read_message_files(spark, f"{root}/in"))
        assert sorted((r.session_id, r.offset) for r in job.late().collect()) == [("a", 10), ("a", 12)]
    finally:
        spark.conf.set(key, before)


def test_late_events_are_counted_after_every_delivery(spark):
    # made-up messages for the test: the second delivery has two late events, the third has one
    batches = [[event("a", 1), event("b", 100)], [event("a", 3), event("c", 4), event("b", 200)], [event("b", 102), event("d", 199)]]
    deliveries = (messages(spark, batch, 10 * k, 10 * k) for k, batch in enumerate(batches))
    found = streams.late_event_drops(spark, deliveries, "10 seconds").collect()
    assert {(r.window_start.minute * 60 + r.window_start.second, r.dropped_events, r.dropped_sessions) for r in found} == {
        (0, 2, 2), (90, 1, 1)}


def test_sessionizer_stream_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same(streams.clickstream_sessionizer_stream(spark, odd_dir), duck_odd,
                clickstream.SESSION_SUMMARY_SQL)


def test_republish_on_odd_rows(spark, odd_dir):
    streamed = spark_rows(streams.republish_click_stream(spark, odd_dir))[1]
    batch = spark_rows(clickstream.publish_click_events(spark, odd_dir))[1]
    assert [(p, o, json.loads(v)) for p, o, v in streamed] == \
        [(p, o, json.loads(v)) for p, o, v in batch]


def test_processing_time_windows_count_every_event_once(spark, data_small):
    from pyspark.sql import functions as F

    out = streams.sessionizer_processing_time(spark, data_small)
    got = {r.session_id: r.n for r in out.groupBy("session_id").agg(F.sum("event_count").alias("n")).collect()}
    from shoplake.sources.landing import read_click_messages
    expected = {r.session_id: r.n for r in valid_events(read_click_messages(spark, data_small))
                .groupBy("session_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == expected
    assert set(r.status for r in out.collect()) <= {"normal", "SUSPICIOUS (bot-like)"}


def test_sinks_without_rows_can_be_read(spark):
    # made-up messages for the tests: none at all, only good ones, only a broken one
    for name, values in {"none": [], "good": [event("a", 1)], "bad": ["{oops"]}.items():
        root = new_run_dir(spark, f"sinks-{name}")
        messages(spark, values).write.parquet(f"{root}/in")
        job = streams.sessionizer_in(spark, root)
        job.run_available(read_message_files(spark, f"{root}/in"))
        job.flush(read_message_files(spark, f"{root}/in"))
        assert [r.session_id for r in job.summaries().collect()] == (["a"] if name == "good" else [])
        assert job.rejects().count() == (name == "bad")


def test_topic_stored_as_a_folder_of_files_is_streamed_whole(spark):
    root = new_run_dir(spark, "topic-folder")
    # made-up messages for the test
    messages(spark, [event("a", 1), event("a", 2), event("b", 40)]).repartition(3).write.parquet(f"{root}/click_messages.parquet")
    assert streams.republish_click_stream(spark, root).count() == 3
    summaries = streams.sessionizer_processing_time(spark, root, timeout_s=90).collect()
    assert sum(r.event_count for r in summaries) == 3


def test_processing_time_job_ends_on_an_empty_topic(spark):
    root = new_run_dir(spark, "empty-topic")
    messages(spark, []).write.parquet(f"{root}/click_messages.parquet")
    assert streams.sessionizer_processing_time(spark, root, timeout_s=60).collect() == []


def test_republisher_rejects_equal_batch_rejects(spark, sf_dir):
    from shoplake.streaming.republish import Republisher

    root = new_run_dir(spark, "republish-rejects")
    job = Republisher(spark, f"{root}/out", f"{root}/rejects", f"{root}/checkpoints")
    job.run_available(streams.replayed_topic(spark, sf_dir))
    job.run_available(streams.replayed_topic(spark, sf_dir))   # a restart adds nothing
    assert spark_rows(job.rejects()) == spark_rows(clickstream.click_rejects(spark, sf_dir))
    assert job.published().count() == clickstream.decode_click_events(spark, sf_dir).count()
