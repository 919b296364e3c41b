"""Streaming jobs run over the ``click_messages`` table replayed as a topic.

Each job streams the table's file from its start (as a consumer reads a
topic from the earliest offset), runs until the input is consumed, and
returns what its sink holds, read back as a batch DataFrame.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.clickstream import valid_events
from shoplake.session import new_run_dir
from shoplake.sources.landing import CLICK_MESSAGES, read_click_messages
from shoplake.sources.stream import read_message_files
from shoplake.streaming.late_rows import LateAwareSessionizer, late_by_window
from shoplake.streaming.republish import Republisher
from shoplake.streaming.sessionizer import ProcessingTimeSessionizer, Sessionizer

REPLAY_DELAY = "15 days"


def replayed_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_message_files(spark, tables_dir, f"{CLICK_MESSAGES}.parquet")


def sessionizer_in(spark: SparkSession, root: str, delay: str = REPLAY_DELAY,
                   kind: type[Sessionizer] = Sessionizer, **settings) -> Sessionizer:
    return kind(spark, f"{root}/summaries", f"{root}/rejects", f"{root}/checkpoints",
                f"{root}/control", delay=delay, **settings)


def clickstream_sessionizer_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming sessionizer over the whole topic, then an end-of-input flush."""
    job = sessionizer_in(spark, new_run_dir(spark, "sessionizer"))
    topic = replayed_topic(spark, tables_dir)
    job.run_available(topic)
    job.flush(topic)
    return job.summaries()


def session_record_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same job with a sink of JSON records, one a line and without the window; the records read back."""
    job = sessionizer_in(spark, new_run_dir(spark, "records"), as_records=True)
    topic = replayed_topic(spark, tables_dir)
    job.run_available(topic)
    job.flush(topic)
    return job.records()


def late_event_drops(spark: SparkSession, deliveries: Iterable[DataFrame], delay: str = "1 minute") -> DataFrame:
    """Valid events that come after their window was closed, counted by window.

    The stream takes in one delivery of messages at a time, and closes what it can before the next.
    """
    root = new_run_dir(spark, "late")
    job = sessionizer_in(spark, root, delay, kind=LateAwareSessionizer)
    for messages in deliveries:
        messages.write.mode("append").parquet(f"{root}/incoming")
        job.run_available(read_message_files(spark, f"{root}/incoming"), with_rejects=False)
    job.run_available(read_message_files(spark, f"{root}/incoming"))   # the rejects of all deliveries
    return late_by_window(job.late())


def republish_click_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable message re-encoded to the output folder, exactly once."""
    root = new_run_dir(spark, "republish")
    job = Republisher(spark, f"{root}/published", f"{root}/rejects", f"{root}/checkpoints")
    job.run_available(replayed_topic(spark, tables_dir))
    return job.published()


def sessionizer_processing_time(spark: SparkSession, tables_dir: str,
                                timeout_s: float | None = None) -> DataFrame:
    """Wall-clock windows: runs until every valid event sits in a closed window.

    A given ``timeout_s`` raises ``TimeoutError`` rather than returning part of the events.
    """
    root = new_run_dir(spark, "proctime")
    job = ProcessingTimeSessionizer(spark, f"{root}/summaries", f"{root}/checkpoints")
    expected = valid_events(read_click_messages(spark, tables_dir)).count()
    query = job.start(replayed_topic(spark, tables_dir))
    began = time.monotonic()
    try:
        while (closed := job.summaries().agg(F.sum("event_count")).first()[0] or 0) < expected:
            if query.exception() is not None:
                raise query.exception()
            if timeout_s is not None and time.monotonic() - began > timeout_s:
                raise TimeoutError(f"{closed} of {expected} events are in closed windows after {timeout_s} s")
            time.sleep(2)
    finally:
        query.stop()
    return job.summaries()
