"""Clickstream session operators: window summaries, bot flags, gap sessions.

All are plain grouped aggregations, so the same functions serve batch frames
and streaming frames. Grouping keys include the window, so one hot session
(a crawler) spreads over as many groups as it has active windows, and every
aggregate below combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.contracts import BOT_THRESHOLD, SUSPICIOUS, WINDOW
from shoplake.functions.flags import bot_status

EVENT_TIME_ORDER = ("event_time", "event_id")
ARRIVAL_ORDER = ("arrival", "partition", "offset")


def session_counts(events: DataFrame, time_col: str = "event_time", size: str = WINDOW,
                   threshold: int = BOT_THRESHOLD) -> DataFrame:
    """Events per session and tumbling window, with the bot flag.

    State per group is one counter, so a hot session costs no more than a
    quiet one. ``count(event_type)`` rather than ``count(*)`` lets callers
    mix in heartbeat rows (null type) that advance time without counting.
    """
    return (events
            .groupBy("session_id", F.window(time_col, size).alias("w"))
            .agg(F.count("event_type").alias("event_count"))
            .where(F.col("event_count") > 0)
            .select("session_id", F.col("w.start").alias("window_start"), "event_count",
                    bot_status(F.col("event_count"), threshold).alias("status")))


def session_summary(events: DataFrame, time_col: str = "event_time", size: str = WINDOW,
                    threshold: int = BOT_THRESHOLD,
                    order_by: Sequence[str] = EVENT_TIME_ORDER, details: Sequence[str] = ()) -> DataFrame:
    """One row per session and tumbling window: count, ordered types, flag.

    The types are collected with their ordering fields as structs, sorted
    inside the group and projected back to the type, so the order does not
    depend on how rows reach the aggregate. Windows are epoch-aligned and
    half-open; nothing carries across windows. ``details`` names columns to keep of every
    event; they come as an array of structs, ``events``.
    """
    keyed = F.struct(*[F.col(c) for c in order_by], F.col("event_type").alias("_type"),
                     *[F.col(c) for c in details if c not in order_by])
    kept = [F.transform("_keyed", lambda x: F.struct(*[x[c].alias(c) for c in details])).alias("events")] if details else []
    return (events
            .groupBy("session_id", F.window(time_col, size).alias("w"))
            .agg(F.count("event_type").alias("event_count"),
                 F.collect_list(F.when(F.col("event_type").isNotNull(), keyed)).alias("_keyed"))
            .where(F.col("event_count") > 0)
            .select("session_id", F.col("w.start").alias("window_start"), "event_count",
                    F.transform(F.sort_array("_keyed"), lambda x: x["_type"]).alias("event_types"),
                    bot_status(F.col("event_count"), threshold).alias("status"), *kept))


def bot_sessions(counts: DataFrame) -> DataFrame:
    """Sessions flagged in at least one window, with how often and how heavily.

    Flagged windows hold more events than any unflagged one, so the largest
    count of a flagged session is the largest of its flagged windows.
    """
    return (counts.where(F.col("status") == SUSPICIOUS)
            .groupBy("session_id")
            .agg(F.count("*").alias("flagged_windows"),
                 F.sum("event_count").alias("flagged_events"),
                 F.min("window_start").alias("first_flagged"),
                 F.max("event_count").alias("max_event_count")))


def gap_sessions(events: DataFrame, gap: str = "30 minutes", time_col: str = "event_time",
                 bucket_s: int = 60) -> DataFrame:
    """Split each session id's events wherever activity pauses for ``gap`` or more.

    Spark's session windows merge overlapping [t, t + gap) intervals, which
    is exactly this rule, but in batch they bring all of a session id's
    events to one task. So events are first counted per session and
    ``bucket_s``-second bucket, which combines before the shuffle; a bucket
    is never longer than the gap, so its events belong together. Then each
    bucket, as the interval [first event, last event + gap), is merged with
    its neighbours by a session window with a per-row gap.
    """
    t = F.col(time_col)
    step = F.expr(f"INTERVAL '{gap}'")

    def window_len(first, last):
        # Spark merges windows that touch, and a pause of exactly ``gap`` must
        # split, so windows stop one microsecond short of last + gap.
        us = F.unix_micros(last + step) - F.unix_micros(first) - F.lit(1)
        return F.concat(us.cast("string"), F.lit(" microseconds"))

    bucket_us = F.least(F.lit(bucket_s * 1_000_000), F.unix_micros(F.timestamp_micros(F.lit(0)) + step))
    pieces = (events
              .groupBy("session_id", F.floor(F.unix_micros(t) / bucket_us).alias("_bucket"))
              .agg(F.count(F.lit(1)).alias("_n"), F.min(t).alias("_first"), F.max(t).alias("_last")))
    merged = (pieces
              .groupBy("session_id", F.session_window(
                  F.col("_first"), window_len(F.col("_first"), F.col("_last"))).alias("s"))
              .agg(F.sum("_n").alias("event_count")))
    return merged.select("session_id", F.col("s.start").alias("session_start"),
                         (F.col("s.end") + F.expr("INTERVAL '1 microsecond'")).alias("session_end"),
                         "event_count")


def active_sessions(events: DataFrame, size: str = WINDOW, lg_config_k: int = 12,
                    time_col: str = "event_time") -> DataFrame:
    """Estimated distinct sessions per tumbling window (HLL sketch, ~1.6% error).

    Sketches are small, mergeable and exact for small windows, so the state
    per window stays bounded however many sessions are active.
    """
    return (events
            .groupBy(F.window(time_col, size).alias("w"))
            .agg(F.hll_sketch_agg("session_id", lg_config_k).alias("_sketch"))
            .select(F.col("w.start").alias("window_start"),
                    F.hll_sketch_estimate("_sketch").cast("double").alias("active_sessions")))

