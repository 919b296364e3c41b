"""A sessionizer that reports late events instead of dropping them.

Spark's windowed aggregation drops an event silently once its window has been closed. Here the
sink of the summaries also holds every event that came, and each summary names the events that it
counts. An event of a closed window that no summary counts came late. Both kinds of rows are
committed together, so every valid message is found in just one place, also after a restart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators.sessions import session_summary
from shoplake.sources.stream import read_sink
from shoplake.streaming.sessionizer import SUMMARY_SCHEMA, Sessionizer

SUMMARY, EVENT = "summary", "event"
COUNTED_SCHEMA = "partition int, offset bigint, arrival timestamp, event_type string, event_time timestamp"
COUNTED = [field.split()[0] for field in COUNTED_SCHEMA.split(", ")]
SINK_SCHEMA = f"kind string, {SUMMARY_SCHEMA}, events array<struct<{COUNTED_SCHEMA.replace(' ', ': ').replace(',: ', ', ')}>>, {COUNTED_SCHEMA}"


@dataclass
class LateAwareSessionizer(Sessionizer):
    """As :class:`Sessionizer`, with a third output: the valid events that came after their window was closed.

    Spark's own aggregation decides which events are late. The sink holds every event twice,
    so use the plain sessionizer where late events do not matter.
    """

    def start_summaries(self, events: DataFrame, launch) -> StreamingQuery:
        summaries = session_summary(events.withWatermark("event_time", self.delay), size=self.size,
                                    threshold=self.threshold, details=COUNTED)
        rows = summaries.withColumn("kind", F.lit(SUMMARY)).unionByName(
            events.select(F.lit(EVENT).alias("kind"), "session_id", *COUNTED), allowMissingColumns=True)
        return launch(rows, self.summaries_dir, "summaries", by=["kind"])

    def _rows(self, kind: str) -> DataFrame:
        return read_sink(self.spark, self.summaries_dir, SINK_SCHEMA).where(F.col("kind") == kind)

    def summaries(self) -> DataFrame:
        return self._rows(SUMMARY).select("session_id", "window_start", "event_count", "event_types", "status")

    def late(self) -> DataFrame:
        """Every late event, with the message that it came in and the window that it missed.

        Windows that the watermark has not passed are still open, and their events are not late.
        Read this between runs: a running query writes a summary one batch after its window's last event.
        """
        came = self._rows(EVENT)   # with the heartbeats, which move the watermark too
        watermark = came.agg((F.max("event_time") - F.expr(f"INTERVAL '{self.delay}'")).alias("watermark"))
        window = F.window("event_time", self.size)
        closed = (came.where(F.col("session_id").isNotNull()).withColumn("w", window).crossJoin(F.broadcast(watermark))
                  .where(F.col("w.end") <= F.col("watermark"))
                  .select("session_id", F.col("w.start").alias("window_start"), *COUNTED))
        counted = self._rows(SUMMARY).select("session_id", "window_start", F.inline("events"))
        return closed.exceptAll(counted).select("partition", "offset", "arrival", "session_id", "event_type", "event_time",
                                                "window_start")


def late_by_window(late: DataFrame, size_s: int = 30) -> DataFrame:
    """Late events per missed window: how many, of how many sessions, and how long after its end the last one came."""
    after = F.unix_micros("arrival") / F.lit(1e6) - F.unix_micros("window_start") / F.lit(1e6) - size_s
    return late.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("dropped_events"), F.count_distinct("session_id").alias("dropped_sessions"),
        F.max(after).alias("max_lateness_s"))
