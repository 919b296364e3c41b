"""The streaming sessionizer: topic -> decoded events -> per-session window summaries.

Summaries are grouped by session and 30-second event-time window; a
watermark closes windows, and each closed window is appended once to a
Parquet file sink (exactly-once through the sink's log and the checkpoint).
Messages that cannot be decoded go to a separate rejects sink, so one bad
message never stops the job (``strict=True`` stops it instead).

Input that ends leaves its last windows open until the watermark passes
them. :meth:`Sessionizer.flush` writes one heartbeat record far in the
future into the control folder; it carries no session or event type, so it
counts nowhere, but it moves the watermark past every open window.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.contracts import BOT_THRESHOLD, WINDOW
from shoplake.functions.events import EVENT_COLUMNS, decode_messages, encode_summary
from shoplake.operators import sessions
from shoplake.sources.stream import read_sink

CONTROL_SCHEMA = "event_time timestamp"
SUMMARY_SCHEMA = ("session_id string, window_start timestamp, event_count bigint, "
                  "event_types array<string>, status string")
RECORD_SCHEMA = "session_id string, event_count bigint, event_types array<string>, status string"
REJECT_SCHEMA = "partition int, offset bigint, value string, reason string"
_FAR_FUTURE = dt.datetime(9000, 1, 1)


def decoded_stream(messages: DataFrame) -> DataFrame:
    return decode_messages(messages.withColumnRenamed("timestamp", "arrival"))


def event_stream(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Valid events of a message stream; with ``strict`` a bad message fails the batch."""
    decoded = decoded_stream(messages)
    if strict:
        failure = F.when(F.col("reason").isNotNull(), F.raise_error(
            F.concat(F.lit("undecodable message: "), F.col("reason"))))
        decoded = decoded.where(failure.isNull())
    return decoded.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def reject_stream(messages: DataFrame) -> DataFrame:
    return (decoded_stream(messages).where(F.col("reason").isNotNull())
            .select("partition", "offset", "value", "reason"))


def with_heartbeats(events: DataFrame, control: DataFrame | None) -> DataFrame:
    """Union heartbeat rows (time only) into an event stream."""
    if control is None:
        return events
    beats = control.select(*[F.lit(None).cast(t).alias(c) for c, t in events.dtypes
                             if c != "event_time"], "event_time")
    return events.unionByName(beats.select(*events.columns))


def summary_stream(events: DataFrame, delay: str, size: str = WINDOW,
                   threshold: int = BOT_THRESHOLD, order_by=sessions.EVENT_TIME_ORDER) -> DataFrame:
    """Per-session window summaries of an event stream, closed by a watermark."""
    return sessions.session_summary(events.withWatermark("event_time", delay),
                                    size=size, threshold=threshold, order_by=order_by)


@dataclass
class Sessionizer:
    """One sessionizer deployment: where it reads control records, writes
    summaries and rejects, and keeps its checkpoints."""

    spark: SparkSession
    summaries_dir: str
    rejects_dir: str
    checkpoint_dir: str
    control_dir: str
    delay: str = "10 minutes"
    size: str = WINDOW
    threshold: int = BOT_THRESHOLD
    strict: bool = False
    as_records: bool = False   # write each summary as a line of JSON, not as a Parquet row

    def control(self) -> DataFrame:
        return self.spark.readStream.schema(CONTROL_SCHEMA).parquet(self.control_dir)

    def start(self, messages: DataFrame, available_now: bool = True,
              processing_time: str | None = None,
              with_rejects: bool = True) -> list[StreamingQuery]:
        """Start the summary query and (unless told not to) the rejects query."""
        self._ensure_control()

        def launch(df, path, name, kind="parquet", by=()):
            w = (df.writeStream.format(kind).outputMode("append").partitionBy(*by)
                 .option("path", path).option("checkpointLocation", f"{self.checkpoint_dir}/{name}"))
            w = w.trigger(availableNow=True) if available_now else \
                w.trigger(processingTime=processing_time or "5 seconds")
            return w.start()
        events = with_heartbeats(event_stream(messages, self.strict), self.control())
        queries = [self.start_summaries(events, launch)]
        if with_rejects:
            queries.append(launch(reject_stream(messages), self.rejects_dir, "rejects"))
        return queries

    def start_summaries(self, events: DataFrame, launch) -> StreamingQuery:
        summaries = summary_stream(events, self.delay, self.size, self.threshold)
        if self.as_records:
            return launch(summaries.select(encode_summary().alias("value")), self.summaries_dir, "summaries", "text")
        return launch(summaries, self.summaries_dir, "summaries")

    def run_available(self, messages: DataFrame, with_rejects: bool = True) -> None:
        """Process everything available now, then stop (resumable from the checkpoint)."""
        for q in self.start(messages, available_now=True, with_rejects=with_rejects):
            q.awaitTermination()

    def _ensure_control(self) -> None:
        # an empty control file gives the control stream its schema and folder
        self.spark.createDataFrame([], CONTROL_SCHEMA).write.mode("append").parquet(self.control_dir)

    def flush(self, messages: DataFrame) -> None:
        """End of input: process what is waiting, emit every open window, then stop.

        After a flush the watermark is in the far future, so this
        checkpoint accepts no further events; a new input starts afresh.
        Rejects need no flush: they are written as their batches run.
        """
        self.run_available(messages, with_rejects=False)
        self.spark.createDataFrame([(_FAR_FUTURE,)], CONTROL_SCHEMA) \
            .write.mode("append").parquet(self.control_dir)
        self.run_available(messages, with_rejects=False)

    def summaries(self) -> DataFrame:
        return read_sink(self.spark, self.summaries_dir, SUMMARY_SCHEMA)

    def records(self) -> DataFrame:
        """The JSON records of a job that writes them: ``value`` as written, and its four fields."""
        lines = self.spark.read.schema("value string").text(self.summaries_dir)
        return lines.select("value", F.inline(F.array(F.from_json("value", RECORD_SCHEMA))))

    def rejects(self) -> DataFrame:
        return read_sink(self.spark, self.rejects_dir, REJECT_SCHEMA)


@dataclass
class ProcessingTimeSessionizer:
    """Summaries per 30-second wall-clock window, assigned when a message is processed.

    Each micro-batch stamps its rows with the batch time. A rate source adds
    one heartbeat row per second (no session, no type), so the watermark
    keeps moving and windows close on the clock even when the topic is idle.
    Keep the trigger interval well below the window length. Event types are
    listed in arrival order. A replayed backlog lands in the current window.
    """

    spark: SparkSession
    summaries_dir: str
    checkpoint_dir: str
    size: str = WINDOW
    threshold: int = BOT_THRESHOLD
    trigger: str = "2 seconds"

    def start(self, messages: DataFrame) -> StreamingQuery:
        events = event_stream(messages).withColumn("processed_at", F.current_timestamp())
        beats = (self.spark.readStream.format("rate").option("rowsPerSecond", "1").load()
                 .select(*[F.lit(None).cast(t).alias(c) for c, t in events.dtypes
                           if c != "processed_at"], F.current_timestamp().alias("processed_at")))
        stamped = events.unionByName(beats).withWatermark("processed_at", "0 seconds")
        summaries = sessions.session_summary(stamped, time_col="processed_at", size=self.size,
                                             threshold=self.threshold,
                                             order_by=sessions.ARRIVAL_ORDER)
        return (summaries.writeStream.format("parquet").outputMode("append")
                .option("path", self.summaries_dir)
                .option("checkpointLocation", self.checkpoint_dir)
                .trigger(processingTime=self.trigger).start())

    def summaries(self) -> DataFrame:
        return read_sink(self.spark, self.summaries_dir, SUMMARY_SCHEMA)
