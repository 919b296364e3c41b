"""Streaming re-publication: every decodable click message, re-encoded in the
event shape, written once to an output folder (or topic); rejects go to a
side output. The file sinks and checkpoints make stops and restarts neither
lose nor repeat a message."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.events import encode_event
from shoplake.sources.stream import read_sink
from shoplake.streaming.sessionizer import REJECT_SCHEMA, event_stream, reject_stream

MESSAGE_SCHEMA = "partition int, offset bigint, value string"


def encoded_stream(messages: DataFrame) -> DataFrame:
    return event_stream(messages).select("partition", "offset", encode_event().alias("value"))


@dataclass
class Republisher:
    spark: SparkSession
    output_dir: str
    rejects_dir: str
    checkpoint_dir: str

    def start(self, messages: DataFrame, available_now: bool = True) -> list[StreamingQuery]:
        def launch(df, path, name):
            w = (df.writeStream.format("parquet").outputMode("append").option("path", path)
                 .option("checkpointLocation", f"{self.checkpoint_dir}/{name}"))
            w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
            return w.start()
        return [launch(encoded_stream(messages), self.output_dir, "published"),
                launch(reject_stream(messages), self.rejects_dir, "rejects")]

    def run_available(self, messages: DataFrame) -> None:
        for q in self.start(messages):
            q.awaitTermination()

    def published(self) -> DataFrame:
        return read_sink(self.spark, self.output_dir, MESSAGE_SCHEMA)

    def rejects(self) -> DataFrame:
        return read_sink(self.spark, self.rejects_dir, REJECT_SCHEMA)
