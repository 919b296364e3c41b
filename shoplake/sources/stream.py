"""Streaming sources and sinks for the click topic.

Live, the topic is read from Kafka; offline (tests, replays) the same
records sit in Parquet files with the columns a Kafka consumer sees:
``topic, partition, offset, timestamp, value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC = "clickstream-events"
MESSAGE_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value string"


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC,
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None
               ) -> DataFrame:
    """The click topic from Kafka, earliest offset first, values as text."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        "topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))


def read_message_files(spark: SparkSession, folder: str, table: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records stored as Parquet files under ``folder``, as a stream.

    New files are picked up as they land; ``table`` names one table in the folder, which may be
    a single file or a folder of files.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark streams from a folder or a pattern, but not from a plain file's path.
    return reader.parquet(f"{folder.rstrip('/')}/{{{table}}}" if table else folder)


def read_sink(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """What a started query's file sink holds so far; no rows before its first output.

    The schema is declared, as a sink without files has none to infer.
    """
    return spark.read.schema(schema).parquet(folder)


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Publish a stream of ``value`` texts (UTF-8, no message key) to a topic."""
    return (messages.select(F.col("value").cast("string").alias("value")).writeStream
            .format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())


def write_messages(messages: DataFrame, folder: str) -> None:
    """Write a batch of ``value`` texts to a new folder, one UTF-8 message a line."""
    messages.select("value").write.text(folder)
