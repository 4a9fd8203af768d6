"""Streaming inputs: the payment and alert topics.

In production the topics are read with Spark's Kafka source; offsets live in
the query checkpoint, so a restart resumes where it stopped. The same jobs
also read a folder that a connector lands topic messages into (Parquet files
with the message columns), which is how they run without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.sources.frames import FRAME_SCHEMA

ALERT_MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])


def kafka_topic(spark: SparkSession, servers: str, topic: str,
                starting_offsets: str = "latest", **options: str) -> DataFrame:
    """A topic as a stream of raw messages (needs the Spark Kafka connector)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def kafka_frames(spark: SparkSession, servers: str, topic: str = "card-payments",
                 starting_offsets: str = "latest", **options: str) -> DataFrame:
    """The payment topic with the frame columns the decoders expect."""
    raw = kafka_topic(spark, servers, topic, starting_offsets, **options)
    return raw.select(F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
                      "topic", F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("broker_ts"))


def kafka_alert_messages(spark: SparkSession, servers: str, topic: str = "risk-alerts",
                         starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """The alert topic as (msg_key, payload, partition, offset, received_at)."""
    raw = kafka_topic(spark, servers, topic, starting_offsets, **options)
    return raw.select(F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("payload"),
                      F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("received_at"))


def landed_messages(spark: SparkSession, folder: str, schema: T.StructType,
                    files_per_trigger: int | None = 1) -> DataFrame:
    """Message files landed in ``folder``, read as a stream in file arrival order."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def landed_frames(spark: SparkSession, folder: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Payment messages landed in a folder, as a stream."""
    return landed_messages(spark, folder, FRAME_SCHEMA, files_per_trigger)


def landed_alert_messages(spark: SparkSession, folder: str,
                          files_per_trigger: int | None = 1) -> DataFrame:
    """Alert messages landed in a folder, as a stream."""
    return landed_messages(spark, folder, ALERT_MESSAGE_SCHEMA, files_per_trigger)
