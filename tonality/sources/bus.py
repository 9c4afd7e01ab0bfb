"""Message-bus records.

A bus record has Kafka's columns: ``key`` and ``value`` as bytes, plus
``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestamp_type``.
In production the records come from Kafka (``kafka_options`` builds the
reader options); offline they are Parquet files with the same columns, read
as a batch or as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonality.functions.json import decode_utf8
from tonality.session import stream_path

DEFAULT_TOPICS = "stream.posts,stream.posts.replay"

BUS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def parse_topics(topics: str) -> list[str]:
    """Split on commas, no trimming, duplicates ignored, order kept."""
    seen: list[str] = []
    for t in topics.split(","):
        if t not in seen:
            seen.append(t)
    return seen


def topic_source(records: DataFrame, topics: str = DEFAULT_TOPICS) -> DataFrame:
    """Records of the chosen topics with their coordinates; payload as bytes."""
    return records.where(F.col("topic").isin(*parse_topics(topics))).select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )


def message_value(records: DataFrame) -> DataFrame:
    """Drop the key and keep the payload as UTF-8 text."""
    return records.select(
        "topic", "partition", "offset", decode_utf8(F.col("value")).alias("payload")
    )


def kafka_options(brokers: str, topics: str = DEFAULT_TOPICS, starting: str = "earliest") -> dict:
    """Reader options for Spark's Kafka source.

    Batch runs start from the earliest offset; a stream resumes from its
    checkpoint and uses ``starting`` only on its first run.
    """
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(parse_topics(topics)),
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }


def read_kafka(spark: SparkSession, brokers: str, topics: str = DEFAULT_TOPICS) -> DataFrame:
    """Batch read of a Kafka topic set (needs the Kafka connector)."""
    return spark.read.format("kafka").options(**kafka_options(brokers, topics)).load()


def read_kafka_stream(
    spark: SparkSession, brokers: str, topics: str = DEFAULT_TOPICS, starting: str = "latest"
) -> DataFrame:
    """Stream of a Kafka topic set (needs the Kafka connector)."""
    return spark.readStream.format("kafka").options(**kafka_options(brokers, topics, starting)).load()


def read_bus_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed Parquet files that carry the bus columns."""
    reader = spark.readStream.schema(BUS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))
