"""An archive of every bus record by day, written as a stream.

Records are kept as received: nothing is parsed, filtered or merged.  Spark's
file sink logs which files belong to which batch, so a batch that is repeated
after a failure or restart shows up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonality.operators.bus_reports import utc_day

ARCHIVED = ("topic", "partition", "offset", "timestamp", "key", "value")
#: Long batches make large files.
INTERVAL_SECONDS = 300


def start_archive(
    source: DataFrame,
    checkpoint: str,
    path: str,
    interval_seconds: float = INTERVAL_SECONDS,
    available_now: bool = False,
) -> StreamingQuery:
    """Archive a stream of bus records in folders ``day=...`` of ``path``.

    The day is that of the record's own timestamp in UTC, however late it
    arrives.  For a broker, read the stream from the earliest offset
    (``read_kafka_stream(..., starting="earliest")``); later runs go on from
    the checkpoint.
    """
    days = source.select(utc_day(F.col("timestamp")).alias("day"), *ARCHIVED)
    writer = (
        days.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("day")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{interval_seconds} seconds")
    return writer.start()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived records, which the analyzer reads like the bus itself.

    A broker gives each offset once; a landed copy of the bus may hold a record
    in two files, of which one is kept.
    """
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, day date"
    records = spark.read.schema(schema).parquet(path)
    return records.select("day", *ARCHIVED).dropDuplicates(["topic", "partition", "offset"])
