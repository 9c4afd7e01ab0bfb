"""The collector as a stream over landed feed files.

Landed files are read whole, so a file is never split across micro-batches,
and the file source never reads a path it has already listed.  A file that
lands twice under the same name repeats every line; the lines that pass are
deduplicated per (file_name, line_no).  That state does not expire, since a
file may land again, or for the first time, at any later time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonality.operators import ingest as I
from tonality.plans.collector import raw_publish
from tonality.session import stream_path

FEED_LINES_SCHEMA = "file_name string, line_no int, received_at timestamp, value string"


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream raw JSON-lines files: one row per line with file name, 1-based
    line number and landing time.  Lines split on LF; a trailing CR stays."""
    files = spark.readStream.format("text").option("wholetext", "true").load(path)
    pieces = F.split(F.col("value"), "\n", -1)
    # The empty piece after a final line feed is not a line.
    lines_of = F.when(F.element_at(pieces, -1) == F.lit(""), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    lines = files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.posexplode(lines_of).alias("pos", "value"),
    )
    return lines.select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "received_at", "value"
    )


def read_feed_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream Parquet files that already hold one row per feed line."""
    return (
        spark.readStream.schema(FEED_LINES_SCHEMA)
        .parquet(stream_path(spark, path))
    )


def start_ingest(
    lines: DataFrame,
    terms,
    checkpoint: str,
    out_path: str,
    topic: str = "stream.posts",
    interval_seconds: float = 2,
    available_now: bool = False,
    brokers: str | None = None,
    acks: str = "1",
    preview_path: str | None = None,
) -> StreamingQuery:
    """Publish matching statuses of newly landed lines.

    With ``brokers`` each micro-batch goes to Kafka with the chosen
    acknowledgement level; otherwise to ``out_path``, partitioned by batch id
    so a re-run batch replaces its own records.  With ``preview_path`` a
    preview of every passing line goes to that log folder, in full.
    """
    passing = I.passing_lines(lines, terms)

    def each(batch: DataFrame, batch_id: int) -> None:
        if preview_path:
            (
                I.feed_preview(batch)
                .withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(preview_path)
            )
        if brokers:
            raw_publish(batch, topic, brokers=brokers, acks=acks)
            return
        (
            I.publish_records(batch, topic)
            .withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out_path)
        )

    writer = passing.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    return writer.start()
