"""The collector job: feed lines -> statuses -> tracked terms -> bus.

Passing lines are published unchanged to one bus topic with no key.  With
brokers given, the records go to Kafka with the chosen acknowledgement
level; offline they go to a Parquet folder partitioned by topic, with the
same columns a Kafka reader would return.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tonality.operators import ingest as I


#: Columns of the records in an offline bus folder.
PUBLISHED = "key binary, value binary, file_name string, line_no int, topic string"


def kafka_writer_options(brokers: str, acks: str = "1") -> dict:
    return {"kafka.bootstrap.servers": brokers, "kafka.acks": str(acks)}


def raw_publish(
    passing: DataFrame,
    topic: str = "stream.posts",
    brokers: str | None = None,
    folder: str | None = None,
    acks: str = "1",
) -> DataFrame:
    """Publish passing lines; returns the records as written."""
    records = I.publish_records(passing, topic)
    if brokers:
        (
            records.select("topic", "key", "value")
            .write.format("kafka")
            .options(**kafka_writer_options(brokers, acks))
            .save()
        )
    elif folder:
        records.write.mode("append").partitionBy("topic").parquet(folder)
    else:
        raise ValueError("name brokers or a folder to publish to")
    return records


def run_ingest(
    lines: DataFrame,
    terms,
    topic: str = "stream.posts",
    brokers: str | None = None,
    folder: str | None = None,
    acks: str = "1",
    preview_path: str | None = None,
) -> DataFrame:
    """One collector run.  The passing lines are computed once and fed to
    the publisher and, with ``preview_path``, to a log folder that gets a
    preview of every line in full."""
    passing = I.passing_lines(lines, terms).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if preview_path:
            I.feed_preview(passing).write.mode("append").parquet(preview_path)
        raw_publish(passing, topic, brokers, folder, acks)
    finally:
        passing.unpersist()
    return passing
