"""Joining one-sided scores that arrive as two streams.

Scores of one message batch meet when they are equal in id, text and keywords
and their messages lie in the same interval of time.  Both sides wait in the
join's state; once the watermark passes an interval, what waits for it is
dropped, so the state holds the scores of the allowed lateness and no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

POST = ("id", "text", "keywords")


def join_scores(positive: DataFrame, negative: DataFrame, interval: str = "2 seconds", lateness: str = "1 day") -> DataFrame:
    """Both scores of each pair of messages that meet.

    ``positive`` and ``negative`` are streams (or tables) of timestamp, id,
    text, keywords and their score.  Intervals are counted from 1970-01-01 UTC.
    A post that occurs k times in an interval gives k * k rows.
    """

    def windowed(side: DataFrame, score: str) -> DataFrame:
        late = side.select("timestamp", *POST, score).withWatermark("timestamp", lateness)
        return late.select(F.window("timestamp", interval).alias("interval"), *POST, score)

    both = windowed(positive, "positive_score").join(windowed(negative, "negative_score"), ["interval", *POST])
    return both.select(F.col("interval.start").alias("window_start"), *POST, "positive_score", "negative_score")


def start_score_join(
    positive: DataFrame,
    negative: DataFrame,
    checkpoint: str,
    path: str,
    interval: str = "2 seconds",
    lateness: str = "1 day",
    trigger_seconds: float = 2,
    available_now: bool = False,
) -> StreamingQuery:
    """Write the joined scores to Parquet files in ``path``, each pair once."""
    writer = (
        join_scores(positive, negative, interval, lateness)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
