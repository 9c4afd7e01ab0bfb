"""Reports on the bus itself: deliveries, lateness, notices, partitions, authors.

All are grouped aggregations.  Grouping keys that can be hot (one author,
one payload, one topic) are handled by Spark's partial aggregation before
the shuffle; distinct counts are planned as two-level aggregations keyed on
(group, value), so a hot group's distinct values spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonality.functions.json import decode_utf8, is_one_object, json_integer, parse_object
from tonality.operators.latest import MESSAGE_ORDER, latest_per_key

AUTHOR_FIELDS = ("screen_name", "user_name", "followers_count")


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts) -> F.Column:
    """Timestamp truncated to the UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def delivery_duplicates(records: DataFrame) -> DataFrame:
    """Payloads delivered at least twice, with count, topics and time span.

    Two passes keep the shuffle small: first only a 32-byte digest of each
    payload is counted, then only the messages whose digest repeats are
    grouped by their exact bytes (a digest collision merely adds a candidate;
    the final grouping is on the bytes themselves).
    """
    digested = records.select("value", "topic", "timestamp", F.sha2(F.col("value"), 256).alias("digest"))
    repeated = (
        digested.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("digest")
    )
    grouped = (
        digested.join(repeated, "digest", "left_semi")
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.array_sort(F.collect_set("topic")).alias("topics"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("deliveries") >= 2)
    )
    with_payload = grouped.select("*", decode_utf8(F.col("value")).alias("payload"))
    staged = with_payload.select("*", parse_object(F.col("payload"), ("id",)).alias("j"))
    ok = is_one_object(F.col("payload"), F.col("j"))
    return staged.select(
        "payload",
        F.when(ok, json_integer(F.col("j.id"))).alias("id"),
        "deliveries",
        "topics",
        "first_timestamp",
        "last_timestamp",
    )


def id_conflicts(accepted: DataFrame) -> DataFrame:
    """Ids accepted with two or more distinct texts, with the latest text."""
    return (
        accepted.groupBy("id")
        .agg(
            F.count_distinct("text").alias("text_count"),
            F.count(F.lit(1)).alias("message_count"),
            F.max_by(F.col("text"), F.struct(*MESSAGE_ORDER)).alias("latest_text"),
        )
        .where(F.col("text_count") >= 2)
    )


def latest_status_per_id(accepted_detail: DataFrame) -> DataFrame:
    """One row per id from its latest accepted message, with its delivery count."""
    latest = latest_per_key(
        accepted_detail,
        "id",
        MESSAGE_ORDER,
        ("text", "screen_name", "created_at", "topic", "partition", "offset", "timestamp"),
        count_as="deliveries",
    )
    return latest.select(
        "id", "text", "screen_name", "created_at", "topic", "partition", "offset", "timestamp", "deliveries"
    )


def _timed_statuses(parsed_detail: DataFrame) -> DataFrame:
    return parsed_detail.where(
        F.col("parsed") & F.col("id").isNotNull() & F.col("created_at").isNotNull()
    ).select(
        "topic",
        "partition",
        "offset",
        "id",
        "created_at",
        "timestamp",
        ((F.unix_micros("timestamp") - F.unix_micros("created_at")) / F.lit(1e6)).alias("lag_seconds"),
    )


def late_arrivals(parsed_detail: DataFrame, threshold_minutes: float = 10.0) -> DataFrame:
    """Messages that reached the bus more than the threshold after posting."""
    return _timed_statuses(parsed_detail).where(F.col("lag_seconds") > F.lit(threshold_minutes * 60.0))


def arrival_lag_quantiles(parsed_detail: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of arrival lag per topic (rank error 1/accuracy)."""
    q = F.percentile_approx("lag_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        _timed_statuses(parsed_detail)
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
        .select(
            "topic",
            "messages",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def notice_counts(parsed: DataFrame) -> DataFrame:
    """Notices per UTC day and kind, with distinct payload bytes (counted by
    digest).  A payload with several notice keys counts once for each kind."""
    kinds = parsed.where(F.col("notice").isNotNull()).select(
        "timestamp", F.sha2(F.col("value"), 256).alias("digest"), F.explode("notice_kinds").alias("kind")
    )
    return kinds.groupBy(utc_day(F.col("timestamp")).alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("notices"), F.count_distinct("digest").alias("distinct_payloads")
    )


def language_mix(parsed: DataFrame) -> DataFrame:
    """Statuses per (topic, raw lang), with distinct ids."""
    return (
        parsed.where(F.col("parsed") & F.col("id").isNotNull())
        .groupBy("topic", "lang")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("id").alias("distinct_ids"))
    )


def partition_offsets(records: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Per (topic, partition): offsets, count, gaps, out-of-order timestamps.

    A message is out of order when its timestamp is earlier than that of the
    message at the next lower offset present.  To avoid sorting a whole bus
    partition in one task (one partition may hold a large share of all
    messages), offsets are cut into blocks of ``block`` offsets: a window
    inside each block finds most predecessors, and a small per-block summary
    supplies the predecessor of each block's first message.
    """
    msgs = records.select(
        "topic", "partition", "offset", "timestamp", F.floor(F.col("offset") / F.lit(block)).alias("blk")
    )
    w = Window.partitionBy("topic", "partition", "blk").orderBy("offset")
    inner = msgs.select(
        "topic", "partition", "blk", "offset", "timestamp",
        F.lag("timestamp").over(w).alias("prev_ts"),
    )
    inner_ooo = inner.groupBy("topic", "partition", "blk").agg(
        F.sum(F.when(F.col("timestamp") < F.col("prev_ts"), 1).otherwise(0)).alias("ooo"),
        F.min_by("timestamp", "offset").alias("first_ts"),
        F.max_by("timestamp", "offset").alias("last_ts"),
        F.count(F.lit(1)).alias("n"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
    )
    wb = Window.partitionBy("topic", "partition").orderBy("blk")
    blocks = inner_ooo.select(
        "*",
        F.when(F.col("first_ts") < F.lag("last_ts").over(wb), 1).otherwise(0).alias("edge_ooo"),
    )
    return blocks.groupBy("topic", "partition").agg(
        F.sum("n").alias("messages"),
        F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"),
        (F.max("max_offset") - F.min("min_offset") + F.lit(1) - F.sum("n")).alias("missing"),
        F.min("min_ts").alias("min_timestamp"),
        F.max("max_ts").alias("max_timestamp"),
        (F.sum("ooo") + F.sum("edge_ooo")).cast("bigint").alias("out_of_order"),
    )


def author_profiles(parsed_detail: DataFrame) -> DataFrame:
    """Latest profile per user id from all statuses on the bus."""
    statuses = parsed_detail.where(
        F.col("parsed") & F.col("id").isNotNull() & F.col("user_id").isNotNull()
    )
    return (
        statuses.groupBy("user_id")
        .agg(
            F.max_by(F.struct(*AUTHOR_FIELDS), F.struct(*MESSAGE_ORDER)).alias("w"),
            F.count_distinct("id").alias("posts"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .select(
            "user_id",
            F.col("w.screen_name").alias("screen_name"),
            F.col("w.user_name").alias("name"),
            F.col("w.followers_count").alias("followers_count"),
            "posts",
            "first_seen",
            "last_seen",
        )
    )


def distinct_authors_approx(accepted_detail: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per UTC day."""
    return (
        accepted_detail.where(F.col("user_id").isNotNull())
        .groupBy(utc_day(F.col("timestamp")).alias("day"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("authors_approx"))
    )


def notice_effect(notices: DataFrame, keyed_ids: DataFrame) -> DataFrame:
    """Per UTC day of the deletion notice: notices, distinct ids named, how
    many of those ids are keyed posts (removed) and how many were never
    stored (unknown).

    ``notices`` has ``timestamp`` and ``deleted_id``; ``keyed_ids`` one ``id``
    per stored post.  The join is left to adaptive execution.
    """
    day = utc_day(F.col("timestamp"))
    named = notices.select(day.alias("day"), F.col("deleted_id").alias("id"))
    marked = named.join(keyed_ids.select("id", F.lit(True).alias("stored")), "id", "left")
    return marked.groupBy("day").agg(
        F.count(F.lit(1)).alias("notices"),
        F.count_distinct("id").alias("ids"),
        F.count_distinct(F.when(F.col("stored"), F.col("id"))).alias("removed"),
        F.count_distinct(F.when(F.col("stored").isNull(), F.col("id"))).alias("unknown"),
    )


def hourly_arrivals(parsed_detail: DataFrame, threshold_minutes: float = 10.0) -> DataFrame:
    """Per topic and UTC hour of arrival: messages, timed statuses (integer
    id and readable post time) and how many of those arrived late."""
    timed = F.col("parsed") & F.col("id").isNotNull() & F.col("created_at").isNotNull()
    lag = (F.unix_micros("timestamp") - F.unix_micros("created_at")) / F.lit(1e6)
    late = timed & (lag > F.lit(threshold_minutes * 60.0))
    return parsed_detail.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(timed, 1).otherwise(0)).cast("bigint").alias("timed"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late"),
    )
