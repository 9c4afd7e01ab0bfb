"""From bus records to accepted posts.

``parse_messages`` decodes and parses every payload once and exposes the
fields the jobs need as plain columns.  The parsed columns are produced by a
``Generate`` (``inline(array(struct(...)))``): Catalyst does not push filters
through it, so a later ``where`` on a parsed field cannot copy ``from_json``
back into the plan once per reference.

The analyzer accepts a message when its payload is exactly one JSON object
(``parsed``), its ``lang`` equals the chosen language exactly, its ``id`` is a
JSON integer and its ``text`` is a string or a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonality.functions import json as J

COORDS = ("topic", "partition", "offset", "timestamp")

CORE_FIELDS = ("id", "lang", "text", "delete", "limit", "scrub_geo", "warning")


def barrier(df: DataFrame, *cols: Column) -> DataFrame:
    """Project ``cols`` behind a Generate so that later filters stay above it."""
    return df.select(F.inline(F.array(F.struct(*cols))))


# Detail columns and the top-level keys each one needs.
DETAIL_SOURCES = {
    "created_at": "created_at",
    "screen_name": "user",
    "user_id": "user",
    "user_name": "user",
    "followers_count": "user",
    "hashtags": "entities",
    "mentions": "entities",
    "retweeted_id": "retweeted_status",
    "deleted_id": "delete",
    "string_text": "text",
    "id_str": "id_str",
    "id_text": "id",
}
DETAIL_COLUMNS = tuple(DETAIL_SOURCES)


def _detail_columns(detail) -> list[str]:
    if detail is True:
        return list(DETAIL_COLUMNS)
    if not detail:
        return []
    unknown = set(detail) - set(DETAIL_COLUMNS)
    if unknown:
        raise ValueError(f"unknown detail columns: {sorted(unknown)}")
    return [c for c in DETAIL_COLUMNS if c in set(detail)]


def parse_messages(records: DataFrame, detail=False, keep=()) -> DataFrame:
    """One row per record: coordinates, ``value``, ``payload`` and parsed fields.

    Always present: ``parsed``, ``id``, ``lang``, ``text``, ``notice`` (the
    first of delete, limit, scrub_geo, warning that is a top-level key of a
    parsed payload, else null) and ``notice_kinds`` (all of them present).  ``detail`` adds parsed fields of the post:
    ``True`` for all of ``DETAIL_COLUMNS``, or a collection naming the ones
    wanted; only the top-level keys those need are parsed.  Fields are null
    when the payload is not parsed.  ``keep`` names further columns to carry.
    """
    wanted = _detail_columns(detail)
    fields = list(CORE_FIELDS) + [k for k in J.TOP_LEVEL_FIELDS if k not in CORE_FIELDS and k in {DETAIL_SOURCES[c] for c in wanted}]
    coords = [c for c in COORDS if c in records.columns] + list(keep)
    staged = J.allow_repeated_keys(records).select(
        *coords,
        "value",
        J.decode_utf8(F.col("value")).alias("payload"),
    ).select(*coords, "value", "payload", J.parse_object(F.col("payload"), fields).alias("j"))

    # The validity check runs once, in its own barrier, and every field
    # below refers to its result instead of repeating it.
    checked = barrier(
        staged,
        *[F.col(c) for c in coords],
        F.col("value"),
        F.col("payload"),
        F.col("j"),
        J.is_one_object(F.col("payload"), F.col("j")).alias("parsed"),
    )
    ok = F.col("parsed")
    j = F.col("j")

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)

    notice = F.coalesce(
        *[F.when(j[k].isNotNull(), F.lit(k)) for k in J.NOTICE_KINDS]
    )
    out = [
        *[F.col(c) for c in coords],
        F.col("value"),
        F.col("payload"),
        ok,
        when_ok(J.json_integer(j["id"])).alias("id"),
        when_ok(J.json_string(j["lang"])).alias("lang"),
        when_ok(J.json_text(j["text"], F.col("payload"), "text")).alias("text"),
        when_ok(notice).alias("notice"),
        when_ok(F.array_compact(F.array(*[F.when(j[k].isNotNull(), F.lit(k)) for k in J.NOTICE_KINDS]))).alias(
            "notice_kinds"
        ),
    ]

    def strings_at(v: Column, array_path: str, field: str) -> Column:
        items = F.try_variant_get(v, array_path, "array<variant>")
        return F.filter(
            F.transform(items, lambda e: J.path_string(e, f"$.{field}")), lambda t: t.isNotNull()
        )

    builders = {
        "created_at": lambda: J.parse_post_time(J.json_string(j["created_at"])),
        "screen_name": lambda: J.path_string(j["user"], "$.screen_name"),
        "user_id": lambda: J.path_integer(j["user"], "$.id"),
        "user_name": lambda: J.path_string(j["user"], "$.name"),
        "followers_count": lambda: J.path_integer(j["user"], "$.followers_count"),
        "hashtags": lambda: strings_at(j["entities"], "$.hashtags", "text"),
        "mentions": lambda: strings_at(j["entities"], "$.user_mentions", "screen_name"),
        "retweeted_id": lambda: J.path_integer(j["retweeted_status"], "$.id"),
        "deleted_id": lambda: J.path_integer(j["delete"], "$.status.id"),
        "string_text": lambda: J.json_string(j["text"]),
        "id_str": lambda: J.json_string(j["id_str"]),
        "id_text": lambda: J.json_string(j["id"]),
    }
    out += [when_ok(builders[c]()).alias(c) for c in wanted]
    return barrier(checked, *out)


def json_extract(parsed: DataFrame) -> DataFrame:
    return parsed.select("topic", "partition", "offset", "parsed", "id", "lang", "text")


def language_filter(parsed: DataFrame, lang: str = "en") -> DataFrame:
    """Rows whose lang equals ``lang`` exactly (case-sensitive, untrimmed)."""
    return parsed.where(F.col("parsed") & (F.col("lang") == F.lit(lang)))


def required_fields(parsed: DataFrame) -> DataFrame:
    """Rows with a usable id and a text; empty text passes."""
    return parsed.where(F.col("id").isNotNull() & F.col("text").isNotNull())


def accepted(parsed: DataFrame, lang: str = "en") -> DataFrame:
    """Messages the analyzer scores: parsed, in ``lang``, with id and text."""
    return required_fields(language_filter(parsed, lang))


def rejection_reason(lang: str = "en") -> Column:
    """The first reason that applies to a message the analyzer drops; null
    for an accepted message."""
    english = F.coalesce(F.col("lang") == F.lit(lang), F.lit(False))
    return (
        F.when(F.col("parsed") & english & F.col("id").isNotNull() & F.col("text").isNotNull(), F.lit(None))
        .when(~F.col("parsed"), F.lit("not_json"))
        .when(F.col("notice").isNotNull(), F.lit("notice"))
        .when(~english, F.lit("not_english"))
        .when(F.col("id").isNull(), F.lit("bad_id"))
        .when(F.col("text").isNull(), F.lit("bad_text"))
    )


def quarantine(parsed: DataFrame, lang: str = "en") -> DataFrame:
    """Every dropped message with its time, one reason and its payload."""
    return (
        parsed.select("topic", "partition", "offset", "timestamp", rejection_reason(lang).alias("reason"), "payload")
        .where(F.col("reason").isNotNull())
    )


def rejected_payloads(parsed: DataFrame, lang: str = "en") -> DataFrame:
    """Every dropped message with one reason and its payload."""
    return quarantine(parsed, lang).drop("timestamp")


def drop_malformed(parsed: DataFrame) -> DataFrame:
    """Payloads that are not exactly one JSON object."""
    return parsed.where(~F.col("parsed")).select("topic", "partition", "offset", "payload")


def rejection_summary(parsed: DataFrame, lang: str = "en") -> DataFrame:
    """Rejected messages per UTC day of arrival, topic and reason, with the
    number of distinct payloads among them."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / F.lit(86400)).cast("int"))
    return (
        parsed.select("topic", "timestamp", F.sha2(F.col("value"), 256).alias("digest"), rejection_reason(lang).alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy(day.alias("day"), "topic", "reason")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("digest").alias("distinct_payloads"))
    )
