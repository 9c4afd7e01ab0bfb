"""The collector: landed feed lines to matching statuses on the bus.

Feed lines are deduplicated per (file_name, line_no), because a file landed
twice repeats every one of its lines.  A line passes ``status_filter`` when
it is exactly one JSON object with an integer ``id``, a string ``text`` and
no key of a notice, and ``keyword_track`` when its text holds every word of at least one tracked
term.

Words are maximal runs of Unicode letters and digits, lowercased.  Tracked
terms are usually a short configuration list: they are read once, checked
against a size bound and inlined into the plan, so matching is a per-row
expression with no shuffle.  A longer list stays distributed and matching
becomes a join on words.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonality.functions import json as J
from tonality.functions.text import unicode_words
from tonality.operators.parse import barrier
from tonality.session import ensure_checkpoint_dir

LINE_KEY = ("file_name", "line_no")

FEED_FIELDS = ("id", "text", "user", *J.NOTICE_KINDS)

# Terms are inlined into the plan up to this many; a longer list is matched
# by a join instead.
MAX_TERMS = 10_000


def feed_source(lines: DataFrame) -> DataFrame:
    """One row per distinct (file_name, line_no), the line unchanged."""
    return lines.select("value", "file_name", "line_no", "received_at").dropDuplicates(
        list(LINE_KEY)
    )


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse each line once: ``is_status``, ``id``, ``text``, ``screen_name``."""
    staged = J.allow_repeated_keys(lines).select(
        *[F.col(c) for c in lines.columns],
        J.parse_object(F.col("value"), FEED_FIELDS).alias("j"),
    )
    keep = [F.col(c) for c in lines.columns]
    checked = barrier(staged, *keep, F.col("j"), J.is_one_object(F.col("value"), F.col("j")).alias("ok"))
    fields = barrier(
        checked,
        *keep,
        F.when(F.col("ok"), J.json_integer(F.col("j.id"))).alias("id"),
        F.when(F.col("ok"), J.json_string(F.col("j.text"))).alias("text"),
        F.when(F.col("ok"), J.path_string(F.col("j.user"), "$.screen_name")).alias("screen_name"),
        F.coalesce(*(F.col(f"j.{k}") for k in J.NOTICE_KINDS)).isNotNull().alias("notice"),
    )
    return fields.select(
        *keep,
        (F.col("id").isNotNull() & F.col("text").isNotNull() & ~F.col("notice")).alias("is_status"),
        "id",
        "text",
        "screen_name",
    )


def status_filter(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.where(F.col("is_status"))


def load_terms(terms: DataFrame, max_terms: int = MAX_TERMS):
    """Each term's id, distinct words and rarest word: the one that fewest
    terms have, of these the longest.  Terms without words match nothing.

    They come as a list of (term_id, words, rarest) after a size check.  A list
    longer than ``max_terms`` is not collected: it stays a table, and matching
    joins against it.
    """
    words = terms.select("term_id", F.array_distinct(unicode_words(F.col("term"))).alias("words"))
    each = words.select("term_id", "words", F.explode("words").alias("word"))
    often = each.groupBy("word").agg(F.count("*").alias("often"))
    order = F.struct("often", (-F.length("word")).alias("short"), "word")
    found = each.join(often, "word").groupBy("term_id", "words").agg(F.min(order)["word"].alias("rarest"))
    if terms.count() > max_terms:
        return found
    return sorted((r["term_id"], list(r["words"]), r["rarest"]) for r in found.collect())


def _matched_terms(words: str, terms) -> Column:
    """Ascending ids of the terms whose words all occur in array column ``words``.

    An index leads from each term's rarest word to the term, so a text is only
    compared with terms whose rarest word it holds, however many there are.
    """
    if not terms:
        return F.array().cast("array<bigint>")
    index: dict[str, list] = {}
    for term_id, term_words, rarest in terms:
        index.setdefault(rarest, []).append({"id": term_id, "words": term_words})
    by_word = F.from_json(F.lit(json.dumps(index)), "map<string, array<struct<id: bigint, words: array<string>>>>")
    near = F.flatten(F.transform(F.filter(words, lambda w: w.isin(list(index))), lambda w: F.try_element_at(by_word, w)))
    whole = F.filter(near, lambda t: F.size(F.array_except(t["words"], F.col(words))) == 0)
    return F.array_sort(F.transform(whole, lambda t: t["id"]))


def with_matches(df: DataFrame, terms, text_col: str = "text") -> DataFrame:
    """Add ``matched_terms`` computed once per row behind a barrier."""
    if isinstance(terms, DataFrame):
        return _with_matches_joined(df, terms, text_col)
    columns = [F.col(c) for c in df.columns]
    words = barrier(df, *columns, F.array_distinct(unicode_words(F.col(text_col))).alias("_words"))
    return barrier(words, *columns, _matched_terms("_words", terms).alias("matched_terms"))


def _with_matches_joined(df: DataFrame, terms: DataFrame, text_col: str) -> DataFrame:
    """Matching against a term table too large to inline: each row's distinct
    words join the terms' rarest words, and the terms that meet are compared
    with the whole row.  The rows are numbered and checkpointed first: numbers
    given anew in each branch could differ."""
    ensure_checkpoint_dir(df.sparkSession)
    keyed = df.select(
        "*", F.monotonically_increasing_id().alias("_rk"), F.array_distinct(unicode_words(F.col(text_col))).alias("_words")
    ).checkpoint()
    found = (
        keyed.select("_rk", F.explode("_words").alias("rarest"))
        .join(terms, "rarest")
        .select("_rk", "term_id", "words")
        .join(keyed.select("_rk", "_words"), "_rk")
        .where(F.size(F.array_except("words", "_words")) == 0)
        .groupBy("_rk")
        .agg(F.array_sort(F.collect_set("term_id")).alias("matched_terms"))
    )
    return keyed.join(found, "_rk", "left").select(
        *[F.col(c) for c in df.columns],
        F.coalesce(F.col("matched_terms"), F.array().cast("array<bigint>")).alias("matched_terms"),
    )


def keyword_track(statuses: DataFrame, terms) -> DataFrame:
    return (
        with_matches(statuses, terms)
        .where(F.size("matched_terms") > 0)
        .select("file_name", "line_no", "value", "matched_terms")
    )


def passing_lines(lines: DataFrame, terms) -> DataFrame:
    """Distinct feed lines that are statuses matching at least one term.
    Only lines that pass are compared with each other, in a batch or stream."""
    statuses = status_filter(parse_feed(lines))
    return with_matches(statuses, terms).where(F.size("matched_terms") > 0).dropDuplicates(list(LINE_KEY))


def ingest_rows(passing: DataFrame, topic: str = "stream.posts") -> DataFrame:
    return passing.select(F.lit(topic).alias("topic"), "value", "file_name", "line_no")


def feed_preview(passing: DataFrame) -> DataFrame:
    """'screen_name: text' per passing status; a missing name prints 'null'."""
    return passing.select(
        "file_name",
        "line_no",
        F.concat(F.coalesce(F.col("screen_name"), F.lit("null")), F.lit(": "), F.col("text")).alias(
            "preview"
        ),
    )


def publish_records(passing: DataFrame, topic: str = "stream.posts") -> DataFrame:
    """Bus records as published: no key, the line's UTF-8 bytes as value."""
    return passing.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        "file_name",
        "line_no",
    )


def term_match_counts(statuses: DataFrame, terms_df: DataFrame, terms) -> DataFrame:
    """Per tracked term: matching lines and distinct status ids (zeros kept)."""
    counts = (
        with_matches(statuses.select("id", "text"), terms)
        .select("id", F.explode("matched_terms").alias("term_id"))
        .groupBy("term_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("id").alias("distinct_ids"))
    )
    return (
        terms_df.select("term_id", "term")
        .join(counts, "term_id", "left")
        .select(
            "term_id",
            "term",
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
        )
    )
