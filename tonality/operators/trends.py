"""Words that stand out: against the week before, or against all other posts.

Both reports compare how many posts hold a word with how many would at the
word's usual rate, and rank by the surplus over the root of the expectation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonality.functions.text import unicode_words
from tonality.operators.bus_reports import utc_day
from tonality.operators.ingest import with_matches
from tonality.session import ensure_checkpoint_dir

BASELINE_DAYS = 7


def _surplus() -> Column:
    posts, expected = F.col("posts"), F.col("expected")
    return F.round((posts - expected) / F.sqrt(expected + 1), 6).alias("score")


def _ranked(rows: DataFrame, group: str, word: str, most: int) -> DataFrame:
    """The rows with the highest scores above 0 in each group, ranked."""
    order = Window.partitionBy(group).orderBy(F.desc("score"), F.asc(word))
    ranked = rows.where(F.col("score") > 0).withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= most)


def trending_keywords(keyed: DataFrame, most: int = 20, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Per UTC day of posting, the tokens that rose most against the days before.

    ``keyed`` has one row a post with tokens, sentiment and created_at.  The
    baseline is every post of the ``baseline_days`` calendar days before,
    whether or not it holds the token; a day without such posts has no rows.
    A token has at most one row a day when windows are applied, so a token in
    very many posts does not crowd a task.
    """
    ensure_checkpoint_dir(keyed.sparkSession)
    # An empty token stands for all posts of its day; real ones are not empty.
    tokens = F.array_union(F.array(F.lit("")), F.col("tokens"))
    counts = (
        keyed.where(F.col("created_at").isNotNull())
        .select(utc_day(F.col("created_at")).alias("day"), "sentiment", F.explode(tokens).alias("token"))
        .groupBy("token", "day")
        .agg(F.count("*").alias("posts"), F.count_if(F.col("sentiment") == "positive").alias("positive"))
        .withColumn("at", F.unix_date("day"))
    )
    before = Window.partitionBy("token").orderBy("at").rangeBetween(-baseline_days, -1)
    counts = counts.withColumn("earlier", F.coalesce(F.sum("posts").over(before), F.lit(0))).checkpoint()
    all_posts = counts.where("token = ''").select("day", F.col("posts").alias("day_posts"), F.col("earlier").alias("all_earlier"))
    rows = (
        counts.where("token != ''")
        .join(F.broadcast(all_posts.where("all_earlier > 0")), "day")  # one row a day
        .withColumn("expected", F.col("day_posts") * (F.col("earlier") / F.col("all_earlier")))
        .withColumn("score", _surplus())
    )
    return _ranked(rows, "day", "token", most).select("day", "rank", "token", "posts", "positive", "expected", "score")


def term_suggestions(statuses: DataFrame, terms_df: DataFrame, terms, stop: DataFrame, most: int = 10) -> DataFrame:
    """Per tracked term, words that its statuses hold far more often than others.

    ``stop`` holds words never to suggest in its column ``word``; words of
    tracked terms are not suggested either.  Only words that occur together
    with a term are counted for it.
    """
    ensure_checkpoint_dir(statuses.sparkSession)
    words = F.array_distinct(unicode_words(F.col("text")))
    # Null stands for any word and any term, so one count gives the pairs, the
    # words' and the terms' totals, and the number of statuses.
    nobody = F.array(F.lit(None).cast("bigint"))
    counts = (
        with_matches(statuses.select("text"), terms)
        .select(F.explode(F.concat(words, F.array(F.lit(None).cast("string")))).alias("word"), "matched_terms")
        .select("word", F.explode(F.concat("matched_terms", nobody)).alias("term_id"))
        .groupBy("word", "term_id")
        .agg(F.count("*").alias("posts"))
        .checkpoint()
    )
    any_word, any_term = F.col("word").isNull(), F.col("term_id").isNull()
    total = counts.where(any_word & any_term).select("posts").first()
    tracked = terms_df.select(F.explode(unicode_words(F.col("term"))).alias("word"))
    rows = (
        counts.where(~any_word & ~any_term)
        .join(tracked.unionByName(stop.select("word")).distinct(), "word", "left_anti")
        .join(counts.where(any_term & ~any_word).select("word", F.col("posts").alias("with_word")), "word")
        .join(counts.where(any_word & ~any_term).select("term_id", F.col("posts").alias("matching")), "term_id")
        .withColumn("expected", F.col("matching") * (F.col("with_word") / F.lit(total["posts"] if total else 1)))
        .withColumn("score", _surplus())
    )
    return _ranked(rows, "term_id", "word", most).select("term_id", "rank", "word", "posts", "expected", "score")
