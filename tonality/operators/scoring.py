"""Text cleanup, tokens, scores and labels.

``score`` adds every intermediate column in three narrow stages.  Each stage
ends in a Generate barrier, so a later filter on ``sentiment`` or any other
derived column never re-runs the text work, and the whole chain stays one
shuffle-free stage.

The stage functions (``normalize_text`` ... ``sentiment_label``) select the
columns each step exposes on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.functions import text as X
from tonality.operators.parse import barrier
from tonality.session import ensure_checkpoint_dir
from tonality.sources.lexicon import Lexicons

MSG_KEY = ("topic", "partition", "offset")

RESULT_COLUMNS = ("id", "text", "keywords", "positive_score", "negative_score", "sentiment")


def score(df: DataFrame, lex: Lexicons, text_col: str = "text") -> DataFrame:
    """Add clean_text, keywords, tokens, token_count, positive_hits,
    negative_hits, positive_score, negative_score and sentiment."""
    if not lex.inline:
        return score_by_join(df, lex.table, text_col, lex.stop_patterns)
    keep = [F.col(c) for c in df.columns]
    s1 = barrier(
        df.select(*keep, X.normalize(F.col(text_col)).alias("clean_text")),
        *keep,
        F.col("clean_text"),
        X.remove_stop_words("clean_text", lex.stop, lex.stop_patterns).alias("keywords"),
    )
    keep = [F.col(c) for c in s1.columns]
    s2 = barrier(s1, *keep, X.tokens(F.col("keywords")).alias("tokens"))
    n = F.size("tokens")
    pos = X.hits("tokens", lex.positive)
    neg = X.hits("tokens", lex.negative)
    s3 = s2.select(
        *[F.col(c) for c in s2.columns],
        n.alias("token_count"),
        pos.alias("positive_hits"),
        neg.alias("negative_hits"),
    )
    keep = [F.col(c) for c in s3.columns]
    return barrier(
        s3,
        *keep,
        X.share(F.col("positive_hits"), F.col("token_count")).alias("positive_score"),
        X.share(F.col("negative_hits"), F.col("token_count")).alias("negative_score"),
        X.label(F.col("positive_hits"), F.col("negative_hits"), F.col("token_count")).alias(
            "sentiment"
        ),
    )


def _finish(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        X.share(F.col("positive_hits"), F.col("token_count")).alias("positive_score"),
        X.share(F.col("negative_hits"), F.col("token_count")).alias("negative_score"),
        X.label(F.col("positive_hits"), F.col("negative_hits"), F.col("token_count")).alias("sentiment"),
    )


def score_by_join(df: DataFrame, lists: DataFrame, text_col: str = "text", stop_patterns=()) -> DataFrame:
    """``score`` for word lists too large to inline.

    Pieces and tokens are exploded with their positions and joined to the
    list table (adaptive execution broadcasts it when it is small and splits
    skewed words), then regrouped per row.  A row's pieces are bounded by its
    text, so no group grows with the data.  The rows are numbered and
    checkpointed first: numbers given anew in each branch could differ.
    """
    ensure_checkpoint_dir(df.sparkSession)
    base = df.select(
        "*", F.monotonically_increasing_id().alias("_rk"), X.normalize(F.col(text_col)).alias("clean_text")
    ).checkpoint()
    stop = (
        lists.where((F.col("list_name") == "stop") & F.col("entry").rlike("^[a-z]+$"))
        .select(F.col("entry").alias("piece"), F.lit(True).alias("_stop"))
        .distinct()
    )
    pieces = base.select("_rk", F.posexplode(F.split("clean_text", r"\b", -1)).alias("pos", "piece"))
    is_stop = F.col("_stop")
    if stop_patterns:
        is_stop = F.coalesce(is_stop, F.col("piece").rlike(X.whole_word(stop_patterns)))
    kept = pieces.join(stop, "piece", "left").select(
        "_rk", "pos", F.when(is_stop, F.lit("")).otherwise(F.col("piece")).alias("piece")
    )
    keywords = kept.groupBy("_rk").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("pos", "piece"))), lambda x: x["piece"]), ""
        ).alias("keywords")
    )
    with_kw = base.join(keywords, "_rk", "left").select(
        "*", X.tokens(F.coalesce(F.col("keywords"), F.col("clean_text"))).alias("tokens")
    )
    entries = lists.where(F.col("list_name").isin("positive", "negative")).select("list_name", F.col("entry").alias("token")).distinct()
    toks = with_kw.select("_rk", F.explode("tokens").alias("token"))
    hits = (
        toks.join(entries, "token")
        .groupBy("_rk")
        .agg(
            F.sum(F.when(F.col("list_name") == "positive", 1).otherwise(0)).cast("int").alias("positive_hits"),
            F.sum(F.when(F.col("list_name") == "negative", 1).otherwise(0)).cast("int").alias("negative_hits"),
        )
    )
    out = with_kw.join(hits, "_rk", "left").select(
        *[F.col(c) for c in df.columns],
        "clean_text",
        "keywords",
        "tokens",
        F.size("tokens").alias("token_count"),
        F.coalesce("positive_hits", F.lit(0)).alias("positive_hits"),
        F.coalesce("negative_hits", F.lit(0)).alias("negative_hits"),
    )
    return _finish(out)


def normalize_text(accepted: DataFrame) -> DataFrame:
    return accepted.select(*MSG_KEY, "id", "text", X.normalize(F.col("text")).alias("clean_text"))


def remove_stop_words(scored: DataFrame) -> DataFrame:
    return scored.select(*MSG_KEY, "id", "keywords")


def tokenize(scored: DataFrame) -> DataFrame:
    return scored.select(*MSG_KEY, "id", "tokens", F.col("token_count").cast("int"))


def positive_score(scored: DataFrame) -> DataFrame:
    return scored.select(*MSG_KEY, "id", F.col("positive_hits").cast("int"), "positive_score")


def negative_score(scored: DataFrame) -> DataFrame:
    return scored.select(*MSG_KEY, "id", F.col("negative_hits").cast("int"), "negative_score")


def sentiment_label(scored: DataFrame) -> DataFrame:
    return scored.select(*MSG_KEY, "id", "positive_score", "negative_score", "sentiment")


def score_join(scored: DataFrame) -> DataFrame:
    """Join the one-sided score rows on the whole post, as a per-batch join.

    A key that occurs k times on both sides yields k*k rows.  Both sides are
    the same rows, so the join is a shuffle on (id, text, keywords); skewed
    keys are split by adaptive execution.
    """
    left = scored.select("id", "text", "keywords", "positive_score")
    right = scored.select("id", "text", "keywords", "negative_score")
    return left.join(right, ["id", "text", "keywords"], "inner")


def score_flatten(joined: DataFrame) -> DataFrame:
    """Five plain fields per joined pair."""
    return joined.select("id", "text", "keywords", "positive_score", "negative_score")
