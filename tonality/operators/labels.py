"""Human annotations: consensus labels, annotator agreement, lexicon quality.

Labels are trimmed and lowercased; null labels are ignored; for each (post,
annotator) only the latest annotation counts (ties: greater label_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = ("positive", "negative", "neutral")


def counted_labels(annotations: DataFrame) -> DataFrame:
    """One row per (status_id, annotator) that has a non-null label: the
    normalized label of the latest annotation."""
    norm = annotations.where(F.col("label").isNotNull()).select(
        "status_id",
        "annotator",
        "label_id",
        "labeled_at",
        F.lower(F.btrim(F.col("label"), F.lit(" \t\n\x0b\f\r"))).alias("label"),
    )
    return (
        norm.groupBy("status_id", "annotator")
        .agg(F.max_by("label", F.struct("labeled_at", "label_id")).alias("label"))
    )


def label_consolidation(annotations: DataFrame) -> DataFrame:
    """Votes per class and a consensus label per annotated post."""
    counted = counted_labels(annotations)
    votes = counted.groupBy("status_id").agg(
        F.count(F.lit(1)).cast("int").alias("annotators"),
        *[
            F.sum(F.when(F.col("label") == F.lit(c), 1).otherwise(0)).cast("int").alias(f"votes_{c}")
            for c in CLASSES
        ],
    )
    posts = annotations.select("status_id").distinct()
    full = posts.join(votes, "status_id", "left").select(
        "status_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("annotators", "votes_positive", "votes_negative", "votes_neutral")],
    )
    vp, vn, vu = F.col("votes_positive"), F.col("votes_negative"), F.col("votes_neutral")
    top = F.greatest(vp, vn, vu)
    winners = (
        F.when(vp == top, 1).otherwise(0) + F.when(vn == top, 1).otherwise(0) + F.when(vu == top, 1).otherwise(0)
    )
    consensus = (
        F.when((top == 0) | (winners > 1), F.lit(None).cast("string"))
        .when(vp == top, F.lit("positive"))
        .when(vn == top, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )
    return full.select("*", consensus.alias("consensus"))


def annotator_agreement(annotations: DataFrame) -> DataFrame:
    """Shared posts, agreement and Cohen's kappa per pair of annotators.

    The self-join is on the post: a post has at most one counted row per
    annotator, so it emits at most (annotators choose 2) pairs per post,
    bounded by the number of annotators and not by the data.
    """
    c = counted_labels(annotations)
    a = c.select("status_id", F.col("annotator").alias("annotator_a"), F.col("label").alias("la"))
    b = c.select("status_id", F.col("annotator").alias("annotator_b"), F.col("label").alias("lb"))
    pairs = a.join(b, "status_id").where(F.col("annotator_a") < F.col("annotator_b"))
    aggs = [
        F.count(F.lit(1)).alias("shared"),
        F.sum(F.when(F.col("la") == F.col("lb"), 1).otherwise(0)).cast("bigint").alias("agreed"),
    ]
    for k in CLASSES:
        aggs.append(F.sum(F.when(F.col("la") == F.lit(k), 1).otherwise(0)).alias(f"a_{k}"))
        aggs.append(F.sum(F.when(F.col("lb") == F.lit(k), 1).otherwise(0)).alias(f"b_{k}"))
    agg = pairs.groupBy("annotator_a", "annotator_b").agg(*aggs)
    n = F.col("shared").cast("double")
    po = F.col("agreed") / n
    pe = sum((F.col(f"a_{k}") / n) * (F.col(f"b_{k}") / n) for k in CLASSES)
    return agg.select(
        "annotator_a",
        "annotator_b",
        "shared",
        "agreed",
        po.cast("double").alias("agreement"),
        F.when(pe != F.lit(1.0), (po - pe) / (F.lit(1.0) - pe)).cast("double").alias("kappa"),
    )


def lexicon_vs_labels(keyed: DataFrame, consensus: DataFrame) -> DataFrame:
    """Confusion counts of lexicon label against human consensus."""
    c = consensus.where(F.col("consensus").isNotNull()).select(F.col("status_id").alias("id"), "consensus")
    return (
        keyed.select("id", "sentiment")
        .join(c, "id")
        .groupBy("consensus", "sentiment")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
