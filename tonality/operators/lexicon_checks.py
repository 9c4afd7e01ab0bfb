"""Checks of the word lists themselves.

``lexicon_audit`` tells, for every line, whether its entry can ever match a
token and, if not, why.  ``lexicon_overlap`` lists entries that sit in more
than one list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lexicon_audit(lines: DataFrame) -> DataFrame:
    w = Window.partitionBy("list_name", "entry").orderBy("line_no", "line_id")
    stop = (
        lines.where(F.col("list_name") == F.lit("stop"))
        .select(F.col("entry").alias("stop_entry"))
        .distinct()
    )
    ranked = lines.select("*", F.row_number().over(w).alias("rn"))
    joined = ranked.join(stop, ranked["entry"] == stop["stop_entry"], "left")
    polarity = F.col("list_name").isin("positive", "negative")
    status = (
        F.when(F.col("entry").startswith(";"), F.lit("comment"))
        .when(F.col("entry") == F.lit(""), F.lit("empty"))
        .when(F.col("rn") > 1, F.lit("duplicate"))
        .when(~F.col("entry").rlike(r"^[a-z]+$"), F.lit("unmatchable"))
        .when(polarity & F.col("stop_entry").isNotNull(), F.lit("hidden"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("line_id", "list_name", "line_no", "entry", status.alias("status"))


def lexicon_overlap(lines: DataFrame) -> DataFrame:
    flags = lines.groupBy("entry").agg(
        *[
            F.max(F.col("list_name") == F.lit(n)).alias(f"in_{n}")
            for n in ("positive", "negative", "stop")
        ]
    )
    n_lists = sum(F.col(f"in_{n}").cast("int") for n in ("positive", "negative", "stop"))
    return flags.where(n_lists >= 2).select("entry", "in_positive", "in_negative", "in_stop")
