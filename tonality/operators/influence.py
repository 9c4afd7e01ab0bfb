"""Influence of accounts in the graph of who mentions whom.

An account hands 85 % of its influence to those it mentions, in equal parts.
Accounts that mention nobody hand it to all accounts alike, and the remaining
15 % are shared out alike too.  What everyone gets alike is one number, so it
need not be known while iterating: influence is in proportion to the solution
of ``x = 1 + 0.85 * (parts received of x)``, and is scaled to sum to 1 at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.session import ensure_checkpoint_dir

PASSED_ON = 0.85
#: Steps between two checkpoints, and the relative change at which they end.
STEPS = 4
SETTLED = 1e-6


def mention_graph(posts: DataFrame) -> DataFrame:
    """(account, mentioned) from posts with screen_name and mentions: once a
    pair, names in lower case, no mention of oneself.  Every author also has a
    row with null, for those who mention nobody; posts without an author have none."""
    author = F.lower("screen_name")
    names = F.array_append(F.coalesce(F.transform("mentions", lambda m: F.lower(m)), F.array()), F.lit(None).cast("string"))
    return (
        posts.where(F.col("screen_name").isNotNull())
        .select(author.alias("account"), F.explode(F.array_distinct(names)).alias("mentioned"))
        .where(F.col("mentioned").isNull() | (F.col("mentioned") != F.col("account")))
        .distinct()
    )


def author_influence(posts: DataFrame, passed_on: float = PASSED_ON, settled: float = SETTLED) -> DataFrame:
    """(account, mentioned_by, influence) of all authors and mentioned accounts.

    An account that very many mention is summed up in every task before the
    shuffle.  No posts give no rows.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    graph = mention_graph(posts).checkpoint()
    links = graph.where(F.col("mentioned").isNotNull())
    out = links.groupBy("account").agg((F.lit(passed_on) / F.count("*")).alias("part"))
    links = links.join(out, "account").checkpoint()
    accounts = (
        graph.select(F.explode(F.array_compact(F.array("account", "mentioned"))).alias("account"), F.lit(0).alias("by"))
        .unionByName(links.select(F.col("mentioned").alias("account"), F.lit(1).alias("by")))
        .groupBy("account")
        .agg(F.sum("by").alias("mentioned_by"))
        .checkpoint()
    )
    # Only accounts that someone mentions ever differ from 1.
    known = accounts.where("mentioned_by > 0").select("account", F.lit(1.0).alias("x")).checkpoint()
    while True:
        last = known
        for _ in range(STEPS):
            last = known
            received = links.join(known, "account", "left").groupBy(F.col("mentioned").alias("account"))
            known = received.agg((1 + F.sum(F.col("part") * F.coalesce("x", F.lit(1.0)))).alias("x"))
        moved = known.join(last.withColumnRenamed("x", "was"), "account").checkpoint()
        known = moved.select("account", "x")
        if (moved.agg(F.max(F.abs(F.col("x") - F.col("was")) / F.col("x"))).first()[0] or 0) < settled:
            break
    x = F.coalesce("x", F.lit(1.0))
    found = accounts.join(known, "account", "left").select("account", "mentioned_by", x.alias("x")).checkpoint()
    total = found.agg(F.sum("x")).first()[0] or 1.0
    return found.select("account", F.col("mentioned_by").cast("bigint"), (F.col("x") / F.lit(total)).alias("influence"))
