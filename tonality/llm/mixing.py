"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words.  Every document of a source then
expects the same number of copies, its source's target over its size.  The
expected copies are summed up along the source, one random offset is added,
and a document is emitted once for each whole number that the sum crosses at
it.  Documents are summed in order of size, so large and small ones are taken
evenly and the words taken differ from the target by less than the size of
the source's largest document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonality.llm.frames import free_names, replace_columns
from tonality.llm.numbering import number_rows

#: Characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words wanted, as a share of all words there are.
SHARE = 1.5
#: No source gives more than this many times its words.
MOST = 2.0
ADDED = ["size", "source_size", "target", "copies", "taken"]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST
) -> DataFrame:
    """``sizes`` (one row a source: source, source_size) with its target.

    Targets are in proportion to the weights, but for sources that would give
    more than ``most`` times their words: those stop there, and the others
    share the excess.  Sources stop in order of ``most * size / weight``, so
    the level at which the rest meet the total follows from running sums.
    """
    if not 0 <= share <= most:
        raise ValueError("share must lie between 0 and most")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_at", F.col("source").asc_nulls_last())
    upto = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    weight = F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)),
        (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"),
    )
    stopped = F.coalesce(F.sum("source_size").over(upto), F.lit(0)) * F.lit(float(most))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0))
    level = (F.sum("source_size").over(every) * F.lit(float(share)) - stopped) / open_weight
    # The first source in this order that does not stop sets the level; from
    # there on the level only falls.
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit_at", F.col("source_size") * F.lit(float(most)) / F.col("weight"))
        .withColumn("level", level)
        .withColumn("met", F.max(F.when(F.col("level") <= F.col("limit_at"), F.col("level"))).over(every))
        .withColumn("level", F.coalesce("met", F.max("limit_at").over(every)))
        .select(
            "source",
            "source_size",
            F.least(F.col("source_size") * F.lit(float(most)), F.col("level") * F.col("weight")).alias("target"),
        )
    )


def copies_to_take(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with size, source_size, target, copies and taken words.

    ``docs`` needs doc_id, text and source; input columns with the names of
    added ones are replaced.  A null text has no words and a null source is a
    source of its own.  A document without words may be copied but takes no
    words.  Rows of one source with equal doc_id and size are interchangeable.
    The same rows give the same copies on every run.
    """
    rows = docs.select(*replace_columns(docs, ADDED), word_count(F.col("text").cast("string")).alias("size"))
    named, name, place = free_names(rows, "named", "name", "place")
    rows = rows.withColumn(named, F.col("source").isNotNull()).withColumn(name, F.coalesce("source", F.lit("")))
    sizes = rows.groupBy(F.when(F.col(named), F.col(name)).alias("source")).agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).select(
        F.col("source").isNotNull().alias(named), F.coalesce("source", F.lit("")).alias(name), "source_size", "target"
    )
    rows = number_rows(rows, [named, name], ["doc_id"], place, docs.count(), first="size", facts=targets)
    offset = F.pmod(F.xxhash64(F.lit(seed), named, name), F.lit(1 << 32)) / float(1 << 32)
    each = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))  # a source may have no words
    crossed = F.floor(each * (F.col(place) + 1) + offset) - F.floor(each * F.col(place) + offset)
    return rows.withColumn("copies", crossed.cast("int")).withColumn(
        "taken", F.col("size") * F.col("copies")
    ).drop(named, name, place)


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: each row of ``docs`` as often as it is taken, with
    its columns unchanged.  Options are those of ``copies_to_take``."""
    (times,) = free_names(docs, "times")
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    (row,) = free_names(docs, "row")
    taken = copies_to_take(docs.withColumn(row, whole), **options).where("copies > 0")
    return taken.select(row, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(times)).select(f"{row}.*")
