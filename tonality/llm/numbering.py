"""Gapless row numbers within groups of any size.

A window over a whole group would put the group in one task.  Here the rows
of a group are dealt over blocks by a hash; blocks are counted, the counts
are summed up to offsets, and only the rows of one block are sorted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonality.llm.frames import free_names

ROWS_PER_BLOCK = 20_000


def number_rows(
    df: DataFrame,
    within: list[str],
    spread: list[str],
    name: str,
    rows: int,
    first: str | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """``df`` with a column ``name``: 0, 1, 2... within each group.

    ``within`` names the group's columns, none of them null.  ``spread``
    names columns that tell the rows of a group apart; they choose the block
    and the order in it.  Rows that agree in all of them are numbered in any
    order.  ``rows`` is the table's row count or an estimate of it and only
    sets the number of blocks.  With ``first``, a column without nulls, rows
    with a smaller value come before all others of their group.  ``facts``
    may hold one row a group, whose other columns are added to its rows.
    """
    blocks = rows // ROWS_PER_BLOCK + 1
    block, before, base = free_names(df, "block", "before", "base")
    df = df.withColumn(block, F.pmod(F.xxhash64(*spread), F.lit(blocks)).cast("int"))
    keys = [*within, *([first] if first else []), block]
    counts = df.groupBy(*keys).agg(F.count("*").alias(before))
    ahead = Window.partitionBy(*keys[:-1]).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(before).over(ahead), F.lit(0))
    if first:
        # Blocks are summed within one value of `first`, then the values
        # within the group, so no window sees more than one row of each.
        total = counts.groupBy(*within, first).agg(F.sum(before).alias(base))
        lower = Window.partitionBy(*within).orderBy(first).rowsBetween(Window.unboundedPreceding, -1)
        total = total.withColumn(base, F.coalesce(F.sum(base).over(lower), F.lit(0)))
        counts = counts.withColumn(before, offset).join(total, [*within, first])
        counts = counts.select(*keys, (F.col(before) + F.col(base)).alias(before))
    else:
        counts = counts.withColumn(before, offset)
    told = []
    if facts is not None:
        told = [c for c in facts.columns if c not in within]
        counts = counts.join(facts, within)
    in_block = Window.partitionBy(*keys).orderBy(*spread)
    columns = [c for c in df.columns if c != block]
    return df.join(counts, keys).select(
        *columns, *told, (F.col(before) + F.row_number().over(in_block) - 1).alias(name)
    )
