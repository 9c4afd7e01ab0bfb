"""Latest row per key.

``latest_per_key`` keeps, for each key, the row with the greatest ordering
tuple.  It is a grouped ``max_by`` rather than a window: the aggregate runs a
partial step before the shuffle, so a key holding a large share of all rows
is reduced to one row per task before it moves, and no task ever holds all
rows of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_ORDER = ("timestamp", "topic", "partition", "offset")


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str] = MESSAGE_ORDER,
    values: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    if values is None:
        values = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*values), F.struct(*order)).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs).select(*keys, "_w.*", *([count_as] if count_as else []))
    return out


def earliest_per_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*values), F.struct(*order)).alias("_w"))
        .select(*keys, "_w.*")
    )
