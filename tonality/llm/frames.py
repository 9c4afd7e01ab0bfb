"""Small helpers for frames of unknown columns and sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """The wanted names, each with underscores in front until ``df`` has no
    column of that name."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        names.append(name)
    return names


def replace_columns(df: DataFrame, names: list[str]) -> list[str]:
    """The columns of ``df`` besides those that an operator puts in their place."""
    new = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in new]


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df``, marked to be broadcast if it has at most ``most_rows`` rows;
    above that a join shuffles both sides.  ``df`` should be cheap to count,
    such as a checkpoint, and have a few short columns."""
    return F.broadcast(df) if df.count() <= most_rows else df


def join_facts(rows: DataFrame, facts: DataFrame, keys: list[str], size: str, total: int) -> DataFrame:
    """``rows`` inner-joined with ``facts``, which has one row a key and tells
    in ``size`` how many of the ``total`` rows share it.

    A key with more than a thousandth of the rows would crowd one task, so its
    rows stay where they are: there are fewer than a thousand such facts, and
    they are broadcast.  All others are shuffled.  Both frames are read twice
    and should be checkpoints.
    """
    hot = F.broadcast(facts.where(F.col(size) > total // 1000))
    others = rows.join(hot.select(*keys), keys, "left_anti")
    return rows.join(hot, keys).unionByName(others.join(facts.where(F.col(size) <= total // 1000), keys))
