"""Connected components of a link table, by alternating star contraction.

Each round links every node's larger neighbours to the smallest node in
reach, then does the same for its smaller neighbours.  The links shrink to
one star per component, whose centre is the component's smallest node, in a
number of rounds that grows with the logarithm of the longest chain.  Every
step is a grouped minimum and a join, so a node with very many links never
has to fit in one task, and each round is checkpointed to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.session import ensure_checkpoint_dir


def _state(links: DataFrame) -> tuple:
    """A fingerprint of the link set that does not depend on row order."""
    row = links.agg(
        F.count("*"),
        F.bit_xor(F.xxhash64("node", "label")),
        F.bit_xor(F.xxhash64("label", "node")),
    ).first()
    return tuple(row)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, label) for every node that has a link to another node.

    ``label`` is the smallest node of the component; the smallest node itself
    has no row of its own.  Links of a node to itself and links with a null
    end say nothing and are ignored; repeated links count once.  No links
    give no rows.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("label"))
        .distinct()
        .checkpoint()
    )
    before = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("label").alias("node"), F.col("node").alias("label")))
        least = both.groupBy("node").agg(F.least(F.min("label"), F.col("node")).alias("least"))
        larger = (
            both.join(least, "node")
            .where(F.col("label") > F.col("node"))
            .select(F.col("label").alias("node"), F.col("least").alias("label"))
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("label").alias("least"))
        links = (
            larger.join(least, "node")
            .select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("label").alias("node"), "least"))).alias("e"))
            .select(F.col("e.node").alias("node"), F.col("e.least").alias("label"))
            .where(F.col("node") != F.col("label"))
            .distinct()
            .checkpoint()
        )
        after = _state(links)
        if after == before:
            return links
        before = after
