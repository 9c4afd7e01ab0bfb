"""Even shards that keep linked documents together.

Documents are linked when they belong to the same group, by default when
their texts are equal.  Balanced label propagation places them: every linked
document starts in a shard chosen by a hash; in each round the groups count
their members by shard, and each document wants to be where most of its
groups' members are.  As many move as the shards have room for, and between
full shards as many as come the other way.  The rounds end when nobody wants
or is able to move.  Documents without links then fill the shards up, so that
the shards' row counts differ by one at most.

A group is never gathered in one task: rounds are grouped counts and joins of
(document, group) with (group, shard, count), which has at most one row for
each group and shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonality.llm.frames import free_names, join_facts
from tonality.llm.numbering import number_rows
from tonality.session import ensure_checkpoint_dir

LAW = "rows"
MOST_ROUNDS = 30


def _loads(placed: DataFrame, shards: int) -> list[int]:
    """Documents in each shard: one number a shard comes to the driver."""
    found = {r[0]: r[1] for r in placed.groupBy("shard").count().collect()}
    return [found.get(i, 0) for i in range(shards)]


def _by_shard(values: list, shard: str = "shard"):
    return F.element_at(F.array(*(F.lit(v) for v in values)), F.col(shard) + 1)


def _admitted(asked: dict[tuple[int, int], int], room: list[int]) -> list[int]:
    """How many may move from each shard to each other: those who swap, and
    then those who fit into the room left."""
    moves = [0] * len(room) ** 2
    for (a, b), n in sorted(asked.items()):
        swapped = min(n, asked.get((b, a), 0))
        fits = min(n - swapped, room[b])
        room[b] -= fits
        moves[a * len(room) + b] = swapped + fits
    return moves


def propagate(members: DataFrame, quotas: list[int], seed: int = 0, most_rounds: int = MOST_ROUNDS) -> DataFrame:
    """(node, shard) for every node of ``members`` (node, group).

    Nodes that share a group are linked; a node may be in several groups and
    repeated rows count once.  ``quotas`` holds the room of each shard, about
    the same in all; together they hold all nodes.  The result is whole after
    any number of rounds: more only cut fewer links.
    """
    ensure_checkpoint_dir(members.sparkSession)
    shards = len(quotas)
    members = members.distinct().checkpoint()
    placed = members.select("node", F.lit(seed).alias("seed")).distinct().checkpoint()
    nodes, idle = placed.count(), 0
    # Dealt out one by one, so that no shard begins with too many.
    placed = number_rows(placed, ["seed"], ["seed", "node"], "nth", nodes)
    placed = placed.select("node", F.pmod("nth", F.lit(shards)).cast("int").alias("shard")).checkpoint()
    for turn in range(most_rounds):
        room = [max(0, q - n) for q, n in zip(quotas, _loads(placed, shards), strict=True)]
        # Every second round looks only at shards with room, where a group can
        # gather although its fullest shard takes no more.
        open_to = [turn % 2 == 0 or r > 0 for r in room]
        # What each group offers: its members' count in every shard.
        seated = members.join(placed, "node").checkpoint()
        tally = seated.groupBy("group", "shard").agg(F.count("*").alias("votes"))
        # Other ties in each round turn the ways of those who found no partner.
        wish = F.struct("votes", F.xxhash64(F.lit(seed), F.lit(turn), "group", "shard").alias("tie"), F.col("shard").alias("to"))
        offers = tally.select(
            "group", "shard", "votes", wish.alias("own"),
            F.max(F.when(_by_shard(open_to), wish)).over(Window.partitionBy("group")).alias("best"),
        ).checkpoint()
        wanted = (
            join_facts(seated, offers, ["group", "shard"], "votes", seated.count())
            .groupBy("node", "shard")
            .agg(F.max(F.when(F.col("best") > F.col("own"), F.col("best"))).alias("best"), F.max("own").alias("own"))
            .select("node", "shard", F.when(F.col("best") > F.col("own"), F.col("best.to")).alias("to"))
            .checkpoint()
        )
        movers = wanted.where("to is not null and to != shard")
        asked = {(r[0], r[1]): r[2] for r in movers.groupBy("shard", "to").count().collect()}
        moves = _admitted(asked, room)
        idle = 0 if any(moves) else idle + 1
        if idle == 2 or (not asked and turn % 2 == 0):
            break
        flow = F.element_at(F.array(*(F.lit(m) for m in moves)), F.col("shard") * shards + F.col("to") + 1)
        moved = number_rows(movers, ["shard", "to"], ["node"], "nth", nodes).where(F.col("nth") < flow)
        placed = placed.join(moved.select("node", "to"), "node", "left")
        placed = placed.select("node", F.coalesce("to", "shard").alias("shard")).checkpoint()
    return placed


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) of every row.

    Shards are numbered from 0 and hold equal numbers of rows, or one more in
    the first ones.  Rows with equal texts share a shard as far as that
    allows; a group larger than a shard fills whole shards.  ``slot`` numbers
    a shard's rows from 0 without gaps.  ``size`` is the text's length in
    UTF-8 bytes plus one and ``text_crc32`` its checksum, both of an empty
    text where the text is null.  Repeated rows are placed one by one.
    ``law`` is always ``rows``: rows move when the table grows, so
    ``grown_shard``, the shard under one shard more, is null.  ``keep`` names
    columns of ``docs`` to add, other than those above.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    (node,) = free_names(docs, "node")
    docs = docs.withColumn(node, F.monotonically_increasing_id())
    if keep:
        # Numbers given anew for the last join could differ.
        docs = docs.select("doc_id", "text", *(c for c in keep if c not in ("doc_id", "text")), node).checkpoint()
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("group"),
        F.col(node).alias("node"),
    ).checkpoint()
    total = rows.count()
    quotas = [total // shards + (i < total % shards) for i in range(shards)]
    groups = rows.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    linked = join_facts(rows.select("node", "group"), groups, ["group"], "n", total)
    placed = propagate(linked.select("node", "group"), quotas, seed)
    # Linked rows keep their places as far as the quota goes; all others are
    # numbered through and fill the places left, shard after shard.
    ranked = number_rows(placed, ["shard"], ["node"], "slot", total).where(
        F.col("slot") < _by_shard(quotas)
    ).checkpoint()
    left = [q - n for q, n in zip(quotas, _loads(ranked, shards), strict=True)]
    rest = number_rows(
        rows.join(ranked.select("node"), "node", "left_anti").select("node", F.lit(0).alias("all")),
        ["all"], ["node"], "place", total,
    )
    ends = [sum(left[: i + 1]) for i in range(shards)]
    shard = F.size(F.filter(F.array(*(F.lit(e) for e in ends)), lambda e: e <= F.col("place")))
    starts = [q - e for q, e in zip(quotas, ends, strict=True)]
    filled = rest.select("node", "place", shard.alias("shard")).select(
        "node", "shard", (F.col("place") + _by_shard(starts)).alias("slot")
    )
    placed = rows.join(ranked.select("node", "shard", "slot").unionByName(filled), "node")
    if keep:
        placed = placed.join(docs.select(F.col(node).alias("node"), *keep), "node")
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit(LAW).alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        *keep,
    )
