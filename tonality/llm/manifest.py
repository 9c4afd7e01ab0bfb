"""A Merkle manifest of a document table: which documents still are what they were.

Every document is a leaf, a digest of its fields.  The leaves of one source,
in the order of their ids, are hashed in runs of 16, the digests of those runs
again, and so on up to one digest a source; the sources' digests are hashed in
the same way up to one root.  ``build`` stores each level as rows that name
their parent.  ``verify`` lets documents, as they are today, climb those rows
with a recursive query: a document is untouched if its digest, folded with the
stored siblings on its way, gives the stored root.

The leaves of a run share all that lies above it, so a run climbs as one row.
Near the root many runs meet the same node; such a node is joined in several
copies, so that no task gets them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonality.llm.frames import broadcast_if_small
from tonality.session import list_subdirs, new_work_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 16
HEX = 64
#: Documents below a node for which one copy of it is joined.
LEAVES_PER_COPY = 1024
#: The tree above the sources.
TOP = -1


def leaf_digest(fields=FIELDS) -> Column:
    """SHA-256 of the fields, each as its byte count and value; null as ``-``."""
    texts = [F.col(f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _numbered(rows: DataFrame, path: str, order: list[str], within: list[str]) -> DataFrame:
    """``rows`` with ``slot`` (0, 1, 2... in ``order`` within each group) and
    ``n`` (rows of the group).  ``order`` begins with the group's columns.

    Rows are sorted by ranges, so a group of any size spreads over many tasks;
    only the row counts of groups by task are summed up in windows.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path).withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy(*within, "part").agg(F.min("place").alias("start"), F.count("*").alias("rows"))
    group = Window.partitionBy(*within)
    ahead = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *[F.col(c).alias(f"_{c}") for c in (*within, "part")],
        (F.col("start") - F.coalesce(F.sum("rows").over(ahead), F.lit(0))).alias("start"),
        F.sum("rows").over(group).alias("n"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in within] + [F.col("part") == F.col("_part")]
    return placed.join(parts, same).select(*rows.columns, (F.col("place") - F.col("start")).alias("slot"), "n")


def _node_id(tree: Column, level: int, run: Column) -> Column:
    return F.concat_ws("/", tree.cast("string"), F.lit(str(level)), run.cast("string"))


def _levels(spark: SparkSession, nodes: DataFrame, largest: int, trees: int, folder: str) -> DataFrame:
    """Write the nodes above ``nodes`` (tree, slot, n, digest, leaves) level by
    level and return the last digest of each tree: (tree, digest, leaves)."""
    tops = nodes.where("n = 1").select("tree", "digest", "leaves")
    level = 0
    while largest > 1:
        kids = F.transform(F.array_sort(F.collect_list(F.struct("slot", "digest"))), lambda kid: kid["digest"])
        runs = (
            nodes.where("n > 1")
            .groupBy("tree", F.expr(f"slot div {RUN}").alias("run"), "n")
            .agg(F.array_join(kids, "").alias("kids"), F.sum("leaves").alias("leaves"))
            .withColumn("n", F.expr(f"(n + {RUN - 1}) div {RUN}"))
        )
        last = F.col("n") == 1
        # The last run of a source hangs below the tree of sources, if any.
        above = F.when(~last, _node_id(F.col("tree"), level + 1, F.expr(f"run div {RUN}")))
        if trees > 1:
            above = above.when(F.col("tree") != TOP, _node_id(F.lit(TOP), 0, F.expr(f"tree div {RUN}")))
        path = f"{folder}/tree={'top' if trees == 0 else 'sources'}/level={level}"
        runs.select(
            _node_id(F.col("tree"), level, F.col("run")).alias("id"),
            above.alias("up"),
            F.when(last, F.pmod("tree", F.lit(RUN))).otherwise(F.pmod("run", F.lit(RUN))).cast("int").alias("up_slot"),
            "tree",
            "run",
            "n",
            "leaves",
            "kids",
            F.sha2("kids", 256).alias("digest"),
        ).write.parquet(path)
        nodes = spark.read.parquet(path).withColumnRenamed("run", "slot")
        tops = tops.unionByName(nodes.where("n = 1").select("tree", "digest", "leaves"))
        largest = -(-largest // RUN)
        level += 1
    return tops


def build(docs: DataFrame, folder: str, fields=FIELDS, source: str = "source", doc_id: str = "doc_id") -> None:
    """Write the manifest of ``docs`` to ``folder``, which must be new.

    A null source is a source of its own and comes first.  Rows that share an
    id are told apart, and ordered, by their digests.  Only ``fields`` are
    hashed; other columns are ignored.  An empty table gives an empty manifest,
    whose root is the digest of an empty text.
    """
    spark = docs.sparkSession
    leaves = docs.select(
        F.col(source).cast("string").alias("source"), F.col(doc_id).cast("long").alias("doc_id"), leaf_digest(fields).alias("digest")
    )
    leaves = _numbered(leaves, f"{folder}/sorted", ["source", "doc_id", "digest"], ["source"])
    sizes = leaves.groupBy("source").agg(F.max("n").alias("size"))
    sources = _numbered(sizes, f"{folder}/sources", ["source"], []).select(
        F.col("source").alias("_source"), F.col("slot").alias("tree")
    )
    leaves.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("_source"))).select(
        "tree", "slot", "n", "doc_id", "digest", F.lit(1).cast("long").alias("leaves")
    ).write.parquet(f"{folder}/placed")
    leaves = spark.read.parquet(f"{folder}/placed")
    largest, trees = leaves.agg(F.max("n"), F.max("tree") + 1).first()
    trees = trees or 0
    _levels(spark, leaves, largest or 0, trees, folder).write.parquet(f"{folder}/subroots")
    subroots = spark.read.parquet(f"{folder}/subroots")
    top = subroots.select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("slot"), F.lit(trees).cast("long").alias("n"), "digest", "leaves"
    )
    root = _levels(spark, top, trees, 0, folder)
    root.select(F.col("digest").alias("root")).write.parquet(f"{folder}/root")
    alone = F.col("n") == 1
    up = F.when(~alone, _node_id(F.col("tree"), 0, F.expr(f"slot div {RUN}")))
    if trees > 1:
        up = up.otherwise(_node_id(F.lit(TOP), 0, F.expr(f"tree div {RUN}")))
    subroots = subroots.select("tree", F.col("digest").alias("subroot"))
    leaves.join(broadcast_if_small(subroots), "tree").select(
        "doc_id",
        "digest",
        "subroot",
        up.alias("up"),
        F.pmod(F.when(alone, F.col("tree")).otherwise(F.col("slot")), F.lit(RUN)).cast("int").alias("up_slot"),
    ).write.parquet(f"{folder}/leaves")


#: Runs of leaves rise to the root, one stored node a step.
CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT run, up, up_slot, copies, folded, above FROM start
    UNION ALL
    SELECT climb.run, node.up, node.up_slot, node.up_copies,
           transform(climb.folded, f -> sha2(overlay(node.kids PLACING f FROM climb.up_slot * {HEX} + 1 FOR {HEX}), 256)),
           concat(climb.above, overlay(node.kids PLACING '' FROM climb.up_slot * {HEX} + 1 FOR {HEX}))
    FROM climb JOIN node ON climb.up = node.id AND pmod(xxhash64(climb.run), climb.copies) = node.copy
)
SELECT run, folded, above FROM climb WHERE up IS NULL
"""


def _nodes(spark: SparkSession, folder: str) -> DataFrame:
    """All stored nodes with the number of copies of their parents."""
    found = [
        f"{folder}/{tree}/{level}" for tree in ("tree=sources", "tree=top") for level in list_subdirs(spark, f"{folder}/{tree}")
    ]
    schema = "id string, up string, up_slot int, leaves long, kids string"
    if not found:
        return spark.createDataFrame([], f"{schema}, copies long, up_copies long")
    nodes = spark.read.schema(schema).parquet(*found).withColumn("copies", F.expr(f"leaves div {LEAVES_PER_COPY} + 1"))
    parents = nodes.select(F.col("id").alias("up"), F.col("copies").alias("up_copies"))
    return nodes.join(parents, "up", "left")


def _ranked(rows: DataFrame) -> DataFrame:
    """Rows with their place among those that share an id: ids are unique in
    sound tables, so these groups are small."""
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy("doc_id").orderBy("digest")))


def verify(
    docs: DataFrame, folder: str, fields=FIELDS, doc_id: str = "doc_id", work: str | None = None
) -> DataFrame:
    """Every document of the manifest in ``folder``, with whether ``docs``
    still hold it unchanged.

    Returns doc_id, leaf, subroot, root, proof_sha256 (the digest of all its
    siblings up to the root), folded_root and verified.  A document that is
    gone has no folded_root and is not verified; documents that the manifest
    does not know are left out.  ``work`` is a new folder for the steps
    between; by default one in the session's work folder.
    """
    spark = docs.sparkSession
    work = work or new_work_dir(spark, "verify")
    now = _ranked(docs.select(F.col(doc_id).cast("long").alias("doc_id"), leaf_digest(fields).alias("digest"))).select(
        F.col("doc_id").alias("_id"), F.col("nth").alias("_nth"), F.col("digest").alias("now")
    )
    leaves = _ranked(spark.read.parquet(f"{folder}/leaves"))
    known = leaves.join(now, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("nth") == F.col("_nth")), "left")
    _nodes(spark, folder).write.parquet(f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")
    # A document that is alone in the table has no run above it.
    run = F.coalesce(F.col("up"), F.lit("none"))
    (
        known.groupBy(run.alias("run"))
        .agg(F.collect_list(F.struct("up_slot", "doc_id", "digest", "subroot", "now")).alias("docs"))
        .join(nodes.select(F.col("id").alias("run"), "up", F.col("up_slot"), F.col("up_copies").alias("copies"), "kids"), "run", "left")
        .write.parquet(f"{work}/start")
    )
    start = spark.read.parquet(f"{work}/start")
    at = "doc.up_slot * {0} + 1 FOR {0}".format(HEX)
    folded = f"transform(docs, doc -> CASE WHEN kids IS NULL THEN doc.now ELSE sha2(overlay(kids PLACING doc.now FROM {at}), 256) END)"

    # The recursion runs in a session of its own, where the number of its rows
    # has no limit; the caller's settings stay as they are.
    own = spark.newSession()
    own.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    own.read.parquet(f"{work}/start").select(
        "run", "up", "up_slot", "copies", F.expr(folded).alias("folded"), F.lit("").alias("above")
    ).createOrReplaceTempView("start")
    own.read.parquet(f"{work}/nodes").select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy")
    ).createOrReplaceTempView("node")
    own.sql(CLIMB).write.parquet(f"{work}/climbed")

    root = spark.read.parquet(f"{folder}/root").first()
    root = root["root"] if root else None
    siblings = f"coalesce(overlay(kids PLACING '' FROM {at}), '')"
    return (
        start.join(spark.read.parquet(f"{work}/climbed"), "run")
        .select("kids", "above", F.inline(F.arrays_zip("docs", "folded")))
        .selectExpr("kids", "above", "docs AS doc", "folded")
        .select(
            "doc.doc_id",
            F.col("doc.digest").alias("leaf"),
            "doc.subroot",
            F.lit(root).alias("root"),
            F.sha2(F.concat(F.expr(siblings), "above"), 256).alias("proof_sha256"),
            F.col("folded").alias("folded_root"),
            F.coalesce(F.col("folded") == F.lit(root), F.lit(False)).alias("verified"),
        )
    )
