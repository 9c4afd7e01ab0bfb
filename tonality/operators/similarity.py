"""Near-duplicate posts: MinHash banding, exact verification, components.

Posts are compared by the Jaccard index of their shingle sets (consecutive
word triples of the normalized text, or the word set for posts under three
words).  Every pair that reaches the threshold ends up in one cluster:

1. Posts with identical shingle sets are grouped by a SHA-256 digest of the
   set and linked to the group's smallest id (a star), through a grouped
   minimum and a join, so a bot that posts the same text many times costs
   linear work and only digests are shuffled.
2. Each distinct set gets a MinHash signature of ``bands * rows`` values, each
   from its own mix of the shingles' ``xxhash64`` values.  Sets that
   agree on all rows of some band share a bucket, and those that also agree
   on one of the ``finer`` bands after it share a finer bucket.  Every
   member of a bucket is compared with its smallest and largest member only,
   which joins most of a large group at little cost.
3. Candidate links are verified with the exact Jaccard index and kept at
   ``threshold`` or above, and their connected components are found.
4. Similar sets that are still in different components are found by their
   rarest shingles.  Two sets can only be similar if they share one of these,
   early enough in both for the rest to make up the overlap.  So no pair is
   missed.  These links are verified too and join the components.

The cluster id is the smallest post id of the component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonality.operators.components import connected_components
from tonality.operators.parse import barrier
from tonality.session import ensure_checkpoint_dir


def words_of(clean_text: Column) -> Column:
    return F.regexp_extract_all(clean_text, F.lit("[a-zA-Z]+"), 0)


#: Three words in a row, found at each word.
TRIPLE = "(?=([a-zA-Z]++ [a-zA-Z]++ [a-zA-Z]++))[a-zA-Z]++ "


def shingle_set(words: Column) -> Column:
    """Sorted distinct word triples of a column of ``words_of``, or the words
    when there are fewer than three."""
    triples = F.regexp_extract_all(F.array_join(words, " "), F.lit(TRIPLE), F.lit(1))
    return F.sort_array(F.array_distinct(F.when(F.size(words) >= 3, triples).otherwise(words)))


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def _size_class(n: Column) -> Column:
    """Classes of sizes, each up to a tenth larger than the one before."""
    return F.floor(F.log(n.cast("double")) / math.log(1.1) + 1e-9).cast("int")


def rare_shingle_pairs(sets: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """(a, b): all pairs of ``sets`` (rep, s) that may reach the threshold and
    have different labels in ``labels`` (node, label)."""
    shingles = sets.select("rep", F.explode(F.transform("s", lambda x: F.xxhash64(x))).alias("g"))
    often = shingles.groupBy("g").agg(F.count("*").alias("often"))
    ordered = shingles.join(often, "g").groupBy("rep").agg(F.sort_array(F.collect_list(F.struct("often", "g"))).alias("g"))
    n = F.size("g")
    # Rounding must not shorten what is compared.
    first = n - F.ceil(n * threshold - 1e-9).cast("int") + 1
    # Shingles that no other set has leave less to share, which limits the size
    # of a similar set.  Posts of one template, each with words of its own, thus
    # meet only where they can be similar.
    shared = F.size(F.filter("g", lambda x: x["often"] > 1))
    least = F.ceil(n * threshold - 1e-9)
    most = F.floor(F.least(n / threshold, shared * ((1 + threshold) / threshold) - n) + 1e-9)
    rare = (
        ordered.where(most >= least)
        .join(labels.withColumnRenamed("node", "rep"), "rep", "left")
        .select(
            "rep",
            F.coalesce("label", "rep").alias("label"),
            n.alias("n"),
            F.sequence(_size_class(least), _size_class(most)).alias("others"),
            F.posexplode(F.slice("g", 1, first)).alias("at", "g"),
        )
        .select("rep", "label", "n", "others", (F.col("n") - F.col("at")).alias("left"), F.col("g.g").alias("g"))
        .checkpoint()
    )
    # A shingle whose sets are all in one component has nothing to add.
    apart = rare.groupBy("g").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    rare = rare.join(apart.select("g"), "g", "left_semi").select(
        "rep", "label", "n", "left", "g", _size_class(F.col("n")).alias("size"), F.explode("others").alias("other")
    ).checkpoint()
    x, y = rare.alias("x"), rare.alias("y")
    needed = (F.col("x.n") + F.col("y.n")) * (threshold / (1 + threshold)) - 1e-9
    return (
        x.join(
            y,
            (F.col("x.g") == F.col("y.g"))
            & (F.col("x.size") == F.col("y.other"))
            & (F.col("x.other") == F.col("y.size"))
            & (F.col("x.rep") < F.col("y.rep"))
            & (F.col("x.label") != F.col("y.label"))
            & (F.least("x.left", "y.left") >= needed),
        )
        .select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b"))
        .distinct()
    )


def _mixed(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """A 64-bit hash of two values."""
    out = (a ^ (b * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def minhash_buckets(sets: DataFrame, bands: int, rows: int, finer: int) -> DataFrame:
    """(rep, bucket): the buckets of each non-empty set of ``sets`` (rep, s)."""
    rng = np.random.default_rng(11)
    flips, factors = rng.integers(0, 1 << 64, (2, bands * rows), np.uint64)
    factors |= np.uint64(1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes = batch.column(1)
            *starts, end = hashes.offsets.to_numpy()
            values = hashes.values.to_numpy()[:end].view(np.uint64)
            by_band = []
            for band in range(bands):
                key = np.zeros(batch.num_rows, np.uint64)
                for i in range(band * rows, (band + 1) * rows):
                    key = _mixed(key, np.minimum.reduceat((values ^ flips[i]) * factors[i], starts))
                by_band.append(key)
            for band, key in enumerate(by_band):
                for more in range(finer + 1):
                    both = _mixed(key, by_band[(band + more) % bands]) if more else key
                    bucket = _mixed(both, np.full(len(key), band * (finer + 1) + more, np.uint64))
                    yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bucket.view(np.int64))], ["rep", "bucket"])

    hashed = sets.select("rep", F.transform("s", lambda x: F.xxhash64(x)).alias("hashes"))
    return hashed.mapInArrow(scan, T.StructType([sets.schema["rep"], T.StructField("bucket", T.LongType())]))


def near_duplicates(
    keyed: DataFrame,
    threshold: float = 0.8,
    bands: int = 20,
    rows: int = 5,
    finer: int = 3,
) -> DataFrame:
    """(id, cluster_id) for every post in a cluster of two or more."""
    spark = keyed.sparkSession
    ensure_checkpoint_dir(spark)
    words = barrier(keyed, F.col("id"), words_of(F.col("clean_text")).alias("words")).where(F.size("words") > 0)
    posts = barrier(words, F.col("id"), shingle_set(F.col("words")).alias("s"))
    # A 256-bit digest of the sorted set stands for the set in the shuffle.
    posts = posts.select("id", "s", F.sha2(F.array_join("s", "\u0001"), 256).alias("digest")).checkpoint()

    # 1. identical sets: star to the smallest id of each set
    firsts = posts.groupBy("digest").agg(F.min("id").alias("rep"))
    members = posts.select("id", "digest").join(firsts, "digest").select("id", "rep").checkpoint()
    reps = posts.join(firsts.withColumnRenamed("rep", "id"), ["digest", "id"], "left_semi").select(
        F.col("id").alias("rep"), "s"
    ).checkpoint()

    # 2. MinHash bands over distinct sets
    bucket = Window.partitionBy("bucket")
    ends = minhash_buckets(reps, bands, rows, finer).select(
        "rep", F.min("rep").over(bucket).alias("lo"), F.max("rep").over(bucket).alias("hi")
    )
    pairs = F.array(F.struct(F.col("lo").alias("a"), F.col("rep").alias("b")), F.struct(F.col("rep").alias("a"), F.col("hi").alias("b")))
    cand = ends.where("lo != hi").select(F.inline(pairs)).where("a != b").distinct()

    # 3. exact verification, and components over representatives
    def verified(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(reps.select(F.col("rep").alias("a"), F.col("s").alias("sa")), "a")
            .join(reps.select(F.col("rep").alias("b"), F.col("s").alias("sb")), "b")
            .where(jaccard(F.col("sa"), F.col("sb")) >= F.lit(threshold))
            .select("a", "b")
        )

    labels = connected_components(verified(cand))

    # 4. similar sets in different components
    more = verified(rare_shingle_pairs(reps, labels, threshold)).checkpoint()
    if not more.isEmpty():
        labels = connected_components(more.unionByName(labels.select(F.col("node").alias("a"), F.col("label").alias("b"))))
    labelled = members.join(labels.withColumnRenamed("node", "rep"), "rep", "left").select(
        "id", F.coalesce("label", "rep").alias("cluster_id")
    )
    sizes = labelled.groupBy("cluster_id").agg(F.count("*").alias("size")).where(F.col("size") >= 2)
    return labelled.join(sizes, "cluster_id").select("id", "cluster_id")
