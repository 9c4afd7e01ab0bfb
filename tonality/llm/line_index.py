"""Reversible removal of lines that many documents repeat.

A line counts as repeated when documents enough hold it; it then stays only in
the one with the largest id.  The index holds, for all documents inserted so
far, which long lines each one has, how many documents have each line, and
cuckoo filters of the repeated lines, dealt over shards.  Inserting or removing
documents updates all three, so a corpus can grow and shrink without being
read again, and a line comes back once too few documents repeat it.

Cleaning asks the filters first: a line that they do not hold is not repeated.
Only the few others are joined with the exact counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm import cuckoo
from tonality.llm.frames import free_names, join_facts, replace_columns
from tonality.session import ensure_checkpoint_dir, list_subdirs, path_exists

SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Filters above this size are not sent to the tasks; all lines then meet the
#: exact counts.
MOST_FILTER_BYTES = 64 << 20
LINE = ["key", "check"]
FILTERS = "shard int, part int, size int, marks binary"
COUNTS = "key long, check long, docs long, keeper long, change int"
REFERENCES = "doc_id long, key long, check long, change int"


def _key_texts(text: Column, least_chars: int) -> Column:
    """Each line stripped and in lower case; null where it is short."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    bare = F.transform(lines, lambda line: F.translate(F.btrim(line, F.lit(SPACE)), UPPER, UPPER.lower()))
    return F.transform(bare, lambda line: F.when(F.length(line) >= least_chars, line))


def _keep_lines(texts: pd.Series, keys: pd.Series, gone: pd.Series) -> pd.DataFrame:
    """Texts without the lines whose keys are gone; nulls without a list."""
    rows = []
    for text, line_keys, lost in zip(texts, keys, gone, strict=True):
        if lost is None:
            rows.append((None, None))
            continue
        stay = ~np.isin(line_keys, lost)
        lines = text.split("\n")
        rows.append(("\n".join(line for line, s in zip(lines, stay, strict=True) if s), len(lines) - int(stay.sum())))
    return pd.DataFrame(rows, columns=["text", "n_dropped"]).astype({"n_dropped": "Int64"})


def _tables(rows: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(m, np.uint16).reshape(-1, cuckoo.PLACES).copy() for m in rows.sort_values("part")["marks"]]


class LineIndex:
    """The index in ``folder``, new or written before.

    ``shards`` must stay the same; choose it so that a shard holds some
    millions of repeated lines at most.  An update that is cut short leaves the
    index as it was.
    """

    def __init__(
        self, spark: SparkSession, folder: str, least_chars: int = 20, least_docs: int = 3, shards: int = 64
    ) -> None:
        ensure_checkpoint_dir(spark)
        self.spark, self.folder = spark, folder
        self.least_chars, self.least_docs, self.shards = least_chars, least_docs, shards

    def _versions(self) -> list[str]:
        """Folders of the finished updates, oldest first."""
        found = {}
        for name in list_subdirs(self.spark, self.folder):
            if path_exists(self.spark, f"{self.folder}/{name}/filters/_SUCCESS"):
                found.setdefault(int(name.split("-")[0]), f"{self.folder}/{name}")
        return [found[n] for n in sorted(found)]

    def _read(self, table: str, schema: str, every: bool = False) -> DataFrame:
        """A table of the last update, or the rows of all updates."""
        paths = [f"{v}/{table}" for v in self._versions()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(paths if every else paths[-1:]))

    def references(self) -> DataFrame:
        """(doc_id, key, check): the long lines of every document held."""
        rows = self._read("references", REFERENCES, every=True)
        if len(self._versions()) < 2:
            return rows.select("doc_id", *LINE)
        return rows.groupBy("doc_id", *LINE).agg(F.sum("change").alias("held")).where("held > 0").select("doc_id", *LINE)

    def counts(self) -> DataFrame:
        """(key, check, docs, keeper): each line's documents and largest id."""
        return self._read("counts", COUNTS).where("docs > 0").select(*LINE, "docs", "keeper")

    def insert(self, docs: DataFrame) -> None:
        """Add documents (doc_id, text).  One held already adds its new lines
        only.  Rows without an id are not counted."""
        texts = F.array_distinct(F.array_compact(_key_texts(F.col("text"), self.least_chars)))
        new = (
            docs.where(F.col("doc_id").isNotNull())
            .select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(texts).alias("line"))
            .select("doc_id", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("check"))
            .distinct()
        )
        if self._versions():
            new = new.join(self.references(), ["doc_id", *LINE], "left_anti")
        self._update(new, 1)

    def remove(self, doc_ids: DataFrame) -> None:
        """Forget the documents with these ids."""
        self._update(self.references().join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi"), -1)

    def _update(self, changed: DataFrame, change: int) -> None:
        at = f"{self.folder}/{len(self._versions())}-{uuid.uuid4().hex[:8]}"
        changed.withColumn("change", F.lit(change)).write.parquet(f"{at}/references")
        changed = self.spark.read.schema(REFERENCES).parquet(f"{at}/references")
        # A line's largest id can only be told from its references when
        # documents leave; these are read for the lines concerned alone.
        keepers = changed
        if change < 0:
            left = self.references().join(changed, ["doc_id", *LINE], "left_anti")
            keepers = left.join(changed.select(*LINE).distinct(), LINE, "left_semi")
        old = self.counts().select(*LINE, "docs", "keeper", F.lit(0).cast("long").alias("more"), F.lit(False).alias("touched"))
        moved = changed.groupBy(*LINE).agg(F.sum("change").alias("more"))
        kept = keepers.groupBy(*LINE).agg(F.max("doc_id").alias("keeper"))
        moved = moved.join(kept, LINE, "left").select(
            *LINE, F.lit(0).cast("long").alias("docs"), "keeper", "more", F.lit(True).alias("touched")
        )
        both = old.unionByName(moved).groupBy(*LINE).agg(
            F.sum("docs").alias("before"),
            (F.sum("docs") + F.sum("more")).alias("docs"),
            F.max("keeper").alias("largest"),
            F.max(F.when(F.col("touched"), F.col("keeper"))).alias("left_with"),
            F.max("touched").alias("touched"),
        )
        keeper = F.col("largest") if change > 0 else F.when(F.col("touched"), F.col("left_with")).otherwise(F.col("largest"))
        was, now = (F.col(c) >= self.least_docs for c in ("before", "docs"))
        both.select(
            *LINE, "docs", keeper.alias("keeper"), (now.cast("int") - was.cast("int")).alias("change")
        ).write.parquet(f"{at}/counts")
        self._update_filters(self.spark.read.schema(COUNTS).parquet(f"{at}/counts"), f"{at}/filters")

    def _update_filters(self, counts: DataFrame, path: str) -> None:
        """Lines that became repeated enter their shard's filter, others leave."""

        def update(changes: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            shard = int((changes if len(changes) else held)["shard"].iloc[0])
            keys = changes["key"].to_numpy(np.int64).view(np.uint64)
            come = changes["change"].to_numpy() > 0
            tables = _tables(held) or [cuckoo.table_for(int(come.sum()))]
            cuckoo.remove(tables, keys[~come])
            cuckoo.add(tables, keys[come])
            return pd.DataFrame(
                {"shard": shard, "part": range(len(tables)), "size": [len(t) for t in tables], "marks": [t.tobytes() for t in tables]}
            )

        shard = F.pmod("check", F.lit(self.shards)).cast("int").alias("shard")
        changes = counts.where("change != 0").select(shard, "key", "change")
        held = self._read("filters", FILTERS)
        changes.groupBy("shard").cogroup(held.groupBy("shard")).applyInPandas(update, FILTERS).write.parquet(path)

    def _may_repeat(self, lines: DataFrame) -> DataFrame:
        """``lines`` without those that the filters rule out."""
        filters = self._read("filters", FILTERS)
        if (filters.agg(F.sum(F.length("marks"))).first()[0] or 0) > MOST_FILTER_BYTES:
            return lines
        rows = filters.toPandas()
        shards, held = self.shards, {int(s): _tables(part) for s, part in rows.groupby("shard")}

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                shard = batch["check"].to_numpy() % shards
                keys = batch["key"].to_numpy(np.int64).view(np.uint64)
                found = np.zeros(len(batch), bool)
                for s in np.unique(shard):
                    if s in held:
                        found[shard == s] = cuckoo.may_hold(held[s], keys[shard == s])
                yield batch[found]

        return lines.mapInPandas(scan, lines.schema)

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` without repeated lines, with ``n_lines`` (before) and
        ``n_dropped``.

        The documents should have been inserted; their other columns stay.  A
        null or empty text is one empty line, and a null text stays null.
        """
        columns = replace_columns(docs, ["text", "n_lines", "n_dropped"])
        kept, gone, ident = free_names(docs, "kept", "gone", "ident")
        held = self._may_repeat(self.references()).checkpoint()
        repeated = self.counts().where(F.col("docs") >= self.least_docs).checkpoint()
        lost = join_facts(held, repeated, LINE, "docs", held.count()).where(F.col("doc_id") != F.col("keeper"))
        lost = lost.groupBy(F.col("doc_id").alias(ident)).agg(F.collect_list("key").alias(gone))
        # Short lines have the key 0, which is never lost.
        keys = F.transform(
            _key_texts(F.col("text"), self.least_chars),
            lambda line: F.when(line.isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(line)),
        )
        some = F.col(gone).isNotNull()
        keep = F.pandas_udf(_keep_lines, "text string, n_dropped long")
        cut = keep(F.when(some, F.col("text")), F.when(some, keys), F.col(gone))
        return (
            docs.join(lost, F.col("doc_id") == F.col(ident), "left")
            .withColumn(kept, cut)
            .select(
                *columns,
                F.coalesce(F.col(kept)["text"], F.col("text")).alias("text"),
                F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long").alias("n_lines"),
                F.coalesce(F.col(kept)["n_dropped"], F.lit(0)).cast("long").alias("n_dropped"),
            )
        )
