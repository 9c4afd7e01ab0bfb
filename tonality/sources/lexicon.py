"""Word lists: the positive, negative and stop lists.

A list is a set of exact-match entries, taken as written: untrimmed,
case-sensitive, comment and empty lines included.  Repeats and line order do
not matter to scoring.

Lists are read from a table of lines (``list_name, line_no, entry``) or from
text files with one entry per line.  Scoring inlines the entries as literal
sets, which Spark evaluates as hash lookups.  At most ``max_entries`` per
list are ever collected; beyond that the lists stay a distributed table and
scoring joins against it instead, so a list never pulls unbounded data to
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LIST_NAMES = ("positive", "negative", "stop")

# Upper bound on the entries inlined into a plan.  Real word lists hold a few
# thousand entries; a list beyond this is refused rather than collected.
DEFAULT_MAX_ENTRIES = 200_000


class LexiconError(ValueError):
    """A required list is missing."""


def lexicon_load(lines: DataFrame) -> DataFrame:
    """One row per distinct (list_name, entry) with the first line it is on."""
    return lines.groupBy("list_name", "entry").agg(
        F.min("line_no").cast("int").alias("first_line")
    )


def require_lists(lines: DataFrame, names=LIST_NAMES) -> None:
    """Fail when one of ``names`` has no line at all."""
    present = {
        r["list_name"]
        for r in lines.where(F.col("list_name").isin(*names))
        .select("list_name")
        .distinct()
        .collect()
    }
    missing = [n for n in names if n not in present]
    if missing:
        raise LexiconError(f"word list(s) missing: {', '.join(missing)}")


@dataclass(frozen=True)
class Lexicons:
    """The three lists, either inlined as Python sets or, when a list is too
    large to inline, kept as a distributed table of (list_name, entry) that
    scoring joins against."""

    positive: frozenset
    negative: frozenset
    stop: frozenset
    table: DataFrame | None = None
    #: Regular expressions; a word that one matches as a whole is a stop word too.
    stop_patterns: tuple[str, ...] = ()

    @property
    def inline(self) -> bool:
        return self.table is None

    def frame(self, spark: SparkSession) -> DataFrame:
        """The lists as a (list_name, entry) table of distinct rows."""
        if self.table is not None:
            return self.table.distinct()
        rows = [(n, w) for n, ws in (("positive", self.positive), ("negative", self.negative), ("stop", self.stop)) for w in ws]
        return spark.createDataFrame(rows, "list_name string, entry string")

    def flags(self, df: DataFrame, col: str) -> DataFrame:
        """``df`` with boolean ``in_positive`` and ``in_negative`` for ``col``."""
        if self.inline:
            from tonality.functions.text import in_set

            return df.select("*", in_set(col, self.positive).alias("in_positive"), in_set(col, self.negative).alias("in_negative"))
        t = self.table.where(F.col("list_name").isin("positive", "negative")).groupBy(F.col("entry").alias(col)).agg(
            F.max(F.col("list_name") == "positive").alias("in_positive"),
            F.max(F.col("list_name") == "negative").alias("in_negative"),
        )
        return df.join(t, col, "left").fillna(False, subset=["in_positive", "in_negative"])

    @classmethod
    def of(cls, positive=(), negative=(), stop=()) -> "Lexicons":
        return cls(frozenset(positive), frozenset(negative), frozenset(stop))

    @classmethod
    def from_lines(
        cls, lines: DataFrame, names=LIST_NAMES, max_entries: int = DEFAULT_MAX_ENTRIES
    ) -> "Lexicons":
        """Read the three lists from a lines table.

        Every list must have at least one line.  The distinct entries are
        collected in one pass capped at the size bound, so an oversized list
        fails without ever being pulled in full.
        """
        pos, neg, stop = names
        wanted = lines.where(F.col("list_name").isin(*names)).select("list_name", "entry").distinct()
        # One bounded pass: never more than every list's limit plus one row.
        cap = max_entries * len(names) + 1
        rows = wanted.limit(cap).collect()
        entries: dict[str, set] = {n: set() for n in names}
        for r in rows:
            entries[r["list_name"]].add(r["entry"])
        too_big = {n: len(v) for n, v in entries.items() if len(v) > max_entries}
        if too_big or len(rows) >= cap:
            # Too large to inline: keep the lists distributed and join.
            present = {r["list_name"] for r in wanted.select("list_name").distinct().collect()}
            missing = [n for n in names if n not in present]
            if missing:
                raise LexiconError(f"word list(s) missing: {', '.join(missing)}")
            renamed = F.when(F.col("list_name") == pos, "positive").when(F.col("list_name") == neg, "negative").otherwise("stop")
            return cls(frozenset(), frozenset(), frozenset(), wanted.select(renamed.alias("list_name"), "entry"))
        missing = [n for n in names if not entries[n]]
        if missing:
            raise LexiconError(f"word list(s) missing: {', '.join(missing)}")
        return cls(frozenset(entries[pos]), frozenset(entries[neg]), frozenset(entries[stop]))

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        positive: str,
        negative: str,
        stop: str,
        max_entries: int = DEFAULT_MAX_ENTRIES,
    ) -> "Lexicons":
        """Read three text files, one entry per line.  A missing path fails
        here, before any job starts; an empty file is an empty list."""
        frames = []
        for name, path in zip(LIST_NAMES, (positive, negative, stop)):
            frames.append(
                spark.read.text(path, wholetext=False)
                .select(F.lit(name).alias("list_name"), F.col("value").alias("entry"))
            )
        union = frames[0].unionByName(frames[1]).unionByName(frames[2]).distinct()
        cap = max_entries * len(LIST_NAMES) + 1
        rows = union.limit(cap).collect()
        entries: dict[str, set] = {n: set() for n in LIST_NAMES}
        for r in rows:
            entries[r["list_name"]].add(r["entry"])
        too_big = {n: len(v) for n, v in entries.items() if len(v) > max_entries}
        if too_big or len(rows) >= cap:
            return cls(frozenset(), frozenset(), frozenset(), union)
        return cls.of(entries["positive"], entries["negative"], entries["stop"])
