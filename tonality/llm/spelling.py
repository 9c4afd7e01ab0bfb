"""Groups of spelling variants: words one edit apart, the rare one following the frequent.

Near words are found with an index of variable-length grams.  A dictionary
holds the grams too frequent to tell words apart.  A word is decomposed into
one gram for each place: the shortest that is not in the dictionary, so common
beginnings give long grams and rare ones short grams.  From these follows, for
each place that an edit can change, how far the grams before it stay as they
are, and all text after it does.  A near word has the same grams there.  Their
lists are merged by joining on all of them at once, and what meets is compared
letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonality.llm.frames import broadcast_if_small
from tonality.session import ensure_checkpoint_dir

#: Latin letters without and with accents.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Code points of the shortest and longest gram.
SHORTEST, LONGEST = 2, 4
#: A gram is frequent if it occurs more often than one time in so many words.
#: At most ``RARE`` times the words' mean length can be, for each gram length.
RARE = 2000
#: A form occurs at least this many times as often as its variant.
TIMES = 10


def letter_runs(text: Column) -> Column:
    """The maximal runs of letters, with A-Z as a-z; null text has none."""
    runs = F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit(LETTERS), 0)
    return F.coalesce(runs, F.array().cast("array<string>"))


def count_words(words: DataFrame, least_chars: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n) of the words in column ``word`` that are long and frequent
    enough to have variants."""
    long_words = words.where(F.length("word") >= least_chars)
    return long_words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def frequent_grams(words: DataFrame, rare: int = RARE) -> set[str]:
    """The grams that begin at more places than one in ``rare`` words.

    A gram's beginning is at least as frequent, so longer grams are counted
    only below frequent ones, and the dictionary's size has a bound that does
    not grow with the words.
    """
    limit = words.count() / rare
    found: set[str] = set()
    last = None
    for size in range(SHORTEST, LONGEST):
        places = F.expr(f"explode(transform(sequence(1, greatest(length(word) - {size - 1}, 1)), p -> substring(word, p, {size})))")
        grams = words.select(places.alias("gram"))
        if last is not None:
            grams = grams.where(F.substring("gram", 1, size - 1).isin(last)) if last else grams.limit(0)
        last = [r["gram"] for r in grams.groupBy("gram").count().where(F.col("count") > limit).select("gram").collect()]
        found |= set(last)
    return found


def kept_before(word: str, frequent: set[str]) -> list[int]:
    """For each place 0 to len(word): how many code points in front of it lie
    in grams that an edit at this place cannot change."""
    ends = []
    for p in range(len(word)):
        size = SHORTEST
        while size < LONGEST and word[p : p + size] in frequent:
            size += 1
        ends.append(p + size)
    kept, longest, out = iter(sorted(ends)), 0, []
    following = next(kept, None)
    for place in range(len(word) + 1):
        while following is not None and following <= place:
            longest, following = following, next(kept, None)
        out.append(longest)
    return out


def near_words(words: DataFrame, rare: int = RARE) -> DataFrame:
    """(word, n, other, other_n): each two words that differ by one inserted,
    deleted or replaced code point, both ways round.

    ``words`` has distinct words and their counts and is read several times.
    """
    frequent = frequent_grams(words, rare)

    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(kept=[kept_before(w, frequent) for w in batch["word"]])

    places = words.select("word", "n").mapInPandas(bounds, "word string, n long, kept array<int>")
    places = places.select("word", "n", F.posexplode("kept").alias("place", "kept"))

    def keyed(after: str) -> DataFrame:
        """The grams on both sides of an edit as one key; the edit covers the
        code points from ``place`` up to ``after``."""
        return places.withColumn("key", F.expr(f"xxhash64(substring(word, 1, kept), place, substring(word, {after} + 1))")).drop("kept")

    # One code point may be missing before any place, or stand at one.
    gaps = keyed("place").withColumn("gap", F.lit(True))
    points = keyed("place + 1").where(F.col("place") < F.length("word"))
    left = gaps.unionByName(points.withColumn("gap", F.lit(False)))
    right = points.select("key", F.col("place").alias("at"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    # A pair is taken at the first place where its words differ, hence once.
    here, there = F.expr("substring(word, place + 1, 1)"), F.expr("substring(other, place + 1, 1)")
    rest = F.when(F.col("gap"), F.expr("substring(word, place + 1)")).otherwise(F.expr("substring(word, place + 2)"))
    pairs = left.join(right, "key").where(
        (F.col("place") == F.col("at"))
        & (here != there)
        & (F.col("gap") | (F.col("word") < F.col("other")))
        & F.expr("substring(word, 1, place) = substring(other, 1, place)")
        & (rest == F.expr("substring(other, place + 2)"))
    )
    ways = F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")),
    )
    return pairs.select(F.inline(ways))


def group_variants(words: DataFrame, times: int = TIMES, rare: int = RARE) -> DataFrame:
    """``words`` (word, n) with their forms.

    ``form`` is the most frequent near word (of equals the first in code-point
    order) if it occurs at least ``times`` as often, else null; ``form_n`` its
    count; ``root`` the end of the chain of forms, the word itself if it has
    none; ``n_near`` the number of near words.  Null words have no row.
    """
    if times < 2:
        raise ValueError("a form must occur more often than its variant")
    ensure_checkpoint_dir(words.sparkSession)
    words = words.where(F.col("word").isNotNull()).select("word", F.col("n").cast("long").alias("n")).checkpoint()
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words, rare).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    is_form = -F.col("best.less") >= F.col("n") * times
    found = found.select(
        "word",
        F.when(is_form, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    # Each step looks twice as far ahead.  Counts grow along a chain, so it ends.
    ahead = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = ahead.join(broadcast_if_small(further), "root", "left")
        moved = moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        ahead = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(ahead, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
