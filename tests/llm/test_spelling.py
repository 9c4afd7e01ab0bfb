"""Spelling variants against a comparison of every word with every other."""

import random

import pytest
from pyspark.sql import functions as F

from tonality.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts, times=10):
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def grouped(words, **more):
    return {r[0]: tuple(r)[1:] for r in spelling.group_variants(words, **more).collect()}


@pytest.mark.parametrize("rare", [1, 20, 100_000])
def test_like_all_pairs(spark, rare):
    """With every gram frequent, some, or none."""
    pick = random.Random(rare)
    parts = ["then", "tion", "ment", "é", "aa", "ab", "s", "ing"]
    counts = {}
    for _ in range(250):
        word = "".join(pick.choice(parts) for _ in range(pick.randrange(1, 5)))
        counts[word] = int(pick.paretovariate(0.4))
        at = pick.randrange(len(word))
        for other in (word[:at] + word[at + 1 :], word[:at] + "x" + word[at + 1 :], word[:at] + word[at] + word[at:]):
            counts[other] = pick.choice([1, 2, 30, 500])
    counts.pop("", None)
    assert grouped(spark.createDataFrame(list(counts.items()), "word string, n long"), rare=rare) == plain(counts)


def test_forms_are_followed_to_the_last(spark):
    counts = {"abcdefg" + "x" * i: 10 ** (9 - i) for i in range(10)}
    assert grouped(spark.createDataFrame(list(counts.items()), "word string, n long")) == plain(counts)


def test_words_of_texts(spark, odd_docs):
    runs = odd_docs.select(F.explode(spelling.letter_runs(F.col("text"))).alias("word"))
    assert {r["word"] for r in runs.collect()} == {"one", "two", "three", "four", "word", "Ünï", "côdé", "text", "km"}
    assert spelling.count_words(runs, least_chars=5).collect() == [("three", 3)]


def test_no_words(spark):
    assert grouped(spark.createDataFrame([], "word string, n long")) == {}
    assert grouped(spark.createDataFrame([(None, 4), ("", 3)], "word string, n long")) == {"": (None, "", 3, 0, None)}
