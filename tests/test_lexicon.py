"""Word-list loading: exact entries, missing and empty lists, size bound.
The lists here are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from tonality.operators.ingest import load_terms, with_matches
from tonality.operators.scoring import score
from tonality.session import new_work_dir
from tonality.sources.lexicon import LexiconError, Lexicons, lexicon_load, require_lists

ROWS = [
    (1, "positive", 1, "; a comment"),
    (2, "positive", 2, ""),
    (3, "positive", 3, "good"),
    (4, "positive", 4, "good"),
    (5, "positive", 5, "Good "),
    (6, "negative", 1, "bad"),
    (7, "stop", 1, "the"),
    (8, "stop", 2, "the\t"),
]


def _lines(spark, rows=ROWS):
    return spark.createDataFrame(rows, "line_id bigint, list_name string, line_no int, entry string")


def test_entries_are_taken_as_written(spark):
    lex = Lexicons.from_lines(_lines(spark))
    assert lex.positive == {"; a comment", "", "good", "Good "}
    assert lex.stop == {"the", "the\t"}
    loaded = {(r["list_name"], r["entry"]): r["first_line"] for r in lexicon_load(_lines(spark)).collect()}
    assert loaded[("positive", "good")] == 3 and len(loaded) == 7


def test_missing_list_fails(spark):
    rows = [r for r in ROWS if r[1] != "negative"]
    with pytest.raises(LexiconError):
        Lexicons.from_lines(_lines(spark, rows))
    with pytest.raises(LexiconError):
        require_lists(_lines(spark, rows))


def test_files_missing_path_fails_and_empty_file_is_empty(spark):
    folder = new_work_dir(spark, "lists")
    os.makedirs(folder)
    for name, body in (("pos", "good\nnice\n"), ("neg", ""), ("stop", "the\n")):
        with open(os.path.join(folder, name), "w") as f:
            f.write(body)
    lex = Lexicons.from_files(spark, f"{folder}/pos", f"{folder}/neg", f"{folder}/stop")
    assert lex.positive == {"good", "nice"} and lex.negative == frozenset() and lex.stop == {"the"}
    with pytest.raises(Exception):
        Lexicons.from_files(spark, f"{folder}/pos", f"{folder}/missing", f"{folder}/stop")


def test_large_lists_stay_distributed(spark):
    lex = Lexicons.from_lines(_lines(spark), max_entries=1)
    assert not lex.inline
    assert lex.table.count() == 7


def test_large_lists_and_terms_give_the_same_rows(spark):
    texts = F.array(*(F.lit(t) for t in ("the good day", "bad the  good good", "", "plain day", "the")))
    posts = spark.range(400).repartition(7).select("id", F.get(texts, (F.col("id") % 5).cast("int")).alias("text"))
    columns = ("id", "keywords", "token_count", "positive_hits", "negative_hits", "sentiment")
    terms = spark.createDataFrame([(1, "good day"), (2, "the"), (3, "")], "term_id bigint, term string")

    def rows(max_entries, max_terms):
        scored = score(posts, Lexicons.from_lines(_lines(spark), max_entries=max_entries))
        matched = with_matches(scored, load_terms(terms, max_terms))
        return sorted(matched.select(*columns, "matched_terms").collect())

    assert rows(1, 1) == rows(100, 100)
