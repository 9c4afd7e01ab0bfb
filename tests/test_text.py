"""Text cleanup, stop-word removal, tokens, scores and labels on hand-made
vectors.  The word lists are small lists made up for these tests."""

import pytest
from pyspark.sql import functions as F

from tonality.operators.scoring import score
from tonality.sources.lexicon import Lexicons

STOP = "the of and to in is that it for was on with be by as this are at from not dont best co inc".split()
POSITIVE = "good great love cool win best user-friendly rely rest hand work".split()
NEGATIVE = "bad slow awful scum trash idiot worthless clown moron pathetic stupid loser".split()
LEX = Lexicons.of(POSITIVE, NEGATIVE, STOP)

# text, keywords, tokens, positive hits, negative hits, label
VECTORS = [
    ("I love Spark!", "i love spark", 3, 1, 0, "positive"),
    ("This is a great day", "  a great day", 5, 1, 0, "positive"),
    ("bad slow service", "bad slow service", 3, 0, 2, "negative"),
    ("good bad", "good bad", 2, 1, 1, "positive"),
    ("spark data", "spark data", 2, 0, 0, "positive"),
    ("not good", " good", 2, 1, 0, "positive"),
    ("this is", " ", 0, 0, 0, "negative"),
    ("the", "", 1, 0, 0, "positive"),
    ("123 !!!", "", 1, 0, 0, "positive"),
    ("great is the", "great  ", 1, 1, 0, "positive"),
    ("good\ngreat", "good\ngreat", 1, 0, 0, "positive"),
    ("cow inch cool", "cow inch cool", 3, 1, 0, "positive"),
    ("user-friendly", "userfriendly", 1, 0, 0, "positive"),
    ("best phone", " phone", 2, 0, 0, "positive"),
    ("good good bad", "good good bad", 3, 2, 1, "positive"),
    ("RT @bob: café #win http://t.co/x1", "rt bob caf win httptcox", 5, 1, 0, "positive"),
    ("\n good \t", "good", 1, 1, 0, "positive"),
    ("Don't love it", " love ", 2, 1, 0, "positive"),
    (" tab\there​", "tab\there", 1, 0, 0, "positive"),
    ("   ", "", 1, 0, 0, "positive"),
]


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame([(i, v[0]) for i, v in enumerate(VECTORS)], "id bigint, text string")
    return {r["id"]: r for r in score(df, LEX).collect()}


@pytest.mark.parametrize("i", range(len(VECTORS)))
def test_vector(scored, i):
    text, keywords, n, pos, neg, label = VECTORS[i]
    r = scored[i]
    assert r["keywords"] == keywords
    assert r["token_count"] == n
    assert r["positive_hits"] == pos
    assert r["negative_hits"] == neg
    assert r["sentiment"] == label
    if n == 0:
        assert r["positive_score"] is None and r["negative_score"] is None
    else:
        assert r["positive_score"] == pytest.approx(pos / n, rel=1e-6)
        assert r["negative_score"] == pytest.approx(neg / n, rel=1e-6)


def test_normalize_is_idempotent_and_lowercase(spark):
    from tonality.functions.text import normalize

    df = spark.createDataFrame([(v[0],) for v in VECTORS], "text string")
    once = df.select(normalize(F.col("text")).alias("c"))
    twice = once.select(normalize(F.col("c")).alias("c2"), "c")
    for r in twice.collect():
        assert r["c"] == r["c2"]
        assert r["c"] == r["c"].lower()
        assert all(ch.isascii() for ch in r["c"])


def test_stop_removal_is_idempotent_and_order_free(spark):
    df = spark.createDataFrame([(i, v[0]) for i, v in enumerate(VECTORS)], "id bigint, text string")
    a = {r["id"]: r["keywords"] for r in score(df, LEX).collect()}
    shuffled = Lexicons.of(POSITIVE, NEGATIVE, list(reversed(STOP)) + STOP[:5])
    b = {r["id"]: r["keywords"] for r in score(df, shuffled).collect()}
    assert a == b
    from tonality.functions.text import remove_stop_words

    again = spark.createDataFrame(list(a.items()), "id bigint, clean_text string")
    c = {r["id"]: r["k"] for r in again.select("id", remove_stop_words("clean_text", STOP).alias("k")).collect()}
    assert c == a


def test_entries_are_exact(spark):
    # Entries are case-sensitive and untrimmed: 'Good ' and 'BAD' never match.
    lex = Lexicons.of(["Good ", "great"], ["BAD"], ["The"])
    df = spark.createDataFrame([(1, "good great bad the")], "id bigint, text string")
    r = score(df, lex).collect()[0]
    assert r["keywords"] == "good great bad the"
    assert (r["positive_hits"], r["negative_hits"]) == (1, 0)


def test_empty_entry_hits_empty_tokens(spark):
    lex = Lexicons.of([""], [], ["the"])
    df = spark.createDataFrame([(1, "the good")], "id bigint, text string")
    r = score(df, lex).collect()[0]
    assert r["keywords"] == " good"
    assert (r["token_count"], r["positive_hits"]) == (2, 1)


def test_word_in_both_lists_counts_twice(spark):
    lex = Lexicons.of(["meh"], ["meh"], [])
    df = spark.createDataFrame([(1, "meh meh ok")], "id bigint, text string")
    r = score(df, lex).collect()[0]
    assert (r["positive_hits"], r["negative_hits"], r["sentiment"]) == (2, 2, "positive")


def test_sql_string_round_trips(spark):
    from tonality.functions.text import in_set

    odd = ["it's", "back\\slash", "tab\there", "new\nline", "ünï", "", " "]
    df = spark.createDataFrame([(w,) for w in odd] + [("other",)], "w string")
    got = [r["w"] for r in df.where(in_set("w", odd)).collect()]
    assert sorted(got) == sorted(odd)


def test_join_path_equals_inline_path(spark, sf_dir):
    from tonality import jobs
    from tonality.operators import parse as P
    from tonality.sources.tables import read_table

    lines = read_table(spark, sf_dir, "lexicon_lines")
    inline = Lexicons.from_lines(lines)
    joined = Lexicons.from_lines(lines, max_entries=10)
    assert inline.inline and not joined.inline
    acc = P.accepted(jobs._parsed(spark, sf_dir))
    cols = ["topic", "partition", "offset", "keywords", "token_count", "positive_hits", "negative_hits", "sentiment"]
    a = sorted(tuple(r) for r in score(acc, inline).select(*cols).collect())
    b = sorted(tuple(r) for r in score(acc, joined).select(*cols).collect())
    assert a == b


def test_score_join_equals_one_projection_when_rows_are_unique(spark):
    from tonality.operators.scoring import score_flatten, score_join

    df = spark.createDataFrame([(i, v[0]) for i, v in enumerate(VECTORS)], "id bigint, text string")
    scored = score(df, LEX)
    cols = ["id", "text", "keywords", "positive_score", "negative_score"]
    direct = sorted(tuple(r) for r in scored.select(*cols).collect())
    joined = sorted(tuple(r) for r in score_flatten(score_join(scored)).collect())
    assert joined == direct


def test_score_join_multiplies_repeats(spark):
    from tonality.operators.scoring import score_join

    df = spark.createDataFrame([(1, "good day")] * 3 + [(2, "bad")], "id bigint, text string")
    counts = {r["id"]: r["n"] for r in score_join(score(df, LEX)).groupBy("id").count().withColumnRenamed("count", "n").collect()}
    assert counts == {1: 9, 2: 1}


@pytest.mark.parametrize("inline", [True, False])
def test_stop_patterns_match_whole_words(spark, inline):
    from tonality.operators.scoring import score
    from tonality.sources.lexicon import Lexicons

    texts = ["cow inch cool", "co\ncow\n", "a cob", "inc is  cow", ""]
    table = None if inline else Lexicons.of(["x"], ["y"], ["is"]).frame(spark)
    lex = Lexicons(frozenset(), frozenset(), frozenset(["is"] if inline else []), table, ("co[a-z]", "inc[a-z]|a", ".*\\s"))
    rows = score(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), lex).select("id", "keywords").collect()
    assert [k for _, k in sorted(rows)] == ["  cool", "co\n", " ", "inc   ", ""]
