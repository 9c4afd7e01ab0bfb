"""Collector steps on made-up feed lines and terms."""

import datetime as dt

import pytest

from tonality.operators import ingest as I

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)

LINES = [
    ("f1", 1, '{"id":1,"text":"I love #Lumora today","user":{"screen_name":"ann"}}'),
    ("f1", 2, '{"id":2,"text":"lumora\'s best","user":{"screen_name":"bob"}}'),
    ("f1", 3, '{"id":3,"text":"data mesh rocks"}'),
    ("f1", 4, '{"id":4,"text":"mesh of data"}'),
    ("f1", 5, '{"id":5,"text":"nothing here","user":{"screen_name":null}}'),
    ("f1", 6, '{"delete":{"status":{"id":1}}}'),
    ("f1", 7, ""),
    ("f1", 8, "\r"),
    ("f1", 9, '{"id":9,"text":"LUMORA"}\r'),
    ("f1", 10, '{"id":10,"text":"lumora"}{"id":11,"text":"lumora"}'),
    ("f1", 11, '{"id":"12","text":"lumora"}'),
    ("f1", 12, '{"id":13,"text":5}'),
    ("f1", 13, '{"id":14,"text":"Ünïcode straße lumora"}'),
    ("f2", 1, '{"id":1,"text":"I love #Lumora today","user":{"screen_name":"ann"}}'),
]

TERMS = [
    (101, " Lumora "),
    (102, '"data mesh'),
    (103, ""),
    (104, "straße"),
    (105, "a,b"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(f, n, T0, v) for f, n, v in LINES]
    # f1 landed twice: every one of its lines occurs again.
    rows += [(f, n, T0, v) for f, n, v in LINES if f == "f1"]
    return spark.createDataFrame(rows, "file_name string, line_no int, received_at timestamp, value string")


@pytest.fixture(scope="module")
def terms(spark):
    return I.load_terms(spark.createDataFrame(TERMS, "term_id bigint, term string"))


def test_feed_source_dedups_lines(lines):
    assert I.feed_source(lines).count() == len(LINES)


def test_status_filter(lines):
    got = {(r["file_name"], r["line_no"]) for r in I.status_filter(I.parse_feed(I.feed_source(lines))).collect()}
    assert got == {("f1", 1), ("f1", 2), ("f1", 3), ("f1", 4), ("f1", 5), ("f1", 9), ("f1", 13), ("f2", 1)}


def test_keyword_track(lines, terms):
    statuses = I.status_filter(I.parse_feed(I.feed_source(lines)))
    got = {(r["file_name"], r["line_no"]): list(r["matched_terms"]) for r in I.keyword_track(statuses, terms).collect()}
    assert got == {
        ("f1", 1): [101],
        ("f1", 2): [101],
        ("f1", 3): [102],
        ("f1", 4): [102],
        ("f1", 9): [101],
        ("f1", 13): [101, 104],
        ("f2", 1): [101],
    }


def test_preview_prints_null_for_missing_names(lines, terms):
    passing = I.passing_lines(lines, terms)
    previews = {(r["file_name"], r["line_no"]): r["preview"] for r in I.feed_preview(passing).collect()}
    assert previews[("f1", 1)] == "ann: I love #Lumora today"
    assert previews[("f1", 3)] == "null: data mesh rocks"


def test_publish_keeps_bytes(lines, terms):
    recs = I.publish_records(I.passing_lines(lines, terms)).collect()
    for r in recs:
        assert r["key"] is None and r["topic"] == "stream.posts"
    values = {(r["file_name"], r["line_no"]): bytes(r["value"]).decode("utf-8") for r in recs}
    assert values[("f1", 9)] == '{"id":9,"text":"LUMORA"}\r'


def test_term_counts_keep_zero_terms(spark, lines, terms):
    statuses = I.status_filter(I.parse_feed(I.feed_source(lines)))
    terms_df = spark.createDataFrame(TERMS, "term_id bigint, term string")
    got = {r["term_id"]: (r["lines"], r["distinct_ids"]) for r in I.term_match_counts(statuses, terms_df, terms).collect()}
    assert got == {101: (5, 4), 102: (2, 2), 103: (0, 0), 104: (1, 1), 105: (0, 0)}


def test_joined_terms_match_like_inline_terms(spark, lines, terms):
    terms_df = spark.createDataFrame(TERMS, "term_id bigint, term string")
    table = I.load_terms(terms_df, max_terms=2)
    statuses = I.status_filter(I.parse_feed(I.feed_source(lines)))
    a = sorted((r["file_name"], r["line_no"], tuple(r["matched_terms"])) for r in I.keyword_track(statuses, terms).collect())
    b = sorted((r["file_name"], r["line_no"], tuple(r["matched_terms"])) for r in I.keyword_track(statuses, table).collect())
    assert a == b


def test_landed_files_stream_into_numbered_lines(spark):
    # Two made-up landed files; the second has CRLF endings and a keep-alive.
    import os

    from tonality.session import new_work_dir
    from tonality.streaming.collector import read_landed_files

    folder = new_work_dir(spark, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.jsonl"), "w", newline="") as f:
        f.write('{"id":1,"text":"x"}\n{"id":2,"text":"y"}')
    with open(os.path.join(folder, "b.jsonl"), "w", newline="") as f:
        f.write('{"id":3,"text":"z"}\r\n\r\n')
    out = new_work_dir(spark, "landed-out")
    q = (
        read_landed_files(spark, folder)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", out + "-cp")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    rows = sorted((os.path.basename(r["file_name"]), r["line_no"], r["value"]) for r in spark.read.parquet(out).collect())
    assert rows == [
        ("a.jsonl", 1, '{"id":1,"text":"x"}'),
        ("a.jsonl", 2, '{"id":2,"text":"y"}'),
        ("b.jsonl", 1, '{"id":3,"text":"z"}\r'),
        ("b.jsonl", 2, "\r"),
    ]


def test_many_terms_match_like_a_plain_search(spark):
    # Made-up terms of one to three words, among them repeated and empty ones.
    import random

    pick = random.Random(6)
    words = [f"w{i}" for i in range(40)] + ["é1", "the"]
    listed = [(i, " ".join(pick.choices(words, k=pick.randrange(4)))) for i in range(300)]
    texts = [(i, " ".join(pick.choices(words, k=pick.randrange(12))).upper()) for i in range(80)]
    df = spark.createDataFrame(texts, "id long, text string")
    want = {
        i: [t for t, term in listed if term and set(term.split()) <= set(text.lower().split())] for i, text in texts
    }
    for most in (1000, 10):
        terms = I.load_terms(spark.createDataFrame(listed, "term_id long, term string"), most)
        assert {r["id"]: r["matched_terms"] for r in I.with_matches(df, terms).collect()} == want
