"""Payload parsing on hand-made bus records (all payloads are made up)."""

import pytest
from pyspark.sql import functions as F

from tonality.operators import parse as P

# payload, parsed, id, lang, text, rejection reason (None when accepted)
CASES = [
    ('{"id":1,"lang":"en","text":"x"}', True, 1, "en", "x", None),
    ('{"id":9007199254740993,"lang":"en","text":"x"}', True, 9007199254740993, "en", "x", None),
    ('{"id":1,"lang":"en","text":""}', True, 1, "en", "", None),
    ('{"id":1,"lang":"fr","text":"x"}', True, 1, "fr", "x", "not_english"),
    ('{"id":1,"lang":"EN","text":"x"}', True, 1, "EN", "x", "not_english"),
    ('{"id":1,"lang":" en","text":"x"}', True, 1, " en", "x", "not_english"),
    ('{"id":1,"text":"x"}', True, 1, None, "x", "not_english"),
    ('{"lang":"en","text":"x"}', True, None, "en", "x", "bad_id"),
    ('{"id":1,"lang":"en"}', True, 1, "en", None, "bad_text"),
    ('{"delete":{"status":{"id":1}}}', True, None, None, None, "notice"),
    ('{"limit":{"track":5}}', True, None, None, None, "notice"),
    ('[{"id":5,"lang":"en","text":"x"}]', False, None, None, None, "not_json"),
    ('{"id":6,"lang":"en","text":"x"', False, None, None, None, "not_json"),
    ("{'id':3,'lang':'en','text':'x'}", False, None, None, None, "not_json"),
    ('{"id":1,"id":8,"lang":"en","text":"x"}', True, 8, "en", "x", None),
    ('{"id":"7","lang":"en","text":"x"}', True, None, "en", "x", "bad_id"),
    ('{"id":null,"lang":"en","text":"x"}', True, None, "en", "x", "bad_id"),
    ('{"id":7.9,"lang":"en","text":"x"}', True, None, "en", "x", "bad_id"),
    ('{"id":7.0,"lang":"en","text":"x"}', True, None, "en", "x", "bad_id"),
    ('{"id":9223372036854775808,"lang":"en","text":"x"}', True, None, "en", "x", "bad_id"),
    ('{"id":-9223372036854775808,"lang":"en","text":"x"}', True, -9223372036854775808, "en", "x", None),
    ('{"id":2,"lang":"en","text":null}', True, 2, "en", None, "bad_text"),
    ('{"id":2,"lang":"en","text":5}', True, 2, "en", "5", None),
    ('{"id":2,"lang":"en","text":true}', True, 2, "en", None, "bad_text"),
    ('{"id":2,"lang":"en","text":{"a":1}}', True, 2, "en", None, "bad_text"),
    ('{"id":2,"lang":5,"text":"x"}', True, 2, None, "x", "not_english"),
    ('{"id":1}{"id":2}', False, None, None, None, "not_json"),
    ('{"id":1,"lang":"en","text":"x"} junk', False, None, None, None, "not_json"),
    (' \t{"id":3,"lang":"en","text":"x"}\r\n', True, 3, "en", "x", None),
    ("", False, None, None, None, "not_json"),
    ("null", False, None, None, None, "not_json"),
    ("ping", False, None, None, None, "not_json"),
    ("<html>502</html>", False, None, None, None, "not_json"),
    ('{"id":1,"lang":"en","text":"a\tb"}', False, None, None, None, "not_json"),
    ('{"id":1,"lang":"en","text":"caf\\u00e9"}', True, 1, "en", "café", None),
    ('{"id":1,"lang":"en","text":5.10}', True, 1, "en", "5.10", None),
    ('{"id":1,"lang":"en","text" : 1e5}', True, 1, "en", "1e5", None),
    ('{"text":1.0,"id":1,"lang":"en","a":{"text":5.100},"text":-5.10E0,"b":"\\"text\\":-5.1"}', True, 1, "en", "-5.10E0", None),
    ('{"id":1,"lang":"en","text":123456789012345678901234567890.50}', True, 1, "en", "123456789012345678901234567890.50", None),
    ('{"id":01,"lang":"en","text":"x"}', False, None, None, None, "not_json"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [("stream.posts", 0, i, p.encode("utf-8")) for i, (p, *_rest) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    df = df.withColumn("timestamp", F.current_timestamp())
    out = P.parse_messages(df).select("*", P.rejection_reason().alias("reason"))
    return {r["offset"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_payload(parsed, i):
    payload, ok, pid, lang, text, reason = CASES[i]
    r = parsed[i]
    assert r["payload"] == payload
    assert r["parsed"] is ok
    assert r["id"] == pid
    assert r["lang"] == lang
    assert r["text"] == text
    assert r["reason"] == reason


def test_invalid_utf8_is_replaced(spark):
    df = spark.createDataFrame([("t", 0, 0, b'{"a":"\xff"}')], "topic string, partition int, offset bigint, value binary")
    from tonality.sources.bus import message_value

    assert message_value(df).collect()[0]["payload"] == '{"a":"�"}'


def test_notice_with_two_kinds_counts_for_both(spark):
    import datetime as dt

    from tonality.operators.bus_reports import notice_counts

    rows = [
        ("t", 0, 0, dt.datetime(2026, 3, 2, 1), b'{"delete":{"status":{"id":1}},"limit":{"track":2}}'),
        ("t", 0, 1, dt.datetime(2026, 3, 2, 2), b'{"delete":{"status":{"id":1}},"limit":{"track":2}}'),
        ("t", 0, 2, dt.datetime(2026, 3, 2, 3), b'{"warning":{"code":"X"}}'),
        ("t", 0, 3, dt.datetime(2026, 3, 2, 4), b'[{"delete":{}}]'),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    got = {(r["kind"]): (r["notices"], r["distinct_payloads"]) for r in notice_counts(P.parse_messages(df)).collect()}
    assert got == {"delete": (2, 1), "limit": (2, 1), "warning": (1, 1)}
