"""Text steps against a plain-Python statement of the same rules, on random
strings drawn from an alphabet of the awkward characters (made-up text)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tonality.operators.scoring import score
from tonality.sources.lexicon import Lexicons

STOP = ["the", "is", "not", "a", "dont"]
POS = ["good", "great", ""]
NEG = ["bad", "great"]
LEX = Lexicons.of(POS, NEG, STOP)

ALPHABET = list("abdgnorstuGT ") + ["\t", "\n", "\x0b", "\f", "\r", " ", "​", "é", "'", "!", "1", "#", "@"]
WORDS = ["the", "is", "not", "good", "bad", "great", "don't", "a", "xx", "The", "GOOD"]


def py_normalize(s):
    kept = re.sub(r"[^a-zA-Z \t\n\x0b\f\r]", "", s)
    return kept.strip(" \t\n\x0b\f\r").lower()


def py_keywords(clean):
    runs = re.findall(r"[a-z]+|[^a-z]+", clean)
    return "".join("" if r in STOP else r for r in runs)


def py_tokens(kw):
    if kw == "":
        return [""]
    parts = kw.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


texts = st.lists(
    st.one_of(st.text(alphabet=ALPHABET, max_size=12), st.sampled_from(WORDS)), max_size=8
).map(lambda xs: "".join(xs) if len(xs) % 2 else " ".join(xs))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=30, max_size=60))
def test_scoring_matches_plain_python(spark, batch):
    df = spark.createDataFrame(list(enumerate(batch)), "id bigint, text string")
    got = {r["id"]: r for r in score(df, LEX).collect()}
    for i, text in enumerate(batch):
        r = got[i]
        clean = py_normalize(text)
        kw = py_keywords(clean)
        toks = py_tokens(kw)
        pos = sum(t in POS for t in toks)
        neg = sum(t in NEG for t in toks)
        assert r["clean_text"] == clean
        assert r["keywords"] == kw
        assert list(r["tokens"]) == toks
        assert (r["positive_hits"], r["negative_hits"]) == (pos, neg)
        assert r["sentiment"] == ("positive" if toks and pos >= neg else "negative")
        if toks:
            assert 0.0 <= r["positive_score"] <= 1.0 and 0.0 <= r["negative_score"] <= 1.0
        else:
            assert r["positive_score"] is None and r["negative_score"] is None
