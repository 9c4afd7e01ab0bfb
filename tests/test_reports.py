"""Reports without a single fixed answer, checked against brute force or
their stated error bounds on the sf0.01 tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tonality import jobs
from tonality.operators import bus_reports as BR
from tonality.operators import sql
from tonality.sources.tables import read_table

from compare import assert_same


@pytest.fixture(scope="module")
def keyed(spark, sf_dir):
    return jobs.keyed_rows(spark, sf_dir).cache()


def test_partition_offsets_with_small_blocks(spark, duck, sf_dir):
    # Tiny blocks force most predecessors across block edges.
    df = BR.partition_offsets(read_table(spark, sf_dir, "bus_messages"), block=4)
    assert_same(df, duck, sql.PARTITION_OFFSETS)


def test_heavy_keywords_bounds(spark, sf_dir, keyed):
    toks = [t for r in keyed.select("tokens").collect() for t in r["tokens"] if t != ""]
    n = len(toks)
    truth = Counter(toks)
    got = {r["token"]: r["occurrences_approx"] for r in jobs.heavy_keywords_approx(spark, sf_dir).collect()}
    for t, c in truth.items():
        if c >= 0.001 * n:
            assert t in got
        if c < 0.0005 * n:
            assert t not in got
    for t, c in got.items():
        assert abs(c - truth[t]) <= 0.0005 * n


def test_arrival_lag_quantiles_rank_error(spark, sf_dir):
    parsed = P_detail = jobs._all_parsed_detail(spark, sf_dir)
    lags = {}
    for r in BR.late_arrivals(P_detail, threshold_minutes=-1e12).select("topic", "lag_seconds").collect():
        lags.setdefault(r["topic"], []).append(r["lag_seconds"])
    got = {r["topic"]: r for r in jobs.arrival_lag_quantiles(spark, sf_dir).collect()}
    assert set(got) == set(lags)
    for topic, values in lags.items():
        values.sort()
        m = len(values)
        assert got[topic]["messages"] == m
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[topic][col]
            ranks = [k + 1 for k, x in enumerate(values) if x == v]
            assert ranks, (topic, col)
            assert min(abs(rk - q * m) for rk in ranks) <= 0.01 * m + 1


def test_distinct_authors_within_five_percent(spark, sf_dir):
    acc = jobs._accepted_detail(spark, sf_dir, {"user_id"}).where(F.col("user_id").isNotNull())
    exact = {
        r["day"]: r["n"]
        for r in acc.groupBy(BR.utc_day(F.col("timestamp")).alias("day")).agg(F.count_distinct("user_id").alias("n")).collect()
    }
    got = {r["day"]: r["authors_approx"] for r in jobs.distinct_authors_approx(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def _shingles(t):
    w = re.findall(r"[a-zA-Z]+", t)
    if len(w) < 3:
        return frozenset(w)
    return frozenset(" ".join(w[k:k + 3]) for k in range(len(w) - 2))


def test_near_duplicates_recall_and_chains(spark, sf_dir, keyed):
    posts = [(r["id"], _shingles(r["clean_text"])) for r in keyed.select("id", "clean_text").collect()]
    posts = [(i, s) for i, s in posts if s]
    by_set = {}
    for i, s in posts:
        by_set.setdefault(s, []).append(i)
    sets = list(by_set)
    clustered = set()
    links = {}
    for ids in by_set.values():
        if len(ids) > 1:
            clustered.update(ids)
    for x in range(len(sets)):
        for y in range(x + 1, len(sets)):
            a, b = sets[x], sets[y]
            j = len(a & b) / len(a | b)
            if j >= 0.7:
                links.setdefault(x, set()).add(y)
                links.setdefault(y, set()).add(x)
                if j >= 0.8:
                    clustered.update(by_set[a])
                    clustered.update(by_set[b])
    got = {r["id"]: r["cluster_id"] for r in jobs.near_duplicate_texts(spark, sf_dir).collect()}
    if clustered:
        assert len(clustered & set(got)) >= 0.95 * len(clustered)
    # every reported cluster is connected through links of at least 0.7
    set_index = {s: k for k, s in enumerate(sets)}
    id_set = {i: set_index[s] for i, s in posts}
    clusters = {}
    for i, c in got.items():
        clusters.setdefault(c, set()).add(id_set[i])
    for members in clusters.values():
        start = next(iter(members))
        seen, todo = {start}, [start]
        while todo:
            x = todo.pop()
            for y in links.get(x, ()):
                if y in members and y not in seen:
                    seen.add(y)
                    todo.append(y)
        assert seen == members
    for i, c in got.items():
        assert c == min(j for j, cc in got.items() if cc == c)


def test_classifier_beats_the_lexicon_on_held_out_posts(spark, sf_dir, keyed):
    from tonality.operators import labels as L
    from tonality.operators import learning as LR

    consensus = L.label_consolidation(read_table(spark, sf_dir, "post_labels"))
    pred = LR.sentiment_classifier(keyed, consensus)
    assert pred.count() == keyed.count()
    truth = consensus.where(F.col("consensus").isNotNull()).select(F.col("status_id").alias("id"), "consensus")
    held = truth.where(LR.held_out())
    ours = LR.macro_f1(held.join(pred, "id"), "consensus", "predicted")
    lexicon = LR.macro_f1(held.join(keyed.select("id", "sentiment"), "id"), "consensus", "sentiment")
    assert ours >= lexicon
    again = LR.sentiment_classifier(keyed, consensus)
    a = sorted((r["id"], r["predicted"]) for r in pred.collect())
    b = sorted((r["id"], r["predicted"]) for r in again.collect())
    assert a == b
