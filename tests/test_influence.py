"""Influence against the linear system that defines it."""

import random

import numpy as np
import pytest

from tonality.operators.influence import author_influence

POSTS = "screen_name string, mentions array<string>, id long"


def solved(posts):
    """{account: (mentioned_by, influence)}, with the silent accounts' part shared out."""
    links = {(a.lower(), m.lower()) for a, ms in posts if a is not None for m in ms or [] if m.lower() != a.lower()}
    names = sorted({a.lower() for a, _ in posts if a is not None} | {m for _, m in links})
    at, n = {a: i for i, a in enumerate(names)}, len(names)
    hands = np.zeros((n, n))
    for a, m in links:
        hands[at[m], at[a]] = 1
    said = hands.sum(0)
    hands = np.where(said > 0, hands / np.maximum(said, 1), 1 / n)
    influence = np.linalg.solve(np.eye(n) - 0.85 * hands, np.full(n, 0.15 / n))
    return {a: (sum(m == a for _, m in links), influence[at[a]]) for a in names}


def check(spark, posts):
    got = {r[0]: r for r in author_influence(spark.createDataFrame([(*p, i) for i, p in enumerate(posts)], POSTS)).collect()}
    want = solved(posts)
    assert got.keys() == want.keys()
    for name, (by, influence) in want.items():
        assert got[name]["mentioned_by"] == by
        assert got[name]["influence"] == pytest.approx(influence, rel=1e-4)
    assert sum(r["influence"] for r in got.values()) == pytest.approx(1)


def test_random_graph_with_a_favourite(spark):
    pick = random.Random(4)
    names = [f"User{i}" for i in range(60)]
    posts = [(pick.choice(names[:40]), pick.sample(names, pick.randrange(4)) + ["STAR"] * pick.randrange(2)) for _ in range(150)]
    check(spark, posts)


def test_circles_chains_and_odd_posts(spark):
    check(spark, [("a", ["b"]), ("B", ["C", "c"]), ("c", ["a"]), ("d", ["a", "d"]), ("e", None), (None, ["f"]), ("g", []), ("É", ["é", "a"])])


def test_nobody_mentions_anyone(spark):
    check(spark, [("a", []), ("b", None)])
    assert author_influence(spark.createDataFrame([], POSTS)).count() == 0
