"""Near-duplicate clusters against a brute-force all-pairs check on small
made-up posts, including empty texts and exact copies."""

import itertools
import random
import re

from pyspark.sql import functions as F

from tonality.operators.similarity import minhash_buckets, near_duplicates, shingle_set, words_of

BASE = [
    "deal alert network now forty percent off wow deals",
    "the quick brown fox jumps over the lazy dog again",
    "completely different words in this one here today",
    "short",
    "two words",
]


def _posts():
    posts = []
    i = 1
    for b in BASE:
        posts.append((i, b)); i += 1
        posts.append((i, b)); i += 1                      # exact copy
        posts.append((i, b + " extra")); i += 1           # near copy
        posts.append((i, " ".join(reversed(b.split())))); i += 1  # same words, other order
    posts.append((i, "")); i += 1
    posts.append((i, "   ")); i += 1
    return posts


def _shingles(t):
    w = re.findall(r"[a-zA-Z]+", t)
    if len(w) < 3:
        return set(w)
    return {" ".join(w[k:k + 3]) for k in range(len(w) - 2)}


def _truth(posts, threshold=0.8):
    sets = {i: _shingles(t) for i, t in posts}
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, sa), (b, sb) in itertools.combinations(sets.items(), 2):
        if sa and sb and len(sa & sb) / len(sa | sb) >= threshold:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in sets:
        groups.setdefault(find(i), []).append(i)
    return {i: min(g) for g in groups.values() if len(g) > 1 for i in g}


def test_matches_brute_force(spark):
    posts = _posts()
    df = spark.createDataFrame(posts, "id bigint, clean_text string")
    got = {r["id"]: r["cluster_id"] for r in near_duplicates(df).collect()}
    assert got == _truth(posts)


def test_pairs_in_the_middle_of_crowded_buckets_are_found(spark):
    # Made-up posts: 60 pairs of near copies, all built from the same passages.
    rng = random.Random(0)
    letters = "abcdefghijklmnop"
    passages = [" ".join(f"w{letters[p % 16]}{letters[p // 16]}{letters[i]}" for i in range(12)) for p in range(20)]
    posts = []
    for i in range(60):
        text = " ".join(passages[p] for p in sorted(rng.sample(range(20), 17)))
        posts += [(i, text), (1000 - i, text + " extra")]
    df = spark.createDataFrame(posts, "id bigint, clean_text string")
    got = {r["id"]: r["cluster_id"] for r in near_duplicates(df).collect()}
    want = _truth(posts)
    assert sum(got.get(i) == c for i, c in want.items()) >= 0.95 * len(want)


def test_every_pair_among_posts_of_one_template_is_found(spark):
    # Made-up posts: any two share a passage and are 0.75 similar, those of a pair 0.806.
    def word(i):
        return "w" + "".join(chr(97 + int(d)) for d in str(i))

    passage, own, posts = " ".join(word(i) for i in range(50)), iter(range(100, 100_000)), []
    for i in range(400):
        shared = [next(own) for _ in range(2)]
        for post in (i, 1000 - i):
            posts.append((post, " ".join([passage, *map(word, shared + [next(own) for _ in range(6)])])))
    df = spark.createDataFrame(posts, "id bigint, clean_text string")
    got = {r["id"]: r["cluster_id"] for r in near_duplicates(df).collect()}
    assert got == {post: min(post, 1000 - post) for post, _ in posts}


def test_similar_sets_share_a_bucket(spark):
    # Made-up posts in pairs that share 18 of 20 shingles.
    rows = []
    for i in range(200):
        words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(21)]
        rows += [(i, " ".join(words)), (1000 + i, ", ".join(["other", *words[1:]]))]
    words = spark.createDataFrame(rows, "rep long, text string").select("rep", words_of(F.col("text")).alias("words"))
    sets = words.select("rep", shingle_set(F.col("words")).alias("s"))
    assert {r["rep"]: r["s"] for r in sets.collect()} == {i: sorted(_shingles(t)) for i, t in rows}
    buckets = minhash_buckets(sets, bands=20, rows=5, finer=3)
    # The signatures are made in one pass, without a lambda for each of their values.
    assert buckets._jdf.queryExecution().optimizedPlan().toString().count("transform(") == 1
    together = buckets.groupBy("bucket").agg(F.sort_array(F.collect_set("rep")).alias("reps")).where(F.size("reps") > 1)
    found = {tuple(r["reps"]) for r in together.select("reps").distinct().collect()}
    assert found <= {(i, 1000 + i) for i in range(200)}
    assert len(found) >= 195
