"""The language model against a plain sampler on small texts made up for the tests."""

import random
from collections import Counter, defaultdict
from math import log10

import pytest

from tonality.llm import language_model

START, END = "<start>", "<end>"


def plain_scores(texts, held_out, rounds=(100, 100, 100, 100, 300)):
    """Scores by seating one customer at a time, with the parent seated anew after each round."""
    rng = random.Random(5)
    tokens = [[*t.split(), END] for t in texts]
    pairs = [list(zip([START, *t], t)) for t in tokens]
    seen = Counter(p for some, out in zip(pairs, held_out, strict=True) if not out for p in some)
    customers, follows, after = Counter(), Counter(), Counter()
    for (u, w), n in seen.items():
        customers[u] += n
        follows[w] += 1
        after[u] += 1

    def discount(counts):
        one, two = (sum(n == k for n in counts.values()) for k in (1, 2))
        return min(max((one + 1) / (one + 2 * two + 2), 0.05), 0.95)

    d, top = discount(seen), discount(follows)

    def parent(w, tables):
        new = 1 + top * len(follows)
        return (tables[w] - top if tables[w] else new) / (1 + sum(tables.values()))

    seats, of_word = {p: [n] for p, n in seen.items()}, follows
    at = Counter(u for u, _ in seats)
    for sweeps in rounds:
        chance, mean = {w: parent(w, of_word) for w in follows}, defaultdict(float)
        for sweep in range(sweeps):
            for (u, w), tables in seats.items():
                for _ in range(seen[u, w]):
                    i = rng.choices(range(len(tables)), tables)[0]
                    tables[i] -= 1
                    if not tables[i]:
                        tables.pop(i)
                        at[u] -= 1
                    i = rng.choices(range(len(tables) + 1), [*(n - d for n in tables), (1 + d * at[u]) * chance[w]])[0]
                    if i == len(tables):
                        tables.append(0)
                        at[u] += 1
                    tables[i] += 1
                if sweep >= sweeps // 3:
                    mean[u, w] += len(tables) / (sweeps - sweeps // 3)
        of_word, of_context = Counter(), Counter()
        for (u, w), t in mean.items():
            of_word[w] += t
            of_context[u] += t

    def score(u, w):
        own = seen[u, w] - d * mean.get((u, w), 0)
        return log10((own + (1 + d * of_context[u]) * parent(w, of_word)) / (1 + customers[u]))

    return [sum(score(*p) for p in some) for some in pairs]


def test_scores_equal_a_plain_sampler(spark):
    rng = random.Random(3)
    # Words of very different frequency, and rare ones that no code stands for.
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randint(0, 60))) for _ in range(80)]
    held_out = [i % 4 == 1 for i in range(80)]
    rows = spark.createDataFrame(list(zip(range(80), texts, held_out)), "doc_id long, text string, held_out boolean")
    got = sorted(language_model.score_texts(rows, tokens_in_bucket=700).collect())
    assert [r.score for r in got] == pytest.approx(plain_scores(texts, held_out), rel=0.04, abs=0.1)

    trained = Counter(w for t, out in zip(texts, held_out, strict=True) if not out for w in [*t.split(), END])
    total = sum(trained.values())
    for r, text in zip(got, texts, strict=True):
        words = [*text.split(), END]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in trained for w in words), total)
        base = sum(log10((trained[w] + 0.5) / (total + 0.5 * (len(trained) + 1))) for w in words)
        assert r.base_score == pytest.approx(base, abs=1e-5)


def test_no_texts(spark):
    assert language_model.score_texts(spark.createDataFrame([], "doc_id long, text string, held_out boolean")).count() == 0


def test_seatings_are_sampled_until_they_settle(spark):
    # Made-up texts of a few words, so that many pairs repeat and their tables move.
    rng = random.Random(4)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 300}" for _ in range(200)) for _ in range(300)]
    rows = spark.createDataFrame(list(zip(range(300), texts)), "doc_id long, text string").selectExpr("*", "false AS held_out")
    assert language_model.score_texts(rows).count() == 300
    with pytest.raises(RuntimeError, match="did not settle"):
        language_model.score_texts(rows, sweeps=1)
