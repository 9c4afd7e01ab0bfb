"""Corpus operators against plain versions on small rows made up for the tests."""

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tonality.llm import chat, language_model, mixing, nearest, quality, sharding, simhash, templates
from tonality.llm.token_counts import PieceCounts, add_token_counts, count_tokens
from tonality.llm.tokenizing import load, read_file


def test_golay_keys_are_shared_up_to_two_bits():
    rng = np.random.default_rng(0)
    prints = rng.integers(0, 1 << 63, 300, np.uint64)
    keys = simhash.golay_keys(prints)
    flips = [0, *(1 << i for i in range(64)), *((1 << i) | (1 << j) for i, j in itertools.combinations(range(64), 2))]
    for flip in flips:
        other = simhash.golay_keys(prints ^ np.uint64(flip))
        assert all(set(a) & set(b) for a, b in zip(keys.tolist(), other.tolist(), strict=True))


@pytest.mark.parametrize("crowded", [32, 2])
def test_components_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(1)
    prints = {rng.getrandbits(63) for _ in range(20)}
    for p in list(prints):
        for _ in range(8):
            p ^= 1 << rng.randrange(63)
            prints.add(p)
    prints = sorted(prints)
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fingerprint long, first_id long")
    found = {r.node: r.label for r in simhash.connected_components(simhash.links(rows)).collect()}
    label = list(range(len(prints)))
    for _ in prints:
        for i, j in itertools.combinations(range(len(prints)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                label[i] = label[j] = min(label[i], label[j])
    assert [found.get(i, i) for i in range(len(prints))] == label


def test_mixture_meets_its_targets(spark, odd_docs):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 50), f"s{i % 3}") for i in range(900)]
    got = mixing.copies_to_take(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in {r.source for r in got}:
        some = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in some) - some[0].target) <= 50
    total = sum(r.size for r in got)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * total)
    assert all(r.taken <= 2 * r.size for r in got)
    odd = {r.doc_id: r for r in mixing.copies_to_take(odd_docs).collect()}
    assert odd[2].taken == odd[4].taken == 0 and odd[4].target == 0  # a source without words
    assert mixing.mix(odd_docs).columns == odd_docs.columns
    assert mixing.copies_to_take(odd_docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark, odd_docs):
    rows = [(i, f"text {i if i % 4 else i % 40}") for i in range(1600)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    by = {}
    for r in got:
        by.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(200)) for s in by.values()) and len(by) == 8
    groups = {}
    for r in got:
        groups.setdefault(r.text_crc32, []).append(r.shard)
    kept = [max(map(g.count, g)) / len(g) for g in groups.values() if len(g) > 1]
    assert sum(kept) / len(kept) > 0.8
    assert sharding.assign_shards(odd_docs, 4).groupBy("shard").count().where("count <> 2").count() == 0
    assert sharding.assign_shards(odd_docs.limit(0), 4).count() == 0


def test_changed_questions_are_found(spark, odd_docs):
    asked = "A train leaves at 10 and drives 50 km to Paris, then how long does the way back take at 10 km"
    same = asked.replace("10", "12").replace("Paris", "Rome")
    uneven = asked.replace("at 10 and", "at 11 and")
    docs = spark.createDataFrame([(1, f"x. {same} y"), (2, uneven), (3, "other words " * 20), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, asked), (8, None), (9, "too short")], "item_id long, text string")
    # Document 2 changed one of two equal numbers; most of it is still word for word.
    assert sorted((r.doc_id, r.item_id) for r in templates.find_leaks(docs, items).collect()) == [(1, 7), (2, 7)]
    assert templates.without_leaks(odd_docs, items).count() == 8


def test_renamed_questions_are_found(spark):
    # Made-up questions: a name that begins a sentence, and one that gets longer.
    apples = "Tom has 5 apples. Tom buys 3 more and eats 2 of them. How many apples are left for tomorrow?"
    trains = "A train leaves Paris at noon and reaches the coast before dark, so how long does it travel"
    docs = [
        (1, apples.replace("Tom", "Ann")), (2, apples.replace("Tom", "Mary Ann").replace("5", "7")),
        (3, "He asks. If " + trains.replace("Paris", "New York")), (4, "Tom has a dog. Ann has 5 cats and 3 birds at home."),
    ]
    found = templates.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(1, apples), (2, trains)], "item_id long, text string"),
    )
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (2, 1), (3, 2)]


def test_long_runs_of_names_and_numbers_are_read(spark):
    # Made-up texts: a list of names and one of numbers, far longer than a task's stack.
    question = "how many of the red marbles does the girl keep after lunch"
    docs = [(1, "Anna Berta " * 20_000 + question), (2, "1" + ",2" * 40_000 + " " + question), (3, "Anna Berta " * 20_000)]
    found = templates.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, question)], "item_id long, text string")
    )
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 7), (2, 7)]


def test_windows_with_unevenly_changed_values_do_not_count(spark):
    asked = "A pump fills 10 tanks in one hour while another pump fills 10 tanks in two hours"
    uneven = asked.replace("10", "11", 1).replace("10", "12")
    docs = spark.createDataFrame([(1, uneven), (2, asked.replace("10", "12"))], "doc_id long, text string")
    items = spark.createDataFrame([(7, asked)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in templates.find_leaks(docs, items).collect()] == [(2, 7)]


def test_texts_without_a_template_are_found_word_for_word(spark):
    # Made-up questions and documents.
    long = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(100))
    asked = [(1, "Who wrote Hamlet?"), (2, "1 2 3 5 8 13 21 34 55 what next"), (3, "日本の首都はどこですか"), (4, long), (5, "?!")]
    texts = [
        (1, "Quiz. who wrote hamlet and when"), (2, "so 1 2 3 5 8 13 21 34 55 what next?"), (3, "問題日本の首都はどこですか答え"),
        (4, "x " + " ".join(long.split()[30:70]) + " y"), (5, "who wrote"), (6, "1 2 3 5 9 14 23 37 60 what next"), (7, "日本の都はどこ"),
        (8, " ".join(long.split()[30:45])),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame(asked, "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in templates.find_leaks(docs, items).collect())
    assert got == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_token_counts_equal_whole_texts(spark, odd_docs):
    file, rng = read_file(), random.Random(3)
    tokenizer = load(file)
    pieces = PieceCounts(tokenizer)
    for _ in range(60):
        parts = [" ", "  ", "\n", "don't", "é", "<|endoftext|>", "word ", "12", "!!", "日本", "x" * rng.randint(1, 200)]
        text = "".join(rng.choice(parts) for _ in range(300))
        want = len(tokenizer.encode(text, add_special_tokens=False))
        assert count_tokens(tokenizer, text, rng.choice([150, 400]), rng.choice([1, 30])) == want
        assert pieces.of([text]) == [want]
    got = {r.doc_id: r.n_tokens for r in add_token_counts(odd_docs, file).collect()}
    assert got[2] == got[3] == 0


def test_chat_texts_read_back(spark):
    said = [("user", "a\\<|im_end|>"), ("assistant", " b <|im_start|>\n"), ("assistant", None), (None, "🙂c")]
    rows = spark.createDataFrame([(5, i, r, t) for i, (r, t) in enumerate(said)], "conv_id long, turn long, role string, text string")
    (got,) = chat.summarise(chat.format_conversations(rows, read_file())).collect()
    turns = "".join(f"{r or ''}\n{t or ''}\n" for r, t in said)
    assert got.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert got.loss_sha256 == hashlib.sha256(said[1][1].encode()).hexdigest() and got.n_turns == 4


@pytest.mark.parametrize("cell", [1 << 15, 4])
def test_nearest_equals_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(nearest, "QUERIES_IN_CELL", cell)
    monkeypatch.setattr(nearest, "BLOCK", 8 * cell if cell < 100 else nearest.BLOCK)
    rng = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 5) / 4]) for i in range(200)]
    vectors += [(200, None), (201, [float("nan")] * 5), (202, [1.0])]
    whole = nearest.whole_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    asked = whole.where("vec_id < 9")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest.nearest(whole, asked.unionAll(asked), 7).collect()}
    assert nearest.nearest(whole.limit(0), asked).count() == nearest.nearest(whole, asked.limit(0)).count() == 0
    table = np.floor(np.array([v for _, v in vectors[:200]]) * 1024)
    for q in range(9):
        scores = table @ table[q]
        best = [int(i) for i in np.lexsort((np.arange(200), -scores)) if i != q][:7]
        assert [got[q, k + 1] for k in range(7)] == [(i, int(scores[i])) for i in best]


def split_groups(spark, texts, shards):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sharding.assign_shards(docs, shards).groupBy("text_crc32").agg(F.count_distinct("shard").alias("n"))
    return got.where("n > 1").count()


def test_pairs_share_a_shard(spark):
    """Also when the shards hold nothing else, but for a few that find no partner."""
    pairs = [f"text {i // 2}" for i in range(640)]
    assert split_groups(spark, pairs + [f"alone {i}" for i in range(160)], 8) == 0
    assert split_groups(spark, pairs, 8) <= 6


def test_quality_is_the_sum_over_all_pairs(spark, monkeypatch):
    """Repeated words count once, with their part, in texts of several cuts too."""
    from tonality.llm import words

    monkeypatch.setattr(words.blocks, "__defaults__", (64,))
    rng = np.random.default_rng(2)
    model = quality.Model(0.1, rng.normal(size=quality.FEATURES), rng.normal(size=(quality.FEATURES, quality.FACTORS)))
    texts = ["a b a a c", "", None, "one two three two one " * 40]
    got = quality.score_batch(model, pa.array(texts, pa.string()), pa.array([9, None, 0, 5], pa.int64()))
    for i, text in enumerate(texts):
        one = quality._merged(pa.array([text], pa.string()), np.array([[9, np.nan, 0, 5][i]], float))
        assert len(one[0]) == len(set((text or "").split()))
        x = [*zip(one[0], one[1], strict=True), *((b, 1.0) for b in one[2][0])]
        total = model.bias + sum(p * model.weights[f] for f, p in x)
        for j, (f, p) in enumerate(x):
            total += sum(p * q * (model.factors[f] @ model.factors[g]) for g, q in x[:j])
        assert got[i] == pytest.approx(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def test_quality_separates_held_out_texts(spark, odd_docs):
    rng = random.Random(5)
    text = lambda good: " ".join(rng.choice("abcdefgh") + ("" if good else "###") for _ in range(40))
    rows = [(i, text(i % 2), 80) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    model = quality.fit(docs, docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    wrong = quality.score(docs, model).where("doc_id >= 300 and (score >= 0.5) <> (doc_id % 2 = 1)").count()
    assert wrong <= 2
    assert quality.score(odd_docs, model).where("score between 0 and 1").count() == 8


def test_language_model(spark, odd_docs):
    weights = np.exp(language_model.table_weights(0.5, 4))
    assert weights[3, 1:4] == pytest.approx([0.75, 1.5, 1])  # 3 customers: (1-d)(2-d), 3(1-d), 1
    rows = [(i, "the cat sat on the mat " * 3, i % 5 == 0) for i in range(50)]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    assert len(got) == 50 and all(r.n_tokens == r.n_known == 19 and r.base_score < r.score < 0 for r in got)
    odd = language_model.score_texts(odd_docs.withColumn("held_out", F.lit(None).cast("boolean")))
    assert odd.count() == 8 and odd.where("score <= 0").count() == 8
