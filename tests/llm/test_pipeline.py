"""The corpus pipeline on small tables made up for the tests."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ASKED = "how many apples does the shop still have after it sold half of them to a friend"


def _write(spark, folder, documents, labels, benchmark):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(6)

    def text(mark: str = "") -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=4)) + mark for _ in range(60))

    texts = {i: text() for i in range(300)}
    texts |= {i: text("###") for i in range(300, 500)}  # low quality
    texts |= {i: texts[7].upper() for i in range(500, 520)}  # copies of one document
    texts |= {i: f"{text()} {ASKED} {text()}" for i in range(520, 530)}  # benchmark passages
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()]
    rows += [(900, None, None, None, None), (901, "", "en", "s0", 0)]
    labels = [(i, int(i < 300)) for i in range(0, 500, 2)] + [(901, None), (None, 1)]
    _write(spark, tmp_path, rows, labels, [(1, ASKED), (2, None)])

    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in out}
    assert len(kept & set(range(300))) > 240  # the mixture leaves a few out
    assert len(kept & set(range(300, 500))) < 5
    assert not kept & set(range(500, 530))
    sizes = [sum(r.shard == s for r in out) for s in range(16)]
    assert sum(sizes) == len(out) and max(sizes) - min(sizes) <= 1
    assert all(r.text == texts.get(r.doc_id, r.text) and r.source in ("s0", "s1", "s2", None) for r in out)


def test_empty_tables_give_no_rows(spark, tmp_path):
    _write(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
