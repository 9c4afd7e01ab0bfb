"""The line index against a plain count of all lines."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tonality.llm import cuckoo, line_index
from tonality.llm.line_index import LineIndex


def plain(docs, least_docs=3):
    """{doc_id: (text, n_lines, n_dropped)} for unique ids."""
    lower = str.maketrans({c: c.lower() for c in line_index.UPPER})

    def key(line):
        return line.strip(line_index.SPACE).translate(lower)

    held = defaultdict(set)
    for doc, text in docs.items():
        for line in (text or "").split("\n"):
            held[key(line)].add(doc)
    out = {}
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        stay = [
            line for line in lines if len(key(line)) < 20 or len(held[key(line)]) < least_docs or max(held[key(line)]) == doc
        ]
        out[doc] = (None if text is None else "\n".join(stay), len(lines), len(lines) - len(stay))
    return out


def cleaned(index, docs):
    return {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in index.clean(docs).collect()}


def some_docs(first, count, seed):
    """Texts of common and rare lines, with case and white space changed."""
    pick = random.Random(seed)
    out = {}
    for doc in range(first, first + count):
        lines = []
        for _ in range(pick.randrange(12)):
            line = f"line number {int(pick.paretovariate(0.5))} É of many others"
            lines.append(pick.choice([line, line.upper().replace("É", "É"), f" \t{line}\r", "short", ""]))
        out[doc] = "\n".join(lines)
    return out


@pytest.mark.parametrize("filter_bytes", [1 << 20, 0])
def test_insert_and_remove(spark, tmp_path, monkeypatch, filter_bytes):
    """After each update the index cleans as if built from what is left."""
    monkeypatch.setattr(line_index, "MOST_FILTER_BYTES", filter_bytes)
    docs = some_docs(0, 150, 1) | {900: None, 901: "", 902: "\n"}
    index = LineIndex(spark, str(tmp_path / "index"), shards=3)

    def frame():
        return spark.createDataFrame([(d, t, 1, "x") for d, t in docs.items()], "doc_id long, text string, gone int, key string")

    index.insert(frame())
    assert cleaned(index, frame()) == plain(docs)
    more = some_docs(200, 80, 2)
    docs |= more
    index.insert(spark.createDataFrame(list(more.items()), "doc_id long, text string"))
    assert cleaned(index, frame()) == plain(docs)
    leave = [d for d in docs if d % 3 or d > 240]
    index.remove(spark.createDataFrame([(d,) for d in leave], "doc_id long"))
    for d in leave:
        del docs[d]
    assert cleaned(index, frame()) == plain(docs)


def test_inserting_again_changes_nothing(spark, tmp_path):
    docs = spark.createDataFrame(list(some_docs(0, 60, 3).items()), "doc_id long, text string")
    index = LineIndex(spark, str(tmp_path / "index"), shards=2)
    index.insert(docs)
    before = cleaned(index, docs)
    index.insert(docs)
    assert cleaned(index, docs) == before


def test_odd_and_empty_tables(odd_docs, spark, tmp_path):
    index = LineIndex(spark, str(tmp_path / "index"), shards=2)
    index.insert(odd_docs.limit(0))
    assert index.clean(odd_docs.limit(0)).count() == 0
    index.insert(odd_docs)
    got = index.clean(odd_docs)
    assert set(odd_docs.columns) < set(got.columns)
    assert got.count() == 8 and got.where("n_dropped > 0").count() == 0


def test_filters_hold_what_was_added_and_not_removed():
    keys = np.random.default_rng(5).integers(1, 1 << 63, 20_000, np.uint64)
    tables = [cuckoo.table_for(3000)]  # too small: more tables are added
    cuckoo.add(tables, keys[:12_000])
    cuckoo.add(tables, keys[:500])  # held twice
    assert cuckoo.may_hold(tables, keys[:12_000]).all()
    assert cuckoo.may_hold(tables, keys[12_000:]).mean() < 0.01
    cuckoo.remove(tables, keys[:6000])
    assert cuckoo.may_hold(tables, np.concatenate((keys[:500], keys[6000:12_000]))).all()
    assert cuckoo.may_hold(tables, keys[500:6000]).mean() < 0.01
    cuckoo.remove(tables, np.concatenate((keys[:500], keys[6000:12_000])))
    assert not any(t.any() for t in tables)
