"""The manifest against a plain build and climb in Python."""

import hashlib

import pytest

from tonality.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(digests, at, mine):
    """(root, siblings) of one leaf whose digest is now ``mine``."""
    siblings = []
    while len(digests) > 1:
        runs = [digests[i : i + 16] for i in range(0, len(digests), 16)]
        run, at, slot = runs[at // 16], at // 16, at % 16
        siblings += run[:slot] + run[slot + 1 :]
        mine = h(*run[:slot], mine, *run[slot + 1 :])
        digests = [h(*r) for r in runs]
    return mine, siblings


def expected(before, now):
    """Rows are (doc_id, source, lang, n_chars, text) with unique ids."""
    trees = {}
    for row in sorted(before, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        trees.setdefault(row[1], []).append(row)
    tops = [climb([leaf(r) for r in rows], 0, leaf(rows[0]))[0] for rows in trees.values()]
    now = {r[0]: leaf(r) for r in now}
    out = {}
    for tree, rows in enumerate(trees.values()):
        digests = [leaf(r) for r in rows]
        for at, row in enumerate(rows):
            top, below = climb(digests, at, now.get(row[0], ""))
            folded, above = climb(tops, tree, top)
            root = climb(tops, tree, tops[tree])[0]
            gone = row[0] not in now
            out[row[0]] = (digests[at], tops[tree], root, h(*below, *above), None if gone else folded, folded == root)
    return out


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, slot int, up string"


def check(spark, tmp_path, before, now):
    def frame(rows):
        return spark.createDataFrame([(*r, 5, "x") for r in rows], SCHEMA)

    manifest.build(frame(before), str(tmp_path / "manifest"))
    got = manifest.verify(frame(now), str(tmp_path / "manifest"), work=str(tmp_path / "work")).collect()
    assert len(got) == len(before)
    assert {r[0]: tuple(r)[1:] for r in got} == expected(before, now)


@pytest.mark.parametrize("sources", [1, 3, 20])
def test_like_a_plain_tree(spark, tmp_path, sources):
    names = [None, "", *(f"s{i}é" for i in range(sources))][: sources if sources > 1 else 1]
    # One source holds most rows, and the last a single one.
    before = [
        (i * 7 % 600, names[-1] if i == 5 else names[max(0, i % (3 * sources) - 2 * sources)], None if i % 5 else "en", i, f"Text {i}" if i % 11 else None)
        for i in range(600)
    ]
    now = [(*r[:4], r[4].lower() if r[4] and r[0] % 4 == 0 else r[4]) for r in before if r[0] != 33]
    check(spark, tmp_path, before, now)


def test_one_document_is_its_own_root(spark, tmp_path):
    check(spark, tmp_path, [(1, "a", "en", 1, "x")], [(1, "a", "en", 1, "x")])


def test_runs_share_a_node_in_several_copies(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest, "LEAVES_PER_COPY", 32)
    before = [(i, "ab"[i % 2], "en", i, "T" * (i % 4)) for i in range(700)]
    check(spark, tmp_path, before, [(*r[:4], r[4].lower()) for r in before])


def test_odd_rows(odd_docs, tmp_path):
    """Repeated rows each get a leaf, and a null source is one of its own."""
    manifest.build(odd_docs, str(tmp_path / "manifest"))
    got = manifest.verify(odd_docs, str(tmp_path / "manifest"), work=str(tmp_path / "work")).collect()
    assert sorted(r["doc_id"] for r in got) == [1, 1, 2, 3, 4, 5, 6, 7]
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got)


def test_empty_table(odd_docs, tmp_path):
    manifest.build(odd_docs.limit(0), str(tmp_path / "manifest"))
    assert manifest.verify(odd_docs, str(tmp_path / "manifest"), work=str(tmp_path / "work")).count() == 0
