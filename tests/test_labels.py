"""Consensus labels and annotator agreement on made-up annotations."""

import datetime as dt

import pytest

from tonality.operators import labels as L


def t(h):
    return dt.datetime(2026, 3, 2, h)


ROWS = [
    # label_id, status_id, annotator, label, labeled_at
    (1, 10, "a", "positive", t(1)),
    (2, 10, "b", " Positive ", t(1)),
    (3, 10, "c", "negative", t(1)),
    (4, 11, "a", "positive", t(1)),
    (5, 11, "a", "negative", t(2)),      # later annotation replaces the first
    (6, 11, "b", "positive", t(1)),
    (7, 12, "a", None, t(1)),            # null labels are ignored
    (8, 13, "a", "neutral", t(1)),
    (9, 13, "b", "NEUTRAL", t(1)),
    (10, 14, "a", "positive", t(3)),
    (11, 14, "a", "negative", t(3)),     # same time: greater label_id wins
    (12, 15, "a", "maybe", t(1)),        # not a class: no vote
]


@pytest.fixture(scope="module")
def ann(spark):
    return spark.createDataFrame(
        [(i, s, a, lab, ts, None) for i, s, a, lab, ts in ROWS],
        "label_id bigint, status_id bigint, annotator string, label string, labeled_at timestamp, note string",
    )


def test_consolidation(ann):
    got = {r["status_id"]: tuple(r)[1:] for r in L.label_consolidation(ann).collect()}
    assert got[10] == (3, 2, 1, 0, "positive")
    assert got[11] == (2, 1, 1, 0, None)
    assert got[12] == (0, 0, 0, 0, None)
    assert got[13] == (2, 0, 0, 2, "neutral")
    assert got[14] == (1, 0, 1, 0, "negative")
    assert got[15] == (1, 0, 0, 0, None)


def test_agreement_and_kappa(ann):
    got = {(r["annotator_a"], r["annotator_b"]): r for r in L.annotator_agreement(ann).collect()}
    ab = got[("a", "b")]
    # shared posts 10, 11, 13: labels (pos,pos), (neg,pos), (neu,neu)
    assert (ab["shared"], ab["agreed"]) == (3, 2)
    po = 2 / 3
    pe = (1 / 3) * (2 / 3) + (1 / 3) * 0 + (1 / 3) * (1 / 3)
    assert ab["agreement"] == pytest.approx(po)
    assert ab["kappa"] == pytest.approx((po - pe) / (1 - pe))
    assert got[("a", "c")]["kappa"] == pytest.approx(0.0)
