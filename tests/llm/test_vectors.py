"""Whitening and hard negatives against brute force, on small vectors made up for the tests."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm.hard_negatives import bit_planes, from_planes, hard_negatives, scores
from vitrine.llm.whitening import whiten

# The last columns clash with names that the jobs use.
SCHEMA = "vec_id long, label int, embedding array<float>, grid int, whitening string, row int, score int, anchor int"


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", 2, 3, 4) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    """Correlated vectors, copies of one of them, a short one, and rows that no job can use."""
    rng = np.random.default_rng(5)
    mixed = (rng.normal(size=(120, 3)) @ rng.normal(size=(3, 12)) + rng.normal(size=(120, 12)) / 9).astype(np.float32)
    out = [(i, i % 3, v.tolist()) for i, v in enumerate(mixed)]
    out += [(200 + i, 1, out[7][2]) for i in range(40)] + [(300, 2, out[8][2][:5]), (10, 1, out[10][2]), (10, 1, out[10][2])]
    return out


@pytest.fixture(scope="module")
def unusable(rows):
    v = rows[0][2]
    return [(400, 1, None), (401, 1, [None, *v[1:]]), (402, 1, [float("nan"), *v[1:]]), (403, 1, [float("-inf"), *v[1:]])]


def on_grid(rows, scale):
    return [[int(np.floor(scale * float(c))) for c in v] + [0] * (12 - len(v)) for _, _, v in rows]


@pytest.mark.parametrize("offset", [0, 1_000_000])
def test_whitening_equals_exact_covariances(spark, rows, unusable, offset):
    got = whiten(table(spark, rows + unusable), offset=offset, components=4).collect()
    assert "grid" not in got[0] and got[0]["score"] == 3
    assert sorted(r["vec_id"] for r in got) == sorted(r[0] for r in rows)
    points = [tuple(x + offset for x in p) for p in on_grid(rows, 64)]
    fit = sorted(set(points))
    n, sums = len(fit), [sum(c) for c in zip(*fit, strict=True)]
    centred = [[n * x - s for x, s in zip(p, sums, strict=True)] for p in fit]
    exact = np.array([[float(Fraction(sum(r[i] * r[j] for r in centred), n**3)) for j in range(12)] for i in range(12)])
    values, axes = np.linalg.eigh(exact)
    by_id = {r[0]: p for r, p in zip(rows, points, strict=True)}
    for r in got:
        w, p = r["whitening"], by_id[r["vec_id"]]
        assert w["n"] == n and w["deviation"] == sum((n * x - s) ** 2 for x, s in zip(p, sums, strict=True))
        plain = (np.array(p) - np.array(sums) / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.abs(w["whitened"]) == pytest.approx(np.abs(plain), rel=1e-6, abs=1e-6)
        assert w["explained"] == pytest.approx(values[::-1][:4] / values.sum()) and w["identity_error"] < 1e-9


def test_whitening_without_spread(spark, rows):
    assert whiten(table(spark, [])).collect() == []
    same = whiten(table(spark, [rows[3]] * 3)).collect()
    assert [(r["whitening"]["n"], r["whitening"]["deviation"], r["whitening"]["whitened"]) for r in same] == [(1, 0, [])] * 3


def test_scores_from_bit_planes():
    x = np.random.default_rng(1).integers(-1000, 1000, (70, 21))
    planes = bit_planes(x, 11)
    padded = from_planes(planes)
    assert (padded[:, :21] == x).all() and not padded[:, 21:].any()
    assert (scores(planes, padded[:5]) == x[:5] @ x.T).all()


def test_hard_negatives_equal_a_plain_search(spark, rows, unusable):
    ids = np.array([r[0] for r in rows])
    labels, x = np.array([r[1] for r in rows]), np.array(on_grid(rows, 256))
    want = []
    for a in np.flatnonzero(ids % 10 == 0):
        score = x @ x[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            want += [(ids[a], ids[p], k, ids[i], score[p], score[i]) for k, i in enumerate(fits[:10], 1)]
    without_label = [(500, None, rows[0][2])]
    got = hard_negatives(table(spark, rows + unusable + without_label), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert len(want) > 500


def test_hard_negatives_of_few_rows(spark, rows):
    anchor = F.col("vec_id") % 10 == 0
    assert hard_negatives(table(spark, []), anchor).collect() == []
    assert hard_negatives(table(spark, rows[:3]), anchor).collect() == []
    assert hard_negatives(table(spark, rows[1:9]), anchor).collect() == []
