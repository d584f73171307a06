"""Hard negatives and nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from canteiro.llm import hard_negatives
from canteiro.llm.ann_forest import nearest_neighbours
from canteiro.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int, query_id int"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def rows():
    """Vectors near a few centres, a vector with many copies, and odd rows."""
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(6, 24))
    vectors = centres[draw.integers(0, 6, 700)] + 0.7 * draw.normal(size=(700, 24))
    vectors[::5] = vectors[0]
    made = [(i, [float(x) for x in v], int(draw.integers(0, 4)), "x", 1, 1) for i, v in enumerate(vectors)]
    odd = [None, [], [None, 1.0], [NAN, 1.0], [INF, 1.0], [0.0] * 24, [1.0, 2.0]]
    made += [(1000 + i, v, 1, None, None, None) for i, v in enumerate(odd)]
    return made + [(2000, [1.0] * 24, None, None, None, None), (None, [1.0] * 24, 2, None, None, None)]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def whole(vector, width):
    values = np.zeros(width)
    values[:len(vector)] = np.asarray(vector, np.float32)
    return values


def usable(rows):
    return [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]


def test_hard_negatives_match_brute_force(vectors, rows):
    rows = [r for r in usable(rows) if r[2] is not None]
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    parts = np.floor(np.array([whole(r[1], 24) for r in rows]) * 256).astype(np.int64)
    expected = set()
    for at in np.flatnonzero(ids % 20 == 0):
        scores = parts @ parts[at]
        order = np.lexsort((ids, -scores))
        for positive in [i for i in order if labels[i] == labels[at] and i != at][:5]:
            best = [i for i in order if labels[i] != labels[at]
                    and 4 * scores[positive] <= 5 * scores[i] <= 5 * scores[positive]][:5]
            expected |= {(ids[at], ids[positive], rank, ids[i], scores[positive], scores[i])
                         for rank, i in enumerate(best, 1)}
    found = mine_hard_negatives(vectors, vectors.filter("vec_id % 20 = 0")).collect()
    assert len(found) == len(expected) > 300
    assert {tuple(r) for r in found} == expected


@pytest.mark.parametrize("largest", [3, 400, 90_000, 10 ** 12])
def test_packed_products_are_exact(largest):
    draw = np.random.default_rng(largest)
    anchors, rows = draw.integers(-largest, largest + 1, (3, 5)), draw.integers(-largest, largest + 1, (7, 5))
    bias, width = largest + 1, (5 * (2 * largest + 2) ** 2).bit_length()
    if width > hard_negatives.DOUBLE_BITS:
        anchors, rows = anchors.astype(object), rows.astype(object)
    packed = hard_negatives.pack_fields(rows, bias, width)
    assert len(packed) < len(rows) or width > hard_negatives.DOUBLE_BITS // 2
    scores = hard_negatives.packed_scores(anchors, packed, rows.sum(axis=1), bias, width)
    exact = anchors.astype(object) @ rows.astype(object).T
    assert (scores == np.clip(exact, -hard_negatives.LARGEST_SCORE, hard_negatives.LARGEST_SCORE)).all()


def test_neighbours_have_exact_scores_and_high_recall(vectors, rows):
    rows = [r for r in usable(rows) if any(r[1])]
    ids = np.array([r[0] for r in rows])
    parts = np.array([whole(r[1], 24) for r in rows])
    found = {}
    for r in nearest_neighbours(vectors, vectors.filter("vec_id % 10 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    queries = np.flatnonzero(ids % 10 == 0)
    assert set(found) == set(ids[queries].tolist())
    hits = 0
    for at in queries:
        scores = parts @ parts[at]
        best = [i for i in np.lexsort((ids, -np.round(scores, 9))) if i != at][:10]
        near = found[ids[at]]
        assert [r["rank"] for r in near] == list(range(1, 11))
        assert [(-r.score, r.id) for r in near] == sorted((-r.score, r.id) for r in near)
        at_id = dict(zip(ids.tolist(), scores))
        assert all(r.id != ids[at] and abs(r.score - at_id[r.id]) < 1e-9 for r in near)
        hits += len({r.id for r in near} & set(ids[best].tolist()))
    assert hits >= 0.9 * 10 * len(queries)


def test_tables_without_vectors(vectors):
    nothing = vectors.filter(F.lit(False))
    for some, queries in ((nothing, nothing), (vectors, nothing), (nothing, vectors), (vectors.limit(1), vectors.limit(1))):
        assert nearest_neighbours(some, queries).count() == 0
        assert mine_hard_negatives(some, queries).count() == 0
