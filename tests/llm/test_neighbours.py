"""Nearest neighbours along Hilbert curves, against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from visitflow.llm.neighbours import fit_curves, hilbert_keys, nearest

SCHEMA = "vec_id long, embedding array<float>, home string"
ASKING = "vec_id % 20 = 0"


@pytest.mark.parametrize(("axes", "bits"), [(2, 5), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_once_in_steps_of_one(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes, indexing="ij"), -1).reshape(-1, axes)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def exact(rows, k=20):
    """The nearest neighbours by comparing every pair."""
    width = max((len(v) for _, v in rows), default=0)
    full = sorted({(i, tuple(map(float, v)) + (0.0,) * (width - len(v))) for i, v in rows})
    ids, vectors = np.array([i for i, _ in full]), np.array([v for _, v in full])
    found = {}
    for i, v in full:
        if i % 20 == 0:
            scores = (vectors * np.array(v)).sum(axis=1)
            order = [n for n in np.lexsort((ids, -scores)) if ids[n] != i][:k]
            found[i] = [(n + 1, int(ids[o]), float(scores[o])) for n, o in enumerate(order)]
    return found


def searched(found):
    result = {}
    for r in found.orderBy("query_id", "rank").collect():
        result.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    return result


def test_small_tables_are_searched_exactly_with_ties_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    good = [(i, rng.integers(-2, 3, 6).tolist()) for i in range(300)]  # whole numbers give many equal scores
    good = [(i, v if any(v) else [1] * 6) for i, v in good] + [(i, [1, 2, 0, 1, 0, 1]) for i in range(300, 420)]
    good += [(500, [3.0, 1.0]), (-20, [2] * 6)]
    odd = [(600, None), (620, []), (640, [0.0] * 6), (660, [1.0, None] * 3), (680, [float("nan")] * 6), (700, [float("inf")] * 6), (None, [9.0] * 6)]
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in good + good[:9] + odd]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert searched(nearest(table, ASKING)) == exact(good)
    assert searched(nearest(table.filter("vec_id < 5"), ASKING)) == exact([r for r in good if r[0] < 5])


def test_tables_without_usable_vectors_have_no_neighbours(spark):
    assert nearest(spark.createDataFrame([], SCHEMA), ASKING).count() == 0
    assert nearest(spark.createDataFrame([(0, [0.0], "x")], SCHEMA), ASKING).count() == 0
    assert nearest(spark.createDataFrame([(0, [1.0], "x")], SCHEMA), ASKING).count() == 0


@pytest.mark.parametrize("clusters", [1, 30])
def test_windows_hold_nearly_all_neighbours(spark, clusters):
    rng = np.random.default_rng(clusters)
    vectors = rng.normal(size=(6000, 24)) / 3 + rng.normal(size=(clusters, 24))[rng.integers(0, clusters, 6000)]
    vectors[:2000] = vectors[0] + rng.normal(size=(2000, 24)) / 1000  # a third of all are almost equal
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    rows = list(enumerate(vectors.tolist()))
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    found = searched(nearest(table, ASKING, block=500, sample=3000))
    expected = exact(rows)
    hits = [len({i for _, i, _ in found[q]} & {i for _, i, _ in near}) / len(near) for q, near in expected.items()]
    assert all(len(near) == 20 for near in found.values())
    assert np.mean(hits) >= 0.93


def test_clustered_vectors_need_narrow_windows():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(200, 16))
    sample = centres[rng.integers(0, 200, 8000)] + rng.normal(size=(8000, 16)) / 50
    _, narrow = fit_curves(sample, 20)
    _, wide = fit_curves(rng.normal(size=(8000, 16)), 20)
    assert narrow < wide / 2
