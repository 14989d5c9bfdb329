from __future__ import annotations

import numpy as np
import pytest

from clickpulse.llm.near_vectors import nearest_cells, near_vector_groups
from clickpulse.llm.vector_search import nearest_vectors
from pyspark.sql import functions as F

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string, leaf int"
NAN, INF = float("nan"), float("inf")


def table(spark, vectors, labels):
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [NAN] + [1.0] * 7, [INF] + [1.0] * 7, [1.0, 2.0]]
    rows = [(k, [float(np.float32(x)) for x in v], int(lab), "n", 1) for k, (v, lab) in enumerate(zip(vectors, labels))]
    rows += [(10_000 + k, v, 1, None, None) for k, v in enumerate(odd)]
    rows += [(20_000, rows[0][1], None, None, None)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(4)


def usable(rows):
    return [r for r in rows if r[1] and len(r[1]) == 8 and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]


def crowded(seed):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(40, 8))
    vectors = np.concatenate([centres[draw.integers(0, 40, 500)] + draw.normal(size=(500, 8)) * 0.08,
                              np.repeat(centres[:1], 60, axis=0)])
    return vectors, draw.integers(0, 2, len(vectors))


@pytest.mark.parametrize("seed", [1, 2])
def test_links_match_brute_force(spark, seed):
    rows, df = table(spark, *crowded(seed))
    good = [r for r in usable(rows) if r[2] is not None]
    ids, labels = np.array([r[0] for r in good]), np.array([r[2] for r in good])
    points = np.array([r[1] for r in good])
    points /= np.linalg.norm(points, axis=1)[:, None]
    linked = (points @ points.T >= 0.98) & (labels[:, None] == labels[None, :])
    component = ids.copy()
    for _ in range(len(ids)):
        smaller = np.where(linked, component[None, :], 1 << 40).min(axis=1)
        if (smaller == component).all():
            break
        component = smaller
    expected = {r[0]: (0, r[0]) for r in rows} | {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, linked.sum(axis=1), component)}
    found = near_vector_groups(df).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected and len(found) == len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_search_matches_brute_force_with_ties(spark):
    rows, df = table(spark, *crowded(3))
    good = usable(rows)
    ids, points = np.array([r[0] for r in good]), np.array([r[1] for r in good])
    found = {}
    for r in nearest_vectors(df, F.col("vec_id") % 50 == 0, target_recall=1.0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    asked = [k for k, i in enumerate(ids) if i % 50 == 0]
    assert set(found) == {int(ids[k]) for k in asked}
    hits = 0
    for k in asked:
        scores = (points * points[k]).sum(axis=1) / (np.sqrt((points ** 2).sum(axis=1)) * np.sqrt((points[k] ** 2).sum()))
        order = [j for j in np.lexsort((ids, -scores)) if j != k][:5]
        got = [found[int(ids[k])][n] for n in range(1, 6)]
        hits += [int(ids[j]) for j in order] == [v for v, _ in got]
        assert all(abs(s - scores[np.flatnonzero(ids == v)[0]]) < 1e-12 for v, s in got)
    assert hits == len(asked)


def test_empty_and_unusable_tables(spark):
    for rows in ([], [(50, None, 1, None, None), (100, [0.0], 1, None, None)]):
        df = spark.createDataFrame(rows, SCHEMA)
        assert nearest_vectors(df, F.col("vec_id") % 50 == 0).count() == 0
        assert sorted((r.vec_id, r.n_links, r.kept) for r in near_vector_groups(df).collect()) == [(r[0], 0, True) for r in rows]
    alone = spark.createDataFrame([(50, [1.0], 1, None, None), (50, [1.0], 1, None, None), (7, [2.0], 1, None, None)], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in nearest_vectors(alone, F.col("vec_id") % 50 == 0).collect()] == [(50, 7)]


def test_cells_come_by_distance():
    first, second = np.array([0.3, 0.0, 0.9]), np.array([0.0, 0.5])
    cells = list(nearest_cells(first, second, 0.85))
    assert cells == [(1, 0), (0, 0), (1, 1), (0, 1)]


def test_search_within_each_length_and_beyond_small_leaves(spark):
    # 300 distinct directions far apart, each in a leaf of its own or nearly, next to shorter vectors.
    draw = np.random.default_rng(5)
    rows = [(n, draw.normal(size=8 if n % 3 else 3).tolist()) for n in range(900)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {}
    for r in nearest_vectors(df, F.col("vec_id") % 50 == 0, target_recall=1.0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    expected = {}
    for n, query in rows[::50]:
        alike = [(m, np.array(v)) for m, v in rows if m != n and len(v) == len(query)]
        near = sorted((-(v @ query) / np.linalg.norm(v), m) for m, v in alike)[:5]
        expected[n] = [(place, m) for place, (_, m) in enumerate(near, 1)]
    assert {n: sorted(near) for n, near in found.items()} == expected
