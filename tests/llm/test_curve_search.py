"""Nearest vectors along Hilbert curves against brute force over small made-up vectors."""

import numpy as np

from rentscope.llm import curve_search

SCHEMA = "vec_id bigint, embedding array<float>, rank string"


def test_hilbert_curve_visits_neighbouring_cells():
    for axes, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
        keys = curve_search.hilbert_keys(cells, bits)
        steps = np.diff(cells[np.lexsort(keys.T[::-1])], axis=0)
        assert (np.abs(steps).sum(1) == 1).all()


def near(rows, query, vector, k):
    found = {}
    for other, held in rows:
        if other != query:
            apart = float(np.sqrt(((np.float32(held).astype(float) - np.float32(vector)) ** 2).sum()))
            found[other] = min(apart, found.get(other, apart))
    return sorted((apart, other) for other, apart in found.items())[:k]


def test_all_neighbours_of_a_small_table(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=6).tolist()) for i in range(200)]
    rows += [(200 + i, [1.0] * 6) for i in range(60)] + [(5, [1.0] * 6)]  # copies, and an id that repeats
    bad = [(400, None), (401, []), (402, [0.0] * 6), (403, [1.0, None]), (404, [float("nan")] * 6), (None, [1.0] * 6)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + bad], SCHEMA)
    asked = [r for r in rows if r[0] in (7, 210, 259)]
    found = curve_search.nearest(vectors, vectors.filter("vec_id in (7, 210, 259, 400, 402)"), k=10).collect()
    got = {(r.query_id, r["rank"]): (r.score, r.vec_id) for r in found}
    want = {(q, n): hit for q, v in asked for n, hit in enumerate(near(rows, q, v, 10), 1)}
    assert got.keys() == want.keys()
    assert all(got[k][1] == want[k][1] and abs(got[k][0] - want[k][0]) < 1e-12 for k in want)


def test_recall_over_several_blocks(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(3000, 4)) @ draw.normal(size=(4, 16))
    x[::3] = x[0] + 1e-3 * draw.normal(size=(1000, 16))  # a third are near copies
    rows = [(i, v.tolist(), None) for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = curve_search.nearest(vectors, vectors.filter("vec_id % 50 = 0"), k=10, block=64).collect()
    want = {(q, hit[1]) for q in range(0, 3000, 50) for hit in near([r[:2] for r in rows], q, x[q], 10)}
    assert len(found) == 600
    assert len(want & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(want)
    assert found[0].audited_recall >= 0.9


def test_no_rows_and_fewer_than_asked_for(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [1.0], None)], SCHEMA)
    assert curve_search.nearest(vectors.limit(0), vectors).count() == 0
    assert curve_search.nearest(vectors, vectors.limit(0)).count() == 0
    found = curve_search.nearest(vectors, vectors).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]
