"""Nearest neighbours against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np

from contrail.llm.neighbours import cosine, nearest_neighbours


def test_recall_ties_and_odd_vectors(spark):
    draw = np.random.RandomState(3)
    vectors = draw.randn(1500, 16)
    vectors[100:110] = vectors[100]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], []]
    data = [(k, v.tolist(), 1) for k, v in enumerate(vectors)] + [(5000 + k, v, 1) for k, v in enumerate(odd)]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>, part int")
    got = nearest_neighbours(frame, frame.where("vec_id % 50 = 0")).collect()
    hits = 0
    for q in range(0, 1500, 50):
        score = np.round(cosine(np.repeat(vectors[q:q + 1], len(vectors), axis=0), vectors), 12)
        score[q] = -2
        want = np.lexsort((np.arange(len(vectors)), -score))[:5]
        found = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r for r, *_ in found] == [1, 2, 3, 4, 5]
        assert all(abs(s - score[v]) < 1e-9 for _, v, s in found)
        hits += len({v for _, v, _ in found} & set(want.tolist()))
        if q == 100:
            assert [v for _, v, _ in found] == [101, 102, 103, 104, 105]
    assert hits >= 0.9 * 150 and max(r.query_id for r in got) < 1500


def test_few_or_no_vectors(spark):
    three = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    got = nearest_neighbours(three, three.where("vec_id = 1")).collect()
    assert [(r.rank, r.vec_id) for r in sorted(got, key=lambda r: r.rank)] == [(1, 2), (2, 3)]
    assert nearest_neighbours(three.where("false"), three).count() == 0
