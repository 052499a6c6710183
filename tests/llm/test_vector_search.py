"""The vector search against a comparison of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import vector_search
from shelfwise.llm.vector_search import nearest_vectors

ROWS = "vec_id long, embedding array<float>, rank string"


def _exact(ids, vectors, asking, k=5):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    best = {}
    for place in np.flatnonzero(asking):
        scores = np.round(units @ units[place], 12)
        order = [i for i in np.lexsort((ids, -scores)) if i != place]
        best[int(ids[place])] = [int(ids[i]) for i in order[:k]]
    return best


def _found(rows):
    best = {}
    for row in sorted(rows, key=lambda row: (row.query_id, row["rank"])):
        best.setdefault(row.query_id, []).append(row.vec_id)
        assert row["rank"] == len(best[row.query_id])
    return best


def test_recall_over_many_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_ROWS", 150)
    monkeypatch.setattr(vector_search, "TILE_ROWS", 200)
    monkeypatch.setattr(vector_search, "GROUP_QUERIES", 40)
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((12, 32))[rng.integers(0, 12, 3000)] + rng.standard_normal((3000, 32))).astype(np.float32)
    ids = np.arange(3000)
    table = spark.createDataFrame([(int(i), v.tolist(), "clash") for i, v in zip(ids, vectors)], ROWS)
    got = _found(nearest_vectors(table, F.col("vec_id") % 20 == 0).collect())
    exact = _exact(ids, vectors.astype(float), ids % 20 == 0)
    assert got.keys() == exact.keys() and all(len(found) == 5 for found in got.values())
    assert np.mean([len(set(got[i]) & set(exact[i])) / 5 for i in exact]) >= 0.9


def test_ties_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((60, 8)).astype(np.float32)
    vectors[10:40] = vectors[10]  # copies tie and come by id
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)]
    odd = [(100, None, None), (110, [0.0] * 8, None), (120, [1.0, None] + [1.0] * 6, None), (130, [float("nan")] * 8, None),
           (140, [float("inf")] * 8, None), (150, [1.0], None), (160, [], None), (None, vectors[0].tolist(), None)]
    got = nearest_vectors(spark.createDataFrame(rows[::-1] + odd, ROWS), F.col("vec_id") % 10 == 0).collect()
    assert _found(got) == _exact(np.arange(60), vectors.astype(float), np.arange(60) % 10 == 0)
    assert _found(got)[20] == [10, 11, 12, 13, 14]


def test_few_candidates_and_empty_tables(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [2.0, 1.0], None), (3, [-1.0, 0.5], None)], ROWS)
    assert _found(nearest_vectors(few, F.lit(True)).collect()) == {1: [2, 3], 2: [1, 3], 3: [1, 2]}
    assert nearest_vectors(few, F.col("vec_id") > 9).count() == 0
    assert nearest_vectors(few.where("vec_id < 0"), F.lit(True)).count() == 0
