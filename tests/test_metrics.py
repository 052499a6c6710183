"""Ranking metrics on a hand-checked example, plus the evaluation-population laws."""

from __future__ import annotations

import pytest

from shelfwise.operators import evaluation

# Made up for the test: four readers' lists (book ids in rank order) and relevant books.
LISTS = {1: [10, 20, 30], 2: [10, 20, 30], 3: [40], 4: [10, 20, 30]}
TRUTH = {1: [10, 30], 2: [20, 40, 50, 60], 3: [40], 4: [99]}
# Per-reader values at k = 3, computed by hand from the definitions.
EXPECTED = {
    1: (0.833333, 0.919721, 0.666667, 1.0),
    2: (0.125, 0.296082, 0.333333, 0.25),
    3: (1.0, 1.0, 0.333333, 1.0),
    4: (0.0, 0.0, 0.0, 0.0),
}


def _frames(spark, lists, truth):
    recs = spark.createDataFrame(
        [(u, b, r + 1) for u, books in lists.items() for r, b in enumerate(books)],
        "user_id int, book_id int, rank_order int",
    )
    relevant = spark.createDataFrame(
        [("test", u, b) for u, books in truth.items() for b in books], "split string, user_id int, book_id int"
    )
    return recs, relevant


def _summary(spark, lists, truth):
    recs, relevant = _frames(spark, lists, truth)
    per_user = evaluation.per_user_metrics(recs, relevant, 3, group_cols=())
    frame = spark.createDataFrame([("test",)], "split string")
    return per_user, evaluation.summarize(per_user, frame, 3).first()


def test_per_user_values(spark):
    per_user, _ = _summary(spark, LISTS, TRUTH)
    got = {r["user_id"]: (r["ap"], r["ndcg"], r["precision"], r["recall"]) for r in per_user.collect()}
    assert set(got) == set(EXPECTED)
    for user, values in EXPECTED.items():
        assert got[user] == pytest.approx(values, abs=1e-6)


def test_means_and_population_laws(spark):
    _, base = _summary(spark, LISTS, TRUTH)
    assert base["num_eval_users"] == 4
    assert (base["mean_ap"], base["ndcg"], base["precision"], base["recall"]) == pytest.approx(
        (0.489583, 0.553951, 0.333333, 0.5625), abs=1e-6
    )
    _, more = _summary(spark, {**LISTS, 5: [10, 20]}, {**TRUTH, 6: [10]})
    assert more.asDict() == pytest.approx(base.asDict())
    _, none = _summary(spark, {7: [1, 2]}, {8: [1]})
    assert none["num_eval_users"] == 0
    assert (none["mean_ap"], none["ndcg"], none["precision"], none["recall"]) == (0.0, 0.0, 0.0, 0.0)
