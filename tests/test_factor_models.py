"""Matrix-factorization jobs: optimality laws, brute-force top-n, list laws, resume.

Fitted vectors depend on the random start, so these tests check the laws
every correct fit satisfies rather than stored factor values.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import prepared
from shelfwise.plans import delivered_splits, factor_models


def _factors(df):
    users, books = {}, {}
    for r in df.collect():
        (users if r["kind"] == "user" else books)[r["id"]] = np.array(r["features"], dtype=np.float64)
    return users, books


def _assert_close(lhs, rhs, rel):
    scale = max(np.linalg.norm(rhs), np.linalg.norm(lhs), 1e-9)
    assert np.linalg.norm(lhs - rhs) <= rel * scale


@pytest.fixture(scope="module")
def explicit_factors(spark, small_dir):
    return _factors(factor_models.als_explicit_fit(spark, small_dir))


def test_explicit_reader_vectors_solve_normal_equations(spark, small_dir, explicit_factors):
    users, books = explicit_factors
    tuning = prepared.tuning_training_set(delivered_splits.prepared_inputs(spark, small_dir)).collect()
    by_user = {}
    for r in tuning:
        by_user.setdefault(r["user_id"], []).append((r["book_id"], r["rating"]))
    assert set(users) == set(by_user)
    assert set(books) == {r["book_id"] for r in tuning}
    for user, rated in by_user.items():
        ys = np.array([books[b] for b, _ in rated])
        rs = np.array([r for _, r in rated])
        lhs = ys.T @ ys + 0.1 * len(rated) * np.eye(ys.shape[1])
        _assert_close(lhs @ users[user], ys.T @ rs, 1e-3)


def test_candidates_are_exact_top_500(spark, small_dir, explicit_factors):
    users, books = explicit_factors
    cands = factor_models.als_candidates(spark, small_dir).collect()
    ids = np.array(list(books))
    matrix = np.array([books[b] for b in ids])
    by_user = {}
    for r in cands:
        by_user.setdefault(r["user_id"], {})[r["book_id"]] = r["score"]
    assert by_user
    for user, kept in by_user.items():
        scores = matrix @ users[user]
        assert len(kept) == min(500, len(ids))
        exact = dict(zip(ids.tolist(), scores.tolist()))
        for book, score in kept.items():
            assert abs(score - exact[book]) <= 1e-5 * max(1.0, abs(exact[book]))
        floor = min(kept.values())
        left_out = [s for b, s in exact.items() if b not in kept]
        if left_out:
            assert max(left_out) <= floor + 1e-5 * max(1.0, abs(floor))


def test_unseen_recommendations_laws(spark, small_dir):
    recs = factor_models.recommend_unseen_als(spark, small_dir)
    seen = delivered_splits.prepared_inputs(spark, small_dir).where(F.col("split") == "validation_observed")
    assert recs.join(seen, ["user_id", "book_id"]).count() == 0
    lists = {}
    for r in recs.collect():
        lists.setdefault(r["user_id"], []).append((r["rank_order"], r["score"]))
    for items in lists.values():
        items.sort()
        assert [i for i, _ in items] == list(range(1, len(items) + 1))
        assert len(items) <= 100
        assert all(a[1] >= b[1] for a, b in zip(items, items[1:]))


def test_approx_top_n_recall_and_exact_scores(spark, small_dir, explicit_factors):
    from shelfwise.operators import approx_topn

    users, books = explicit_factors
    user_df = spark.createDataFrame([(u, v.tolist()) for u, v in users.items()], "user_id int, features array<double>")
    book_df = spark.createDataFrame([(b, v.tolist()) for b, v in books.items()], "book_id int, features array<double>")
    n = 20
    got = {}
    for r in approx_topn.approx_top_n(user_df, book_df, n=n).collect():
        got.setdefault(r["user_id"], {})[r["book_id"]] = r["score"]
    ids = list(books)
    matrix = np.array([books[b] for b in ids])
    recalls = []
    for user, vec in users.items():
        scores = dict(zip(ids, (matrix @ vec).tolist()))
        top = sorted(scores.values(), reverse=True)[: min(n, len(ids))]
        floor = top[-1]
        returned = got.get(user, {})
        assert len(returned) <= n
        for book, score in returned.items():
            assert abs(score - scores[book]) <= 1e-5 * max(1.0, abs(scores[book]))
        recalls.append(sum(1 for s in returned.values() if s >= floor - 1e-6) / len(top))
    assert sum(recalls) / len(recalls) >= 0.9


def test_model_comparison_popularity_rows_are_exact(spark, small_dir, tmp_path):
    from shelfwise.plans import factor_models_sql
    from tests.compare import assert_same_rows
    from tests.conftest import duck_for

    table = factor_models.model_comparison(spark, small_dir, str(tmp_path))
    rows = table.collect()
    assert {(r["model"], r["split"]) for r in rows} == {
        (m, s) for m in ("popularity", "explicit_als", "implicit_als", "combined_als") for s in ("validation", "test")
    }
    for r in rows:
        for m in ("mean_ap", "ndcg", "precision", "recall"):
            assert 0.0 <= r[m] <= 1.0
    want = duck_for(small_dir).execute(factor_models_sql.POPULARITY_COMPARISON_ROWS_SQL).fetchall()
    assert_same_rows(table.where(F.col("model") == "popularity"), want)


def test_all_user_recommendations_laws(spark, small_dir, tmp_path):
    recs = factor_models.recommend_all_users_als(spark, small_dir, str(tmp_path / "exact"))
    approx = factor_models.recommend_all_users_approx(spark, small_dir, str(tmp_path / "approx"))
    final = delivered_splits.prepared_inputs(spark, small_dir).where(F.col("split") != "validation_heldout").where(
        F.col("split") != "test_heldout"
    )
    for table in (recs, approx):
        assert table.join(final, ["user_id", "book_id"]).count() == 0
        lists = {}
        for r in table.collect():
            lists.setdefault(r["user_id"], []).append((r["rank_order"], r["score"]))
        for items in lists.values():
            items.sort()
            assert [i for i, _ in items] == list(range(1, len(items) + 1))
            assert all(a[1] >= b[1] for a, b in zip(items, items[1:]))
    assert recs.select("user_id").distinct().count() == approx.select("user_id").distinct().count()
    vectors = {kind: {row[0]: np.array(row.features) for row in spark.read.parquet(f"{tmp_path}/approx/{kind}_vectors").collect()} for kind in ("user", "book")}
    for row in approx.collect():
        assert abs(vectors["user"][row.user_id] @ vectors["book"][row.book_id] - row.score) <= 1e-5 * max(1, abs(row.score))
