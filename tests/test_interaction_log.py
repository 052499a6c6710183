"""Interaction-log jobs against their DuckDB reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from shelfwise.plans import interaction_log as jobs
from shelfwise.plans import interaction_log_sql as ref
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (jobs.cast_interactions, ref.CAST_INTERACTIONS_SQL),
    (jobs.clean_ratings_table, ref.CLEAN_RATINGS_SQL),
    (jobs.interaction_dataset_stats, ref.DATASET_STATS_SQL),
    (jobs.interaction_quality_report, ref.QUALITY_REPORT_SQL),
    (jobs.eligible_users, ref.ELIGIBLE_USERS_SQL),
    (jobs.user_split, ref.USER_SPLIT_SQL),
    (jobs.holdout_split, ref.HOLDOUT_SPLIT_SQL),
    (jobs.experiment_splits, ref.EXPERIMENT_SPLITS_SQL),
    (jobs.popularity_minimum_slice, ref.POPULARITY_MINIMUM_SLICE_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data), duck_for(data).execute(sql).fetchall())


def test_make_experiment_splits_writes_partitioned_table(spark, small_dir, tmp_path):
    out = jobs.make_experiment_splits(spark, small_dir, str(tmp_path / "out"))
    assert (tmp_path / "out" / "splits").exists()
    assert_same_rows(out, duck_for(small_dir).execute(ref.EXPERIMENT_SPLITS_SQL).fetchall())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_stats_within_bounds(spark, request, folder):
    data = request.getfixturevalue(folder)
    approx = jobs.approx_dataset_stats(spark, data).collect()[0]
    exact = duck_for(data).execute(ref.DATASET_STATS_SQL).fetchone()
    assert approx["rows"] == exact[0]
    assert abs(approx["distinct_users"] - exact[1]) <= 0.02 * exact[1]
    assert abs(approx["distinct_books"] - exact[2]) <= 0.02 * exact[2]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_book_readers_within_bounds(spark, request, folder):
    data = request.getfixturevalue(folder)
    approx = {r["book_id"]: r["readers"] for r in jobs.approx_readers_per_book(spark, data).collect()}
    exact = dict(duck_for(data).execute(ref.BOOK_READERS_SQL).fetchall())
    assert set(approx) == set(exact)
    for book, n in exact.items():
        assert abs(approx[book] - n) <= max(2, 0.03 * n)
