"""Candidate-list jobs against their DuckDB reference SQL, plus list laws."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import candidate_lists as jobs
from shelfwise.plans import candidate_lists_sql as ref
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (jobs.flatten_candidate_lists, ref.FLATTEN_CANDIDATE_LISTS_SQL),
    (jobs.unseen_recommendations, ref.RECOMMEND_UNSEEN_FROM_CANDIDATES_SQL),
    (jobs.candidate_shortfall_users, ref.CANDIDATE_SHORTFALL_USERS_SQL),
    (jobs.evaluation_pairs, ref.EVALUATION_PAIRS_SQL),
    (jobs.per_user_ranking_metrics, ref.PER_USER_RANKING_METRICS_SQL),
    (jobs.evaluate_candidate_lists, ref.EVALUATE_CANDIDATE_LISTS_SQL),
    (jobs.select_best_model, ref.SELECT_BEST_MODEL_SQL),
    (jobs.recommendation_sample_rows, ref.RECOMMENDATION_SAMPLE_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data), duck_for(data).execute(sql).fetchall(), places=5)


def test_lists_laws(spark, small_dir):
    recs = jobs.unseen_recommendations(spark, small_dir)
    seen = spark.read.parquet(f"{small_dir}/split_rows.parquet").where(
        F.col("split").isin("validation_observed", "test_observed")
    )
    assert recs.join(seen.select(F.col("user_id").cast("int").alias("user_id"), F.col("book_id").cast("int").alias("book_id")), ["user_id", "book_id"]).count() == 0
    by_list = {}
    for r in recs.collect():
        by_list.setdefault((r["user_id"], r["model"]), []).append((r["rank_order"], r["score"]))
    for items in by_list.values():
        items.sort()
        assert [rank for rank, _ in items] == list(range(1, len(items) + 1))
        scores = [s for _, s in items if s == s]
        assert all(a >= b for a, b in zip(scores, scores[1:]))


def test_recommendation_outputs_are_written(spark, small_dir, tmp_path):
    table = jobs.recommend_unseen_from_candidates(spark, small_dir, str(tmp_path / "recs"))
    assert_same_rows(table, duck_for(small_dir).execute(ref.RECOMMEND_UNSEEN_FROM_CANDIDATES_SQL).fetchall(), places=5)
    jobs.recommendation_sample(spark, small_dir, str(tmp_path / "sample"))
    files = glob.glob(str(tmp_path / "sample" / "sample_csv" / "*.csv"))
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "user_id,book_id,score,rank_order"
    keys = [tuple(int(x) for x in (ln.split(",")[0], ln.split(",")[3])) for ln in lines[1:]]
    assert keys == sorted(keys)
