"""Plan-shape guards: no job pairs every row with every row, and filters reach the scan."""

from __future__ import annotations

import pytest

from shelfwise.plans import candidate_lists, delivered_splits, interaction_log

LAZY_JOBS = [
    interaction_log.cast_interactions,
    interaction_log.clean_ratings_table,
    interaction_log.interaction_dataset_stats,
    interaction_log.approx_dataset_stats,
    interaction_log.interaction_quality_report,
    interaction_log.approx_readers_per_book,
    interaction_log.eligible_users,
    interaction_log.user_split,
    interaction_log.holdout_split,
    delivered_splits.split_summary,
    delivered_splits.split_integrity_check,
    delivered_splits.train_row_sample,
    delivered_splits.evaluation_cohorts,
    delivered_splits.prepared_inputs,
    delivered_splits.observed_heldout_overlap,
    delivered_splits.relevant_heldout_pairs,
    delivered_splits.relevance_truth_sets,
    delivered_splits.implicit_signal,
    delivered_splits.combined_signal,
    delivered_splits.popular_books,
    delivered_splits.popularity_baseline,
    delivered_splits.popularity_evaluation,
    candidate_lists.flatten_candidate_lists,
    candidate_lists.unseen_recommendations,
    candidate_lists.candidate_shortfall_users,
    candidate_lists.evaluation_pairs,
    candidate_lists.per_user_ranking_metrics,
    candidate_lists.evaluate_candidate_lists,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_all_pairs_joins(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_cleaning_pushes_filters_and_prunes_columns(spark, small_dir):
    plan = interaction_log.clean_ratings_table(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(rating,1.0)" in plan
    assert "updated_at" not in plan and "is_reviewed" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    plan = candidate_lists.unseen_recommendations(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_global_top_n_is_taken_per_task(spark, small_dir):
    for job in (delivered_splits.popular_books, delivered_splits.evaluation_cohorts):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "TakeOrderedAndProject" in plan
