"""Delivered-split jobs against their DuckDB reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from shelfwise.operators.prepared import prepared_summary, train_reader_overlap
from shelfwise.plans import delivered_splits as jobs
from shelfwise.plans import delivered_splits_sql as ref
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (jobs.split_summary, ref.SPLIT_SUMMARY_SQL),
    (jobs.split_integrity_check, ref.SPLIT_INTEGRITY_CHECK_SQL),
    (jobs.train_row_sample, ref.TRAIN_ROW_SAMPLE_SQL),
    (jobs.evaluation_cohorts, ref.EVALUATION_COHORTS_SQL),
    (jobs.prepared_inputs, ref.PREPARE_EXPERIMENT_INPUTS_SQL),
    (jobs.observed_heldout_overlap, ref.OBSERVED_HELDOUT_OVERLAP_SQL),
    (jobs.prepared_split_summary, ref.PREPARED_SPLIT_SUMMARY_SQL),
    (jobs.tuning_training_set, ref.TUNING_TRAINING_SET_SQL),
    (jobs.final_training_set, ref.FINAL_TRAINING_SET_SQL),
    (jobs.relevant_heldout_pairs, ref.RELEVANT_HELDOUT_PAIRS_SQL),
    (jobs.relevance_truth_sets, ref.RELEVANCE_TRUTH_SETS_SQL),
    (jobs.implicit_signal, ref.IMPLICIT_SIGNAL_SQL),
    (jobs.combined_signal, ref.COMBINED_SIGNAL_SQL),
    (jobs.popular_books, ref.POPULAR_BOOKS_SQL),
    (jobs.popularity_baseline, ref.POPULARITY_BASELINE_SQL),
    (jobs.popularity_evaluation, ref.POPULARITY_EVALUATION_SQL),
    (jobs.evaluation_cohort_report, ref.EVALUATION_COHORT_REPORT_SQL),
    (jobs.recall_ceiling_by_model, ref.RECALL_CEILING_BY_MODEL_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data), duck_for(data).execute(sql).fetchall(), places=5)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_load_split_tables_sets_unknown_rows_aside(spark, request, folder, tmp_path):
    data = request.getfixturevalue(folder)
    known = jobs.load_split_tables(spark, data, str(tmp_path))
    assert_same_rows(known, duck_for(data).execute(ref.LOAD_SPLIT_TABLES_SQL).fetchall())
    aside = spark.read.parquet(str(tmp_path / "unknown_split_rows"))
    total = duck_for(data).execute("SELECT count(*) FROM split_rows").fetchone()[0]
    assert known.count() + aside.count() == total


def test_prepare_experiment_inputs_writes_table(spark, small_dir, tmp_path):
    out = jobs.prepare_experiment_inputs(spark, small_dir, str(tmp_path))
    assert_same_rows(out, duck_for(small_dir).execute(ref.PREPARE_EXPERIMENT_INPUTS_SQL).fetchall())
    summary = spark.read.schema("split string, rows long, users long").csv(f"{tmp_path}/prepared_summary_csv", header=True)
    assert_same_rows(summary, duck_for(small_dir).execute(ref.PREPARED_SPLIT_SUMMARY_SQL).fetchall())
    overlap = spark.read.schema("split string, observed_users long, heldout_users long, overlap_users long").csv(f"{tmp_path}/overlap_csv", header=True)
    assert_same_rows(overlap, duck_for(small_dir).execute(ref.OBSERVED_HELDOUT_OVERLAP_SQL).fetchall())


def test_train_readers_in_evaluation_splits(spark):
    rows = [("train", 1), ("train", 1), ("train", 2), ("train", None), ("test_observed", 2), ("test_observed", 3), ("test_heldout", 3), ("test_heldout", None)]
    table = spark.createDataFrame(rows, "split string, user_id int")
    got = {tuple(row) for row in train_reader_overlap(table).collect()}
    assert got == {("validation_observed", 2, 0, 0), ("validation_heldout", 2, 0, 0), ("test_observed", 2, 2, 1), ("test_heldout", 2, 1, 0)}
    assert {tuple(row)[1:] for row in train_reader_overlap(table.limit(0)).collect()} == {(0, 0, 0)}


def test_summary_shows_empty_splits(spark):
    rows = spark.createDataFrame([("train", 1, 7), ("train", 1, 8), ("train", 2, 7)], "split string, user_id int, book_id int")
    got = {row.split: (row.rows, row.users) for row in prepared_summary(rows).collect()}
    assert got == {"train": (3, 2), "validation_observed": (0, 0), "validation_heldout": (0, 0), "test_observed": (0, 0), "test_heldout": (0, 0)}
