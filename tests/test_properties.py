"""Properties of splits, samples and fits that hold on any data."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.operators import split_checks, splitting
from shelfwise.plans import interaction_log
from tests.compare import as_bag


def test_built_splits_pass_the_leak_checks(spark, odd_dir):
    splits = interaction_log.experiment_splits(spark, odd_dir)
    checks = {r["check"]: r["violations"] for r in split_checks.split_integrity_check(splits).collect()}
    assert checks == {
        "users_in_two_groups": 0,
        "heldout_pairs_observed": 0,
        "heldout_pairs_in_train": 0,
        "unknown_split_rows": 0,
    }


def test_built_splits_cover_every_eligible_row(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/interactions.parquet")
    splits = interaction_log.experiment_splits(spark, odd_dir)
    eligible = splitting.eligible_users(raw).select("user_id")
    expected = (
        raw.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
        .withColumn("user_id", F.col("user_id").cast("int"))
        .join(eligible, "user_id", "left_semi")
        .count()
    )
    assert splits.count() == expected
    assert splits.where(F.col("split").isNull()).count() == 0


def test_samples_and_cohorts_do_not_depend_on_partitioning(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/split_rows.parquet")
    shuffled = rows.repartition(7, "book_id").sortWithinPartitions(F.rand(3))
    assert as_bag(splitting.train_row_sample(rows).collect()) == as_bag(splitting.train_row_sample(shuffled).collect())
    assert as_bag(splitting.evaluation_cohorts(rows, size=5).collect()) == as_bag(
        splitting.evaluation_cohorts(shuffled, size=5).collect()
    )


def test_cohort_respects_size(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/split_rows.parquet")
    cohorts = splitting.evaluation_cohorts(rows, size=3).collect()
    for split in ("validation", "test"):
        positions = sorted(r["position"] for r in cohorts if r["split"] == split)
        assert positions == list(range(1, len(positions) + 1)) and len(positions) <= 3
