"""Experiment inputs prepared from the delivered split tables.

The explicit model trains on a 2% pair sample of ``train`` plus the validation
cohort's observed rows, and is scored on the cohorts' held-out rows.  All five
prepared tables come out of one filter, one broadcast semi join against the
cohorts (bounded by the cohort size) and one cleaning aggregation keyed by
split -- the cohort filter runs before cleaning so only cohort rows shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.interactions import clean_ratings
from shelfwise.operators.splitting import (
    SAMPLE_PERCENT,
    SAMPLE_SEED,
    SPLIT_NAMES,
    TEST_HELDOUT,
    TEST_OBSERVED,
    TRAIN,
    VALIDATION_HELDOUT,
    VALIDATION_OBSERVED,
    train_row_sample,
)

_COHORT_OF_SPLIT = {
    VALIDATION_OBSERVED: "validation",
    VALIDATION_HELDOUT: "validation",
    TEST_OBSERVED: "test",
    TEST_HELDOUT: "test",
}


def prepare_inputs(
    split_rows: DataFrame,
    cohorts: DataFrame | None,
    sample_percent: int = SAMPLE_PERCENT,
    sample_seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Cleaned train sample plus cleaned cohort rows of the four evaluation splits.

    ``cohorts``: ``split`` (validation/test), ``user_id`` -- at most one cohort
    size of readers per split, which bounds the broadcast; without it all
    evaluation readers take part.  Returns
    ``split, user_id, book_id, rating, is_read``; cleaning runs per split, so a
    pair has at most one row per split.
    """
    sample = train_row_sample(split_rows, sample_percent, sample_seed).withColumn("split", F.lit(TRAIN))
    cohort_of = F.create_map(*[F.lit(x) for kv in _COHORT_OF_SPLIT.items() for x in kv])
    evaluated = (
        split_rows.where(F.col("split").isin(*_COHORT_OF_SPLIT))
        .withColumn("_cohort", cohort_of[F.col("split")])
        .withColumn("user_id", F.col("user_id").cast("int"))
    )
    if cohorts is not None:
        members = F.broadcast(cohorts.select(F.col("split").alias("_cohort"), "user_id"))
        evaluated = evaluated.join(members, ["_cohort", "user_id"], "left_semi")
    evaluated = evaluated.select("split", "user_id", "book_id", "is_read", "rating")
    rows = sample.select("split", "user_id", "book_id", "is_read", "rating").unionByName(evaluated)
    return clean_ratings(rows, keys=("split",)).select("split", "user_id", "book_id", "rating", "is_read")


def tuning_training_set(prepared: DataFrame) -> DataFrame:
    """Prepared train rows plus validation-observed rows, kept apart by ``source``; nothing removed."""
    return prepared.where(F.col("split").isin(TRAIN, VALIDATION_OBSERVED)).select(
        F.col("split").alias("source"), "user_id", "book_id", "rating", "is_read"
    )


def final_training_set(prepared: DataFrame) -> DataFrame:
    """Tuning rows plus the test cohort's observed rows; held-out rows never enter."""
    return prepared.where(F.col("split").isin(TRAIN, VALIDATION_OBSERVED, TEST_OBSERVED)).select(
        F.col("split").alias("source"), "user_id", "book_id", "rating", "is_read"
    )


def observed_heldout_overlap(prepared: DataFrame) -> DataFrame:
    """Per cohort: readers with observed rows, with held-out rows, and with both.

    Two stacked aggregations (per reader, then per cohort), no join.
    """
    tagged = prepared.where(F.col("split") != TRAIN).select(
        F.regexp_replace("split", "_(observed|heldout)$", "").alias("split"),
        "user_id",
        F.col("split").endswith("_observed").alias("_obs"),
        F.col("split").endswith("_heldout").alias("_held"),
    )
    per_user = tagged.groupBy("split", "user_id").agg(F.max("_obs").alias("o"), F.max("_held").alias("h"))
    counts = per_user.groupBy("split").agg(
        F.count(F.when(F.col("o"), True)).alias("observed_users"),
        F.count(F.when(F.col("h"), True)).alias("heldout_users"),
        F.count(F.when(F.col("o") & F.col("h"), True)).alias("overlap_users"),
    )
    frame = prepared.sparkSession.createDataFrame([("validation",), ("test",)], "split string")
    return frame.join(counts, "split", "left").select(
        "split",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("observed_users", "heldout_users", "overlap_users")],
    )


def train_reader_overlap(prepared: DataFrame) -> DataFrame:
    """Per evaluation split: distinct readers of train, of the split, and of both; always four rows.

    Readers are reduced to one row of flags each, so the totals need no join.
    """
    per_reader = prepared.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        *[F.max(F.col("split") == name).alias(name) for name in SPLIT_NAMES]
    )
    per_split = [
        F.struct(
            F.lit(name).alias("split"),
            F.count_if(F.col(name)).alias("split_users"),
            F.count_if(F.col(name) & F.col(TRAIN)).alias("shared_users"),
        )
        for name in _COHORT_OF_SPLIT
    ]
    totals = per_reader.agg(F.count_if(F.col(TRAIN)).alias("train_users"), F.array(*per_split).alias("splits"))
    return totals.select("train_users", F.inline("splits")).select("split", "train_users", "split_users", "shared_users")


def prepared_summary(prepared: DataFrame) -> DataFrame:
    """Rows and distinct readers of each of the five prepared splits; an empty split has zeros.

    Readers are counted per (split, reader) first, so no split's readers
    gather in one task.
    """
    per_reader = prepared.groupBy("split", "user_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_reader.groupBy("split").agg(F.sum("n").alias("rows"), F.count("user_id").alias("users"))
    frame = prepared.sparkSession.createDataFrame([(name,) for name in SPLIT_NAMES], "split string")
    return frame.join(counts, "split", "left").fillna(0, ["rows", "users"])
