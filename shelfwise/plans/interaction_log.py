"""Jobs over the raw interaction log: typing, cleaning, profiling, splitting.

The log is the largest table; every job here reads only the columns it needs
(column pruning reaches the Parquet scan) and aggregates with partial
aggregation, so hot readers and hot books are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import interactions as ops
from shelfwise.operators import splitting
from shelfwise.operators.evaluation import K, per_user_metrics, relevant_from_clean, summarize
from shelfwise.operators.interactions import clean_ratings
from shelfwise.operators.popularity import (
    LIST_SIZE,
    POOL_SIZE,
    approx_book_readers,
    book_readers,
    popular_books,
    popularity_lists,
)
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interactions")


def cast_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log projected to the four model columns with 32-bit ids; id-less rows dropped."""
    return ops.cast_interactions(_log(spark, data_dir))


def clean_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid explicit rating per reader and book: the explicit model's input."""
    return ops.clean_ratings(_log(spark, data_dir))


def interaction_dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows, distinct readers and distinct books of the log."""
    return ops.dataset_stats(_log(spark, data_dir))


def approx_dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows exactly and distinct readers and books by sketch, in one cheap pass."""
    return ops.approx_dataset_stats(_log(spark, data_dir))


def interaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row counting each kind of defect that cleaning acts on."""
    return ops.quality_report(_log(spark, data_dir))


def approx_readers_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct readers per book over the whole log (popularity at full scale)."""
    return approx_book_readers(_log(spark, data_dir)).select(
        F.col("book_id").cast("bigint").alias("book_id"), F.col("readers").cast("bigint").alias("readers")
    )


def book_readers_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct readers per book over the whole log."""
    return book_readers(_log(spark, data_dir)).select(
        F.col("book_id").cast("bigint").alias("book_id"), F.col("readers").cast("bigint").alias("readers")
    )


def eligible_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers with at least five read rows: the population experiments draw from."""
    return splitting.eligible_users(_log(spark, data_dir))


def user_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible reader's group (train, validation, test) by a stable hash."""
    return splitting.user_split(splitting.eligible_users(_log(spark, data_dir)))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each validation and test reader's distinct books split about 70/30 into observed and held out."""
    raw = _log(spark, data_dir)
    return splitting.holdout_split(raw, splitting.reader_groups(raw))


def experiment_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five split tables built from the raw log (lazy, not written)."""
    return splitting.experiment_splits(_log(spark, data_dir))


def make_experiment_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the five split tables from the log and write them partitioned by split.

    Returns the written table read back, so later steps start from files
    instead of recomputing the splits.
    """
    out = out_dir or new_work_dir(spark, "make_experiment_splits")
    return splitting.write_experiment_splits(_log(spark, data_dir), out)


def popularity_minimum_slice(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How good are the 100 most popular unseen books for each validation reader?

    Raw log -> splits -> popularity pool from train and validation-observed
    rows -> each validation reader's first 100 unseen pool books -> evaluated
    against cleaned, relevant validation held-out rows.  One metric row.
    """
    work = out_dir or new_work_dir(spark, "popularity_minimum_slice")
    splits = splitting.write_experiment_splits(_log(spark, data_dir), work)
    pool = popular_books(splits.where(F.col("split").isin(splitting.TRAIN, splitting.VALIDATION_OBSERVED)), POOL_SIZE)
    observed = splits.where(F.col("split") == splitting.VALIDATION_OBSERVED).select("user_id", "book_id")
    lists = popularity_lists(pool, observed.select("user_id"), observed, POOL_SIZE, LIST_SIZE)
    relevant = relevant_from_clean(
        clean_ratings(splits.where(F.col("split") == splitting.VALIDATION_HELDOUT))
    ).select(F.lit("validation").alias("split"), "user_id", "book_id")
    per_user = per_user_metrics(lists, relevant, K, group_cols=())
    frame = spark.createDataFrame([("validation",)], "split string")
    return summarize(per_user, frame, K).drop("split")
