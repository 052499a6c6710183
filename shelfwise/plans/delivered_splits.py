"""Jobs over the delivered split tables (``split_rows``).

These prepare the explicit-model experiment -- pair sample, cohorts, cleaned
cohort rows, training sets -- check the splits for leaks, and run the
popularity baseline.  Cohorts and the popular-book pool are bounded by their
size parameters, which is what makes broadcasting them safe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import evaluation, popularity, prepared, reach, signals, split_checks, splitting
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import read_table
from shelfwise.sources.views import register_split_views
from shelfwise.sources.writers import write_parquet, write_report_csv


def _splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "split_rows")


def load_split_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of the five known splits; rows with an unknown split name are set aside.

    The set-aside rows are written unchanged to ``<out_dir>/unknown_split_rows``.
    """
    rows = _splits(spark, data_dir)
    out = out_dir or new_work_dir(spark, "load_split_tables")
    write_parquet(split_checks.unknown_split_rows(rows), f"{out}/unknown_split_rows")
    return split_checks.known_split_rows(rows)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and readers per delivered split, before and after rating cleaning."""
    return split_checks.split_summary(_splits(spark, data_dir))


def split_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak checks of the delivered splits, one row per check."""
    return split_checks.split_integrity_check(_splits(spark, data_dir))


def train_row_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2% pair sample of raw train rows that the explicit model trains on."""
    return splitting.train_row_sample(_splits(spark, data_dir))


def evaluation_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 5,000 validation and 5,000 test readers, drawn reproducibly by hash."""
    return splitting.evaluation_cohorts(_splits(spark, data_dir))


def prepared_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned train sample plus cleaned cohort rows of the four evaluation splits (lazy)."""
    rows = _splits(spark, data_dir)
    cohorts = splitting.evaluation_cohorts(rows).select("split", "user_id")
    return prepared.prepare_inputs(rows, cohorts)


def _written_inputs(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    rows = prepared_inputs(spark, data_dir)
    path = write_parquet(rows, f"{out}/prepared", partition_by=["split"])
    return spark.read.schema(rows.schema).parquet(path).select("split", "user_id", "book_id", "rating", "is_read")


def write_input_reports(prep: DataFrame, out: str) -> None:
    """Write two small CSV reports on prepared inputs.

    ``prepared_summary_csv`` has rows and distinct readers per split;
    ``overlap_csv`` has each cohort's readers with observed rows, held-out rows and both.
    """
    write_report_csv(prepared.prepared_summary(prep), f"{out}/prepared_summary_csv", order_by=["split"])
    write_report_csv(prepared.observed_heldout_overlap(prep), f"{out}/overlap_csv", order_by=["split"])


def prepare_experiment_inputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepare and write the five explicit-experiment input tables, partitioned by split, and reports on them.

    Writing the prepared rows once cuts the lineage of everything downstream
    (fits, scoring, evaluation all restart from files after a lost executor).
    Returns the written table.
    """
    out = out_dir or new_work_dir(spark, "prepare_experiment_inputs")
    written = _written_inputs(spark, data_dir, out)
    write_input_reports(written, out)
    return written


def prepared_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct readers of each prepared split, queried in SQL over per-split views.

    The prepared rows are written once, partitioned by split, so each view reads only its own files.
    """
    names = [splitting.TRAIN, splitting.VALIDATION_OBSERVED, splitting.VALIDATION_HELDOUT,
             splitting.TEST_OBSERVED, splitting.TEST_HELDOUT]
    views = register_split_views(_written_inputs(spark, data_dir, new_work_dir(spark, "prepared_split_summary")), names, prefix="prepared_")
    query = " UNION ALL ".join(
        f"SELECT '{name}' AS split, count(*) AS rows, count(DISTINCT user_id) AS users FROM {view}"
        for name, view in zip(names, views)
    )
    return spark.sql(query)


def observed_heldout_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort: readers with prepared observed rows, held-out rows, and both."""
    return prepared.observed_heldout_overlap(prepared_inputs(spark, data_dir))


def prepared_user_overlap_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers shared between the prepared train rows and each prepared evaluation split; none should be."""
    return prepared.train_reader_overlap(prepared_inputs(spark, data_dir))


def tuning_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows for tuning: cleaned train sample plus validation cohort observed rows."""
    return prepared.tuning_training_set(prepared_inputs(spark, data_dir))


def final_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows for the final run: tuning rows plus test cohort observed rows."""
    return prepared.final_training_set(prepared_inputs(spark, data_dir))


def relevant_heldout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out pairs that are read and rated at least 4 after cleaning, per split."""
    return evaluation.relevant_heldout_pairs(_splits(spark, data_dir))


def relevance_truth_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out reader's sorted set of relevant books, per split."""
    return evaluation.truth_sets(evaluation.relevant_heldout_pairs(_splits(spark, data_dir)))


def implicit_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit feedback strength per reader and book from reading and reviewing."""
    return signals.implicit_signal(_splits(spark, data_dir))


def combined_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit strength plus the normalized explicit rating."""
    return signals.combined_signal(_splits(spark, data_dir))


def _pool_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split").isin(splitting.TRAIN, splitting.VALIDATION_OBSERVED))


def popular_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 books with most distinct readers among train and validation-observed rows."""
    return popularity.popular_books(_pool_rows(_splits(spark, data_dir)))


def _popularity_lists(rows: DataFrame) -> DataFrame:
    pool = popularity.popular_books(_pool_rows(rows))
    observed = rows.where(F.col("split").isin(splitting.VALIDATION_OBSERVED, splitting.TEST_OBSERVED)).select(
        F.col("user_id").cast("int").alias("user_id"), F.col("book_id").cast("int").alias("book_id")
    )
    return popularity.popularity_lists(pool, observed.select("user_id"), observed)


def popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each validation and test reader's 100 most popular unseen books."""
    return _popularity_lists(_splits(spark, data_dir))


def _two_splits(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("validation",), ("test",)], "split string")


def popularity_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP, NDCG, precision and recall at 100 of the popularity baseline, per split."""
    rows = _splits(spark, data_dir)
    per_user = evaluation.per_user_metrics(
        _popularity_lists(rows), evaluation.relevant_heldout_pairs(rows), group_cols=()
    )
    return evaluation.summarize(per_user, _two_splits(spark))


def evaluation_cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluation split: observed readers, the pool, the cohort, and cohort readers that can be evaluated."""
    rows = _splits(spark, data_dir)
    return reach.cohort_report(rows, splitting.evaluation_cohorts(rows), evaluation.relevant_heldout_pairs(rows))


def recall_ceiling_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many relevant held-out books of the cohorts each of the four models could recommend at all."""
    rows = _splits(spark, data_dir)
    cohorts = splitting.evaluation_cohorts(rows).select("split", "user_id")
    relevant = evaluation.relevant_heldout_pairs(rows).join(F.broadcast(cohorts), ["split", "user_id"], "left_semi")
    prep = prepared.prepare_inputs(rows, cohorts)
    trained = [
        ("explicit_als", "validation", prepared.tuning_training_set(prep)), ("explicit_als", "test", prepared.final_training_set(prep)),
        *[(model, split, signal) for model, signal in (("implicit_als", signals.implicit_signal(rows)), ("combined_als", signals.combined_signal(rows)))
          for split in ("validation", "test")],
    ]
    # The popularity baseline serves every reader, but only with the books of its pool.
    popular = popularity.popular_books(_pool_rows(rows)).select("book_id", F.explode(F.array(F.lit("validation"), F.lit("test"))).alias("split"))
    everybody = {"user_id": cohorts, "book_id": popular}

    def known(column: str) -> DataFrame:
        tables = [table.select(F.lit(model).alias("model"), F.lit(split).alias("split"), column).distinct() for model, split, table in trained]
        return reduce(DataFrame.unionByName, tables, everybody[column].select(F.lit("popularity").alias("model"), "split", column))

    return reach.recall_ceiling(rows, relevant, known("user_id"), known("book_id"), ["popularity", "explicit_als", "implicit_als", "combined_als"])
