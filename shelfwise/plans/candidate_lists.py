"""Jobs over scored candidate lists from earlier model runs (``candidate_lists``).

Lists are bounded (about 500 books), so exploding them and ranking within a
reader's list never gathers more than one list per task; the seen-book filter
is an anti join on (reader, book), which spreads even a heavy reader's
history over all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import candidates, evaluation, splitting
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import read_table
from shelfwise.sources.writers import write_parquet, write_report_csv

DEFAULT_SAMPLE_MODEL = "combined_als"
SAMPLE_READERS = 20


def _lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_lists")


def _splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "split_rows")


def _seen(split_rows: DataFrame) -> DataFrame:
    """Every book of a reader's observed rows, rated or not."""
    return split_rows.where(F.col("split").isin(splitting.VALIDATION_OBSERVED, splitting.TEST_OBSERVED)).select(
        F.col("user_id").cast("int").alias("user_id"), F.col("book_id").cast("int").alias("book_id")
    )


def flatten_candidate_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scored row per reader, model and book from the nested lists."""
    return candidates.flatten_candidate_lists(_lists(spark, data_dir))


def unseen_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reader's top 100 unseen books per model (lazy)."""
    flat = candidates.flatten_candidate_lists(_lists(spark, data_dir))
    unseen = candidates.exclude_seen(flat, _seen(_splits(spark, data_dir)))
    return candidates.top_k_per_user(unseen, group_cols=("model",)).select(
        "user_id", "model", "book_id", "score", "rank_order"
    )


def recommend_unseen_from_candidates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top 100 unseen books per reader and model, written as Parquet; returns the written table."""
    out = out_dir or new_work_dir(spark, "recommend_unseen_from_candidates")
    path = write_parquet(unseen_recommendations(spark, data_dir), f"{out}/recommendations")
    return spark.read.parquet(path).select("user_id", "model", "book_id", "score", "rank_order")


def candidate_shortfall_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader lists with fewer than 100 distinct unseen books (no backfill is done)."""
    raw = _lists(spark, data_dir)
    lists = raw.select(F.col("user_id").cast("int").alias("user_id"), "model")
    return candidates.shortfall(candidates.flatten_candidate_lists(raw), _seen(_splits(spark, data_dir)), lists)


def evaluation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reader's ranked list beside their relevant held-out books, per model and split."""
    truth = evaluation.truth_sets(evaluation.relevant_heldout_pairs(_splits(spark, data_dir)))
    return evaluation.evaluation_pairs(unseen_recommendations(spark, data_dir), truth)


def per_user_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """AP, NDCG, precision and recall at 100 per evaluated reader, model and split."""
    relevant = evaluation.relevant_heldout_pairs(_splits(spark, data_dir))
    return evaluation.per_user_metrics(unseen_recommendations(spark, data_dir), relevant)


def evaluate_candidate_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean metrics at 100 per model and split; zeros where nobody qualifies."""
    per_user = per_user_ranking_metrics(spark, data_dir)
    # Models are few (one row each); pairing them with two split names is a
    # tiny explode, not a join.
    frame = (
        _lists(spark, data_dir)
        .select("model")
        .distinct()
        .select("model", F.explode(F.array(F.lit("validation"), F.lit("test"))).alias("split"))
    )
    return evaluation.summarize(per_user, frame)


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the best validation NDCG@100 (ties to the first name) and its test metrics.

    The evaluation table has two rows per model, so the choice is made on the
    driver; the job fails when no model has an evaluated validation reader.
    """
    scores = evaluate_candidate_lists(spark, data_dir).cache()
    best = (
        scores.where((F.col("split") == "validation") & (F.col("num_eval_users") > 0))
        .orderBy(F.desc("ndcg"), F.asc("model"))
        .select("model", "ndcg")
        .take(1)
    )
    if not best:
        scores.unpersist()
        raise ValueError("no model has a validation reader with both a list and relevant books")
    model, validation_ndcg = best[0]["model"], best[0]["ndcg"]
    test = scores.where((F.col("split") == "test") & (F.col("model") == model)).collect()
    scores.unpersist()
    fields = "model string, validation_ndcg double, k int, num_eval_users bigint, mean_ap double, ndcg double, precision double, recall double"
    rows = [
        (model, float(validation_ndcg), r["k"], r["num_eval_users"], r["mean_ap"], r["ndcg"], r["precision"], r["recall"])
        for r in test
    ]
    return spark.createDataFrame(rows, fields)


def recommendation_sample_rows(spark: SparkSession, data_dir: str, model: str = DEFAULT_SAMPLE_MODEL, readers: int = SAMPLE_READERS) -> DataFrame:
    """Full lists of the ``readers`` lowest-numbered test readers for ``model``, by reader then rank."""
    recs = unseen_recommendations(spark, data_dir).where(F.col("model") == model)
    test_readers = (
        _splits(spark, data_dir)
        .where(F.col("split").isin(splitting.TEST_OBSERVED, splitting.TEST_HELDOUT))
        .select(F.col("user_id").cast("int").alias("user_id"))
    )
    listed = recs.join(test_readers.distinct(), "user_id", "left_semi")
    return (
        candidates.lowest_reader_lists(listed, readers)
        .select("user_id", "book_id", "score", "rank_order")
        .orderBy("user_id", "rank_order")
    )


def recommendation_sample(spark: SparkSession, data_dir: str, out_dir: str | None = None, model: str = DEFAULT_SAMPLE_MODEL) -> DataFrame:
    """Write the sample lists as one CSV file with a header, ordered by reader and rank; returns the written rows."""
    out = out_dir or new_work_dir(spark, "recommendation_sample")
    sample = recommendation_sample_rows(spark, data_dir, model)
    path = write_report_csv(sample, f"{out}/sample_csv", order_by=["user_id", "rank_order"])
    return spark.read.schema(sample.schema).option("header", "true").csv(path).orderBy("user_id", "rank_order")
