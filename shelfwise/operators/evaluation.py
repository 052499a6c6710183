"""Offline evaluation of ranked lists against held-out relevant books.

A reader is evaluated for a split when they have a list and at least one
relevant held-out book there; readers with only one of the two do not enter
the means.  Hits are found relationally -- recommended (user, book) pairs joined
with relevant pairs -- so no reader's truth set has to be materialized as an
array, and each reader's hit ranks (at most k) are the only per-reader list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ranking_metrics import average_precision, ndcg_at_k, precision_at_k, recall_at_k
from shelfwise.functions.ratings import RELEVANT_MIN_RATING
from shelfwise.operators.interactions import clean_ratings
from shelfwise.operators.splitting import TEST_HELDOUT, VALIDATION_HELDOUT

K = 100
METRIC_COLUMNS = ["mean_ap", "ndcg", "precision", "recall"]


def relevant_from_clean(cleaned: DataFrame) -> DataFrame:
    """Cleaned pairs that count as relevant: read and rated at least 4."""
    return cleaned.where((F.col("is_read") == 1) & (F.col("rating") >= RELEVANT_MIN_RATING))


def relevant_heldout_pairs(split_rows: DataFrame) -> DataFrame:
    """Relevant (split, user, book) of the two held-out splits, each cleaned on its own.

    ``split`` is ``validation`` or ``test``.  Cleaning first means a pair whose
    highest rating is unread is not relevant even if a lower row was read.
    """
    heldout = split_rows.where(F.col("split").isin(VALIDATION_HELDOUT, TEST_HELDOUT)).withColumn(
        "split", F.regexp_replace("split", "_heldout$", "")
    )
    return relevant_from_clean(clean_ratings(heldout, keys=("split",))).select("split", "user_id", "book_id")


def truth_sets(relevant: DataFrame) -> DataFrame:
    """Each (split, reader)'s distinct relevant books, ascending: ``split, user_id, true_items``."""
    return relevant.groupBy("split", "user_id").agg(F.array_sort(F.collect_set("book_id")).alias("true_items"))


def evaluation_pairs(recs: DataFrame, truth: DataFrame, k: int = K, group_cols: tuple[str, ...] = ("model",)) -> DataFrame:
    """Pair each reader's list (book ids by rank) with their truth set, per split.

    ``recs``: ``group..., user_id, book_id, rank_order``.  ``truth``: output of
    ``truth_sets``.  Only readers with both appear.
    """
    lists = (
        recs.where(F.col("rank_order") <= k)
        .groupBy(*group_cols, "user_id")
        .agg(F.array_sort(F.collect_list(F.struct("rank_order", "book_id"))).alias("_ranked"))
        .select(*group_cols, "user_id", F.transform("_ranked", lambda s: s["book_id"]).alias("pred_items"))
    )
    return lists.join(truth, "user_id").select(*group_cols, "split", "user_id", "pred_items", "true_items")


def per_user_metrics(recs: DataFrame, relevant: DataFrame, k: int = K, group_cols: tuple[str, ...] = ("model",)) -> DataFrame:
    """Per evaluated reader: ``group..., split, user_id, hits, ap, ndcg, precision, recall``.

    ``recs``: ``group..., user_id, book_id, rank_order``; ``relevant``:
    ``split, user_id, book_id``.
    """
    top = recs.where(F.col("rank_order") <= k).select(*group_cols, "user_id", "book_id", "rank_order")
    list_users = top.select(*group_cols, "user_id").distinct()
    truth = relevant.select("split", "user_id", "book_id").distinct()
    truth_size = truth.groupBy("split", "user_id").agg(F.count(F.lit(1)).alias("_t"))
    hit_ranks = (
        top.join(truth, ["user_id", "book_id"])
        .groupBy(*group_cols, "split", "user_id")
        .agg(F.array_sort(F.collect_list("rank_order")).alias("_ranks"))
    )
    evaluated = list_users.join(truth_size, "user_id").join(hit_ranks, [*group_cols, "split", "user_id"], "left")
    ranks = F.coalesce(F.col("_ranks"), F.array().cast("array<int>"))
    t = F.col("_t")
    return evaluated.select(
        *group_cols,
        "split",
        "user_id",
        F.size(ranks).cast("int").alias("hits"),
        average_precision(ranks, t).alias("ap"),
        ndcg_at_k(ranks, t, k).alias("ndcg"),
        precision_at_k(ranks, k).alias("precision"),
        recall_at_k(ranks, t).alias("recall"),
    )


def summarize(per_user: DataFrame, frame: DataFrame, k: int = K) -> DataFrame:
    """Plain means per row of ``frame`` (its columns are the grouping keys).

    Every ``frame`` row appears; with no evaluated reader its count and metrics
    are 0.  Returns the frame columns, ``k, num_eval_users, mean_ap, ndcg,
    precision, recall``.
    """
    keys = frame.columns
    means = per_user.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_eval_users"),
        F.avg("ap").alias("mean_ap"),
        F.avg("ndcg").alias("ndcg"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
    )
    return frame.join(means, keys, "left").select(
        *keys,
        F.lit(k).cast("int").alias("k"),
        F.coalesce(F.col("num_eval_users"), F.lit(0)).cast("bigint").alias("num_eval_users"),
        *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in METRIC_COLUMNS],
    )


def rating_error(rated: DataFrame, scored: DataFrame) -> DataFrame:
    """Per split: rated pairs, scored pairs, and root mean squared and mean absolute error of the predictions.

    ``rated``: ``split`` per rated pair; ``scored``: ``split, rating, prediction``.  Both
    splits always appear; the errors are null when no pair is scored.
    """
    miss = F.col("prediction") - F.col("rating")
    errors = scored.groupBy("split").agg(
        F.count("*").alias("scored_pairs"), F.sqrt(F.avg(miss * miss)).alias("rmse"), F.avg(F.abs(miss)).alias("mae"))
    counts = rated.groupBy("split").agg(F.count("*").alias("rated_pairs"))
    frame = rated.sparkSession.createDataFrame([("validation",), ("test",)], "split string")
    return frame.join(counts, "split", "left").join(errors, "split", "left").select(
        "split", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("rated_pairs", "scored_pairs")], "rmse", "mae")
