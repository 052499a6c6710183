"""Candidate handling: flattening nested lists, removing seen books, per-reader top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIST_SIZE = 100


def flatten_candidate_lists(lists: DataFrame) -> DataFrame:
    """One scored row per (user, model, book) from nested ``candidates`` arrays.

    Elements that are null or lack a book or score are dropped.  Lists
    delivered twice and books listed twice collapse to one row with the
    highest score, so array order and repeats do not matter.  Each list is
    bounded, so exploding it stays within one task's memory.
    """
    exploded = lists.select(
        F.col("user_id").cast("int").alias("user_id"), "model", F.explode("candidates").alias("c")
    ).where(F.col("c").isNotNull() & F.col("c.book_id").isNotNull() & F.col("c.score").isNotNull())
    return exploded.groupBy("user_id", "model", F.col("c.book_id").cast("int").alias("book_id")).agg(
        F.max(F.col("c.score").cast("float")).alias("score")
    )


def exclude_seen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop candidates whose (user, book) is in ``seen`` (an anti join on both keys)."""
    return candidates.join(seen.select("user_id", "book_id").distinct(), ["user_id", "book_id"], "left_anti")


def top_k_per_user(scored: DataFrame, k: int = LIST_SIZE, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Keep each reader's ``k`` best books: score descending (NaN first), then book id.

    Adds ``rank_order`` 1..k without gaps.  Catalyst turns the filter on a
    literal k into a per-partition ``WindowGroupLimit`` ahead of the shuffle.
    """
    window = Window.partitionBy(*group_cols, "user_id").orderBy(F.desc("score"), F.asc("book_id"))
    return scored.withColumn("rank_order", F.row_number().over(window).cast("int")).where(F.col("rank_order") <= k)


def shortfall(
    candidates: DataFrame,
    seen: DataFrame,
    lists: DataFrame,
    k: int = LIST_SIZE,
    group_cols: tuple[str, ...] = ("model",),
) -> DataFrame:
    """Lists left with fewer than ``k`` distinct unseen books: ``user_id, group..., available``.

    ``lists`` names every list (``group..., user_id``), so a list that loses
    every candidate -- or had none -- reports 0.
    """
    unseen = (
        exclude_seen(candidates, seen)
        .groupBy(*group_cols, "user_id")
        .agg(F.countDistinct("book_id").cast("int").alias("available"))
    )
    return (
        lists.select(*group_cols, "user_id")
        .distinct()
        .join(unseen, [*group_cols, "user_id"], "left")
        .select("user_id", *group_cols, F.coalesce(F.col("available"), F.lit(0)).alias("available"))
        .where(F.col("available") < k)
    )


def lowest_reader_lists(recs: DataFrame, readers: int) -> DataFrame:
    """Every row of the ``readers`` lowest-numbered readers in ``recs`` (all readers if fewer).

    The reader ids come from a global top-n, so at most ``readers`` ids are
    broadcast back for the semi join.
    """
    chosen = recs.select("user_id").distinct().orderBy("user_id").limit(readers)
    return recs.join(F.broadcast(chosen), "user_id", "left_semi")
