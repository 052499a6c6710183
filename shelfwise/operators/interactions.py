"""Typing, cleaning and profiling of the raw interaction log.

All of these are single-pass column expressions plus at most a keyed
aggregation, so Spark's partial (map-side) aggregation absorbs hot readers and
hot books before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ratings import RATING_MAX, RATING_MIN, best_rating, is_valid_rating

# Precision (log2 of the register count) of the HyperLogLog sketches used for
# approximate distinct counts; 2^16 registers give a relative standard error of
# about 0.4%, and sketches stay small (exact lists) for small groups.
HLL_LG_K = 16


def cast_interactions(raw: DataFrame) -> DataFrame:
    """Project to ``user_id, book_id, is_read, rating`` with 32-bit ids.

    Rows missing a reader or a book are dropped; every other value passes
    unchanged, including null, NaN, 0 and out-of-range ratings.  Ids outside
    32 bits make the cast fail (ANSI mode) rather than silently lose data.
    """
    return raw.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull()).select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("book_id").cast("int").alias("book_id"),
        F.col("is_read").cast("int").alias("is_read"),
        F.col("rating").cast("float").alias("rating"),
    )


def clean_ratings(raw: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One valid explicit rating per (``keys``..., user, book).

    Keeps rows with a valid rating (see ``is_valid_rating``), then for each pair
    takes the highest rating; ``is_read`` is that of the best row (1 beats 0
    beats null on equal ratings).  ``keys`` adds grouping columns such as
    ``split`` so several tables can be cleaned in one shuffle.
    """
    typed = raw.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull()).select(
        *keys,
        F.col("user_id").cast("int").alias("user_id"),
        F.col("book_id").cast("int").alias("book_id"),
        F.col("is_read").cast("int").alias("is_read"),
        F.col("rating").cast("float").alias("rating"),
    )
    best = (
        typed.where(is_valid_rating(F.col("rating")))
        .groupBy(*keys, "user_id", "book_id")
        .agg(best_rating(F.col("rating"), F.col("is_read")).alias("best"))
    )
    return best.select(*keys, "user_id", "book_id", F.col("best.rating").alias("rating"), F.col("best.is_read").alias("is_read"))


def dataset_stats(raw: DataFrame) -> DataFrame:
    """Exact size of the log: all rows, distinct non-null readers and books."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("user_id").alias("distinct_users"),
        F.countDistinct("book_id").alias("distinct_books"),
    )


def approx_dataset_stats(raw: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Rows exactly, distinct readers and books by HyperLogLog sketches, in one pass.

    No shuffle of keys: each task builds two sketches and the driver merges
    one sketch per task.
    """
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_k)).alias("distinct_users"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("book_id"), lg_k)).alias("distinct_books"),
    )


def quality_report(raw: DataFrame) -> DataFrame:
    """One row counting each defect the cleaning rules act on.

    Built as three stacked aggregations so every count is exact without a
    join: identical rows collapse first (their multiplicity gives the exact
    repeats), then rows of one (user, book) pair (giving repeated pairs), then
    everything sums into one row.  Nulls equal nulls and NaN equals NaN when
    rows are compared, as Spark grouping does.
    """
    r = F.col("rating")
    rated = r.isNotNull() & ~F.isnan(r)
    per_row = {
        "null_user_id": F.col("user_id").isNull(),
        "null_book_id": F.col("book_id").isNull(),
        "null_is_read": F.col("is_read").isNull(),
        "null_rating": r.isNull(),
        "null_updated_at": F.col("updated_at").isNull(),
        "nan_rating": r.isNotNull() & F.isnan(r),
        "unrated": rated & (r == 0),
        "out_of_range": rated & (r != 0) & ((r < RATING_MIN) | (r > RATING_MAX)),
        "fractional": rated & r.between(RATING_MIN, RATING_MAX) & (r != F.floor(r)),
        "valid_ratings": is_valid_rating(r),
    }
    columns = ["user_id", "book_id", "is_read", "rating", "is_reviewed", "updated_at"]
    distinct_rows = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    weighted = [F.sum(F.when(cond, F.col("n")).otherwise(0)).alias(name) for name, cond in per_row.items()]
    pairs = distinct_rows.groupBy("user_id", "book_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_rows"), *weighted
    )
    return pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in per_row],
        F.coalesce(F.sum("n") - F.sum("distinct_rows"), F.lit(0)).cast("bigint").alias("exact_repeats"),
        F.count(
            F.when(F.col("user_id").isNotNull() & F.col("book_id").isNotNull() & (F.col("n") > 1), True)
        ).alias("repeated_pairs"),
    ).select(
        "rows",
        "null_user_id",
        "null_book_id",
        "null_is_read",
        "null_rating",
        "null_updated_at",
        "nan_rating",
        "unrated",
        "out_of_range",
        "fractional",
        "valid_ratings",
        "exact_repeats",
        "repeated_pairs",
    )
