"""Loading and checking the delivered split tables.

Counts and leak checks are stacked aggregations -- first per (reader, book),
then per reader or split, then global -- with flags carried upward, so no
self-join of the split table is needed and hot readers are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ratings import is_valid_rating
from shelfwise.operators.splitting import (
    SPLIT_NAMES,
    TEST_HELDOUT,
    TEST_OBSERVED,
    TRAIN,
    VALIDATION_HELDOUT,
    VALIDATION_OBSERVED,
)


def typed_split_rows(split_rows: DataFrame) -> DataFrame:
    """``split, user_id, book_id, is_read, rating, is_reviewed`` with 32-bit ids, values unchanged."""
    return split_rows.select(
        "split",
        F.col("user_id").cast("int").alias("user_id"),
        F.col("book_id").cast("int").alias("book_id"),
        F.col("is_read").cast("int").alias("is_read"),
        F.col("rating").cast("float").alias("rating"),
        F.col("is_reviewed").cast("int").alias("is_reviewed"),
    )


def known_split_rows(split_rows: DataFrame) -> DataFrame:
    """Typed rows whose split is exactly one of the five names."""
    return typed_split_rows(split_rows.where(F.col("split").isin(*SPLIT_NAMES)))


def unknown_split_rows(split_rows: DataFrame) -> DataFrame:
    """Rows with any other split name (or none), unchanged."""
    return split_rows.where(~F.col("split").isin(*SPLIT_NAMES) | F.col("split").isNull())


def split_summary(split_rows: DataFrame) -> DataFrame:
    """Per split as stored: rows, readers, and both after cleaning within the split."""
    pair_ok = F.col("user_id").isNotNull() & F.col("book_id").isNotNull()
    pairs = split_rows.groupBy("split", "user_id", "book_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(pair_ok & is_valid_rating(F.col("rating"))).alias("clean"),
    )
    readers = pairs.groupBy("split", "user_id").agg(
        F.sum("n").alias("n"), F.count(F.when(F.col("clean"), True)).alias("clean_pairs")
    )
    return readers.groupBy("split").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("user_id").alias("users"),
        F.sum("clean_pairs").cast("bigint").alias("clean_rows"),
        F.count(F.when(F.col("user_id").isNotNull() & (F.col("clean_pairs") > 0), True)).alias("clean_users"),
    )


def split_integrity_check(split_rows: DataFrame) -> DataFrame:
    """Leak checks, one row per check with its number of violations.

    - ``users_in_two_groups``: readers in more than one of train, validation, test;
    - ``heldout_pairs_observed``: pairs both observed and held out for the same group;
    - ``heldout_pairs_in_train``: pairs held out and also in train;
    - ``unknown_split_rows``: rows whose split is none of the five names.
    """
    s = F.col("split")
    flags = {
        "tr": s == TRAIN,
        "vo": s == VALIDATION_OBSERVED,
        "vh": s == VALIDATION_HELDOUT,
        "to": s == TEST_OBSERVED,
        "th": s == TEST_HELDOUT,
    }
    known = split_rows.where(s.isin(*SPLIT_NAMES))
    pairs = known.groupBy("user_id", "book_id").agg(*[F.max(cond).alias(name) for name, cond in flags.items()])
    per_user = pairs.groupBy("user_id").agg(
        F.max("tr").alias("in_train"),
        F.max(F.col("vo") | F.col("vh")).alias("in_validation"),
        F.max(F.col("to") | F.col("th")).alias("in_test"),
        F.count(
            F.when(F.col("book_id").isNotNull() & ((F.col("vo") & F.col("vh")) | (F.col("to") & F.col("th"))), True)
        ).alias("observed_and_heldout"),
        F.count(F.when(F.col("book_id").isNotNull() & (F.col("vh") | F.col("th")) & F.col("tr"), True)).alias(
            "heldout_in_train"
        ),
    )
    group_count = sum(F.col(c).cast("int") for c in ("in_train", "in_validation", "in_test"))
    leaks = per_user.agg(
        F.count(F.when(F.col("user_id").isNotNull() & (group_count > 1), True)).alias("users_in_two_groups"),
        F.coalesce(F.sum(F.when(F.col("user_id").isNotNull(), F.col("observed_and_heldout"))), F.lit(0)).alias(
            "heldout_pairs_observed"
        ),
        F.coalesce(F.sum(F.when(F.col("user_id").isNotNull(), F.col("heldout_in_train"))), F.lit(0)).alias(
            "heldout_pairs_in_train"
        ),
    )
    unknown = unknown_split_rows(split_rows).agg(F.count(F.lit(1)).alias("unknown_split_rows"))
    checks = leaks.unionByName(
        unknown.select(
            F.lit(None).cast("bigint").alias("users_in_two_groups"),
            F.lit(None).cast("bigint").alias("heldout_pairs_observed"),
            F.lit(None).cast("bigint").alias("heldout_pairs_in_train"),
            F.col("unknown_split_rows"),
        ),
        allowMissingColumns=True,
    )
    names = ["users_in_two_groups", "heldout_pairs_observed", "heldout_pairs_in_train", "unknown_split_rows"]
    stacked = checks.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("violations")) for n in names])).alias("c")
    ).select("c.*")
    return stacked.where(F.col("violations").isNotNull())
