"""Reproducible experiment splits, samples and cohorts.

Every draw is a function of ids through ``portable_hash``, so a split, sample
or cohort is the same on every run, for every partitioning, after any task
retry, and can be re-derived by any SQL engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.hashing import portable_hash
from shelfwise.functions.ratings import is_valid_rating
from shelfwise.operators.numbering import number_within_groups

# Seeds and proportions of the standard experiment protocol.
SPLIT_SEED = 42
HOLDOUT_SEED = 42
SAMPLE_SEED = 37
VALIDATION_COHORT_SEED = 37
TEST_COHORT_SEED = 38
MIN_READS = 5
TRAIN_PERCENT = 80
VALIDATION_PERCENT = 10
OBSERVED_TENTHS = 7
SAMPLE_PERCENT = 2
COHORT_SIZE = 5000

# Names of the five split tables.
TRAIN = "train"
VALIDATION_OBSERVED = "validation_observed"
VALIDATION_HELDOUT = "validation_heldout"
TEST_OBSERVED = "test_observed"
TEST_HELDOUT = "test_heldout"
SPLIT_NAMES = [TRAIN, VALIDATION_OBSERVED, VALIDATION_HELDOUT, TEST_OBSERVED, TEST_HELDOUT]
# A reader with more log rows than this is "hot": joins keyed on the reader
# take such readers through a broadcast instead of a shuffle.
HOT_READER_ROWS = 5_000_000
# Hot-reader tables up to this many rows are broadcast.
MAX_BROADCAST_READERS = 100_000


def eligible_users(raw: DataFrame, min_reads: int = MIN_READS) -> DataFrame:
    """Readers with at least ``min_reads`` rows where ``is_read = 1``.

    Every such row counts: repeats, rows without a book and rows with any
    rating.  Partial aggregation keeps a hot reader from skewing the shuffle.
    """
    return (
        raw.where(F.col("user_id").isNotNull() & (F.col("is_read") == 1))
        .groupBy(F.col("user_id").cast("int").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("read_rows"))
        .where(F.col("read_rows") >= min_reads)
    )


def reader_groups(raw: DataFrame, min_reads: int = MIN_READS, seed: int = SPLIT_SEED) -> DataFrame:
    """Eligible readers with their group (train, validation, test) and their number of log rows.

    ``rows`` counts every log row of the reader (with a book or not); it lets
    joins keyed on the reader treat hot readers apart.
    """
    per_reader = (
        raw.where(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").cast("int").alias("user_id"))
        .agg(F.count(F.when(F.col("is_read") == 1, True)).alias("read_rows"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("read_rows") >= min_reads)
    )
    return per_reader.select("user_id", split_of_user(F.col("user_id"), seed).alias("split"), "rows")


def join_readers(df: DataFrame, readers: DataFrame, hot_rows: int = HOT_READER_ROWS) -> DataFrame:
    """Inner join of ``df`` with ``readers`` (``user_id``, attributes, ``rows``) on ``user_id``.

    A shuffle join keyed on the reader alone would send all rows of a hot
    reader to one task.  Readers with more than ``hot_rows`` rows are joined
    through a broadcast of their (size-checked) table instead, and only the
    others go through the shuffle.  ``rows`` is not carried into the result.
    """
    attrs = [c for c in readers.columns if c not in ("user_id", "rows")]
    hot = readers.where(F.col("rows") > hot_rows).select("user_id", *attrs)
    n_hot = hot.count()
    if n_hot == 0:
        return df.join(readers.select("user_id", *attrs), "user_id")
    hot_side = F.broadcast(hot) if n_hot <= MAX_BROADCAST_READERS else hot
    cold = readers.where(F.col("rows") <= hot_rows).select("user_id", *attrs)
    return df.join(hot_side, "user_id").unionByName(
        df.join(hot_side.select("user_id"), "user_id", "left_anti").join(cold, "user_id")
    )


def split_of_user(user_id, seed: int = SPLIT_SEED):
    """Column: ``train``, ``validation`` or ``test`` from ``h('split', seed, user) % 100``."""
    bucket = portable_hash("split", seed, user_id) % 100
    return (
        F.when(bucket < TRAIN_PERCENT, F.lit("train"))
        .when(bucket < TRAIN_PERCENT + VALIDATION_PERCENT, F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def user_split(users: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Assign each reader of ``users`` to train, validation or test (about 80/10/10)."""
    return users.select("user_id", split_of_user(F.col("user_id"), seed).alias("split"))


def evaluated_pairs(raw: DataFrame, groups: DataFrame, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Distinct (user, book) of validation and test readers with their holdout hash ``_h`` and ``split``.

    ``groups``: ``reader_groups`` output.
    """
    evaluated = groups.where(F.col("split").isin("validation", "test"))
    pairs = (
        raw.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
        .select(F.col("user_id").cast("int").alias("user_id"), F.col("book_id").cast("int").alias("book_id"))
        .distinct()
    )
    return join_readers(pairs, evaluated).withColumn(
        "_h", portable_hash("holdout", seed, F.col("user_id"), F.col("book_id"))
    )


def holdout_parts(pairs: DataFrame) -> DataFrame:
    """Observed or held-out part of each pair from ``evaluated_pairs``.

    A reader's n distinct books are ordered by the holdout hash then book id
    and numbered p = 1..n; p is observed when p = 1 or 10p <= 7n.  Numbering
    is skew-safe (see ``number_within_groups``).  Returns ``user_id, book_id,
    split, part, position``.
    """
    numbered = number_within_groups(pairs, ["user_id"], "_h", ["book_id"], size_col="_n")
    observed = (F.col("position") == 1) | (F.col("position") * 10 <= F.col("_n") * OBSERVED_TENTHS)
    return numbered.select(
        "user_id",
        "book_id",
        "split",
        F.when(observed, F.lit("observed")).otherwise(F.lit("heldout")).alias("part"),
        "position",
    )


def holdout_split(raw: DataFrame, groups: DataFrame, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Split each validation and test reader's distinct books about 70/30 into observed and held out.

    ``groups``: ``reader_groups`` output.
    """
    return holdout_parts(evaluated_pairs(raw, groups, seed))


def label_rows(raw: DataFrame, groups: DataFrame, parts: DataFrame) -> DataFrame:
    """Give every row of an eligible reader its split name; raw values are kept."""
    rows = raw.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull()).select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("book_id").cast("int").alias("book_id"),
        F.col("is_read").cast("int").alias("is_read"),
        F.col("rating").cast("float").alias("rating"),
        F.col("is_reviewed").cast("int").alias("is_reviewed"),
    )
    labelled = join_readers(rows, groups).join(
        parts.select("user_id", "book_id", "part"), ["user_id", "book_id"], "left"
    )
    split = F.when(F.col("split") == "train", F.lit(TRAIN)).otherwise(F.concat_ws("_", F.col("split"), F.col("part")))
    return labelled.select(split.alias("split"), "user_id", "book_id", "is_read", "rating", "is_reviewed")


def experiment_splits(raw: DataFrame) -> DataFrame:
    """The five split tables, stacked, from the raw log (one lazy plan).

    Eligible readers are split 80/10/10; each validation or test reader's rows
    follow their pair's observed or held-out part, so all rows of a pair stay
    together.  Raw values are kept; rows of ineligible readers are dropped.
    Returns ``split, user_id, book_id, is_read, rating, is_reviewed``.  Jobs
    that reuse the splits should materialize them with
    ``write_experiment_splits`` instead.
    """
    groups = reader_groups(raw)
    return label_rows(raw, groups, holdout_split(raw, groups))


def write_experiment_splits(raw: DataFrame, work: str) -> DataFrame:
    """``experiment_splits`` built in stages, each written under ``work`` before the next reads it.

    Reader groups, evaluated pairs and their parts are each computed once and
    restart from files after a lost executor; the final table is partitioned
    by split so readers of one split prune the rest.
    """
    spark = raw.sparkSession

    def stage(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    groups = stage(reader_groups(raw), "reader_groups")
    pairs = stage(evaluated_pairs(raw, groups), "evaluated_pairs")
    parts = stage(holdout_parts(pairs), "holdout_parts")
    splits = stage(label_rows(raw, groups, parts), "splits", partition_by=["split"])
    return splits.select("split", "user_id", "book_id", "is_read", "rating", "is_reviewed")


def train_row_sample(split_rows: DataFrame, percent: int = SAMPLE_PERCENT, seed: int = SAMPLE_SEED) -> DataFrame:
    """Rows of split ``train`` whose pair hashes into the first ``percent`` of 100 buckets.

    Sampling by pair keeps every row of a (user, book) together and does not
    depend on row order or partitioning.
    """
    return (
        split_rows.where(F.col("split") == TRAIN)
        .where(portable_hash("sample", seed, F.col("user_id"), F.col("book_id")) % 100 < percent)
        .select(
            F.col("user_id").cast("int").alias("user_id"),
            F.col("book_id").cast("int").alias("book_id"),
            F.col("is_read").cast("int").alias("is_read"),
            F.col("rating").cast("float").alias("rating"),
            F.col("is_reviewed").cast("int").alias("is_reviewed"),
        )
    )


def cohort(pool: DataFrame, size: int, seed: int) -> DataFrame:
    """Up to ``size`` readers of ``pool`` (a ``user_id`` column), first by ``h('cohort', seed, user)``.

    A global top-n (``TakeOrderedAndProject``): each task keeps its own best
    ``size`` rows, so only ``size`` rows per task reach the final merge.  Adds
    the 1-based ``position`` among the chosen readers.
    """
    keyed = pool.select("user_id").distinct().withColumn("_h", portable_hash("cohort", seed, F.col("user_id")))
    chosen = keyed.orderBy("_h", "user_id").limit(size)
    # The window runs over at most ``size`` rows that already sit in one partition.
    return chosen.select(
        "user_id", F.row_number().over(Window.orderBy("_h", "user_id")).cast("int").alias("position")
    )


def evaluation_cohorts(
    split_rows: DataFrame,
    size: int = COHORT_SIZE,
    validation_seed: int = VALIDATION_COHORT_SEED,
    test_seed: int = TEST_COHORT_SEED,
) -> DataFrame:
    """Validation and test cohorts drawn from readers with a validly rated observed row.

    Returns ``split`` (validation or test), ``user_id``, ``position``.
    """
    valid = split_rows.where(
        F.col("user_id").isNotNull() & F.col("book_id").isNotNull() & is_valid_rating(F.col("rating"))
    )

    def pool(name: str) -> DataFrame:
        return valid.where(F.col("split") == name).select(F.col("user_id").cast("int").alias("user_id"))

    return cohort(pool(VALIDATION_OBSERVED), size, validation_seed).select(
        F.lit("validation").alias("split"), "user_id", "position"
    ).unionByName(cohort(pool(TEST_OBSERVED), size, test_seed).select(F.lit("test").alias("split"), "user_id", "position"))
