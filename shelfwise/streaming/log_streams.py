"""Streaming jobs over the interaction log and the CSV export lines.

Each ``*_stream`` function runs (or resumes) its stream on ``source`` with
state under ``work`` until caught up, then returns the current result.  The
``(spark, data_dir)`` functions run them on a data folder's table with a fresh
state folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.ratings import best_rating, is_valid_rating
from shelfwise.operators.splitting import MIN_READS, split_of_user
from shelfwise.session import new_work_dir
from shelfwise.sources import csv_lines
from shelfwise.sources.tables import INTERACTION_LINES_SCHEMA, INTERACTIONS_SCHEMA, table_path
from shelfwise.streaming.runner import publish, read_batches, read_merged, run_available, write_batch


def stream_table(spark: SparkSession, schema, source: str, max_files: int | None) -> DataFrame:
    """The Parquet files of ``source`` as a stream, at most ``max_files`` in a batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching a table stored as one file or as a folder of files."""
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


READ_COUNTS_SCHEMA = "user_id int, read_rows bigint"


def _latest_count(keys: list[str]):
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.max("n").alias("n"))

    return merge


def _latest_read_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(F.max("read_rows").alias("read_rows"))


def publish_changes(stream: DataFrame, work: str, schema: str, merge) -> None:
    """Run ``stream`` (update mode), publishing each batch's changed keys and folding them together now and then."""
    run_available(stream, f"{work}/checkpoint", lambda batch, batch_id: publish(batch, work, batch_id, schema, merge), output_mode="update")


# ---------------------------------------------------------------- dataset stats


def dataset_stats_stream(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Rows, distinct readers and distinct books of everything arrived so far.

    The stream keeps a row count per reader id, per book id and one for all
    rows, as a keyed aggregation: each task combines its rows before the
    state shuffle, so a reader or book holding a large share of the log adds
    one row per task, not all of its rows.  Each batch publishes the keys it
    changed; the figures are the number of distinct published reader and book
    keys and the largest published row count.
    """
    log = stream_table(spark, INTERACTIONS_SCHEMA, source, max_files)
    tagged = log.select(
        F.explode(
            F.array(
                F.struct(F.lit("rows").alias("kind"), F.lit(None).cast("bigint").alias("key")),
                F.struct(F.lit("users").alias("kind"), F.col("user_id").alias("key")),
                F.struct(F.lit("books").alias("kind"), F.col("book_id").alias("key")),
            )
        ).alias("t")
    ).select("t.*")
    counts = (
        tagged.where((F.col("kind") == "rows") | F.col("key").isNotNull())
        .groupBy("kind", "key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    schema = "kind string, key bigint, n bigint"
    publish_changes(counts, work, schema, _latest_count(["kind", "key"]))
    keys = read_merged(spark, work, schema, _latest_count(["kind", "key"]))
    return keys.agg(
        F.coalesce(F.max(F.when(F.col("kind") == "rows", F.col("n"))), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("kind") == "users", True)).cast("bigint").alias("distinct_users"),
        F.count(F.when(F.col("kind") == "books", True)).cast("bigint").alias("distinct_books"),
    )


def streaming_dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, reader and book counts of the log, kept current as it streams in."""
    return dataset_stats_stream(spark, table_glob(data_dir, "interactions"), new_work_dir(spark, "streaming_dataset_stats"))


# ---------------------------------------------------------------- book readers


def book_readers_stream(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Distinct readers per book (``is_read = 1``) over everything arrived so far.

    The stream keeps a row count per (book, reader) pair -- combined within
    each task first, so repeated rows of a hot pair cost one row per task --
    and publishes the pairs each batch changed.  A book's readers are its
    distinct published pairs, counted in two steps so a hot book spreads.
    """
    log = stream_table(spark, INTERACTIONS_SCHEMA, source, max_files)
    pairs = (
        log.where((F.col("is_read") == 1) & F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
        .groupBy("book_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    schema = "book_id bigint, user_id bigint, n bigint"
    publish_changes(pairs, work, schema, _latest_count(["book_id", "user_id"]))
    distinct_pairs = read_merged(spark, work, schema, _latest_count(["book_id", "user_id"]))
    return distinct_pairs.groupBy("book_id").agg(F.count(F.lit(1)).alias("readers"))


def streaming_book_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readers per book over the streamed log (the popularity score)."""
    return book_readers_stream(spark, table_glob(data_dir, "interactions"), new_work_dir(spark, "streaming_book_readers"))


# ---------------------------------------------------------------- eligibility and splits


def _read_counts(spark: SparkSession, source: str, work: str, max_files: int | None, on_batch=None) -> DataFrame:
    log = stream_table(spark, INTERACTIONS_SCHEMA, source, max_files)
    counts = (
        log.where(F.col("user_id").isNotNull() & (F.col("is_read") == 1))
        .groupBy(F.col("user_id").cast("int").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("read_rows"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            publish(batch, work, batch_id, READ_COUNTS_SCHEMA, _latest_read_rows)
            if on_batch is not None:
                on_batch(batch, batch_id)
        finally:
            batch.unpersist()

    run_available(counts, f"{work}/checkpoint", handle, output_mode="update")
    return read_merged(spark, work, READ_COUNTS_SCHEMA, _latest_read_rows)


def eligible_users_stream(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Readers with at least five read rows among everything arrived so far."""
    return _read_counts(spark, source, work, max_files).where(F.col("read_rows") >= MIN_READS)


def streaming_eligible_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eligible-reader list, maintained as the log streams in."""
    return eligible_users_stream(spark, table_glob(data_dir, "interactions"), new_work_dir(spark, "streaming_eligible_users"))


def user_split_stream(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Split assignments, appended once per reader when they become eligible.

    Each batch assigns the readers whose count reached five in it and that no
    earlier batch assigned; the split is a hash of the id, so a replayed batch
    writes the same rows.
    """
    assigned = f"{work}/assignments"

    def assign(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        earlier = read_batches(spark_, assigned, "user_id int, split string").where(F.col("batch") < batch_id)
        newly = (
            batch.where(F.col("read_rows") >= MIN_READS)
            .select("user_id")
            .join(earlier.select("user_id"), "user_id", "left_anti")
            .select("user_id", split_of_user(F.col("user_id")).alias("split"))
        )
        write_batch(newly, assigned, batch_id)

    _read_counts(spark, source, work, max_files, on_batch=assign)
    return read_batches(spark, assigned, "user_id int, split string").select("user_id", "split")


def streaming_user_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation or test for each reader as they become eligible."""
    return user_split_stream(spark, table_glob(data_dir, "interactions"), new_work_dir(spark, "streaming_user_split"))


# ---------------------------------------------------------------- cleaned ratings


CLEAN_SCHEMA = "user_id int, book_id int, rating float, is_read int"


def _best_per_pair(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("user_id", "book_id")
        .agg(F.max(F.struct("rating", "is_read")).alias("best"))
        .select("user_id", "book_id", "best.rating", "best.is_read")
    )


def stored_clean_ratings(spark: SparkSession, work: str) -> DataFrame:
    """The stored cleaned table: the newest base merged with the upserts published after it."""
    return read_merged(spark, work, CLEAN_SCHEMA, _best_per_pair)


def clean_ratings_stream(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """The cleaned ratings table, upserted by (reader, book) as rows arrive.

    The state store holds each pair's best (rating, is_read), combined within
    each task before the state shuffle; each batch upserts the pairs it
    changed into the stored table (merge-on-read, see ``stored_clean_ratings``),
    which is compacted into a new base every ``runner.COMPACT_AFTER`` batches.  The
    result equals cleaning the whole log at once, in any arrival order.
    """
    log = stream_table(spark, INTERACTIONS_SCHEMA, source, max_files)
    best = (
        log.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull() & is_valid_rating(F.col("rating")))
        .groupBy(F.col("user_id").cast("int").alias("user_id"), F.col("book_id").cast("int").alias("book_id"))
        .agg(best_rating(F.col("rating").cast("float"), F.col("is_read").cast("int")).alias("best"))
        .select("user_id", "book_id", F.col("best.rating").alias("rating"), F.col("best.is_read").alias("is_read"))
    )
    publish_changes(best, work, CLEAN_SCHEMA, _best_per_pair)
    return stored_clean_ratings(spark, work)


def incremental_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ratings maintained incrementally from the streamed log."""
    return clean_ratings_stream(spark, table_glob(data_dir, "interactions"), new_work_dir(spark, "incremental_clean_ratings"))


# ---------------------------------------------------------------- CSV ingestion


def ingest_csv_stream(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse export lines as they arrive into typed rows and a quarantine.

    Returns (typed rows, quarantined lines) of everything processed so far.
    """
    lines = stream_table(spark, INTERACTION_LINES_SCHEMA, source, max_files)
    rows_out, bad_out = f"{work}/interactions", f"{work}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = csv_lines.classify_lines(batch).persist()
        write_batch(csv_lines.parsed_rows(classified), rows_out, batch_id)
        write_batch(csv_lines.quarantined_lines(classified), bad_out, batch_id)
        classified.unpersist()

    run_available(lines, f"{work}/checkpoint", handle, output_mode="append")
    rows = read_batches(
        spark,
        rows_out,
        "file_name string, line_no bigint, user_id int, book_id int, is_read int, rating float, is_reviewed int",
    ).drop("batch")
    bad = read_batches(spark, bad_out, "file_name string, line_no bigint, line string").drop("batch")
    return rows, bad


def ingest_interaction_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed interaction rows from export lines processed as a stream."""
    return ingest_csv_stream(spark, table_glob(data_dir, "interaction_lines"), new_work_dir(spark, "ingest_interaction_csv_stream"))[0]
