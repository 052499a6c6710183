"""The most popular books, kept current while the interaction log streams in.

State is one key per (book, reader) pair, so a reader counts once however often and
late their rows come.  Every batch adds each book's new readers to a stored table of
counts and publishes the whole pool as a new version: one small file, which
appears at once.  A reader of the pool always sees one whole version, and a batch that is
replayed after a stop writes the same files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.popularity import POOL_SIZE, top_books
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import INTERACTIONS_SCHEMA
from shelfwise.streaming.log_streams import stream_table, table_glob
from shelfwise.streaming.runner import publish, read_batches, read_merged, run_available

COUNTS_SCHEMA = "book_id int, readers bigint"
POOL_SCHEMA = "book_id int, readers bigint, rank_order int"


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("book_id").agg(F.sum("readers").alias("readers"))


def current_pool(spark: SparkSession, work: str) -> DataFrame:
    """The newest published version of the pool (no rows before the first one)."""
    versions = read_batches(spark, f"{work}/pool", POOL_SCHEMA, "version")
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).drop("version")


def popular_books_stream(spark: SparkSession, source: str, work: str, max_files: int | None = None, n: int = POOL_SIZE) -> DataFrame:
    """The ``n`` books with most distinct readers among everything arrived so far: ``book_id, readers, rank_order``.

    Runs, or resumes, the stream until it has caught up.  Meanwhile `current_pool`
    returns the pool as of the last finished batch.
    """
    log = stream_table(spark, INTERACTIONS_SCHEMA, source, max_files)
    readers = log.where((F.col("is_read") == 1) & F.col("user_id").isNotNull() & F.col("book_id").isNotNull()).select(
        F.col("book_id").cast("int").alias("book_id"), F.col("user_id").cast("int").alias("user_id"))

    def update(new_readers: DataFrame, batch_id: int) -> None:
        counts = new_readers.groupBy("book_id").agg(F.count("*").alias("readers"))
        publish(counts, work, batch_id, COUNTS_SCHEMA, _summed)
        pool = top_books(read_merged(spark, work, COUNTS_SCHEMA, _summed), n)
        pool.coalesce(1).write.mode("overwrite").parquet(f"{work}/pool/version={batch_id}")

    run_available(readers.dropDuplicates(["book_id", "user_id"]), f"{work}/checkpoint", update, output_mode="append")
    return current_pool(spark, work)


def streaming_popular_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 most popular books of the log, maintained as it streams in."""
    return popular_books_stream(spark, table_glob(data_dir, "interactions"), new_work_dir(spark, "streaming_popular_books"))
