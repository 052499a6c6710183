"""Running a stream until it has caught up, and the per-batch partition sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch"
# State of de-duplications and keyed counts grows with the data; RocksDB keeps
# it on local disk with incremental checkpoints instead of in executor memory.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_path(base: str, batch_id: int) -> str:
    return f"{base}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own partition, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(batch_path(base, batch_id))


def read_batches(spark: SparkSession, base: str, schema: str, column: str = BATCH_COLUMN) -> DataFrame:
    """All published batches of ``base`` (an empty frame before the first one).

    ``schema`` lists the data columns; the batch id comes back as ``column``.
    """
    try:
        return spark.read.schema(f"{schema}, {column} bigint").parquet(base)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, {column} bigint")


def run_available(
    stream: DataFrame,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    name: str | None = None,
) -> None:
    """Process everything that has arrived, then stop (``availableNow`` trigger).

    Progress and operator state live in ``checkpoint``; calling again with the
    same folder continues where the last run committed.  Unless the session
    names a state store, the RocksDB store is used (a restarted query keeps the
    store recorded in its checkpoint).
    """
    spark = stream.sparkSession
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Published change batches that may pile up before they are folded into a new base.
COMPACT_AFTER = 16


def read_merged(
    spark: SparkSession,
    work: str,
    schema: str,
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """A keyed table kept as a base plus later change batches, merged on read.

    ``work/base/upto=N`` holds the table as of batch N (absent before the
    first compaction); ``work/changes/batch=M`` holds the keys batch M
    changed.  ``merge`` folds rows of one key into one (their values only
    grow, so it takes the largest).  A half-written base is never read: its
    folder holds no data files until the write commits.
    """
    upto = read_batches(spark, f"{work}/base", schema, "upto").agg(F.max("upto")).first()[0]
    changes = read_batches(spark, f"{work}/changes", schema)
    if upto is None:
        return merge(changes.drop(BATCH_COLUMN))
    base = spark.read.schema(schema).parquet(f"{work}/base/upto={upto}")
    later = changes.where(F.col(BATCH_COLUMN) > upto).drop(BATCH_COLUMN)
    return merge(base.unionByName(later))


def compact(
    spark: SparkSession,
    work: str,
    schema: str,
    merge: Callable[[DataFrame], DataFrame],
    every: int | None = None,
) -> None:
    """Fold the change batches into a new base once ``every`` of them follow the newest base."""
    every = COMPACT_AFTER if every is None else every
    changes = read_batches(spark, f"{work}/changes", schema)
    newest = changes.agg(F.max(BATCH_COLUMN)).first()[0]
    if newest is None:
        return
    upto = read_batches(spark, f"{work}/base", schema, "upto").agg(F.max("upto")).first()[0]
    pending = changes.where(F.col(BATCH_COLUMN) > (upto if upto is not None else -1)).select(BATCH_COLUMN).distinct().count()
    if pending >= every:
        read_merged(spark, work, schema, merge).write.mode("overwrite").parquet(f"{work}/base/upto={newest}")


def publish(batch: DataFrame, work: str, batch_id: int, schema: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write the keys that a batch changed; every ``COMPACT_AFTER`` batches fold them into a new base.

    Called by the batch handler, so changes do not pile up while a stream works off a backlog.
    """
    write_batch(batch, f"{work}/changes", batch_id)
    if (batch_id + 1) % COMPACT_AFTER == 0:
        compact(batch.sparkSession, work, schema, merge)
