"""Intermediate tables in the cluster's shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root, new_work_dir

#: Bytes of text that a Python task works on at a time.
SLICE_BYTES = 4_000_000
#: Rows of the bit table that tells which ids are needed.
SCREEN_WORDS = 1 << 18


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the session's shared checkpoint folder and read it back."""
    spark: SparkSession = df.sparkSession
    path = new_work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut by a reliable checkpoint in the session's shared folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def parted(rows: DataFrame, row_id: Column, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``row_id`` may be in ``ids`` (one column) and those where it surely is not.

    Rows of the second part need no join with anything keyed by ``ids``, so their texts
    are not shuffled.  Ids set bits in a broadcast table of at most SCREEN_WORDS rows; with very many
    ids more rows land in the first part, never one too few.
    """
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(64 * SCREEN_WORDS))
    bit = lambda column: F.call_function("shiftleft", F.lit(1).cast("long"), (slot(column) % 64).cast("int"))
    used = stored(ids.select(F.floor(slot(F.col(ids.columns[0])) / 64).alias("screen_word"), bit(F.col(ids.columns[0])).alias("screen_bit"))
                  .groupBy("screen_word").agg(F.bit_or("screen_bit").alias("screen_bits")), "screen")
    columns = rows.columns
    joined = rows.join(F.broadcast(used), F.floor(slot(row_id) / 64) == F.col("screen_word"), "left")
    is_set = F.coalesce(F.col("screen_bits").bitwiseAND(bit(row_id)) != 0, F.lit(False))
    return joined.where(is_set).select(*columns), joined.where(~is_set).select(*columns)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``max_bytes`` of text, or one longer row."""
    for batch in batches:
        sizes = batch.column(column).cast(pa.large_binary())
        start, held = 0, 0
        for row, value in enumerate(pa.compute.binary_length(sizes).to_pylist()):
            if held and held + (value or 0) > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += value or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts as UTF-8; null becomes empty."""
    return [value or b"" for value in batch.column(column).cast(pa.large_binary()).to_pylist()]
