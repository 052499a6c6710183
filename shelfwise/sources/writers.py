"""Sinks for tables and small reports.

Tables are written in parallel as Parquet.  Reports (grid results, metrics,
samples) are bounded by construction -- a few dozen rows -- so they are written
as one CSV file with a header through a single task.  Writers replace earlier
output at the given path, as a rerun of the job should.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Snappy Parquet at ``path``, replacing earlier output."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_report_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> str:
    """Write a small report as one CSV file with a header row, replacing earlier output.

    ``order_by`` sorts the rows inside the single output file.  Only use this
    for outputs whose size is bounded (reports, samples), never for tables.
    """
    # A shuffle to one partition keeps the upstream stages parallel; coalesce(1)
    # would pull the whole producing stage into a single task.
    out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode("overwrite").option("header", "true").csv(path)
    return path


def finished_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The table that `write_once` completed under ``path``, or None.

    A folder that was left half written, or has lost files since, does not count.
    """
    def rows(folder: str, columns: StructType | str) -> DataFrame | None:
        try:
            return spark.read.schema(columns).parquet(f"{path}/{folder}")
        except AnalysisException:
            return None

    finished = rows("finished", "folder string, n_rows long")
    for attempt in finished.collect() if finished is not None else []:
        table = rows(attempt.folder, schema)
        if table is not None and table.count() == attempt.n_rows:
            return table
    return None


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` under ``path``, or return what an earlier run finished writing there.

    Every attempt writes a folder of its own, which is entered in the table
    ``finished`` with its row count when it is complete.
    """
    spark = df.sparkSession
    if (table := finished_table(spark, path, df.schema)) is not None:
        return table
    folder = uuid.uuid4().hex
    df.write.parquet(f"{path}/{folder}")
    table = spark.read.schema(df.schema).parquet(f"{path}/{folder}")
    spark.createDataFrame([(folder, table.count())], "folder string, n_rows long").coalesce(1).write.mode("append").parquet(f"{path}/finished")
    return table


def input_state(spark: SparkSession, *paths: str) -> str:
    """A short name for the present files of ``paths``: it changes with their names, sizes or times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    row = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.md5(repr(tuple(row)).encode()).hexdigest()[:16]
