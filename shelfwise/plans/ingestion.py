"""Batch conversion of raw CSV export lines into the typed interaction table.

Parsing is a per-line column expression (see ``shelfwise.sources.csv_lines``),
so the job is one map-only pass: no shuffle, any split of a file parses the
same, and every line is skipped, parsed or quarantined exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import new_work_dir
from shelfwise.sources import csv_lines
from shelfwise.sources.tables import read_table
from shelfwise.sources.writers import write_parquet

TYPED_COLUMNS = ["file_name", "line_no", "user_id", "book_id", "is_read", "rating", "is_reviewed"]
# Declared schema of the typed interaction table.
TYPED_SCHEMA = (
    "file_name string, line_no bigint, user_id int, book_id int, is_read int, rating float, is_reviewed int"
)


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.classify_lines(read_table(spark, data_dir, "interaction_lines"))


def parsed_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the export lines that parse (lazy, not written)."""
    return csv_lines.parsed_rows(classified_lines(spark, data_dir))


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that neither are skipped nor parse, with their raw text."""
    return csv_lines.quarantined_lines(classified_lines(spark, data_dir))


def ingest_interaction_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert export lines to the typed table and the quarantine, both written as Parquet.

    Returns the written typed table.
    """
    out = out_dir or new_work_dir(spark, "ingest_interaction_csv")
    classified = classified_lines(spark, data_dir)
    typed = write_parquet(csv_lines.parsed_rows(classified), f"{out}/interactions")
    write_parquet(csv_lines.quarantined_lines(classified), f"{out}/quarantine")
    return spark.read.schema(TYPED_SCHEMA).parquet(typed)
