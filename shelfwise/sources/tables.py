"""Declared schemas and readers for the interaction tables.

Every read names its schema, so a stray column type in one file fails loudly
instead of being inferred, and Parquet column pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The raw interaction log, one row per shelving event.
INTERACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("is_read", T.IntegerType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("is_reviewed", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Raw CSV export text, one row per physical line.
INTERACTION_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# The five experiment split files stacked into one table with a ``split`` column.
SPLIT_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("is_read", T.IntegerType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("is_reviewed", T.IntegerType()),
        T.StructField("split", T.StringType()),
    ]
)

# Scored candidate books from earlier model runs.
CANDIDATE_LISTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField(
            "candidates",
            T.ArrayType(
                T.StructType([T.StructField("book_id", T.LongType()), T.StructField("score", T.FloatType())])
            ),
        ),
    ]
)

# Hyperparameter grid for model tuning.
PARAM_GRID_SCHEMA = T.StructType(
    [
        T.StructField("grid_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("alpha", T.DoubleType()),
    ]
)

SCHEMAS = {
    "interactions": INTERACTIONS_SCHEMA,
    "interaction_lines": INTERACTION_LINES_SCHEMA,
    "split_rows": SPLIT_ROWS_SCHEMA,
    "candidate_lists": CANDIDATE_LISTS_SCHEMA,
    "param_grid": PARAM_GRID_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_split_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Separately stored split tables, by split name, as one table with a ``split`` column."""
    schema = T.StructType([field for field in SPLIT_ROWS_SCHEMA if field.name != "split"])
    tables = [spark.read.schema(schema).parquet(path).withColumn("split", F.lit(name)) for name, path in paths.items()]
    return reduce(DataFrame.unionByName, tables)
