"""Run one job from the command line.

    python -m shelfwise plans.interaction_log.clean_ratings_table <data_dir> [--out <folder>] [--show N]

The job is named by its module path under ``shelfwise`` and function name.  Its
result is written as Parquet to ``--out`` when given, otherwise the first rows
are printed.  The session comes from ``spark-submit`` (or a local one).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main() -> None:
    parser = argparse.ArgumentParser(prog="shelfwise")
    parser.add_argument("job", help="module.function under the shelfwise package")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args()
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"shelfwise.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"shelfwise {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
