"""Expose prepared split tables to Spark SQL under their split names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def register_split_views(stacked: DataFrame, names: list[str], prefix: str = "") -> list[str]:
    """Create one temporary view per split name over a table stacked with a ``split`` column.

    Each view filters the stacked table, so a query on one split prunes the
    others at the scan when the table is partitioned by split.  Returns the
    view names.
    """
    views = []
    for name in names:
        view = f"{prefix}{name}"
        stacked.where(F.col("split") == name).drop("split").createOrReplaceTempView(view)
        views.append(view)
    return views
