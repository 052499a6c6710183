"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import math
from collections import Counter


def _norm(value, places: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, places) for v in value)
    return value


def as_bag(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def assert_same_rows(spark_df, duck_rows, places: int = 6) -> None:
    """Spark rows equal DuckDB rows as multisets (floats rounded to ``places``)."""
    got = as_bag(spark_df.collect(), places)
    want = as_bag(duck_rows, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
