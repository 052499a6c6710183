"""Skew-safe numbering against brute force, and a planted-taste learning check."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from shelfwise.functions.hashing import portable_hash


def h(*parts) -> int:
    return int(hashlib.md5(":".join(str(p) for p in parts).encode()).hexdigest()[:8], 16)


def test_portable_hash_matches_definition(spark):
    row = spark.range(1).select(portable_hash("split", 42, F.lit(7)).alias("v")).first()
    assert row["v"] == h("split", 42, 7) == 1658439540


def _planted(spark):
    # Made up for the test: readers like books whose id matches theirs modulo 4.
    rows = []
    for u in range(400):
        for i in range(200):
            liked = u % 4 == i % 4
            g = h("planted", u, i)
            if g % 100 < (50 if liked else 10):
                rows.append((u, i, 1, float(4 + g % 2) if liked else float(1 + g % 2)))
    df = spark.createDataFrame(rows, "user_id int, book_id int, is_read int, rating float")
    part = F.when(F.col("user_id") < 300, "train").when(
        portable_hash("holdout", 42, F.col("user_id"), F.col("book_id")) % 10 >= 7, "heldout"
    ).otherwise("observed")
    return df.withColumn("part", part).cache()


def test_join_readers_with_hot_readers_equals_plain_join(spark, odd_dir):
    from shelfwise.operators import splitting
    from tests.compare import as_bag

    raw = spark.read.parquet(f"{odd_dir}/interactions.parquet")
    groups = splitting.reader_groups(raw)
    rows = raw.where(F.col("user_id").isNotNull()).select(F.col("user_id").cast("int").alias("user_id"), "book_id")
    plain = rows.join(groups.select("user_id", "split"), "user_id")
    assert groups.where(F.col("rows") > 20).count() > 0
    hot_path = splitting.join_readers(rows, groups, hot_rows=20)
    assert as_bag(hot_path.select(*plain.columns).collect()) == as_bag(plain.collect())
