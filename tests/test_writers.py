"""Round trips through the table and report writers."""

from __future__ import annotations

import glob

from shelfwise.sources import writers
from shelfwise.sources.views import register_split_views
from tests.compare import as_bag


def test_report_csv_round_trip(spark, tmp_path):
    rows = [(3, "b", 0.25), (1, "a", 1.5), (2, None, -2.0)]
    df = spark.createDataFrame(rows, "id int, name string, value double")
    path = writers.write_report_csv(df, str(tmp_path / "report"), order_by=["id"])
    files = glob.glob(f"{path}/*.csv")
    assert len(files) == 1
    back = spark.read.schema("id int, name string, value double").option("header", "true").csv(path)
    assert [tuple(r) for r in back.collect()] == sorted(rows)
    # Writing again replaces the earlier output.
    writers.write_report_csv(df.limit(1), path)
    assert spark.read.option("header", "true").csv(path).count() == 1


def test_parquet_round_trip_partitioned(spark, tmp_path):
    rows = [("train", 1, 10), ("test_heldout", 2, 20), ("train", 3, 30)]
    df = spark.createDataFrame(rows, "split string, user_id int, book_id int")
    path = writers.write_parquet(df, str(tmp_path / "t"), partition_by=["split"])
    back = spark.read.parquet(path).select("split", "user_id", "book_id")
    assert as_bag(back.collect()) == as_bag(rows)


def test_split_views_prune_by_name(spark):
    rows = [("train", 1, 10), ("test_heldout", 2, 20), ("train", 3, 30)]
    df = spark.createDataFrame(rows, "split string, user_id int, book_id int")
    views = register_split_views(df, ["train", "test_heldout"], prefix="t_")
    assert views == ["t_train", "t_test_heldout"]
    assert spark.sql("SELECT count(*) AS n FROM t_train").first()["n"] == 2
    assert spark.sql("SELECT user_id FROM t_test_heldout").first()["user_id"] == 2
