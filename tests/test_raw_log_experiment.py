"""The explicit experiment from the raw log to test metrics, its written lists scored again by plain Python."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfwise.plans import factor_models
from shelfwise.plans.factor_models import ExperimentSettings
from shelfwise.sources.tables import read_table

RESULT = "stage string, grid_id bigint, rank int, reg_param double, max_iter int, k int, num_eval_users bigint, mean_ap double, ndcg double, precision double, recall double"
GRID = [{"grid_id": 1, "rank": 2, "reg_param": 0.1, "max_iter": 2}, {"grid_id": 2, "rank": 3, "reg_param": 0.5, "max_iter": 2}]


def _metrics(lists, relevant, k):
    """num_eval_users, MAP, NDCG, precision and recall of ranked lists."""
    rows = []
    for user in lists.keys() & relevant.keys():
        hits = [rank for rank, book in sorted(lists[user]) if book in relevant[user]]
        ideal = sum(1 / math.log2(i + 1) for i in range(1, min(k, len(relevant[user])) + 1))
        rows.append((sum((i + 1) / rank for i, rank in enumerate(hits)) / len(relevant[user]),
                     sum(1 / math.log2(rank + 1) for rank in hits) / ideal, len(hits) / k, len(hits) / len(relevant[user])))
    return (len(rows), *np.mean(rows, axis=0)) if rows else (0, 0, 0, 0, 0)


def _sets(rows):
    found = {}
    for row in rows:
        found.setdefault(row.user_id, set()).add(row.book_id)
    return found


def _check_outputs(spark, out, result, k):
    """The test row belongs to the best grid point and agrees with the written lists."""
    rows = [row.asDict() for row in result.collect()]
    test = next(row for row in rows if row["stage"] == "test")
    tried = [row for row in rows if row["stage"] == "validation" and row["num_eval_users"] > 0]
    assert test["grid_id"] == min(tried, key=lambda row: (-row["ndcg"], row["grid_id"]))["grid_id"]
    prep = spark.read.parquet(f"{out}/prepared")
    relevant = _sets(prep.where("split = 'test_heldout' AND is_read = 1 AND rating >= 4").collect())
    seen = _sets(prep.where("split = 'test_observed'").collect())
    lists = {}
    for row in spark.read.parquet(f"{out}/test_recommendations").collect():
        assert row.book_id not in seen[row.user_id] and row.rank_order <= k
        lists.setdefault(row.user_id, []).append((row.rank_order, row.book_id))
    again = _metrics(lists, relevant, k)
    assert again == pytest.approx([test[name] for name in ("num_eval_users", "mean_ap", "ndcg", "precision", "recall")], abs=1e-9)
    written = spark.read.schema(RESULT.split(", ", 1)[1]).csv(f"{out}/test_metrics_csv", header=True).first()
    assert written.asDict() == pytest.approx({name: value for name, value in test.items() if name != "stage"})
    sample = spark.read.option("header", True).csv(f"{out}/test_sample_csv")
    assert {int(row.user_id) for row in sample.select("user_id").distinct().collect()} == set(sorted(lists)[:20])


def test_rating_errors_agree_with_numpy(spark, small_dir, tmp_path):
    result = {row.split: row for row in factor_models.heldout_rating_error(spark, small_dir, str(tmp_path)).collect()}
    prep = spark.read.parquet(f"{tmp_path}/prepared")
    known = prep.where("NOT split LIKE '%heldout'").collect()
    users, books = {row.user_id for row in known}, {row.book_id for row in known}
    scored = spark.read.parquet(f"{tmp_path}/scored_pairs").collect()
    for split in ("validation", "test"):
        rated = {(row.user_id, row.book_id): row.rating for row in prep.where(F.col("split") == f"{split}_heldout").collect()}
        mine = [row for row in scored if row.split == split]
        assert {(row.user_id, row.book_id) for row in mine} == {pair for pair in rated if pair[0] in users and pair[1] in books}
        assert all(row.rating == rated[row.user_id, row.book_id] for row in mine)
        miss = np.array([row.prediction - row.rating for row in mine])
        assert (result[split].rated_pairs, result[split].scored_pairs) == (len(rated), len(mine))
        assert (result[split].rmse, result[split].mae) == pytest.approx((np.sqrt((miss**2).mean()), np.abs(miss).mean()))


def test_tuning_keeps_only_the_lists_it_measures(spark, small_dir, tmp_path):
    settings = ExperimentSettings(k=10, n_candidates=50, blocks=2)
    prep = factor_models.write_prepared(spark, small_dir, str(tmp_path))
    stored = factor_models.validation_recommendations(prep, GRID[0], f"{tmp_path}/state", settings)
    observed = prep.where("split = 'validation_observed'")
    readers = {row.user_id: row["count"] for row in stored.groupBy("user_id").count().collect()}
    assert readers.keys() == _sets(observed.collect()).keys() and max(readers.values()) <= 10
    assert stored.join(observed, ["user_id", "book_id"]).isEmpty()
