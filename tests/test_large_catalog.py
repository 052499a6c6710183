"""Approximate retrieval against exact scores on a catalog much larger than a list; quality counts of an empty log."""

import numpy as np

from shelfwise.operators.approx_topn import approx_top_n
from shelfwise.operators.interactions import quality_report
from shelfwise.sources.tables import INTERACTIONS_SCHEMA


def test_recall_holds_on_a_large_catalog(spark):
    rng = np.random.default_rng(4)
    books, readers = rng.normal(size=(50_000, 5)), rng.normal(size=(12, 5))
    items = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(books)], "book_id int, features array<double>")
    users = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(readers)], "user_id int, features array<double>")
    got = {}
    for row in approx_top_n(users, items).collect():
        got.setdefault(row.user_id, set()).add(row.book_id)
    for user, vector in enumerate(readers):
        exact = set(np.argsort(-(books @ vector))[:500].tolist())
        assert len(got[user]) == 500 and len(got[user] & exact) >= 499


def test_quality_report_of_an_empty_log_counts_zero(spark):
    assert set(quality_report(spark.createDataFrame([], INTERACTIONS_SCHEMA)).first()) == {0}
