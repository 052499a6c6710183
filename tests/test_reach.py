"""Evaluation reach on small cases worked by hand."""

from shelfwise.operators.reach import cohort_report, recall_ceiling

ROWS = "split string, user_id long, book_id long, rating float"
PAIRS = "split string, user_id int, book_id int"


def test_every_reason_for_an_unreachable_book(spark):
    relevant = [("validation", 1, book) for book in (10, 11, 12, 13)] + [("validation", 2, 10), ("test", 3, 10)]
    rows = spark.createDataFrame([("validation_observed", 1, 11, None), ("test_observed", 1, 10, 5.0), ("train", 1, 10, 5.0)], ROWS)
    readers = spark.createDataFrame([("m", "validation", 1), ("m", "validation", 1), ("m", "test", 3)], "model string, split string, user_id int")
    books = spark.createDataFrame([("m", "validation", b) for b in (10, 11, 12)] + [("m", "test", 99)], "model string, split string, book_id int")
    got = recall_ceiling(rows, spark.createDataFrame(relevant, PAIRS), readers, books, ["m", "unfitted"], k=1).collect()
    # Reader 1 has seen book 11 and nobody knows book 13; one of the two books left fits in a list of one.  Reader 2 is unknown.
    assert {tuple(row) for row in got} == {
        ("m", "validation", 2, 5, 2, 0.125), ("m", "test", 1, 1, 0, 0.0), ("unfitted", "validation", 2, 5, 0, 0.0), ("unfitted", "test", 1, 1, 0, 0.0)}


def test_both_splits_appear_without_any_rows(spark):
    empty = spark.createDataFrame([], PAIRS)
    report = cohort_report(spark.createDataFrame([], ROWS), empty, empty).collect()
    assert {tuple(row) for row in report} == {("validation", 0, 0, 0, 0), ("test", 0, 0, 0, 0)}


def test_cohort_counts_narrow_down(spark):
    rows = [("test_observed", 1, 5, 3.0), ("test_observed", 1, 5, 3.0), ("test_observed", 2, 5, 0.0), ("test_observed", 3, 5, 4.0), ("test_observed", 4, 5, 4.0), ("train", 9, 5, 4.0)]
    cohort = spark.createDataFrame([("test", 1), ("test", 3)], "split string, user_id int")
    relevant = spark.createDataFrame([("test", 3, 8), ("test", 3, 9), ("test", 4, 8)], PAIRS)
    report = {row.split: tuple(row)[1:] for row in cohort_report(spark.createDataFrame(rows, ROWS), cohort, relevant).collect()}
    assert report == {"validation": (0, 0, 0, 0), "test": (4, 3, 2, 1)}
