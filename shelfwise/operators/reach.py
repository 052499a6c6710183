"""What an evaluation can show at all: who can be evaluated, and which relevant books a model could recommend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ratings import is_valid_rating
from shelfwise.operators.splitting import TEST_OBSERVED, VALIDATION_OBSERVED

LIST_SIZE = 100


def _observed(split_rows: DataFrame) -> DataFrame:
    """Observed rows, with ``split`` validation or test."""
    rows = split_rows.where(F.col("split").isin(VALIDATION_OBSERVED, TEST_OBSERVED))
    return rows.withColumn("split", F.regexp_replace("split", "_observed$", ""))


def _both_splits(table: DataFrame, counts: list[str]) -> DataFrame:
    frame = table.sparkSession.createDataFrame([("validation",), ("test",)], "split string")
    return frame.join(table, "split", "left").select("split", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts])


def cohort_report(split_rows: DataFrame, cohorts: DataFrame, relevant: DataFrame) -> DataFrame:
    """Per evaluation split: readers observed, in the pool, in the cohort, and with something to find.

    ``cohorts``: ``split, user_id``; ``relevant``: ``split, user_id, book_id``.  All
    four facts are reduced to one row per reader and counted once; both splits always appear.
    """
    fact = lambda table, name: table.select("split", F.col("user_id").cast("int").alias("user_id"), F.lit(name).alias("fact"))
    observed = _observed(split_rows).where("user_id IS NOT NULL").select("split", "user_id", "book_id", "rating")
    pool = observed.where(F.col("book_id").isNotNull() & is_valid_rating(F.col("rating")))
    facts = fact(observed, "observed").unionByName(fact(pool, "pool")).unionByName(fact(cohorts, "cohort")).unionByName(fact(relevant, "relevant"))
    has = lambda name: F.max(F.col("fact") == name).alias(name)
    readers = facts.groupBy("split", "user_id").agg(*map(has, ("observed", "pool", "cohort", "relevant")))
    counts = readers.groupBy("split").agg(
        F.count_if("observed").alias("observed_users"), F.count_if("pool").alias("pool_users"),
        F.count_if("cohort").alias("cohort_users"), F.count_if(F.col("cohort") & F.col("relevant")).alias("evaluable_users"))
    return _both_splits(counts, ["observed_users", "pool_users", "cohort_users", "evaluable_users"])


def recall_ceiling(split_rows: DataFrame, relevant: DataFrame, known_readers: DataFrame, known_books: DataFrame, models: list[str], k: int = LIST_SIZE) -> DataFrame:
    """The recall that each model would reach if it ranked every reachable relevant book first.

    ``relevant``: ``split, user_id, book_id`` of the readers to evaluate; ``known_readers``: ``model,
    split, user_id``; ``known_books``: ``model, split, book_id``.  A pair is reachable when the reader
    has no observed row for the book and the model knows both.  One row per model and split.
    """
    seen = _observed(split_rows).select("split", F.col("user_id").cast("int").alias("user_id"), F.col("book_id").cast("int").alias("book_id")).distinct()
    pairs = relevant.join(seen.withColumn("seen", F.lit(True)), ["split", "user_id", "book_id"], "left")
    per_model = pairs.withColumn("model", F.explode(F.array(*map(F.lit, models))))
    flagged = per_model.join(known_readers.distinct().withColumn("reader", F.lit(True)), ["model", "split", "user_id"], "left").join(
        known_books.distinct().withColumn("book", F.lit(True)), ["model", "split", "book_id"], "left")
    reachable = F.col("seen").isNull() & F.col("reader").isNotNull() & F.col("book").isNotNull()
    per_reader = flagged.groupBy("model", "split", "user_id").agg(F.count("*").alias("relevant"), F.count_if(reachable).alias("reachable"))
    counts = per_reader.groupBy("model", "split").agg(
        F.count("*").alias("readers"), F.sum("relevant").alias("relevant_pairs"), F.sum("reachable").alias("reachable_pairs"),
        F.avg(F.least(F.lit(k), "reachable") / F.col("relevant")).alias("recall_ceiling"))
    frame = relevant.sparkSession.createDataFrame([(model, split) for model in models for split in ("validation", "test")], "model string, split string")
    return frame.join(counts, ["model", "split"], "left").select(
        "model", "split", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("readers", "relevant_pairs", "reachable_pairs")],
        F.coalesce("recall_ceiling", F.lit(0.0)).alias("recall_ceiling"))
