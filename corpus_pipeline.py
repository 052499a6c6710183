"""From crawled documents to an ordered training mix, in five stages.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` that works on
all that the stage before it kept.  `run` writes every stage's result to the
session's shared folder and reads it back as the next one's input.  The first four
return the columns of ``documents``; the last adds each document's place in training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import benchmark_suffixes, curriculum_mix, jaccard_join, site_spread_lines, toxicity_grammar
from shelfwise.llm.queries import MIX_SCHEDULES, TOXIC_SCORE, toxicity_model
from shelfwise.llm.staging import stored


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the production threshold."""
    scored = toxicity_grammar.score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scored.where(F.col("score") < TOXIC_SCORE).select("doc.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with lines that many sites share removed from all but one; n_chars follows the text."""
    cleaned = site_spread_lines.remove_boilerplate(docs)
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("doc.n_chars"))}
    return cleaned.select([changed.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark text."""
    return benchmark_suffixes.remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def in_training_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with the words the mix takes of each and its positions, in training order."""
    return curriculum_mix.order_documents(docs, MIX_SCHEDULES)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("mixing", in_training_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
