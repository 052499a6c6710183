"""Corpus jobs over the tables of a data folder: one function per job, ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    benchmark_suffixes,
    curriculum_mix,
    jaccard_join,
    language_spans,
    pii_bootstrap,
    quality_forest,
    site_spread_lines,
    toxicity_grammar,
    url_equivalence,
    vector_search,
    warc_archive,
)
from shelfwise.llm.staging import stored
from shelfwise.session import new_work_dir

#: Weights 1, 2 and 3 in turn; heavier sources come later in training.
MIX_SCHEDULES = [curriculum_mix.staged_weight(weight, drift) for weight, drift in ((1, -0.5), (2, 0.0), (3, 0.5))]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")

#: Crawl policy: (verdict, host, path prefix).
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: A document with this score or more counts as toxic.
TOXIC_SCORE = 0.3


def _held_out(doc_id: str) -> Column:
    """The quarter of the documents, by a hash of their id, from which no label is learned; a null id is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(True))


def cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with boilerplate lines removed: doc_id, text, n_lines, n_removed."""
    cleaned = site_spread_lines.remove_boilerplate(_table(spark, data_dir, "documents"))
    return cleaned.select("doc.doc_id", "text", "n_lines", "n_removed")


def curriculum_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words in the training mix and its positions, in training order."""
    mix = curriculum_mix.plan_mix(_table(spark, data_dir, "documents"), MIX_SCHEDULES)
    return curriculum_mix.in_training_order(mix.select("doc_id", "size", "source_size", "target", "taken", "source", "positions"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's overlap with benchmark texts: words hit, items found, and whether it is contaminated."""
    matches = benchmark_suffixes.match_benchmark(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    hits = matches.withColumn("n_hit", benchmark_suffixes.hit_words(F.col("spans")))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        benchmark_suffixes.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "longest_match", "spans")


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity_grammar.ToxicityModel:
    """The toxicity model fitted to the labels of ``data_dir`` outside the held-out quarter."""
    return toxicity_grammar.fit_toxicity(docs, _table(spark, data_dir, "labels").where(~_held_out("doc_id")))


def clause_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and the prediction at the production threshold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity_grammar.score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc.doc_id", _held_out("doc.doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "worst_clause")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of distinct word shingles and the group of near duplicates that it belongs to."""
    return jaccard_join.link_documents(_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule statistics and whether it is kept: it passes the fixed rules and is no anomaly."""
    judged = quality_forest.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").where(~_held_out("doc_id")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("is_anomalous")).alias("kept"), "anomaly", "threshold")


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's main language and the spans of all its languages, learned outside the held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    labelled = language_spans.label_languages(docs, language_spans.learn_languages(docs.where(~_held_out("doc_id"))))
    return labelled.select("doc_id", _held_out("doc_id").alias("held_out"), "lang_pred", "score", "spans")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict under the crawl policy, aliases included."""
    return url_equivalence.judge_pages(_table(spark, data_dir, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and describe each record."""
    pages = _table(spark, data_dir, "pages")
    archives = stored(warc_archive.write_archives(pages, new_work_dir(spark, "warc")), "warc_files")
    records = warc_archive.read_archives(spark, archives)
    kind = pages.schema["page_id"].dataType
    number = lambda name: F.when(F.col(name) != "", F.col(name)).cast(kind)
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "archive", "offset")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts and digest of the fixed formats, and all spans with discovered ones."""
    found = pii_bootstrap.find_personal_data(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, pii_bootstrap.KINDS), F.sha2(pii_bootstrap.span_list(F.col("base")), 256).alias("base_sha256"),
        pii_bootstrap.span_list(F.col("spans")).alias("spans"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings most alike to every fiftieth one, by cosine."""
    return vector_search.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
