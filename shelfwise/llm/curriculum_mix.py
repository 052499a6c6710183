"""Mix sources to target weights that change during training.

Each source has a schedule: its weight in each phase of training.  The integral
of a schedule is the source's share of all words; the running integral says how
many of its words are due by any point in training.  Laying a source's
documents on its word axis in a random but repeatable order, and inverting that
running demand at each document, gives the document's position in training.
Sorting by position then yields the training order, in which every stretch has
the mix that the schedules ask for.

A source that must supply more words than it has is read again, up to
``max_repeats`` times; what it still lacks is shared among the others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import stored, text_slices, utf8

#: (share of training that a phase lasts, weight during it) for one source.
Schedule = Sequence[tuple[float, float]]

MAX_REPEATS = 3
#: Documents of a source are dealt into so many ranges of their order, each summed by itself.
ORDER_RANGES = 4096


def staged_weight(weight: float, drift: float) -> list[tuple[float, float]]:
    """A schedule of four equal phases with mean ``weight`` that rises (drift > 0) or falls over training."""
    return [(0.25, weight * (1 + drift * tilt)) for tilt in (-0.75, -0.25, 0.25, 0.75)]


def word_counts(docs: DataFrame, source_column: str = "source") -> DataFrame:
    """(doc_id, text_key, source, size): words between ASCII white space; null text has none."""
    narrow = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col(source_column).cast("string").alias("source"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes = pa.array([len(text.split()) for text in utf8(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sizes], ["doc_id", "text_key", "source", "size"])

    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(count, f"doc_id {kind}, text_key long, source string, size long")


def share_targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Split the total of ``sizes`` by weight; what exceeds ``max_repeats`` times a size is reshared among the rest."""
    targets, left, open_sources = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_sources:
        unit = left / (sum(weights[i] for i in open_sources) or 1)
        full = {i for i in open_sources if unit * weights[i] > max_repeats * sizes[i]}
        for i in full or open_sources:
            targets[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
            left -= targets[i]
        open_sources -= full or open_sources
    return targets


def _position(words: Column, knots: Column) -> Column:
    """Invert a source's running demand: the point in training at which ``words`` of its words are due."""
    knot = F.element_at(F.filter(knots, lambda k: (k["from_words"] <= words)), -1)
    inside = F.when(knot["words"] > 0, (words - knot["from_words"]) / knot["words"]).otherwise(0.0)
    return knot["from_time"] + knot["time"] * F.least(inside, F.lit(1.0))


def plan_mix(docs: DataFrame, schedules: Sequence[Schedule], source_column: str = "source", max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(doc_id, text_key, source, size, source_size, target, taken, positions), one row per input row.

    Sources in code point order, null last, take the schedules in turn.
    ``positions`` has the point in training (0 to 1) of each reading of the
    document, so a document that is not taken has none; one document per source
    may be cut short where the target ends.  The order inside a source comes
    from a hash of id and text, so reruns agree; equal rows tie harmlessly,
    since either gets the other's place.  An empty table gives no rows.
    """
    counts = stored(word_counts(docs, source_column), "mix_sizes")
    # One row per source: small next to the documents, and needed whole to share out the excess.
    totals = sorted(counts.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                    key=lambda row: (row.source is None, (row.source or "").encode("utf-8")))
    turns = [schedules[i % len(schedules)] for i in range(len(totals))]
    targets = share_targets([row.size for row in totals], [sum(time * weight for time, weight in turn) for turn in turns], max_repeats)
    plans = []
    for row, turn, target in zip(totals, turns, targets, strict=True):
        length, area = sum(time for time, _ in turn), sum(time * weight for time, weight in turn) or 1.0
        knots, from_time, from_words = [], 0.0, 0.0
        for time, weight in turn:
            words = target * time * weight / area
            knots.append((from_words, words, from_time / length, time / length))
            from_time, from_words = from_time + time, from_words + words
        plans.append((row.source, row.size, target, knots))
    plan = counts.sparkSession.createDataFrame(
        plans, "source string, source_size long, target double, "
               "knots array<struct<from_words: double, words: double, from_time: double, time: double>>")

    place = F.xxhash64("doc_id", "text_key", F.lit("mix"))
    ordered = counts.withColumn("place", place).withColumn("span", F.pmod("place", F.lit(ORDER_RANGES)))
    spans = ordered.groupBy("source", "span").agg(F.sum("size").alias("span_size"))
    before = F.coalesce(F.sum("span_size").over(Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = spans.select(F.col("source").alias("of_source"), F.col("span").alias("of_span"), before.alias("span_from"))
    inside = Window.partitionBy("source", "span").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    laid = (
        ordered.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
        .join(spans, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("span") == F.col("of_span")))
        .join(plan.withColumnRenamed("source", "plan_source"), F.col("source").eqNullSafe(F.col("plan_source")))
        .withColumn("offset", F.col("span_from") + F.col("inside"))
    )
    readings = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda turn: F.struct(
        (F.col("offset") + turn * F.col("source_size")).alias("from_words"),
        F.greatest(F.lit(0), F.least("size", F.floor("target") - F.col("offset") - turn * F.col("source_size"))).alias("taken")))
    return (
        laid.withColumn("readings", F.filter(readings, lambda reading: reading["taken"] > 0))
        .select(
            "doc_id", "text_key", "source", "size", "source_size", "target",
            F.aggregate("readings", F.lit(0).cast("long"), lambda total, reading: total + reading["taken"]).alias("taken"),
            F.transform("readings", lambda reading: _position(reading["from_words"].cast("double"), F.col("knots"))).alias("positions"))
    )


def in_training_order(mix: DataFrame) -> DataFrame:
    """Range-sort by the first position; documents that are not taken follow in a hashed order, evenly spread."""
    first = F.coalesce(F.try_element_at("positions", F.lit(1)), F.lit(2.0))
    return mix.orderBy(first, F.xxhash64("doc_id"))


def order_documents(docs: DataFrame, schedules: Sequence[Schedule], source_column: str = "source", max_repeats: int = MAX_REPEATS) -> DataFrame:
    """All rows and columns of ``docs`` with size, source_size, target, taken and positions added, in training order.

    An input column of one of these names gives way to the new one.  Rows that
    repeat an id, text and source all get the places planned for one of them.
    """
    mix = plan_mix(docs, schedules, source_column, max_repeats)
    added = ["size", "source_size", "target", "taken", "positions"]
    keys = ["mix_id", "mix_key", "mix_source"]
    places = mix.withColumnsRenamed({"doc_id": keys[0], "text_key": keys[1], "source": keys[2]}).dropDuplicates(keys)
    whole = docs.select(F.struct(*[name for name in docs.columns if name not in added]).alias("doc"), F.col(source_column).cast("string").alias("site"))
    joined = whole.join(
        places, F.col("doc.doc_id").eqNullSafe(F.col("mix_id")) & (F.xxhash64("doc.text") == F.col("mix_key")) & F.col("site").eqNullSafe(F.col("mix_source")))
    return in_training_order(joined.select("doc.*", *added))
