"""Exact similarity join of documents on word shingles, and the groups it links.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  No linked pair is missed and no pair is taken on trust:

1. Documents with equal sets form one class, which takes part once.
2. Classes that agree in one of a few minimum hashes are compared with the
   smallest class of that hash.  This links most near copies in one comparison
   each, however many there are.
3. Linked sets must share one of the first quarter of their shingles, in any
   fixed order.  Classes meet in tiles of such a shingle and a band of set sizes; tiles
   whose classes are all linked by now need no work.  In the others, a pair meets at
   its first common shingle; what follows it on both sides bounds the overlap from
   above.  So do the pair's bitmap signatures: a bit set on one side only proves a
   shingle that the other side lacks.
4. Pairs that the bound lets through are compared exactly, as sorted arrays.

Shingles that many documents have come last in the order of step 3, so tiles of
common passages stay small.  The order affects speed only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.staging import parted, stored, text_slices, utf8
from shelfwise.llm.word_hashes import SPACED, hash_windows, hash_words, mix

WORDS_PER_SHINGLE = 5
#: Similarity in percent from which documents link.
PERCENT = 75
MINIMA = 8
#: The most frequent shingles, this many at most, come last in the order.
FREQUENT_SHINGLES = 200_000
_SLICE = 16_000_000
#: Bits of the table that screens documents before their texts move (8 MB).
_SCREEN_BITS = 1 << 26
#: Tiles that a class remembers from earlier in the order, to leave out pairs that met there.
_REMEMBERED = 8
#: Members of a group that one task compares with the group's first.
_GROUP_PART = 2_000


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text is one shingle, one without words has none."""
    words, begins = hash_words(texts, SPACED)
    windows = hash_windows(words, size)
    sets = []
    for start, end in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
        sets.append(np.unique(windows[start:end - size + 1]) if end - start >= size else hash_windows(words[start:end], end - start)[:1] if end > start else windows[:0])
    return sets


def _signature(shingles: np.ndarray) -> list[int]:
    width = max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    bits = np.zeros(width, dtype=bool)
    bits[(shingles & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").view("<i8").tolist()


def _minima(shingles: np.ndarray) -> list[int]:
    """The smallest hash under each of several orders."""
    return [int(mix(shingles ^ np.uint64(turn)).min().view(np.int64)) for turn in range(1, MINIMA + 1)]


def _as_long(values: list[np.uint64] | np.ndarray) -> pa.Array:
    return pa.array(np.asarray(values, dtype=np.uint64).view(np.int64), pa.int64())


def _common(sets: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that ``least`` or more of the sets have, and how many have them."""
    held = np.concatenate(sets)
    held.sort()
    reach = max(0, len(held) - least + 1)
    shingles = np.unique(held[:reach][held[:reach] == held[least - 1:]])
    return shingles.view(np.int64), np.searchsorted(held, shingles, "right") - np.searchsorted(held, shingles, "left")


def describe_sets(docs: DataFrame, size: int = WORDS_PER_SHINGLE) -> DataFrame:
    """One row per document: two hashes of its whole set, its minima and signature.

    The first row of each slice of documents also lists the shingles that
    several of them have, with counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=_SLICE):
            sets = [own for piece in text_slices(iter([batch])) for own in shingle_sets(utf8(piece), size)]
            pairs = [{"shingle": int(s), "docs": int(c)} for s, c in zip(*_common(sets, 4), strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_key"), pa.array([len(own) for own in sets], pa.int64()),
                _as_long([mix(own).sum(dtype=np.uint64) for own in sets]), _as_long([mix(~own).sum(dtype=np.uint64) for own in sets]),
                pa.array([_minima(own) if len(own) else [] for own in sets], pa.list_(pa.int64())),
                pa.array([_signature(own) if len(own) else [] for own in sets], pa.list_(pa.int64())),
                pa.array([pairs] + [None] * (len(sets) - 1), pa.list_(pa.struct([("shingle", pa.int64()), ("docs", pa.int64())]))),
            ], ["doc_id", "text_key", "n_shingles", "set_a", "set_b", "minima", "signature", "common"])

    return docs.mapInArrow(run, "doc_id long, text_key long, n_shingles long, set_a long, set_b long, minima array<long>, "
                                "signature array<long>, common array<struct<shingle: long, docs: long>>")


def _prefixes(docs: DataFrame, frequent: np.ndarray, size: int, percent: int) -> DataFrame:
    """(shingle, set_a, rest): the shingles of which linked sets must share one, once per task for equal sets.

    ``rest`` counts the set's shingles from this one to the end of the order.
    """
    held = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = held.value, set()
        for batch in text_slices(batches):
            keys, owners, rests = [], [], []
            for own in shingle_sets(utf8(batch), size):
                name = mix(own).sum(dtype=np.uint64)
                if not len(own) or name in seen:
                    continue
                seen.add(name)
                if len(last):
                    is_last = last[np.minimum(np.searchsorted(last, own), len(last) - 1)] == own
                    own = np.concatenate([own[~is_last], own[is_last]])
                keys.append(own[:len(own) - -(-percent * len(own) // 100) + 1])
                owners.append(np.full(len(keys[-1]), name, dtype=np.uint64))
                rests.append(len(own) - np.arange(len(keys[-1]), dtype=np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [_as_long(np.concatenate(keys)), _as_long(np.concatenate(owners)), pa.array(np.concatenate(rests))], ["shingle", "set_a", "rest"])

    return docs.select("text").mapInArrow(run, "shingle long, set_a long, rest long")


def _first_meeting(percent: int) -> Column:
    """Whether sides a and b of a tile may link and meet here first.

    Both remember a few earlier tiles; a common one means that they met before.
    Pairs with more tiles between can meet again, but none is left out everywhere.
    """
    overlap = F.least("a.rest", "b.rest")
    met_before = F.coalesce(F.arrays_overlap("a.earlier", "b.earlier"), F.lit(False))
    return (100 * overlap >= percent * (F.col("a.size") + F.col("b.size") - overlap)) & ~met_before


def _may_link(percent: int) -> Column:
    """Whether sizes and signatures of sides a and b leave room for the needed overlap."""
    def missing(one: str, other: str) -> Column:
        return F.aggregate(F.zip_with(one, other, lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y)))), F.lit(0), lambda total, bits: total + F.coalesce(bits, F.lit(0)))

    def folded(name: str) -> Column:
        half = (F.size(name) / 2).cast("int")
        return F.zip_with(F.slice(name, 1, half), F.slice(name, half + 1, half), lambda x, y: x.bitwiseOR(y))

    def only_in(one: str, other: str) -> Column:
        wide = F.size(other) == 2 * F.size(one)
        return F.when(F.size(one) == F.size(other), missing(one, other)).when(wide, missing(one, folded(other))).otherwise(0)

    overlap = F.least(F.col("a.size") - only_in("a.signature", "b.signature"), F.col("b.size") - only_in("b.signature", "a.signature"))
    fits = 100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size")
    return fits & (100 * overlap >= percent * (F.col("a.size") + F.col("b.size") - overlap))


def _bounded(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` that sizes and signatures leave open."""
    side = classes.select("node", F.col("n_shingles").alias("size"), "signature")
    joined = pairs.select(F.col("a").alias("one"), F.col("b").alias("other")).join(side.alias("a"), F.col("one") == F.col("a.node"))
    return joined.join(side.alias("b"), F.col("other") == F.col("b.node")).where(_may_link(percent)).select(F.col("one").alias("a"), F.col("other").alias("b"))


def _screened(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``docs`` without most rows whose id is not in ``nodes`` (node): only texts that are needed get shuffled.

    Ids set bits in a table of fixed size.  With very many ids it lets more rows
    through; it never drops one that is needed.
    """
    slot = lambda name: F.pmod(F.xxhash64(name), F.lit(_SCREEN_BITS))
    words = (nodes.select(F.floor(slot("node") / 64).cast("int").alias("word"), F.expr("shiftleft(1L, cast(pmod(xxhash64(node), 64L) as int))").alias("bits"))
             .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas())
    table = np.zeros(_SCREEN_BITS // 64, dtype=np.int64)
    table[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    held = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("slot").to_numpy(zero_copy_only=False).astype(np.int64)
            is_set = (held.value[slots >> 6] >> (slots & 63)) & 1
            yield batch.filter(pa.array(is_set == 1)).drop_columns(["slot"])

    return docs.where("doc_id is not null").withColumn("slot", slot("doc_id")).mapInArrow(run, docs.schema)


def verified_links(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose sets reach the similarity, compared exactly.

    The pairs of one ``a`` form a group, cut into parts when it is large; every part
    gets the text of ``a`` first and compares the others with it as they come.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / _GROUP_PART).alias("parts"))
    dealt = pairs.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"), F.col("b").alias("node"), F.lit(1).alias("place"))
    firsts = dealt.select("a", "part", F.col("a").alias("node"), F.lit(0).alias("place")).distinct()
    wanted = dealt.unionByName(firsts).join(classes.select("node", "text_key"), "node")
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node")))
    texts = _screened(docs, nodes).withColumnRenamed("doc_id", "node")
    rows = wanted.join(texts, ["node", "text_key"]).repartition("a", "part").sortWithinPartitions("a", "part", "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, first = None, np.zeros(0, dtype=np.uint64)
        for batch in text_slices(batches):
            a, b = [], []
            places = zip(*(batch.column(name).to_pylist() for name in ("a", "part", "node", "place")), strict=True)
            for (of, part, node, place), own in zip(places, shingle_sets(utf8(batch), size), strict=True):
                if place == 0:
                    group, first = (of, part), own
                elif group == (of, part):
                    both = len(np.intersect1d(first, own, assume_unique=True))
                    if 100 * both >= percent * (len(first) + len(own) - both):
                        a.append(of)
                        b.append(node)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return rows.select("a", "part", "node", "place", "text").mapInArrow(run, "a long, b long")


def link_documents(docs: DataFrame, size: int = WORDS_PER_SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id), one row per row of ``docs``.

    ``component_id`` is the smallest id that links reach, the document's own
    included.  Null and empty texts have no shingles and link with nothing.  Rows
    that share an id count as one document.  Rows without an id never
    link others; they get the component of documents with the same set, or null.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    sets = stored(describe_sets(docs, size), "shingle_sets")
    named = sets.where("n_shingles > 0 and doc_id is not null")
    first = named.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    details = named.select("doc_id", "text_key", "set_a", "set_b", "n_shingles", "minima", "signature")
    classes = stored(
        first.select("set_a", "set_b", F.col("first.doc_id").alias("doc_id"), F.col("first.text_key").alias("text_key"))
        .join(details, ["set_a", "set_b", "doc_id", "text_key"]).withColumnRenamed("doc_id", "node"), "shingle_classes")

    minima = classes.select("node", F.posexplode("minima").alias("turn", "value"))
    leaders = minima.groupBy("turn", "value").agg(F.min("node").alias("a"), F.max("node").alias("other")).where("a < other").drop("other")
    near = minima.join(leaders, ["turn", "value"]).where("a < node").select("a", F.col("node").alias("b")).distinct()
    near = _bounded(near, classes, percent)
    links = stored(verified_links(stored(near, "near_pairs"), classes, docs, size, percent), "near_links")
    linked = stored(connected_components(links), "near_components").withColumnRenamed("node", "of_node")

    frequent = (sets.where("common is not null").select(F.explode("common").alias("held")).groupBy("held.shingle").agg(F.sum("held.docs").alias("docs"))
                .orderBy(F.desc("docs"), "shingle").limit(FREQUENT_SHINGLES).collect())
    frequent_sorted = np.sort(np.array([row.shingle for row in frequent], dtype=np.int64).view(np.uint64))
    tile = Window.partitionBy("shingle")
    shared = (
        _prefixes(docs, frequent_sorted, size, percent)
        .select("shingle", "set_a", "rest", F.min("set_a").over(tile).alias("low"), F.max("set_a").over(tile).alias("high"))
        .where("low < high").select("shingle", "set_a", "rest").distinct()
    )
    located = classes.join(linked, F.col("node") == F.col("of_node"), "left").select(
        "set_a", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    # A tile holds one band of sizes; sets small enough to link with the next band visit it too.
    band = F.floor(F.log("n_shingles") / float(np.log(100 / percent))).cast("int")
    before = Window.partitionBy("set_a").orderBy(F.desc("rest")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.array_compact(F.array([F.nth_value("shingle", place).over(before) for place in range(1, _REMEMBERED + 1)]))
    placed = shared.withColumn("earlier", earlier).join(located, "set_a").select(
        "shingle", "node", "component", F.col("n_shingles").alias("size"), "rest", "earlier", band.alias("own_band"), F.explode(F.array(band, band + 1)).alias("band"))
    tile = Window.partitionBy("shingle", "band")
    open_tiles = stored(
        placed.select("*", F.min("component").over(tile).alias("low"), F.max("component").over(tile).alias("high"), F.max("own_band").over(tile).alias("top"))
        .where("low < high and top = band").select("shingle", "band", "node", "component", "size", "rest", "earlier", (F.col("own_band") == F.col("band")).alias("at_home")), "open_tiles")
    meet = (
        (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.band") == F.col("b.band")) & (F.col("a.at_home") | F.col("b.at_home"))
        & (F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component")) & _first_meeting(percent))
    met = open_tiles.alias("a").join(open_tiles.alias("b"), meet).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    more = verified_links(stored(_bounded(met, classes, percent), "tile_pairs"), classes, docs, size, percent)
    found = stored(connected_components(links.unionByName(more)), "jaccard_components")
    groups = classes.join(found, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    return sets.join(groups.distinct(), ["set_a", "set_b"], "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = WORDS_PER_SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs``, all columns kept, with one document of each linked group: that with the smallest id.

    Rows without an id go when a document with an id has the same shingles.  Of rows that
    repeat an id and text, or a text without an id, one stays: the first as JSON.  Different
    texts under one id all stay, as do rows without words.
    """
    groups = link_documents(docs, size, percent)
    is_gone = F.col("component_id").isNotNull() & ~F.col("component_id").eqNullSafe(F.col("doc_id"))
    marked = stored(
        groups.groupBy(F.col("doc_id").alias("marked_id"), F.col("text_key").alias("marked_key"))
        .agg(F.max(is_gone).alias("is_gone"), ((F.count("*") > 1) & (F.max("n_shingles") > 0)).alias("is_repeated")).where("is_gone or is_repeated"), "marked_documents")
    whole, others = parted(docs.select(F.struct("*").alias("doc")), F.col("doc.doc_id"), marked.select("marked_id"))
    is_marked = F.col("doc.doc_id").eqNullSafe(F.col("marked_id")) & (F.xxhash64("doc.text") == F.col("marked_key"))
    repeated = whole.join(marked.where("not is_gone"), is_marked).groupBy("marked_id", "marked_key").agg(F.min_by("doc", F.to_json("doc")).alias("doc"))
    return whole.join(marked, is_marked, "left_anti").unionByName(repeated.select("doc")).unionByName(others).select("doc.*")
