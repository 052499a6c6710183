"""Find and remove documents that contain benchmark text, with suffix arrays over the training documents.

Every task turns its share of the documents into shards: the words of some
documents in one sequence, with a suffix array that lists all positions in the
order of the words that follow.  All suffixes of the benchmark texts are looked
up in it by binary search.  Equal neighbours in the order are adjacent, so one
search finds every place where the text occurs.

Only positions whose first words start some benchmark suffix enter a shard's
array: the search could not reach any other.  Suffixes are ordered by their
first ``window`` words, the shortest match that counts; longer matches appear as
windows that continue each other in both texts, and their full length is the
longest match that is reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import parted, stored, text_slices, utf8
from shelfwise.llm.word_hashes import ALPHANUMERIC, hash_windows, hash_words

#: Consecutive words that must agree; a shorter benchmark text counts as a whole.
WINDOW = 13
#: Words of benchmark text that one broadcast holds (8 bytes each); a larger benchmark takes several passes.
BLOCK_WORDS = 4_000_000
#: Words that a shard's positions are screened by before sorting.
_SCREEN = 4


@dataclass
class TestSuffixes:
    """The benchmark side of the search: distinct windows in order, and the items that each one occurs in."""

    vocabulary: np.ndarray  # sorted word hashes
    windows: np.ndarray  # distinct windows as fixed-length strings of word numbers
    lengths: np.ndarray  # words of each window
    item_from: np.ndarray  # window i occurs in items[item_from[i]:item_from[i + 1]]
    items: np.ndarray
    places: np.ndarray  # where in the benchmark each of these occurrences starts
    names: list[str]
    screen_words: int
    screens: np.ndarray


def _number(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Positions of words in the sorted vocabulary, from 1; 0 for words outside it."""
    if not len(vocabulary):
        return np.zeros(len(words), dtype=np.uint32)
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words, at + 1, 0).astype(np.uint32)


def _rows(numbers: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """The ``window`` word numbers from each start as strings that sort like the words they stand for."""
    padded = np.concatenate([numbers, np.zeros(window, dtype=np.uint32)]).astype(">u4")
    return np.ascontiguousarray(padded[starts[:, None] + np.arange(window)]).view(f"S{4 * window}").ravel()


def prepare_suffixes(items: list[tuple[str, bytes]], window: int = WINDOW) -> TestSuffixes | None:
    """Windows of (name, text) items; None when no item has a word."""
    words, begins = hash_words([text for _, text in items], ALPHANUMERIC)
    if not len(words):
        return None
    vocabulary = np.unique(words)
    numbers = _number(words, vocabulary)
    rows, lengths, owners, places, counts = [], [], [], [], np.diff(begins)
    for item in np.flatnonzero(counts):
        own = numbers[begins[item]:begins[item + 1]]
        starts = np.arange(max(1, len(own) - window + 1))
        rows.append(_rows(own, starts, window))
        lengths.append(np.full(len(starts), min(window, len(own))))
        owners.append(np.full(len(starts), item))
        places.append(begins[item] + item + starts)  # a gap between items, so that no match runs on into the next
    row, length, owner = np.concatenate(rows), np.concatenate(lengths), np.concatenate(owners)
    windows, first, which = np.unique(row, return_index=True, return_inverse=True)
    order = np.argsort(which, kind="stable")
    screen_words = int(min(_SCREEN, counts[counts > 0].min()))
    return TestSuffixes(
        vocabulary, windows, length[first], np.searchsorted(which[order], np.arange(len(windows) + 1)), owner[order], np.concatenate(places)[order],
        [name for name, _ in items], screen_words, np.unique(hash_windows(words, screen_words)))


def search_shard(texts: list[bytes], suffixes: TestSuffixes, window: int = WINDOW) -> list[tuple[int, int, list[tuple[int, int]], list[str]]]:
    """For each text: words, longest match in words, spans of matched words [from, to), names of matched items."""
    words, begins = hash_words(texts, ALPHANUMERIC)
    results = [(int(count), 0, [], []) for count in np.diff(begins)]
    screened = np.flatnonzero(np.isin(hash_windows(words, suffixes.screen_words), suffixes.screens))
    if not len(screened):
        return results
    # A zero after each text keeps a match from running into the next one.
    gaps = np.repeat(np.arange(len(texts)), np.diff(begins))
    numbers = np.zeros(len(words) + len(texts), dtype=np.uint32)
    numbers[np.arange(len(words)) + gaps] = _number(words, suffixes.vocabulary)
    starts = screened + gaps[screened]
    keys = _rows(numbers, starts, window)
    order = np.argsort(keys, kind="stable")
    suffix_array, keys = starts[order], keys[order]
    low = np.searchsorted(keys, suffixes.windows, "left")
    high = np.searchsorted(keys, suffixes.windows, "right")
    for short in np.flatnonzero(suffixes.lengths < window):
        prefix = suffixes.windows[short].ljust(4 * window, b"\0")[:4 * int(suffixes.lengths[short])]
        high[short] = np.searchsorted(keys, np.bytes_(prefix.ljust(4 * window, b"\xff")), "right")
    found = np.flatnonzero(high > low)
    if not len(found):
        return results
    sizes = (high - low)[found]
    which = np.repeat(found, sizes)
    place = suffix_array[np.repeat(low[found], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)]
    text_from = begins[:-1] + np.arange(len(texts))
    text = np.searchsorted(text_from, place, "right") - 1
    for group in np.split(np.argsort(text, kind="stable"), np.flatnonzero(np.diff(np.sort(text))) + 1):
        at = int(text[group[0]])
        own_place, own_which = place[group] - text_from[at], which[group]
        spans: list[tuple[int, int]] = []
        for start, end in sorted(set(zip(own_place.tolist(), (own_place + suffixes.lengths[own_which]).tolist(), strict=True))):
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
            else:
                spans.append((start, end))
        named = {suffixes.names[i] for w in set(own_which.tolist()) for i in suffixes.items[suffixes.item_from[w]:suffixes.item_from[w + 1]]}
        results[at] = (results[at][0], _longest_run(own_place, own_which, suffixes), spans, sorted(named))
    return results


def _longest_run(places: np.ndarray, which: np.ndarray, suffixes: TestSuffixes) -> int:
    """Words of the longest stretch of windows that continue each other in the text and in one item."""
    by_place: dict[int, set[int]] = {}
    for place, window in zip(places.tolist(), which.tolist(), strict=True):
        by_place.setdefault(place, set()).add(window)
    longest, runs = 0, {}
    for place in sorted(by_place):
        before = runs.get(place - 1, {})
        here = {}
        for window in by_place[place]:
            for at in suffixes.places[suffixes.item_from[window]:suffixes.item_from[window + 1]].tolist():
                here[at] = before[at - 1] + 1 if at - 1 in before else int(suffixes.lengths[window])
        runs = {place: here}
        longest = max(longest, *here.values())
    return longest


_MATCHES = "n_words long, longest_match long, spans array<struct<start: long, stop: long>>, items array<string>"


def match_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(doc_id, text_key, n_words, longest_match, spans, items), one row per document row.

    ``spans`` are the words [start, stop) inside verbatim matches; ``items`` the
    matching item ids as sorted strings.  Null and empty texts have no words and
    no matches; benchmark rows without text or id never match.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // (4 * block_words)))  # a word takes four bytes or more on average
    narrow = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    schema = f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, text_key long, {_MATCHES}"

    def search(held):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                texts, suffixes = utf8(batch), held.value
                rows = search_shard(texts, suffixes, window) if suffixes else [
                    (int(n), 0, [], []) for n in np.diff(hash_words(texts, ALPHANUMERIC)[1])]
                columns = list(zip(*rows, strict=True)) or [[], [], [], []]
                spans = [[{"start": start, "stop": stop} for start, stop in own] for own in columns[2]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text_key"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(columns[3], pa.list_(pa.string()))],
                    ["doc_id", "text_key", "n_words", "longest_match", "spans", "items"])
        return run

    parts = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        held = docs.sparkSession.sparkContext.broadcast(prepare_suffixes([(row.item, row.text.encode("utf-8")) for row in own], window))
        parts.append(narrow.mapInArrow(search(held), schema))
    if blocks == 1:
        return parts[0]
    # Every pass has each row once, so a group's count tells how often the row repeats.
    merged = reduce(DataFrame.unionByName, parts).groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"), F.max("longest_match").alias("longest_match"),
        F.flatten(F.collect_set("spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        (F.count("*") / blocks).cast("long").alias("copies"))
    return merged.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copy", "copies")


def hit_words(spans: Column) -> Column:
    """Words inside at least one span; spans of several passes may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(
        F.array_sort(spans), start,
        lambda held, span: F.struct(
            (held["hit"] + F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], held["upto"]))).alias("hit"),
            F.greatest(held["upto"], span["stop"]).alias("upto")),
        lambda held: held["hit"])


def is_contaminated(n_hit: Column, n_words: Column, percent: int = 5) -> Column:
    """True when at least ``percent`` of the words lie in verbatim matches."""
    return (n_hit > 0) & (100 * n_hit >= percent * n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text is not contaminated."""
    n_hit = hit_words(F.col("spans"))
    found = stored(
        match_benchmark(docs, benchmark).where(is_contaminated(n_hit, F.col("n_words")))
        .select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).distinct(), "contaminated_documents")
    suspects, others = parted(docs.select(F.struct("*").alias("doc")), F.col("doc.doc_id"), found.select("found_id"))
    is_found = F.col("doc.doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("doc.text") == F.col("found_key"))
    return suspects.join(found, is_found, "left_anti").unionByName(others).select("doc.*")
