"""Find low-quality documents as anomalies: an isolation forest over rule statistics of their text.

Rule statistics (symbols, repeated lines and words, capitals, word length) are
counted for every document.  The forest splits a sample of good documents at
random; a document that few splits set apart from the rest has a short path and
is anomalous.  The path length at which documents are rejected is calibrated on
all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import stored, text_slices
from shelfwise.llm.word_hashes import SPACED_EXACT, hash_windows, hash_words

#: Trees, and documents per tree; their product bounds the sample that the forest is built from.
TREES, TREE_SIZE = 100, 256
#: Share of the documents labelled good that the threshold may reject.
GOOD_LOST = 0.005
_SPACE = " \t\n\x0b\x0c\r"
_CAPITALS, _DIGITS, _STOPS = bytes(range(65, 91)), b"0123456789", b".,;:!?"
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_stops")
_GRID = 1_000


def _measure(text: str, words: np.ndarray) -> tuple[int, ...]:
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    _, which, counts = np.unique(hash_windows(words, 3), return_inverse=True, return_counts=True)
    covered = np.zeros(len(words) + 1, dtype=bool)
    repeated = np.flatnonzero(counts[which] > 1) if len(which) else which
    for offset in range(3):
        covered[repeated + offset] = True
    raw = text.encode("utf-8", "surrogatepass")
    count = lambda characters: len(raw) - len(raw.translate(None, characters))
    return (len(words), len(text) - sum(map(text.count, _SPACE)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)),
            int(covered.sum()), len(lines), count(_CAPITALS), count(_DIGITS), count(_STOPS))


def rule_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, then one long per statistic), one row per row; null and empty texts count nothing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            words, begins = hash_words([text.encode("utf-8", "surrogatepass") for text in texts], SPACED_EXACT)
            rows = np.array([_measure(text, words[begins[i]:begins[i + 1]]) for i, text in enumerate(texts)], dtype=np.int64).reshape(-1, len(_STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows.T)], ["doc_id", *_STATISTICS])

    narrow = docs.select("doc_id", "text")
    return narrow.mapInArrow(run, ", ".join([f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}", *(f"{name} long" for name in _STATISTICS)]))


def _ratios(rows: dict[str, np.ndarray]) -> np.ndarray:
    """Shares between 0 and 1; the root spreads out small ones."""
    words, chars, lines = (np.maximum(rows[name], 1) for name in ("n_words", "word_chars", "n_lines"))
    return np.sqrt(np.clip(np.column_stack([
        rows["n_words"] / chars, rows["n_symbols"] / chars, rows["n_dup_lines"] / lines, rows["n_repeat_words"] / words,
        rows["n_capitals"] / chars, rows["n_digits"] / chars, rows["n_stops"] / chars]), 0, 1))


def _mean_path(size: float) -> float:
    """The mean depth of an unsuccessful search among ``size`` points."""
    return 2 * (np.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size if size > 2 else float(size > 1)


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays: inner nodes have a feature and cut, leaves (feature -1) a path length; children stand at 2i+1 and 2i+2."""

    features: np.ndarray
    cuts: np.ndarray
    paths: np.ndarray
    usual: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """2 ** (-mean path / usual path): near 1 for anomalies, below 0.5 for ordinary rows."""
        total, index = np.zeros(len(rows)), np.arange(len(rows))
        for features, cuts, paths in zip(self.features, self.cuts, self.paths, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while (inner := features[node] >= 0).any():
                right = rows[index, np.maximum(features[node], 0)] >= cuts[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += paths[node]
        return 2.0 ** (-total / len(self.features) / max(self.usual, 1e-9))


def grow_forest(rows: np.ndarray, trees: int = TREES, tree_size: int = TREE_SIZE, seed: int = 17) -> IsolationForest:
    """Halve the space of all possible rows at random until at most one row of a random subset is left, or the depth limit.

    Cuts fall anywhere in a node's space, not only between its rows.  So space that
    holds no good documents is set apart early, and a row that lands there has a short path.
    """
    rng = np.random.default_rng(seed)
    size, width = min(tree_size, len(rows)), rows.shape[1]
    limit = int(np.ceil(np.log2(max(size, 2)))) + 2
    features = np.full((trees, 2 ** (limit + 1) - 1), -1)
    cuts, paths = np.zeros(features.shape), np.zeros(features.shape)
    for tree in range(trees):
        todo = [(0, 0, rows[rng.choice(len(rows), size, replace=False)] if size else rows, np.zeros(width), np.ones(width))]
        while todo:
            node, depth, own, low, high = todo.pop()
            if depth == limit or len(own) <= 1:
                paths[tree, node] = depth + _mean_path(len(own))
                continue
            feature = rng.integers(width)
            cut = rng.uniform(low[feature], high[feature])
            features[tree, node], cuts[tree, node] = feature, cut
            right = own[:, feature] >= cut
            below, above = high.copy(), low.copy()
            below[feature] = above[feature] = cut
            todo += [(2 * node + 1, depth + 1, own[~right], low, below), (2 * node + 2, depth + 1, own[right], above, high)]
    return IsolationForest(features, cuts, paths, limit + _mean_path(size))


def anomaly_scores(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    """``statistics`` with the forest's score for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _ratios({name: batch.column(name).to_numpy() for name in _STATISTICS})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.scores(rows))], [*batch.schema.names, "anomaly"])

    return statistics.mapInArrow(run, ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in statistics.schema), "anomaly double"]))


def calibrated_threshold(scored: DataFrame, good_lost: float = GOOD_LOST) -> float:
    """The score from which documents are rejected: the one that sorts most labelled rows (good: 0 or 1) right.

    It rejects at most ``good_lost`` of the good rows.  Without rows of both kinds nothing is rejected.
    """
    cells = scored.groupBy(F.floor(F.col("anomaly") * _GRID).cast("int").alias("cell")).agg(
        F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")).collect()
    good, bad = np.zeros(_GRID + 2), np.zeros(_GRID + 2)
    for row in cells:
        good[row.cell], bad[row.cell] = row.good, row.bad
    if not good.sum() or not bad.sum():
        return float("inf")
    lost, caught = good[::-1].cumsum()[::-1], bad[::-1].cumsum()[::-1]
    gain = np.where(lost <= good_lost * good.sum(), caught - lost, -np.inf)
    return float(np.argmax(gain) / _GRID)


def judge_quality(docs: DataFrame, labels: DataFrame, good_lost: float = GOOD_LOST) -> DataFrame:
    """The statistics of every row of ``docs`` with anomaly, threshold and is_anomalous.

    ``labels`` has doc_id and quality (1 good, 0 bad); repeated labels count as bad if any is.
    """
    statistics = stored(rule_statistics(docs), "rule_statistics")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
    labelled = statistics.join(known, "doc_id")
    base = labelled.where("good = 1") if labelled.where("good = 1").head(1) else statistics
    sample = base.orderBy(F.xxhash64("doc_id"), *_STATISTICS).limit(TREES * TREE_SIZE).select(*_STATISTICS).toPandas()
    forest = grow_forest(_ratios({name: sample[name].to_numpy() for name in _STATISTICS}))
    threshold = calibrated_threshold(anomaly_scores(statistics, forest).join(known, "doc_id"), good_lost)
    return anomaly_scores(statistics, forest).withColumns({"threshold": F.lit(threshold), "is_anomalous": F.col("anomaly") >= threshold})
