"""Label the language of every stretch of a text, also where languages mix.

A word's script rules out languages that are not written in it.  The others get
a score from the word's letter triples, learned from labelled documents.  Viterbi's
algorithm then finds the labels for all words of a document that score best in
total, where each change of language costs a penalty, so single odd words
do not break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import text_slices

#: Cost of a change of language, in units of log probability.
SWITCH_PENALTY = 12.0
#: Labelled documents per language that the model is learned from, about.
DOCS_PER_LANGUAGE = 20_000
#: Letter triples are counted in so many hashed cells per language.
CELLS = 1 << 15
#: Unicode ranges of scripts, first and last code point; letters outside all of them are one more script.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)], "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)], "hebrew": [(0x590, 0x5FF)], "arabic": [(0x600, 0x77F)], "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)], "tamil": [(0xB80, 0xBFF)], "telugu": [(0xC00, 0xC7F)], "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)], "kana": [(0x3040, 0x30FF)], "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}
_RULED_OUT = -60.0


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower-case form, 0 if it is no letter; and its script's number."""
    lower = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            small = chr(code).lower()
            lower[code] = ord(small) if len(small) == 1 else code
    script = np.full(0x110000, len(SCRIPTS), dtype=np.uint8)
    for number, ranges in enumerate(SCRIPTS.values()):
        for first, last in ranges:
            script[first:last + 1] = number
    return lower, script


@dataclass(frozen=True)
class Words:
    """The words (runs of letters) of some texts, in one sequence."""

    starts: np.ndarray  # first letter of each word, counted over all texts
    lengths: np.ndarray
    scripts: np.ndarray
    cells: np.ndarray  # of all letters of all words
    letter_from: np.ndarray  # each word's first letter in cells
    begins: np.ndarray  # each text's first word; one entry more than texts
    offsets: np.ndarray  # each text's first character


def read_words(texts: list[str]) -> Words:
    lower, script = _characters()
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = lower[codes]
    edges = np.flatnonzero(np.diff((letters > 0).astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    at = np.flatnonzero(letters)
    wide = np.concatenate([[0], letters, [0]]).astype(np.uint64)
    triples = (wide[at] * np.uint64(0x9E3779B97F4A7C15)) ^ (wide[at + 1] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (wide[at + 2] * np.uint64(0x165667B19E3779F9))
    cells = ((triples * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(49)).astype(np.int64) % CELLS
    offsets = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])]).astype(np.int64)
    lengths = ends - starts
    return Words(starts, lengths, script[codes[starts]] if len(starts) else np.zeros(0, np.uint8), cells, np.cumsum(lengths) - lengths, np.searchsorted(starts, offsets), offsets)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # (cell, language): log probability of a letter triple
    written_in: np.ndarray  # (script, language): whether the language uses it

    def word_scores(self, words: Words) -> np.ndarray:
        """(word, language), relative to the best language of each word."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), dtype=np.float32)
        scores = np.add.reduceat(self.scores[words.cells], words.letter_from, axis=0)
        allowed = self.written_in[words.scripts]
        scores = np.where(allowed, scores, np.where(allowed.any(axis=1, keepdims=True), -np.inf, 0))
        return np.maximum(scores - scores.max(axis=1, keepdims=True), _RULED_OUT).astype(np.float32)


def best_labels(scores: np.ndarray, begins: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Viterbi over each text's words, all texts one word further at a time; ties go to the first language."""
    lengths = np.diff(begins)
    order = np.argsort(-lengths, kind="stable")
    first, sizes = begins[:-1][order], lengths[order]
    active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")
    came_from = np.zeros(scores.shape, dtype=np.int16)
    labels = np.zeros(len(scores), dtype=np.int16)
    total, stay = np.zeros((len(sizes), scores.shape[1]), dtype=np.float64), np.arange(scores.shape[1])
    for step, count in enumerate(active):
        held, at = total[:count], first[:count] + step
        if step:
            best = held.argmax(axis=1)
            switched = held[np.arange(count), best][:, None] - penalty
            came_from[at] = np.where(switched > held, best[:, None], stay)
            np.maximum(held, switched, out=held)
        held += scores[at]
    state = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        count = active[step]
        at = first[:count] + step
        labels[at] = state[:count]
        state[:count] = came_from[at, state[:count]]
    return labels


def learn_languages(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from ``docs`` (doc_id, text, lang); null if no row has both text and language.

    Of a language with more than ``docs_per_language`` documents a hashed share
    of about that size is read.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return None
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, docs_per_language / sizes[lang])])
    sample = known.where(F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    width = CELLS + len(SCRIPTS) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(width * len(languages), dtype=np.int64)
        for batch in text_slices(batches):
            words = read_words(batch.column("text").to_pylist())
            langs = np.array([languages.index(lang) for lang in batch.column("lang").to_pylist()])
            of_word = np.repeat(langs, np.diff(words.begins))
            totals += np.bincount(np.repeat(of_word, words.lengths) * width + words.cells, minlength=len(totals))
            totals += np.bincount(of_word * width + CELLS + words.scripts, minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["cell", "uses"])

    found = sample.select("text", "lang").mapInArrow(count, "cell long, uses long").groupBy("cell").agg(F.sum("uses").alias("uses")).toPandas()
    counts = np.zeros(width * len(languages))
    counts[found["cell"].to_numpy(dtype=np.int64)] = found["uses"]
    table = counts.reshape(len(languages), width)
    triples, scripts = table[:, :CELLS] + 0.5, table[:, CELLS:]
    return LanguageModel(languages, np.log(triples / triples.sum(axis=1, keepdims=True)).T.astype(np.float32),
                         (scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)).T & (scripts > 0).T)


def label_languages(docs: DataFrame, model: LanguageModel | None, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """(doc_id, lang_pred, score, spans), one row per row of ``docs``.

    ``spans`` are stretches [start, stop) of characters in one language;
    ``lang_pred`` is the language with the most letters and ``score`` its share of
    them.  Null texts and texts without letters are ``und`` with score 0.
    """
    narrow = docs.select("doc_id", "text")
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("lang", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = read_words([text or "" for text in batch.column("text").to_pylist()])
            labels = best_labels(model.word_scores(words), words.begins, penalty) if model else np.zeros(len(words.starts), np.int16)
            names, scores, spans = [], [], []
            for text, (start, end) in enumerate(zip(words.begins[:-1], words.begins[1:], strict=True)):
                if start == end or not model:
                    names.append("und")
                    scores.append(0.0)
                    spans.append([])
                    continue
                own, letters, from_char = labels[start:end], words.lengths[start:end], words.starts[start:end] - words.offsets[text]
                share = np.bincount(own, letters, len(model.languages)) / letters.sum()
                names.append(model.languages[int(share.argmax())])
                scores.append(float(share.max()))
                firsts = np.flatnonzero(np.diff(own, prepend=-1))
                lasts = np.append(firsts[1:], len(own)) - 1
                spans.append([{"start": int(from_char[i]), "stop": int(from_char[k] + letters[k]), "lang": model.languages[own[i]]} for i, k in zip(firsts, lasts, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))],
                ["doc_id", "lang_pred", "score", "spans"])

    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, spans array<struct<start: long, stop: long, lang: string>>")
