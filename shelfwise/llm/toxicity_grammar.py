"""Score toxic language with a weighted finite-state grammar over clauses.

Words become symbols (insult, threat, target, negation, report, other).  Small
transducers read them: two score insults and aimed threats, three others weigh
what is read by context, so that "you are an idiot" counts more, and "nobody is
an idiot" or "he said 'idiot'" less, than the bare word.  They are composed into
one machine that reads a clause once.  What it finds is summed by context: bare,
aimed at someone, negated or reported.  A document's score is a logistic function of these sums,
fitted to labelled documents, so the labels decide how much each context tells.

The fixed word lists are short and mostly English.  Word stems of other insults
are learned: stems that explain labelled toxic documents in which the grammar
finds nothing, and that clean documents hardly use.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import stored, text_slices

INSULTS = """asshole bastard bitch clown crap creep cretin degenerate disgusting dumb fool freak garbage idiot imbecile
jerk loser lowlife moron parasite pathetic pig retard rubbish scum scumbag shit stupid trash useless vermin worthless""".split()
THREATS = "kill murder hurt hang shoot stab beat burn destroy crush strangle die suffer bleed".split()
TARGETS = "you your yours yourself u he him she her they them those these people du dich ihr tu toi vous usted ustedes".split()
NEGATIONS = "not no never nobody neither nor without isn't aren't wasn't don't nicht kein keine ne pas jamais nunca".split()
REPORTS = "said says called calls wrote quoted reported claimed alleged sagte dit dijo".split()
CONTEXTS = ("bare", "aimed", "reported", "negated")
_SYMBOLS = ("insult", "threat", "target", "negation", "report", "other")

#: Labelled documents of each class that the model is fitted to, at most.
TOXIC_SAMPLE, CLEAN_SAMPLE = 8_000, 16_000
STEM_LENGTHS = range(4, 9)
#: A learned stem explains at least this many toxic documents, and is this much more frequent among them.
MIN_EXPLAINED, MIN_RATIO = 4, 25.0

_CLAUSE_END = re.compile(r"[.!?;:,\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@dataclass(frozen=True)
class Transducer:
    """States by (state, symbol), and the weight written when a symbol is read in a state.

    A pair without an arc returns to ``start`` when ``forgets``, else it stays.
    What it weighs stands in its ``context``.
    """

    start: str
    arcs: Mapping[tuple[str, str], str]
    weights: Mapping[tuple[str, str], float]
    forgets: bool = False
    context: str = "bare"

    def step(self, state: str, symbol: str) -> str:
        return self.arcs.get((state, symbol), self.start if self.forgets else state)


def _both(state: str, weight: float) -> dict[tuple[str, str], float]:
    return {(state, "insult"): weight, (state, "threat"): weight, (state, "target"): weight}


INSULT = Transducer("any", {}, {("any", "insult"): 1.0})
THREAT = Transducer("calm", {("calm", "threat"): "raised", ("raised", "threat"): "raised", ("raised", "other"): "fading"}, {("raised", "target"): 1.5, ("fading", "target"): 1.0}, forgets=True)
TARGET = Transducer("open", {("open", "target"): "aimed"}, {("aimed", "insult"): 1.25}, context="aimed")
REPORT = Transducer("own", {("own", "report"): "quoted"}, _both("quoted", 0.6), context="reported")
NEGATION = Transducer("plain", {("plain", "negation"): "negated"}, _both("negated", 0.4), context="negated")


class Grammar:
    """Scoring transducers composed with weighing ones: a table from (state, symbol) to (state, weight, context).

    Where several contexts hold, the last weighing transducer's counts.  A target that completes a threat is aimed at.
    """

    def __init__(self, scoring: Sequence[Transducer] = (INSULT, THREAT), weighing: Sequence[Transducer] = (TARGET, REPORT, NEGATION)) -> None:
        parts = [*scoring, *weighing]
        self.table: dict[tuple[int, str], tuple[int, float, int]] = {}
        numbers, todo = {tuple(part.start for part in parts): 0}, deque([tuple(part.start for part in parts)])
        while todo:
            states = todo.popleft()
            for symbol in _SYMBOLS:
                weight = sum(part.weights.get((state, symbol), 0.0) for part, state in zip(scoring, states, strict=False))
                context = "aimed" if symbol == "target" else "bare"
                for part, state in zip(weighing, states[len(scoring):], strict=True):
                    if (state, symbol) in part.weights:
                        weight, context = weight * part.weights[state, symbol], part.context
                after = tuple(part.step(state, symbol) for part, state in zip(parts, states, strict=True))
                if after not in numbers:
                    numbers[after] = len(numbers)
                    todo.append(after)
                self.table[numbers[states], symbol] = (numbers[after], weight, CONTEXTS.index(context))

    def score(self, symbols: Sequence[str]) -> list[float]:
        """The weight of one clause in each context."""
        state, totals = 0, [0.0] * len(CONTEXTS)
        for symbol in symbols:
            state, weight, context = self.table[state, symbol]
            totals[context] += weight
        return totals


class ClauseScorer:
    """Finds the clauses of a text that the grammar matches."""

    def __init__(self, stems: Sequence[str] = ()) -> None:
        self.grammar = Grammar()
        self.words = {word: "report" for word in REPORTS} | {word: "negation" for word in NEGATIONS} | {word: "target" for word in TARGETS}
        self.words |= {word: "threat" for word in THREATS} | {word: "insult" for word in INSULTS} | {word + "s": "insult" for word in INSULTS}
        self.stems = tuple(stems)
        fixed = [re.escape(word) + r"s?(?![^\W\d_])" for word in INSULTS] + [re.escape(word) + r"(?![^\W\d_])" for word in THREATS]
        self.anchor = re.compile(r"(?<![^\W\d_])(?:" + "|".join([*map(re.escape, self.stems), *fixed]) + ")")

    def symbol(self, word: str) -> str:
        return self.words.get(word) or ("insult" if self.stems and word.startswith(self.stems) else "other")

    def clauses(self, text: str) -> list[tuple[float, str]]:
        """(score, clause) of every clause with a score above 0, from the whole text."""
        return [(sum(scores), clause) for scores, clause in self.matches(text)]

    def matches(self, text: str) -> list[tuple[list[float], str]]:
        """(score in each context, clause) of every clause that the grammar matches."""
        text = text.lower().replace("\N{RIGHT SINGLE QUOTATION MARK}", "'")
        if not self.anchor.search(text):
            return []
        found = []
        for clause in _CLAUSE_END.split(text):
            if self.anchor.search(clause):
                scores = self.grammar.score([self.symbol(word) for word in _WORD.findall(clause)])
                if any(scores):
                    found.append((scores, clause.strip()))
        return found

    def features(self, text: str) -> list[float]:
        """1, the worst clause's own score (what it negates or reports left out), and the sum in each context."""
        found = [scores for scores, _ in self.matches(text)]
        worst = max((scores[0] + scores[1] for scores in found), default=0.0)
        return [1.0, min(worst, 4.0), *(float(np.log1p(sum(scores))) for scores in zip(*found or [[0.0] * len(CONTEXTS)], strict=True))]


@dataclass(frozen=True)
class ToxicityModel:
    stems: tuple[str, ...]
    coefficients: tuple[float, ...]

    def probability(self, features: Sequence[float]) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(features, self.coefficients), -30, 30))))


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weighted logistic regression by Newton's method; the first column is the intercept."""
    found = np.zeros(features.shape[1])
    penalty = np.diag([1e-3] + [ridge] * (features.shape[1] - 1))
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ found, -30, 30)))
        slope = features.T @ (weights * (labels - chance)) - penalty @ found
        curve = (features * (weights * chance * (1 - chance))[:, None]).T @ features + penalty
        step = np.linalg.solve(curve, slope)
        found += step
        if np.abs(step).max() < 1e-8:
            break
    return found


def _stems(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return {word[:length] for word in words for length in STEM_LENGTHS if len(word) >= length}


def learn_stems(sample: DataFrame, sizes: tuple[int, int]) -> list[str]:
    """Insult stems that explain toxic documents of ``sample`` (text, toxic) which the fixed words leave unexplained."""
    fixed = ClauseScorer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                if not label:
                    clean.update(_stems(text or ""))
                elif text and not fixed.clauses(text):
                    toxic.update(_stems(text))
        stems = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), pa.array([toxic[s] for s in stems], pa.int64()), pa.array([clean[s] for s in stems], pa.int64())],
            ["stem", "toxic", "clean"])

    n_clean, n_toxic = max(1, sizes[0]), max(1, sizes[1])
    telling = {row.stem: row.clean for row in (
        sample.mapInArrow(count, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= MIN_EXPLAINED) & (F.col("toxic") / n_toxic >= MIN_RATIO * F.col("clean") / n_clean)).collect())}
    open_docs = [own for row in sample.where("toxic = 1 and text is not null").select("text").distinct().toLocalIterator()
                 if not fixed.clauses(row.text) and (own := _stems(row.text) & telling.keys())]
    chosen: list[str] = []
    while open_docs:  # each stem in turn explains the most documents; the words of mere copies never get their turn
        gains = Counter(stem for own in open_docs for stem in own)
        best = max(gains, key=lambda stem: (gains[stem], -telling[stem], len(stem), stem))
        if gains[best] < MIN_EXPLAINED:
            break
        chosen.append(best)
        open_docs = [own for own in open_docs if best not in own]
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE, clean_sample: int = CLEAN_SAMPLE) -> ToxicityModel:
    """Fit to labelled documents: ``labels`` has doc_id and toxic (0, 1).

    At most ``toxic_sample`` and ``clean_sample`` labels are used, those with the
    smallest hashes, weighted back to the classes' true sizes.  Repeated labels
    of a document count once, as toxic if any is.  Without labels of both classes the
    grammar's own scores decide through fixed coefficients.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    first = lambda label, size: known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    chosen = first(1, toxic_sample).unionByName(first(0, clean_sample))
    # Bounded by the two sample sizes.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity_sample")
    found = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(found) < 2:
        return ToxicityModel((), (-3.0, 0.5, 1.5, 2.0, 0.3, 0.0))
    stems = tuple(learn_stems(sample, (found[0], found[1])))
    scorer = ClauseScorer(stems)
    size = len(scorer.features(""))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scorer.features(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.list_(pa.float64()))], ["toxic", "features"])

    rows = sample.mapInArrow(measure, "toxic int, features array<double>").groupBy("toxic", "features").count().collect()
    features = np.array([row.features for row in rows]).reshape(-1, size)
    weights = np.array([row["count"] * counts[row.toxic] / found[row.toxic] for row in rows])
    return ToxicityModel(stems, tuple(fit_logistic(features, np.array([row.toxic for row in rows]), weights)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` packed into ``doc``, with score (0 to 1) and the best matching clause's score.

    Null and empty texts have no clauses and get the score of a text without matches.
    """
    scorer = ClauseScorer(model.stems)
    packed = docs.select(F.struct("*").alias("doc"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        views = (pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("doc").field("text")], ["doc", "text"]) for batch in batches)
        for batch in text_slices(views):
            features = [scorer.features(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array([model.probability(row) for row in features], pa.float64()), pa.array([row[1] for row in features], pa.float64())],
                ["doc", "score", "worst_clause"])

    return packed.mapInArrow(run, f"doc {packed.schema['doc'].dataType.simpleString()}, score double, worst_clause double")
