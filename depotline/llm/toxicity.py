"""Toxicity scoring with a weighted grammar over clauses.

A lexicon turns words into symbols: insults and threats with a weight, people
addressed, negations and verbs of reported speech.  Small finite-state
transducers rewrite the symbols of a clause one after another; composed, they
tell a plain insult from a negated, a reported or a directed one.  A document is
scored by the matches in its clauses.  Besides common English words the lexicon
holds word stems learned from labelled documents, so it also covers languages
and spellings that nobody listed.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.plans.storage import materialize

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "insult", "threat", "target", "negation", "report", "other"
DIRECTED, NEGATED, REPORTED, DIRECTED_THREAT = "directed insult", "negated", "reported", "directed threat"
#: What a clause may hold, with how much it counts before labelled documents adjust it.
MATCHES = {INSULT: 1.0, DIRECTED: 1.5, DIRECTED_THREAT: 1.5, REPORTED: 0.3, NEGATED: 0.1}

#: English words of each symbol.
WORDS = {
    INSULT: "asshole bastard bitch clown coward creep degenerate disgusting dumb dumbass fool freak idiot idiotic imbecile jerk loser moron pathetic pig scum scumbag stupid trash ugly vermin worthless",
    THREAT: "beat burn crush destroy hang hurt kill murder shoot stab strangle",
    TARGET: "he her him she them they you your yourself you're",
    NEGATION: "ain't aren't cannot can't didn't don't isn't neither never nor not wasn't won't",
    REPORT: "accused alleged called claimed named quoted reported said says shouted told wrote",
}
#: A word of the lists counts as much as a learned stem that is this many times (as a logarithm) more common in toxic documents.
LISTED_WEIGHT = 4.0

#: Labelled documents of each label that the lexicon and the weights are learned from, at most.
SAMPLE = {1: 4_000, 0: 8_000}
#: Stems have 3 to this many letters; a full word ends with a dollar sign.
LONGEST_STEM = 10
#: A learned stem must be this many times more common among the toxic sample documents.
LEAST_RATIO = 5.0
#: It must also be needed by this many of them: stems are added until each document holds ``COVER``.
LEAST_DOCUMENTS, COVER = 4, 3
CACHE_WORDS = 1_000_000
#: Words within which a negation or an addressed person bears on an insult.
REACH = 4

_LETTERS = re.compile(r"[^\W\d_](?:[\w']*[^\W\d_])?")
_CLAUSE_END = re.compile(r"[.!?;:]+[\"')\]]*$")


@dataclass
class Transducer:
    """Rewrites symbols one by one, depending on its state.

    ``moves`` maps a state and a symbol to the next state and the symbol to
    write; a symbol without a move is copied and leads to ``otherwise`` of the state.
    """

    moves: dict[tuple, tuple]
    start: object = 0
    otherwise: dict = field(default_factory=dict)

    def step(self, state: object, symbol: str) -> tuple[object, str]:
        return self.moves.get((state, symbol)) or (self.otherwise.get(state, state), symbol)


class Composition(Transducer):
    """Transducers in a row, each reading what the one before it writes."""

    def __init__(self, *parts: Transducer):
        super().__init__({}, tuple(part.start for part in parts))
        self.parts = parts

    def step(self, state: tuple, symbol: str) -> tuple[tuple, str]:
        known = self.moves.get((state, symbol))
        if known is None:
            after, written = [], symbol
            for part, own in zip(self.parts, state):
                own, written = part.step(own, written)
                after.append(own)
            known = self.moves[state, symbol] = tuple(after), written
        return known


def _within_reach(cue: str, rewrite: dict[str, str]) -> Transducer:
    """Rewrites the symbols that follow ``cue`` within ``REACH`` words."""
    moves = {(left, cue): (REACH, cue) for left in range(REACH + 1)}
    moves |= {(left, old): (left - 1, new) for left in range(1, REACH + 1) for old, new in rewrite.items()}
    return Transducer(moves, 0, {left: left - 1 for left in range(1, REACH + 1)})


def clause_grammar() -> Composition:
    """Negation, then reported speech, then the person addressed, then threats."""
    negation = _within_reach(NEGATION, {INSULT: NEGATED, THREAT: NEGATED})
    report = Transducer({("open", REPORT): ("said", REPORT), ("said", INSULT): ("said", REPORTED), ("said", THREAT): ("said", REPORTED)}, "open")
    target = _within_reach(TARGET, {INSULT: DIRECTED})
    # A threat needs its victim after it: the match is written where the victim stands.
    threat = Transducer({(left, THREAT): (REACH, OTHER) for left in range(REACH + 1)} | {(left, TARGET): (0, DIRECTED_THREAT) for left in range(1, REACH + 1)}, 0, {left: left - 1 for left in range(1, REACH + 1)})
    return Composition(negation, report, target, threat)


def stems(word: str) -> list[str]:
    """Beginnings of a word, shortest first, and the whole word."""
    return [word[:n] for n in range(3, min(len(word), LONGEST_STEM) + 1)] + [word + "$"]


class Lexicon(dict):
    """Symbol, weight and clause end of each word as written; None for plain words within a clause."""

    def __init__(self, learned: dict[str, float]):
        super().__init__()
        self.learned = learned
        self.listed = {word: symbol for symbol, words in WORDS.items() for word in words.split()}

    def __missing__(self, written: str) -> tuple[str, float, bool] | None:
        if len(self) >= CACHE_WORDS:
            self.clear()
        found = _LETTERS.search(written)
        word = found[0] if found else ""
        symbol, weight = self.listed.get(word, OTHER), LISTED_WEIGHT
        if symbol == OTHER and word:
            weight = max(map(self.learned.get, stems(word), [0.0] * (LONGEST_STEM + 1)))
            symbol = INSULT if weight else OTHER
        ends = bool(_CLAUSE_END.search(written))
        self[written] = value = (symbol, weight, ends) if ends or symbol != OTHER else None
        return value


def match_clauses(text: str, lexicon: Lexicon, grammar: Composition) -> tuple[int, Counter]:
    """Number of words, and the summed weights of each kind of match over all clauses."""
    words = text.lower().split()
    symbols = list(map(lexicon.__getitem__, words))
    matches, state, weight, last = Counter(), grammar.start, 0.0, -1
    for at, found in enumerate(symbols):
        if found is None:
            continue
        # Plain words only use up the reach of what stands before them.
        for _ in range(min(at - last - 1, REACH)):
            state, _ = grammar.step(state, OTHER)
        symbol, own, ends = found
        weight = own if symbol in (INSULT, THREAT) else weight
        state, written = grammar.step(state, symbol)
        if written in MATCHES:
            matches[written] += weight
        last = at
        if ends:
            state = grammar.start
    return len(words), matches


def features(text: str, lexicon: Lexicon, grammar: Composition) -> list[float]:
    """For each kind of match its weight in the text, damped, and then the weight of all per hundred words."""
    words, matches = match_clauses(text, lexicon, grammar)
    total = sum(MATCHES[kind] * weight for kind, weight in matches.items())
    return [np.log1p(matches[kind]) for kind in MATCHES] + [np.log1p(100 * total / (words + 20)), np.log1p(words / 100)]


def fit_weights(rows: np.ndarray, labels: np.ndarray, ridge: float = 10.0) -> np.ndarray:
    """Logistic regression by Newton's method, held near the weights of ``MATCHES``; the last weight is the constant."""
    x = np.column_stack([rows, np.ones(len(rows))])
    start = np.array([*MATCHES.values(), 1.0, 0.0, -3.0])
    w = start.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - labels) + ridge * (w - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def choose_stems(documents: list[list[str]], weights: dict[str, float]) -> dict[str, float]:
    """Few stems that together explain the toxic documents, given the candidates in each document.

    Always takes the stem that tells most about documents which hold fewer than
    ``COVER`` chosen ones.  So copies of one document don't bring in its other rare words.
    """
    holders: dict[str, list[int]] = {}
    for at, found in enumerate(documents):
        for stem in found:
            holders.setdefault(stem, []).append(at)
    covered = [0] * len(documents)
    # Of equally telling stems the longest is the most specific.
    queue = [(-len(where) * weights[stem], -len(stem), stem) for stem, where in holders.items() if len(where) >= LEAST_DOCUMENTS]
    heapq.heapify(queue)
    chosen = {}
    while queue:
        _, length, stem = heapq.heappop(queue)
        if any(stem.startswith(other) or other.startswith(stem) for other in chosen):
            continue
        open_ones = [at for at in holders[stem] if covered[at] < COVER]
        gain = -len(open_ones) * weights[stem]
        if len(open_ones) < LEAST_DOCUMENTS:
            continue
        if queue and gain > queue[0][0]:
            heapq.heappush(queue, (gain, length, stem))
            continue
        chosen[stem] = weights[stem]
        for at in open_ones:
            covered[at] += 1
    return chosen


def _stems_of(text: str | None) -> set[str]:
    return {stem for word in set(_LETTERS.findall((text or "").lower())) for stem in stems(word)}


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each stem in the partition, how many toxic and how many clean documents hold it."""
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, label in zip(*(column.to_pylist() for column in batch.columns)):
            counts[label].update(_stems_of(text))
    # Without a toxic document in any partition a stem is useless, but that shows only in the sum.
    found = list(counts[0].keys() | counts[1].keys())
    for at in range(0, len(found), 100_000):
        part = found[at : at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array([counts[label][stem] for stem in part], pa.int64()) for label in (1, 0))], names=["stem", "toxic", "clean"])


@dataclass
class ToxicityModel:
    """Learned stems with their weights, and the weights of the features."""

    stems: dict[str, float]
    weights: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        x = np.column_stack([rows, np.ones(len(rows))])
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def _features(texts: list[str | None], lexicon: Lexicon, grammar: Composition) -> np.ndarray:
    return np.array([features(text or "", lexicon, grammar) for text in texts]).reshape(-1, len(MATCHES) + 2)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn the lexicon and the weights from labelled documents.

    ``labels`` has doc_id and toxic (1 or 0; other rows are ignored).  A sample
    of at most ``SAMPLE`` documents of each label is used, chosen by a hash of doc_id.
    """
    chosen = [labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label, most in SAMPLE.items()]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))
    sample = materialize(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")), "labelled_texts")
    size = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    ratio = (F.col("toxic") / max(toxic, 1)) / ((F.col("clean") + 1) / max(clean, 1))
    counts = sample.mapInArrow(_count_stems, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO)).select("stem", F.least(F.log(ratio), F.lit(5.0)).alias("weight"))
    candidates = {row.stem: row.weight for row in telling.collect()}

    @F.arrow_udf("array<string>")
    def held(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(_stems_of(text) & candidates.keys()) for text in texts.to_pylist()], pa.list_(pa.string()))

    documents = [row.held for row in sample.where("toxic = 1").select(held("text").alias("held")).collect()]
    learned = choose_stems(documents, candidates)
    rows = sample.select("toxic", _feature_column(learned)("text").alias("f")).collect()
    table = np.array([row.f for row in rows]).reshape(-1, len(MATCHES) + 2)
    return ToxicityModel(learned, fit_weights(table, np.array([row.toxic for row in rows], float)))


def _feature_column(learned: dict[str, float]) -> Callable[[str], Column]:
    @F.arrow_udf("array<double>")
    def computed(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon, grammar = Lexicon(learned), clause_grammar()
        for texts in parts:
            yield pa.array(_features(texts.to_pylist(), lexicon, grammar).tolist(), pa.list_(pa.float64()))

    return computed


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The probability that each document is toxic: doc_id and score, one row per input row.

    ``docs`` needs doc_id and text; other columns are ignored.  A null text
    counts as empty and scores like any text without a match.
    """

    @F.arrow_udf("double")
    def scored(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon, grammar = Lexicon(model.stems), clause_grammar()
        for texts in parts:
            yield pa.array(model.score(_features(texts.to_pylist(), lexicon, grammar)))

    return docs.select("doc_id", scored("text").alias("score"))
