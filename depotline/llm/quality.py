"""Quality filtering by weak supervision.

Every rule votes good or bad on a document, or abstains.  How far each rule can
be trusted is estimated from the votes alone by expectation-maximisation, over
the counts of all vote patterns in the corpus.  A document stays if it is
probably good, so one failed rule doesn't reject it.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from depotline.llm.text import utf8_values
from depotline.plans.storage import materialize

_SPACE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))
_MARKS = bytes(byte for byte in range(33, 127) if byte not in _LETTERS)
_CONTINUATION = bytes(range(0x80, 0xC0))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_distinct", "n_marks")
_MEASURES_TYPE = StructType([StructField(name, LongType()) for name in MEASURES])

#: Fewest words, and largest percentage of words in repeated windows, of an acceptable document.
LEAST_WORDS = 50
MOST_REPEATED = 50
#: How often a rule's vote is right on a good and on a bad document, before any is seen, and the share of good documents.
EXPECTED = np.array([[0.95], [0.5]])
EXPECTED_GOOD = 0.6
#: Weight of these expectations, as a share of all documents.
EXPECTATION_WEIGHT = 0.3


def repeated_words(words: list[bytes]) -> tuple[int, int]:
    """Words that lie in a three-word window found at least twice, and distinct words."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    if len(ids) < 4 or len(numbers) == len(ids):
        return 0, len(numbers)
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) >= 1 << 20:  # else three numbers fit into 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    inside = np.zeros(len(ids), bool)
    again = count[window] > 1
    for at in range(3):
        inside[at : at + len(again)] |= again
    return int(inside.sum()), len(numbers)


def measure_text(text: bytes) -> tuple[int, ...]:
    """The values named in ``MEASURES`` for one text in UTF-8."""
    words = text.split()
    left = lambda chars: len(text) - len(text.translate(None, chars))
    seen, again, lines = set(), 0, 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            again += line in seen
            seen.add(line)
    repeated, distinct = repeated_words(words)
    word_chars = len(text) - left(_SPACE + _CONTINUATION)
    return len(words), word_chars, left(_SYMBOLS), again, repeated, lines, left(_LETTERS), left(_CAPITALS), distinct, left(_MARKS)


@F.arrow_udf(_MEASURES_TYPE)
def _measures(texts: pa.Array) -> pa.Array:
    table = np.array([measure_text(text) for text in utf8_values(texts)], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(column) for column in table.T], names=list(MEASURES))


#: One evaluation per row, however many of its fields are used.
measures = _measures.asNondeterministic()


def votes(of: str) -> dict[str, Column]:
    """Votes of all rules on the measures in column ``of``: 1 good, -1 bad, 0 abstains."""
    m = lambda name: F.col(f"{of}.{name}")

    def rule(good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    per_word = lambda name: m(name) / F.greatest(m("n_words"), F.lit(1))
    low = lambda value, good, bad: rule(value <= good, value > bad)
    length, capitals = per_word("word_chars"), m("n_capitals") / F.greatest(m("n_letters"), F.lit(1))
    return {
        "word_length": rule(length.between(3, 10), ~length.between(2, 15)),
        "symbols": low(per_word("n_symbols"), 0.02, 0.2),
        "repeated_lines": rule(m("n_dup_lines") == 0, (m("n_dup_lines") > 3) & (2 * m("n_dup_lines") > m("n_lines"))),
        "repeated_words": low(per_word("n_repeat_words"), 0.1, 0.3),
        "capitals": low(capitals, 0.2, 0.5),
        "marks": low(m("n_marks") / F.greatest(m("word_chars"), F.lit(1)), 0.07, 0.1),
        "few_distinct_words": rule(per_word("n_distinct") >= 0.3, (per_word("n_distinct") < 0.15) & (m("n_words") < 2000)),
    }


def fit_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Estimate how often each rule is right, and the probability that each vote pattern is good.

    ``patterns`` has one row per distinct combination of votes.  A rule that
    votes is right with one probability on good and another on bad documents:
    a rule that looks for one fault passes most documents with other faults, so
    its good votes weigh little.  Its bad votes weigh much if other rules tend to fault the
    same documents, and little if it mostly stands alone.  So a document with one bad vote
    can stay.  Abstaining says nothing.  Expectations of the rules take part like votes on a
    fixed share of the documents; without them the two groups found would be any two that differ.
    """
    good, bad = (patterns == 1).astype(float), (patterns == -1).astype(float)
    accuracy = np.repeat(EXPECTED, patterns.shape[1], axis=1)
    prior, imagined = EXPECTED_GOOD, EXPECTATION_WEIGHT * counts.sum()
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior))
        odds = odds + good @ np.log(accuracy[0] / (1 - accuracy[1])) + bad @ np.log((1 - accuracy[0]) / accuracy[1])
        posterior = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        on_good, on_bad = posterior * counts, (1 - posterior) * counts
        right = np.stack([on_good @ good, on_bad @ bad]) + EXPECTED * imagined
        accuracy = right / (np.stack([on_good @ (good + bad), on_bad @ (good + bad)]) + imagined)
        prior = (on_good.sum() + EXPECTED_GOOD * imagined) / (counts.sum() + imagined)
    return accuracy, posterior


def _judge(measured: DataFrame, of: str) -> Column:
    """The probability that a document with the measures in column ``of`` is good.

    Counts the vote patterns of all rows; there are at most three to the power of the number of rules.
    """
    rules = votes(of)
    found = measured.groupBy(F.array(*rules.values()).alias("votes")).count().collect()
    if not found:
        return F.lit(0.0)
    _, posterior = fit_accuracies(np.array([row.votes for row in found]), np.array([row["count"] for row in found], float))
    code = F.concat(*[(vote + 1).cast("string") for vote in rules.values()])
    known = {"".join(str(v + 1) for v in row.votes): float(p) for row, p in zip(found, posterior)}
    table = F.create_map(*[F.lit(x) for x in itertools.chain.from_iterable(known.items())])
    return table[code]


def _failed(of: str) -> Column:
    return (F.col(f"{of}.n_words") < LEAST_WORDS) | (100 * F.col(f"{of}.n_repeat_words") > MOST_REPEATED * F.col(f"{of}.n_words"))


def score_quality(docs: DataFrame) -> DataFrame:
    """Measure every document and judge it by the votes of all rules.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns doc_id,
    the measures, base_failed (too short or too repetitive), good (probability
    that the document is good) and kept, one row per input row.  A null or
    empty text has no words and fails.
    """
    measured = materialize(docs.select("doc_id", measures("text").alias("m")), "text_measures")
    good = _judge(measured, "m")
    return measured.select("doc_id", "m.*", _failed("m").alias("base_failed"), good.alias("good"), (~_failed("m") & (good >= 0.5)).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that are probably good, with the columns of ``docs``."""
    measured = materialize(docs.select(F.struct("*").alias("row"), measures("text").alias("m")), "measured_texts")
    return measured.where(~_failed("m") & (_judge(measured, "m") >= 0.5)).select("row.*")
